"""Row numbering and running aggregates that avoid moving a whole table or group into one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from pubworks.operators.columns import union_all
from pubworks.operators.dedupe import Columns
from pubworks.workspace import checkpoint_rows

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def with_position(rows: DataFrame, order: Columns, output_col: str) -> DataFrame:
    """Sort by `order`, which must be unique, and number the rows from 0. The result is sorted."""
    return number_blocks(
        rows.orderBy(*order), spark_partition_id().cast("string"), int, output_col
    )


def number_blocks(
    rows: DataFrame,
    block: Column,
    block_sort_key: Callable[[str], Any],
    output_col: str,
) -> DataFrame:
    """Number rows from 0 across consecutive blocks, each read in order by one task.

    A block is a partition or an unsplit file. Only one count per block is collected and
    broadcast, which is no more than the scheduling metadata Spark already keeps.
    """
    tagged = rows.withColumns(
        {"_block": block, "_serial": monotonically_increasing_id()}
    )
    tagged = checkpoint_rows(tagged)
    block_stats = tagged.groupBy("_block").agg(F.min("_serial"), count("*")).collect()
    block_stats.sort(key=lambda row: block_sort_key(row[0]))
    starts = accumulate((n_rows for _, _, n_rows in block_stats), initial=0)
    offsets = {
        label: start - min_id for (label, min_id, _), start in zip(block_stats, starts)
    }
    offset_table = pa.table(
        {
            "_block": pa.array(offsets, pa.string()),
            "_shift": pa.array(offsets.values(), pa.int64()),
        }
    )
    joined = tagged.join(
        broadcast(rows.sparkSession.createDataFrame(offset_table)), "_block"
    )
    numbered = joined.withColumn(output_col, col("_serial") + col("_shift"))
    return numbered.drop("_block", "_serial", "_shift")


@dataclass(frozen=True)
class Scan:
    """A running aggregate over each row's preceding or following rows, used by `scan_groups`."""

    value: Column
    sums: bool = False
    backwards: bool = False

    def over(self, name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the window aggregate of column `name` over the preceding rows in scan order."""
        direction = desc if self.backwards else asc
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(direction, order))
            .rowsBetween(*_PRECEDING_FRAME)
        )
        return (F.sum(name) if self.sums else last(name, ignorenulls=True)).over(window)

    def of_slice(self, name: str, order: Sequence[str]) -> Column:
        """Return the partial aggregate that one partition carries over to the next."""
        if self.sums:
            return F.sum(name)
        agg_fn = min_by if self.backwards else max_by
        return agg_fn(name, when(col(name).isNotNull(), struct(*order)))


def sum_before(value: Column) -> Scan:
    """Build a scan that sums the group's preceding rows, giving 0 if there are none."""
    return Scan(value, sums=True)


def last_before(value: Column) -> Scan:
    """Build a scan for the last non-null value in the group's preceding rows."""
    return Scan(value)


def first_after(value: Column) -> Scan:
    """Build a scan for the first non-null value in the group's following rows."""
    return Scan(value, backwards=True)


def scan_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add running aggregates per key, like a window function, for groups of any size.

    A window puts each group into one task. Here the rows are range-partitioned by key and order,
    so a skewed group spans many partitions. Each partition is scanned independently, between two
    boundary rows that carry the aggregates of the group's other partitions. `order` is ascending
    and must be unique within a group.
    """

    def apply_scans(
        df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        return df.withColumns(
            {name: s.over(name, partition_by, order_by) for name, s in scans.items()}
        )

    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    inputs = {name: scan.value for name, scan in scans.items()}
    data_rows = checkpoint_rows(partitioned).withColumns({**inputs, "_side": lit(0)})
    partition_keys = [*keys, "_slice"]

    partial_aggs = data_rows.groupBy(*partition_keys).agg(
        *(scan.of_slice(name, order).alias(name) for name, scan in scans.items())
    )
    boundary_rows = (
        apply_scans(partial_aggs, keys, ["_slice"])
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in scans))
        .withColumn("_side", explode(lit([-1, 1])))
    )
    scanned = apply_scans(
        union_all([data_rows, boundary_rows]), partition_keys, ["_side", *order]
    )
    sum_cols = [name for name, scan in scans.items() if scan.sums]
    return scanned.filter("_side = 0").drop("_slice", "_side").fillna(0, sum_cols)


def fill_from_neighbours(
    rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill, then backward-fill, the nulls in `columns` within each key.

    Rows with a null key are unrelated to each other, so they are left unchanged.
    """
    scans, filled_cols = {}, {}
    for name in columns:
        fill_value = when(col(key).isNotNull(), col(name))
        scans[f"_before_{name}"] = last_before(fill_value)
        scans[f"_after_{name}"] = first_after(fill_value)
        filled_cols[name] = coalesce(name, f"_before_{name}", f"_after_{name}")
    return (
        scan_groups(rows, [key], order, **scans).withColumns(filled_cols).drop(*scans)
    )
