"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pubworks.operators.columns import quoted
from pubworks.operators.partitioning import task_count


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed, to a lookup `table` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle, which is not the case for a table just grouped by the join keys. Null-safe equality
    hashes differently from that grouping, forcing a new shuffle so that the split applies. For the
    same reason, a side that is itself a lookup on the same keys must be materialized first.
    Spark may still broadcast a side that is below its broadcast threshold.
    """
    aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    table = table.withColumnsRenamed(aliases)
    if not nulls_match:
        table = table.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    join_condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return rows.join(table, expr(join_condition), how).drop(*aliases.values())


def semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key occurs in `other` (left semi join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi", nulls_match)


def absent_from(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key does not occur in `other` (left anti join)."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti", nulls_match)


def refresh_columns(
    rows: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    keep_existing: bool = False,
    nulls_match: bool = False,
) -> DataFrame:
    """Update `rows` with the non-key columns of `updates`, which must have one row per key.

    A missing or null update sets the value to null, unless `keep_existing` is set.
    """
    shared_cols = [
        name for name in updates.columns if name not in keys and name in rows.columns
    ]
    if not keep_existing:
        return lookup(rows.drop(*shared_cols), updates, keys, nulls_match=nulls_match)
    aliases = {name: f"_fresh_{name}" for name in shared_cols}
    joined = lookup(
        rows, updates.withColumnsRenamed(aliases), keys, nulls_match=nulls_match
    )
    merged_cols = {name: coalesce(alias, name) for name, alias in aliases.items()}
    return joined.withColumns(merged_cols).drop(*aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, size_col: str, tile_rows: int = 128
) -> DataFrame:
    """Run a salted many-to-many join, splitting large keys into tiles spread across tasks.

    Both sides must have `size_col`, the number of `right` rows for the key. AQE cannot help here:
    it detects skew from a partition's input size, while this join's cost lies in its output size.
    """
    n_tiles = ceil(col(size_col) / tile_rows)
    right = right.withColumn("_tile", pmod(xxhash64(*right.columns), n_tiles)).drop(
        size_col
    )
    left = left.withColumn("_tile", explode(sequence(lit(0), n_tiles - 1)))
    # Repartition both sides, since Spark may broadcast either and keep the other's partitioning.
    n_tasks = task_count(left.sparkSession)
    tile_keys = [key, "_tile"]
    joined = left.repartition(n_tasks, *tile_keys).join(
        right.repartition(n_tasks, *tile_keys), tile_keys
    )
    return joined.drop("_tile")


def fan_out(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join on `key` with `tiled_join`, computing the per-key row counts it needs."""
    right_df = right_df.dropna(subset=key)
    key_counts = (
        right_df.groupBy(key).agg(count("*").alias("_size")).filter("_size > 1")
    )
    left, right = (
        lookup(df, key_counts, [key]).fillna({"_size": 1}) for df in (left_df, right_df)
    )
    return tiled_join(left, right, key, "_size").drop("_size")
