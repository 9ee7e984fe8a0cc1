"""Create and restore monthly snapshots of the master table."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    trunc,
)

from pubworks.functions.dates import utc_date
from pubworks.operators.ordering import with_position
from pubworks.plans.merge import (
    PUBLICATION_KEY,
    append_subtitles,
    find_new_publications,
)
from pubworks.sources.readers import read_clean
from pubworks.sources.schemas import EXPORT, MASTER
from pubworks.sources.stores import Snapshots
from pubworks.sources.writers import Output
from pubworks.workspace import materialize


def take_monthly_snapshots(
    spark: SparkSession, master: str, export: str, store: str
) -> DataFrame:
    """Build an incremental snapshot per UTC month of the export. Returns counts per snapshot."""
    snapshots = Snapshots(spark, store)
    export_df = _read_by_month(spark, export)
    months = export_df.agg(sort_array(collect_set("added_on"))).first()[0]
    parts = _store_master(snapshots, master)
    # Every snapshot includes the master, so deduplicate all months against it in one pass.
    new_df = materialize(find_new_publications(export_df, snapshots.read_parts(parts)))
    for month in months:
        parts = _add_month(snapshots, parts, new_df, month, unchecked=parts[1:])
    return (
        snapshots.read_all()
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("added_on") == col("snapshot_date")).alias("n_added"),
            count_distinct("author_name").alias("n_authors"),
        )
    )


def take_snapshot(
    spark: SparkSession,
    export: str,
    store: str,
    month: datetime.date,
    master: str | None = None,
    start_from: datetime.date | None = None,
) -> DataFrame:
    """Build or rebuild one month's snapshot on top of `master` or the `start_from` snapshot."""
    if (master is None) == (start_from is None):
        raise ValueError("Give either a master or the date of a snapshot to start from")
    snapshots = Snapshots(spark, store)
    export_df = _read_by_month(spark, export)
    base_parts = (
        _store_master(snapshots, master)
        if master
        else snapshots.parts_as_of(start_from)
    )
    parts = _add_month(
        snapshots, base_parts, export_df, month.replace(day=1), unchecked=base_parts
    )
    return snapshots.read_parts(parts)


def restore_snapshot(
    spark: SparkSession, store: str, as_of: datetime.date, output: str
) -> DataFrame:
    """Restore the master as of a date, adding `article_index` for other jobs. Writes `master`."""
    snapshot_df = Snapshots(spark, store).read(as_of)
    indexed_df = with_position(snapshot_df, ["added_on", "row_id"], "article_index")
    return Output(spark, output, [store]).table("master", indexed_df)


def _read_by_month(spark: SparkSession, export: str) -> DataFrame:
    df = append_subtitles(
        read_clean(spark, export, EXPORT, ["exported_at", *PUBLICATION_KEY])
    )
    return df.withColumn("added_on", trunc(utc_date(col("exported_at")), "month"))


def _store_master(snapshots: Snapshots, master: str) -> list[int]:
    master_df = read_clean(snapshots.spark, master, MASTER, PUBLICATION_KEY)
    return [
        snapshots.add_part(master_df.withColumn("added_on", lit(None).cast("date")))
    ]


def _add_month(
    snapshots: Snapshots,
    base_parts: list[int],
    export_df: DataFrame,
    month: datetime.date,
    unchecked: list[int],
) -> list[int]:
    """Commit `base_parts` plus the month's rows, deduplicated against the `unchecked` parts."""
    month_df = export_df.filter(col("added_on") == month)
    if unchecked:
        month_df = find_new_publications(month_df, snapshots.read_parts(unchecked))
    parts = [*base_parts, snapshots.add_part(month_df)]
    snapshots.commit(month, parts)
    return parts
