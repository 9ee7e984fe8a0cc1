"""Partitioning helpers for stages that are compute-heavy relative to their input size."""

from pyspark.sql import DataFrame, SparkSession


def task_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows round-robin before they are exploded into words or signatures.

    AQE would otherwise coalesce the partitions, as it sees only their size before the explode.
    """
    return df.repartition(task_count(df.sparkSession))
