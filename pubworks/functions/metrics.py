"""Expressions for citation and attention metrics. Trackers report missing values as -1 or NaN."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan, when


def is_positive(metric: str) -> Column:
    """Check whether a metric is positive, excluding NaN, which Spark orders above every number."""
    return (col(metric) > 0) & ~isnan(metric)


def metric_or_zero(metric: str) -> Column:
    """Replace null, negative and NaN values with 0 so the metric can be summed."""
    return when(is_positive(metric), col(metric)).otherwise(0)
