"""Deduplicate rows and select the top N rows per key.

Spark runs a filter on `row_number` as a window group limit on both sides of the shuffle, so a hot
key shuffles only its top N rows from each input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from pubworks.operators.columns import quoted
from pubworks.operators.joins import lookup

Columns = Sequence[Column | str]


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, limit: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1 in `rank_col`. Null keys form a group."""
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Columns, order_by: Columns = ("row_id",)
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order_by`."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def first_filled_per_key(
    df: DataFrame,
    keys: Columns,
    value_cols: Sequence[str],
    order_by: Columns = ("row_id",),
) -> DataFrame:
    """Return the first row per key, preferring rows where any of `value_cols` is non-null."""
    is_all_null = coalesce(*(col(name).cast("string") for name in value_cols)).isNull()
    return first_per_key(df, keys, [is_all_null, *order_by])


def distinct_rows(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Deduplicate on all columns except `order_col`, keeping the earliest row."""
    content_cols = [quoted(name) for name in df.columns if name != order_col]
    deduped = df.groupBy(*content_cols).agg(F.min(order_col).alias(order_col))
    return deduped.select(*map(quoted, df.columns))


def find_duplicate_rows(
    df: DataFrame, *columns: Column, order: str = "row_id"
) -> DataFrame:
    """Return `order` and `columns` for the rows that `distinct_rows` would drop.

    Shuffles row digests instead of full rows.
    """
    content = struct(*(quoted(name) for name in df.columns if name != order))
    lossless_json = to_json(
        content, {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}
    )
    digests = df.select(
        order, *columns, unhex(sha2(lossless_json, 256)).alias("_digest")
    )
    groups = digests.groupBy("_digest").agg(
        F.min(order).alias("_first"), count("*").alias("_n")
    )
    duplicates = lookup(digests, groups.filter("_n > 1"), ["_digest"], "inner")
    return duplicates.filter(col(order) > col("_first")).drop("_digest", "_first", "_n")
