"""Publish the four CSV files that the dashboard reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode

from pubworks.jobs.enrichment import reshape_keywords
from pubworks.jobs.harvest import consolidate_sources
from pubworks.jobs.vocabulary import report_categories
from pubworks.operators.columns import quoted, union_all
from pubworks.sources.readers import CSV_DIALECT, read_clean
from pubworks.sources.schemas import MASTER, MASTER_LAYOUT
from pubworks.sources.writers import Output

FILES = ("master", "keywords", "dataset", "categories")


def export_dashboard(
    spark: SparkSession,
    master: str,
    pubmed: str,
    scopus: str,
    scholar: str,
    categories: str,
    output: str,
) -> DataFrame:
    """Write `master`, `keywords`, `dataset` and `categories` with the dashboard's headers.

    Reads the files back and returns the record and non-empty value counts per file and column.
    """
    Output(spark, output, [master]).csv(
        "master", read_clean(spark, master, MASTER), MASTER_LAYOUT
    )
    reshape_keywords(spark, master, output, vendor_headers=True)
    consolidate_sources(spark, pubmed, scopus, scholar, output, vendor_headers=True)
    report_categories(spark, master, categories, output, vendor_headers=True)
    return union_all(_count_filled_cells(spark, output, name) for name in FILES)


def _count_filled_cells(spark: SparkSession, output: str, name: str) -> DataFrame:
    df = spark.read.csv(f"{output}/{name}.csv", multiLine=True, **CSV_DIALECT)
    non_empty_counts = [count_if(col(quoted(header)) != "") for header in df.columns]
    counts = df.agg(
        count("*").alias("n_records"), array(*non_empty_counts).alias("filled")
    )
    return counts.select(
        "n_records", posexplode("filled").alias("column_no", "n_filled")
    ).select(
        lit(name).alias("output_name"),
        "column_no",
        lit(df.columns)[col("column_no")].alias("header"),
        *("n_records", "n_filled"),
    )
