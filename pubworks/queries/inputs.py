"""Helpers for loading query inputs and selecting output columns from job results."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.sources.readers import read_clean, read_table
from pubworks.sources.schemas import (
    AUDIT_COLUMN_PREFIX,
    ORCID,
    PUBMED,
    AUDIT_COLUMNS,
    SCHOLAR,
    SCOPUS,
    TableSchema,
)

# Default reporting year, pinned so that query results do not depend on the run date.
AS_OF_YEAR = 2025

HARVESTS = {"pubmed": PUBMED, "orcid": ORCID, "scopus": SCOPUS, "scholar": SCHOLAR}


def table_paths(data_dir: str, *tables: TableSchema) -> list[str]:
    """Return the path of each table under `data_dir`."""
    return [table.path(data_dir) for table in tables]


def load(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Load a table with its raw values."""
    return read_table(spark, table.path(data_dir), table)


def load_clean(spark: SparkSession, data_dir: str, table: TableSchema) -> DataFrame:
    """Load a table, replacing missing-value markers with null."""
    return read_clean(spark, table.path(data_dir), table)


def load_harvests(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the four harvest files, keyed by origin."""
    return {origin: load(spark, data_dir, table) for origin, table in HARVESTS.items()}


def select_output_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a job result, stripping the prefix from audit column names."""
    rename_map = {
        column: column.removeprefix(AUDIT_COLUMN_PREFIX) for column in AUDIT_COLUMNS
    }
    return df.select(*columns).withColumnsRenamed(rename_map)
