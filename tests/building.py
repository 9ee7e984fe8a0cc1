"""Helpers for building small test inputs and collecting results."""

import csv
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pubworks.sources.schemas import TableSchema

NOON = datetime(2025, 8, 4, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table: TableSchema, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the given schema. Omitted fields are null, and IDs start at 1."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(
        [{table.order: i} | row for i, row in enumerate(rows, 1)], schema
    )


def make_table_df(spark: SparkSession, table: TableSchema, *rows: dict) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, list(rows)))


def write_table(data_dir: Path, table: TableSchema, *rows: dict) -> str:
    pq.write_table(make_arrow_table(table, list(rows)), table.path(data_dir))
    return table.path(data_dir)


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def apply_column_function(spark: SparkSession, func, texts: list) -> list:
    """Apply a column function to each text and collect the results."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.select(func(col("text"))).collect()]


def values(df: DataFrame, *columns: str, by: str = "row_id") -> list:
    """Collect one column as values, or several as tuples, ordered by the columns in `by`."""
    rows = df.orderBy(*by.split()).select(*columns).collect()
    return [tuple(row) if len(columns) > 1 else row[0] for row in rows]


def write_csv(path: Path, rows: list[list], encoding: str = "utf-8") -> str:
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file).writerows(rows)
    return str(path)


def read_csv(csv_dir: Path) -> list[dict]:
    """Read a directory's CSV part files in filename order with Python's `csv` module."""
    records = []
    for part_file in sorted(csv_dir.glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            records.extend(csv.DictReader(file))
    return records


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def record_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Spy on a module's function and return a list recording each call's positional arguments."""
    calls, original_func = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(args)
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls
