"""Read Parquet tables, CSV exports and text files and conform them to their declared schemas."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, regexp_count, sha2, when

from pubworks.functions.encoding import latin1_as_cp1252
from pubworks.operators.columns import (
    ensure_columns,
    markers_to_null,
    quoted,
    require_columns,
    union_all,
)
from pubworks.operators.ordering import number_blocks
from pubworks.sources.files import Location, natural_order
from pubworks.sources.schemas import AUDIT_COLUMNS, TableSchema

# RFC 4180: quotes inside a value are doubled, and there is no other escape character.
CSV_DIALECT = {"header": True, "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Marker file for CSV output from this library, which is UTF-8 regardless of the vendor's encoding.
UTF8_MARKER = "_UTF8"

_TEXT_FORMATS = {"csv": ("csv", "CSV", "csv.gz"), "text": ("txt", "TXT", "txt.gz")}


def read_table(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    required_columns: Sequence[str] = (),
    add_absent: bool = True,
) -> DataFrame:
    """Read a file, directory or glob with `schema`, inferring the format from file extensions.

    Vendor headers are renamed and declared columns are cast; values that fail to cast become
    null. If the order column is missing, rows are numbered in file order. For CSV, missing-value
    markers become null and line endings are normalized to LF. Each CSV file is parsed with its
    own header, so column order and count may differ between files.

    Fails if a column in `schema.required` or `required_columns` is missing. Other missing
    declared columns are added as nulls unless `add_absent` is False.
    """
    file_format = _detect_format(spark, path)
    if file_format == "csv":
        if Location(spark, f"{path}/{UTF8_MARKER}").exists():
            schema = replace(schema, encoding="utf-8")
        dfs = _read_csv_by_header(spark, path, schema.encoding)
    elif file_format == "text":
        dfs = [spark.read.text(path).withColumnRenamed("value", "line_text")]
    else:
        dfs = [spark.read.parquet(path)]

    dfs = [_rename_to_declared_columns(part_df, schema) for part_df in dfs]
    for part_df in dfs:
        require_columns(
            part_df, [*schema.required, *required_columns], f"{schema.name} at {path}"
        )
    if all(schema.order in part_df.columns for part_df in dfs):
        df = union_all(dfs)
    else:
        df = _number_in_file_order(dfs, schema.order)
    if file_format == "csv":
        df = _decode_cells(df, schema)
    df = _cast_declared_columns(df, schema)
    return ensure_columns(df, schema.types) if add_absent else df


def read_clean(
    spark: SparkSession,
    path: str,
    schema: TableSchema,
    required_columns: Sequence[str] = (),
    add_absent: bool = True,
) -> DataFrame:
    """Read like `read_table`, converting missing-value markers to null for every format."""
    return markers_to_null(
        read_table(spark, path, schema, required_columns, add_absent)
    )


def _detect_format(spark: SparkSession, path: str) -> str:
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        return "parquet"
    for file_format, suffixes in _TEXT_FORMATS.items():
        matching_files = Location(spark, f"{path}/*.{{{','.join(suffixes)}}}")
        if (
            any(path.endswith(f".{suffix}") for suffix in suffixes)
            or matching_files.count()
        ):
            return file_format
    return "parquet"


def _read_csv_by_header(
    spark: SparkSession, path: str, encoding: str
) -> list[DataFrame]:
    """Return one DataFrame per distinct header. Only file paths and hashes reach the driver."""

    def read_csv(paths: str | list[str]) -> DataFrame:
        charset = "ISO-8859-1" if encoding == "cp1252" else encoding
        return spark.read.csv(paths, multiLine=True, encoding=charset, **CSV_DIALECT)

    lines = spark.read.text(path)
    if len(lines.inputFiles()) < 2:
        return [read_csv(path)]
    indexed = lines.selectExpr(
        "value", "_metadata.file_path", "monotonically_increasing_id() n"
    )
    headers = (
        indexed.filter("value <> ''")
        .groupBy("file_path")
        .agg(expr("min_by(value, n) line"))
    )
    # A multiline header cannot be compared by its first line, so its file gets its own group.
    is_complete = regexp_count("line", lit('"')) % 2 == 0
    group_key = sha2(when(is_complete, col("line")).otherwise(col("file_path")), 256)
    groups = defaultdict(list)
    for file_path, key in sorted(headers.select("file_path", group_key).collect()):
        groups[key].append(unquote(file_path))
    return (
        [read_csv(files) for files in groups.values()]
        if len(groups) > 1
        else [read_csv(path)]
    )


def _rename_to_declared_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    if schema.first_column:
        return df.select(col(quoted(df.columns[0])).alias(schema.first_column))
    existing_columns = set(df.columns)
    renames = {
        header: name
        for header, name in schema.headers.items()
        if header in existing_columns and name not in existing_columns
    }
    df = (df.withColumnsRenamed(renames) if renames else df).drop(*AUDIT_COLUMNS)
    if schema.renumbered_as in df.columns:
        return df.drop(schema.order).withColumnRenamed(
            schema.renumbered_as, schema.order
        )
    return df


def _number_in_file_order(dfs: Sequence[DataFrame], output_column: str) -> DataFrame:
    split_id = concat_ws(" ", "_metadata.file_path", "_metadata.file_block_start")
    df = union_all(part_df.withColumn("_split", split_id) for part_df in dfs)
    return number_blocks(df, col("_split"), natural_order, output_column).drop("_split")


def _decode_cells(df: DataFrame, schema: TableSchema) -> DataFrame:
    def decode(column: Column) -> Column:
        text = latin1_as_cp1252(column) if schema.encoding == "cp1252" else column
        return F.replace(F.replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))

    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    decoded = df.withColumns(
        {name: decode(col(quoted(name))) for name in string_columns}
    )
    return markers_to_null(decoded) if schema.has_markers else decoded


def _cast_declared_columns(df: DataFrame, schema: TableSchema) -> DataFrame:
    casts = {}
    for name, source_type in df.dtypes:
        target_type = schema.types.get(name, source_type)
        if target_type == source_type:
            continue
        column = col(name)
        if target_type in ("int", "bigint") or (source_type, target_type) == (
            "double",
            "string",
        ):
            # Spreadsheets convert integers and IDs to floats, e.g. 2020.0 or 5.719E10.
            column = column.try_cast("decimal(38, 0)")
        casts[name] = column.try_cast(target_type)
    return df.withColumns(casts) if casts else df
