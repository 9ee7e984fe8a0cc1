"""Validate, add and align columns of DataFrames with loosely specified schemas."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

# Strings that spreadsheets and DataFrame libraries use to represent missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in expressions, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(rows: DataFrame, names: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` if any columns are missing, listing them along with `source`."""
    missing_cols = [name for name in dict.fromkeys(names) if name not in rows.columns]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the required columns: {', '.join(missing_cols)}"
        )


def ensure_columns(rows: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add each missing column as nulls of the given type."""
    missing_cols = [name for name in dtypes if name not in rows.columns]
    null_exprs = [
        f"CAST(NULL AS {dtypes[name]}) AS {quoted(name)}" for name in missing_cols
    ]
    return rows.selectExpr("*", *null_exprs) if null_exprs else rows


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def markers_to_null(rows: DataFrame) -> DataFrame:
    """Replace `MISSING_MARKERS` in string columns and NaN in floating-point columns with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    predicates = {
        "string": f"{{}} IN ({markers})",
        "double": "isnan({})",
        "float": "isnan({})",
    }

    def nullify_missing(name: str, dtype: str) -> str:
        return (
            f"IF({predicates[dtype].format(name)}, NULL, {name}) AS {name}"
            if dtype in predicates
            else name
        )

    return rows.selectExpr(
        *(nullify_missing(quoted(name), dtype) for name, dtype in rows.dtypes)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "origin"
) -> DataFrame:
    """Union DataFrames by column name, recording each row's source name in `label_col`.

    A column that is a string in any input is cast to string in all of them.
    """
    string_cols = {
        name
        for rows in dfs.values()
        for name, dtype in rows.dtypes
        if dtype == "string"
    }

    def cast_and_label(origin: str, rows: DataFrame) -> DataFrame:
        cols_to_cast = [
            name
            for name, dtype in rows.dtypes
            if name in string_cols and dtype != "string"
        ]
        casts = {name: col(quoted(name)).cast("string") for name in cols_to_cast}
        return rows.withColumns({**casts, label_col: lit(origin)})

    return union_all(cast_and_label(origin, rows) for origin, rows in dfs.items())
