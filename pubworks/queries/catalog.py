"""Registry of built-in queries, keyed by name."""

import datetime
import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pubworks.queries import (
    attention,
    consolidation,
    curation,
    dashboard,
    enrichment,
    harvest,
    impact,
    keywords,
    learned,
    linkage,
    master,
    network,
    streams,
    vocabulary,
)
from pubworks.sources.writers import Output

_MODULES = (
    master,
    curation,
    enrichment,
    harvest,
    consolidation,
    vocabulary,
    keywords,
    attention,
    impact,
    linkage,
    network,
    streams,
    learned,
    dashboard,
)


class Query(NamedTuple):
    """A query function and its equivalent SQL statement, if one exists."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


QUERIES = {
    name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and not name.startswith("_")
}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    as_of_year: int | None = None,
) -> DataFrame:
    """Run a built-in query on a directory of Parquet tables and write the result as `name`.

    Yearly reports end at `as_of_year`, which defaults to the current year.
    """
    if name not in QUERIES:
        raise ValueError(
            f"Unknown query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    query_fn, options = QUERIES[name].run, {}
    if "as_of_year" in inspect.signature(query_fn).parameters:
        options["as_of_year"] = as_of_year or datetime.date.today().year
    return Output(spark, output).publish(name, query_fn(spark, data_dir, **options))
