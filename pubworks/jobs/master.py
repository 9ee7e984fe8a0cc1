"""Jobs that merge, clean and update the master table."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pubworks.operators.columns import MissingColumnsError, ensure_columns, quoted
from pubworks.plans import curation, merge
from pubworks.sources.files import Location
from pubworks.sources.readers import read_clean, read_table
from pubworks.sources.schemas import (
    ATTENTION,
    EXPORT,
    HIDE_LIST,
    MASTER,
    MASTER_LAYOUT,
    ORIGIN,
    AUDIT_COLUMNS,
    SCOPUS,
    TableSchema,
)
from pubworks.sources.stores import VersionedTable
from pubworks.sources.writers import Output

log = logging.getLogger(__name__)


class MergeReport(NamedTuple):
    """The written master table, its deduplication keys and its row count."""

    rows: DataFrame
    keys: Sequence[str]
    n_rows: int


def write_master(writer: Output, df: DataFrame, vendor_headers: bool) -> DataFrame:
    """Write the `master` table, plus the dashboard CSV if `vendor_headers` is set."""
    written_df = writer.table("master", df)
    if vendor_headers:
        writer.csv("master", written_df, MASTER_LAYOUT)
    return written_df


def merge_inputs(
    spark: SparkSession,
    master: str | None,
    export: str | None,
    scrape: str | None,
    metrics: str | None,
    rules: merge.MergeRules = merge.DEFAULT_RULES,
) -> merge.Merged:
    """Read and merge the given inputs. An empty master is treated as missing."""

    def read(
        path: str | None, schema: TableSchema, required: Sequence[str] = ()
    ) -> DataFrame | None:
        return (
            read_clean(spark, path, schema, required, add_absent=False)
            if path
            else None
        )

    if master and Location(spark, master).is_empty_file():
        master = None
    master_df = read(master, MASTER, merge.PUBLICATION_KEY)
    if export and master_df is not None and master_df.isEmpty():
        master_df = None
    merged = merge.merge_master(
        master_df,
        read(export, EXPORT, merge.PUBLICATION_KEY),
        read(scrape, SCOPUS),
        read(metrics, ATTENTION),
        rules,
    )
    log.info("Merged on the keys %s", ", ".join(merged.keys))
    leading_cols = ["article_index", ORIGIN, *MASTER.types]
    extra_cols = [
        quoted(name) for name in merged.rows.columns if name not in leading_cols
    ]
    return merged._replace(rows=merged.rows.select(*leading_cols, *extra_cols))


def merge_master(
    spark: SparkSession,
    output: str,
    master: str | None = None,
    export: str | None = None,
    scrape: str | None = None,
    metrics: str | None = None,
    scrape_keys: Sequence[str] = ("title",),
    keep_existing: bool = False,
    metric_keys: Sequence[str] = (),
    article_keys: Sequence[str] = (),
    vendor_headers: bool = False,
) -> MergeReport:
    """Merge the inputs into the master, creating it if needed. Writes `master` in sorted order.

    `scrape_keys` and `metric_keys` are the join keys for scraped rows and metrics, and
    `article_keys` uniquely identify an article. `keep_existing` preserves abstracts and IDs that
    are missing from the scrape. `vendor_headers` also writes the dashboard CSV.
    """
    input_paths = [master, export, scrape, metrics]
    rules = merge.MergeRules(scrape_keys, keep_existing, metric_keys, article_keys)
    merged = merge_inputs(spark, *input_paths, rules)
    written_df = write_master(
        Output(spark, output, input_paths), merged.rows, vendor_headers
    )
    report = MergeReport(written_df, merged.keys, written_df.count())
    log.info("Wrote %d articles to %s", report.n_rows, output)
    return report


def list_article_authors(
    spark: SparkSession,
    output: str,
    master: str | None = None,
    export: str | None = None,
    article_keys: Sequence[str] = merge.ARTICLE_KEY,
) -> DataFrame:
    """List all authors of each article produced by merging these inputs. Writes `authors`.

    `article_keys` are the keys reported by the merge. The default matches a merge with metrics.
    """
    master_df, export_df = (
        read_clean(spark, path, schema, merge.PUBLICATION_KEY) if path else None
        for path, schema in ((master, MASTER), (export, EXPORT))
    )
    authors_df = merge.build_article_authors(master_df, export_df, article_keys)
    return Output(spark, output, [master, export]).publish("authors", authors_df)


def export_master(
    spark: SparkSession, master: str, output: str, vendor_headers: bool = False
) -> str:
    """Export the master as CSV, sorted by `row_id`. Writes `master` and returns its path."""
    master_df = read_table(spark, master, MASTER).orderBy("row_id")
    layout = MASTER_LAYOUT if vendor_headers else None
    return Output(spark, output, [master]).csv("master", master_df, layout)


def blank_early_dates(
    spark: SparkSession, master: str, output: str, floor_year: int = curation.MIN_YEAR
) -> DataFrame:
    """Clear publication dates and years before `floor_year`. Writes `master`."""
    cleaned_df = curation.blank_early_dates(
        read_table(spark, master, MASTER), floor_year
    )
    return Output(spark, output, [master]).table("master", cleaned_df)


def hide_serials(
    spark: SparkSession, master: str, output: str, min_issues: int = 10
) -> DataFrame:
    """Hide articles in recurring series. Writes `master`, and its `visible` rows as CSV."""
    df = read_table(spark, master, MASTER, merge.PUBLICATION_KEY)
    flagged_df = curation.hide_series(
        df, curation.find_recurring_series(df, min_issues)
    )
    return _write_flagged(Output(spark, output, [master]), flagged_df)


def hide_listed(
    spark: SparkSession, master: str, hide_list: str, output: str
) -> DataFrame:
    """Hide the publications on a list of DOIs or titles. Writes `master` and its `visible` rows."""
    hide_list_df = read_clean(spark, hide_list, HIDE_LIST, add_absent=False)
    if not {"doi", "title"} & set(hide_list_df.columns):
        raise MissingColumnsError(
            f"The list at {hide_list} has neither a doi nor a title column"
        )
    master_df = read_clean(spark, master, MASTER)
    flagged_df = curation.hide_listed(
        master_df, ensure_columns(hide_list_df, HIDE_LIST.types)
    )
    return _write_flagged(Output(spark, output, [master, hide_list]), flagged_df)


def _write_flagged(writer: Output, flagged_df: DataFrame) -> DataFrame:
    written_df = writer.table("master", flagged_df)
    writer.csv("visible", curation.filter_visible(written_df).drop(*AUDIT_COLUMNS))
    return written_df


def upsert_metrics(
    spark: SparkSession, master: str, metrics: str, store: str
) -> DataFrame:
    """Commit a new version of the master with each article's latest attention metrics."""
    metrics_df = read_clean(spark, metrics, ATTENTION)
    return _commit_update(
        spark, master, store, lambda df: merge.upsert_metrics(df, metrics_df)
    )


def upsert_scrape(
    spark: SparkSession, master: str, scrape: str, store: str
) -> DataFrame:
    """Commit a new version of the master with updated abstracts, affiliations and author IDs."""
    scrape_df = read_clean(spark, scrape, SCOPUS, ["author_name"])
    return _commit_update(
        spark, master, store, lambda df: merge.upsert_scrape(df, scrape_df)
    )


def _commit_update(
    spark: SparkSession,
    master: str,
    store: str,
    update: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Commit `update` applied to the latest version, or to `master` if its fingerprint changed."""
    table = VersionedTable(spark, store)
    fingerprint = Location(spark, master).fingerprint()
    base_path = table.newest_path()
    if base_path and table.newest_label() not in (None, fingerprint):
        log.warning(
            "%s has changed, so the new version starts from it, not from %s",
            master,
            base_path,
        )
        base_path = None
    return table.commit(
        update(read_clean(spark, base_path or master, MASTER)), label=fingerprint
    )
