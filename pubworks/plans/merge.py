"""Update the master from the profile export, the scrape and the attention metrics.

Missing-value markers in all inputs must already be converted to null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    min_by,
    struct,
    when,
)

from pubworks.functions.names import person_key
from pubworks.functions.text import is_blank
from pubworks.functions.titles import title_with_subtitle
from pubworks.operators.columns import (
    MissingColumnsError,
    ensure_columns,
    require_columns,
    union_with_label,
)
from pubworks.operators.dedupe import first_filled_per_key, first_per_key
from pubworks.operators.joins import absent_from, lookup, refresh_columns
from pubworks.operators.ordering import fill_from_neighbours, with_position
from pubworks.sources.schemas import CHANGED, MASTER, METRICS, ORIGIN, OUTCOME
from pubworks.workspace import materialize

PUBLICATION_KEY = ("author_name", "title")
AUTHOR_IDS = ("orcid", "scopus_id")
SCRAPED_COLUMNS = ("affiliation", *AUTHOR_IDS, "abstract")
TRACKED_COLUMNS = ("institution_authors", "publication_date", *METRICS)

# The columns that can identify an article in the attention export, in sort order.
ARTICLE_KEY = (
    "attention_score",
    "institution_authors",
    "doi",
    "news_mentions",
    "citations",
    "readers",
    "publication_date",
    "title",
    "x_mentions",
)

_ROW_ORDER = ("_appended", "row_id")


class MergeRules(NamedTuple):
    """Join and deduplication settings for a merge.

    By default the scrape is joined on title alone, and values it lacks are overwritten with null.
    Metrics are joined on all the article key columns already present: DOI and title on an initial
    load, plus the metric columns on later merges, which therefore never update them.
    The same keys are used to deduplicate articles, so co-authors collapse into one row. Without
    metrics, rows are deduplicated on author and title.
    """

    scrape_keys: Sequence[str] = ("title",)
    keep_existing: bool = False
    metric_keys: Sequence[str] = ()
    article_keys: Sequence[str] = ()


DEFAULT_RULES = MergeRules()


class Merged(NamedTuple):
    """A merged master, sorted by `article_index`, and the keys used to deduplicate its articles."""

    rows: DataFrame
    keys: Sequence[str]


def append_subtitles(export: DataFrame) -> DataFrame:
    """Append each subtitle to its title and drop the optional `subtitle` column."""
    export = ensure_columns(export, {"subtitle": "string"})
    title = title_with_subtitle(col("title"), col("subtitle"))
    return export.withColumn("title", title).drop("subtitle")


def find_new_publications(export: DataFrame, master: DataFrame) -> DataFrame:
    """Return export rows whose author and title are not in the master, keeping duplicates."""
    return absent_from(export, master, PUBLICATION_KEY, nulls_match=True)


def refresh_from_scrape(
    df: DataFrame,
    scrape: DataFrame,
    columns: Sequence[str] = SCRAPED_COLUMNS,
    keys: Sequence[str] = ("title",),
    keep_existing: bool = False,
) -> DataFrame:
    """Overwrite `columns` with the values of the first scraped row that matches on `keys`."""
    updates = first_per_key(scrape, keys).select(*keys, *columns)
    return refresh_columns(df, updates, keys, keep_existing, nulls_match=True)


def propagate_ids(df: DataFrame, order_by: Sequence[str] = ("row_id",)) -> DataFrame:
    """Fill missing author ids from the same author's nearest row that has one."""
    return fill_from_neighbours(df, "author_name", order_by, AUTHOR_IDS)


def get_shared_article_keys(df: DataFrame, metrics: DataFrame) -> list[str]:
    """Return the article key columns present in both tables."""
    keys = [
        name for name in ARTICLE_KEY if name in df.columns and name in metrics.columns
    ]
    if not keys:
        raise MissingColumnsError(
            f"The metrics share none of these columns: {ARTICLE_KEY}"
        )
    return keys


def join_metrics(df: DataFrame, metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update the tracked non-key columns from the first metrics row that matches on `keys`.

    That row also fills a missing journal and, unless it is a join key, a missing DOI.
    """
    fallback_columns = {"journal": "journal_title"} | (
        {} if "doi" in keys else {"doi": "doi"}
    )
    updates = first_per_key(metrics, keys).select(
        *keys,
        *(name for name in TRACKED_COLUMNS if name not in keys),
        struct(*fallback_columns.values()).alias("_spare"),
    )
    df = ensure_columns(df, dict.fromkeys(fallback_columns, "string"))
    fill_exprs = {
        name: coalesce(name, f"_spare.{source}")
        for name, source in fallback_columns.items()
    }
    return (
        refresh_columns(df, updates, keys, nulls_match=True)
        .withColumns(fill_exprs)
        .drop("_spare")
    )


def merge_master(
    master: DataFrame | None,
    export: DataFrame | None = None,
    scrape: DataFrame | None = None,
    metrics: DataFrame | None = None,
    rules: MergeRules = DEFAULT_RULES,
) -> Merged:
    """Append new publications, refresh them, and deduplicate to one indexed row per article.

    `master` is None on an initial load. Deduplication prefers each article's first row with a DOI,
    ordering master rows before export rows. It runs on a narrow projection, as does id
    propagation, and only the retained rows are joined back to the remaining columns.
    """
    combined, candidates = _append_export(master, export)
    metric_keys = (
        ()
        if metrics is None
        else rules.metric_keys or get_shared_article_keys(combined, metrics)
    )
    keys = rules.article_keys or metric_keys or PUBLICATION_KEY

    def apply_scrape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return refresh_from_scrape(
            df, scrape, columns, rules.scrape_keys, rules.keep_existing
        )

    projected = _select_dedup_columns(
        candidates, *keys, *rules.scrape_keys, *AUTHOR_IDS
    )
    if scrape is not None:
        projected = propagate_ids(apply_scrape(projected, AUTHOR_IDS), _ROW_ORDER)
    deduped = first_filled_per_key(projected, keys, ["doi"], _ROW_ORDER)
    full_rows = ensure_columns(combined, MASTER.types).drop(*AUTHOR_IDS)
    articles = lookup(
        full_rows, deduped.select(*_ROW_ORDER, *AUTHOR_IDS), _ROW_ORDER, "inner"
    )
    if metrics is not None:
        articles = join_metrics(articles, metrics, metric_keys)
    if scrape is not None:
        articles = apply_scrape(articles, ("affiliation", "abstract"))

    order_by = [asc_nulls_last(name) for name in keys]
    return Merged(
        with_position(articles.drop("_appended"), order_by, "article_index"), keys
    )


def build_article_authors(
    master: DataFrame | None,
    export: DataFrame | None,
    keys: Sequence[str] = ARTICLE_KEY,
) -> DataFrame:
    """Build the article-author bridge table, using the `article_index` of a merge on `keys`.

    A merge keeps one row per article, so this table restores the co-authors. `origin` and `row_id`
    identify an author's first row, and `in_merged` flags whether the merge keeps that row.
    """
    candidates = materialize(
        _select_dedup_columns(_append_export(master, export)[1], ORIGIN, "title", *keys)
    )
    deduped = first_filled_per_key(candidates, keys, ["doi"], _ROW_ORDER).select(
        *keys, struct(*_ROW_ORDER).alias("_kept"), col("title").alias("_title")
    )
    articles = with_position(
        deduped, [asc_nulls_last(name) for name in keys], "article_index"
    )
    author_rows = lookup(
        candidates.filter(~is_blank(col("author_name"))),
        articles,
        keys,
        nulls_match=True,
    )
    authors = materialize(
        first_per_key(author_rows, ["article_index", "author_name"], _ROW_ORDER)
    )
    author_counts = authors.groupBy("article_index").agg(count("*").alias("n_authors"))
    return lookup(authors, author_counts, ["article_index"]).select(
        *("article_index", "author_name", col(ORIGIN).alias("origin"), "row_id"),
        *(col("_title").alias("title"), "n_authors"),
        (struct(*_ROW_ORDER) == col("_kept")).alias("in_merged"),
    )


def _append_export(
    master: DataFrame | None, export: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the union of both inputs, with and without the export rows already in the master."""
    inputs = {}
    if master is not None:
        require_columns(master, PUBLICATION_KEY, "The master")
        inputs["master"] = master
    if export is not None:
        require_columns(export, PUBLICATION_KEY, "The export")
        inputs["export"] = append_subtitles(export)
    if not inputs:
        raise ValueError("There is nothing to merge without a master or an export")

    def union_inputs(tables: dict[str, DataFrame]) -> DataFrame:
        return union_with_label(tables, ORIGIN).withColumn(
            "_appended", col(ORIGIN) == "export"
        )

    new_only = (
        {"export": find_new_publications(inputs["export"], master)}
        if len(inputs) == 2
        else {}
    )
    return union_inputs(inputs), union_inputs(inputs | new_only)


def _select_dedup_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns that determine which duplicate is kept, plus `extra_columns`."""
    columns = dict.fromkeys([*_ROW_ORDER, "author_name", "doi", *extra_columns])
    return ensure_columns(df, MASTER.types).select(*columns)


def upsert_metrics(master: DataFrame, metrics: DataFrame) -> DataFrame:
    """Update the tracked columns from each article's latest export and record the `OUTCOME`."""
    keys = ["doi", "title"]
    keyed_metrics = metrics.filter(coalesce(*keys).isNotNull())
    latest = first_per_key(keyed_metrics, keys, [desc("exported_at"), "row_id"])
    incoming = col("_fresh")
    tracked = struct(*TRACKED_COLUMNS)
    joined = lookup(
        master, latest.select(*keys, tracked.alias("_fresh")), keys, nulls_match=True
    )
    outcome = (
        when(incoming.isNull(), "unmatched")
        .when(incoming.eqNullSafe(tracked), "unchanged")
        .otherwise("updated")
    )
    updates = {
        name: when(incoming.isNull(), col(name)).otherwise(incoming[name])
        for name in TRACKED_COLUMNS
    }
    return joined.withColumns({**updates, OUTCOME: outcome}).drop("_fresh")


def upsert_scrape(master: DataFrame, scrape: DataFrame) -> DataFrame:
    """Update the scraped columns with non-null values only, and flag modified rows in `CHANGED`.

    Abstracts are joined on title. Ids and affiliation are specific to an author, so they are
    joined on both title and person.
    """

    def first_non_null(name: str) -> Column:
        return min_by(name, when(col(name).isNotNull(), col("row_id"))).alias(name)

    person = person_key(col("author_name")).alias("_person")
    author_details = scrape.groupBy("title", person).agg(
        *map(first_non_null, ("affiliation", *AUTHOR_IDS))
    )
    abstracts = scrape.groupBy("title").agg(first_non_null("abstract"))

    df = master.select("*", person, struct(*SCRAPED_COLUMNS).alias("_before"))
    df = refresh_columns(df, author_details, ["title", "_person"], keep_existing=True)
    df = refresh_columns(df, abstracts, ["title"], keep_existing=True)
    has_changed = ~struct(*SCRAPED_COLUMNS).eqNullSafe(col("_before"))
    return df.withColumn(CHANGED, has_changed).drop("_person", "_before")


def preview_changes(master: DataFrame, export: DataFrame) -> DataFrame:
    """Return the publications found only in the export (`new`) or only in the master (`gone`)."""
    inputs = {"gone": master, "new": append_subtitles(export)}
    combined = union_with_label(
        {kind: df.select(*PUBLICATION_KEY, "row_id") for kind, df in inputs.items()},
        "kind",
    )
    counts = (
        combined.dropna()
        .groupBy(*PUBLICATION_KEY)
        .agg(
            count_if(col("kind") == "new").alias("n_new"),
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_row_id"),
        )
    )
    kind = when(col("n_new") == 0, "gone").otherwise("new").alias("change_kind")
    unmatched = counts.filter("n_new IN (0, n_rows)")
    return unmatched.select(*PUBLICATION_KEY, kind, "n_rows", "first_row_id")
