"""Queries that merge, refresh and update the master."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs import master as jobs
from pubworks.jobs.refresh import refresh_master
from pubworks.jobs.snapshots import take_monthly_snapshots
from pubworks.plans import merge
from pubworks.queries import sql_parts as sql
from pubworks.queries.enrichment import cleaned_titles_sql, model_keywords_sql
from pubworks.queries.inputs import load_clean, table_paths, select_output_columns
from pubworks.sources.schemas import (
    ATTENTION,
    CHANGED,
    CURATION_HEADERS,
    EXPORT,
    MASTER,
    N_KEYWORDS,
    ORIGIN,
    OUTCOME,
    REPLIES,
    SCOPUS,
)
from pubworks.workspace import new_temp_path

_MERGED_COLUMNS = ("article_index", "origin", *MASTER.types)
_FIRST_LOAD_COLUMNS = tuple(
    name
    for name in _MERGED_COLUMNS
    if name not in ("origin", *CURATION_HEADERS.values())
)
_TRACKED = f"institution_authors, publication_date, {sql.METRIC_LIST}"
_ARTICLE_KEY = (
    "attention_score, institution_authors, doi, news_mentions, citations, readers, "
    "publication_date, title, x_mentions"
)

_NEW_ROWS = f"""(
    FROM {sql.INGESTED_EXPORT} e
    ANTI JOIN {sql.CLEAN_MASTER} m ON {sql.null_safe_equal("e", "m", "author_name, title")})"""

_APPENDED = f"""(
    SELECT 'master' AS origin, * FROM {sql.CLEAN_MASTER}
    UNION ALL BY NAME SELECT 'export' AS origin, * FROM {_NEW_ROWS})"""


def _join_scrape_sql(rows: str) -> str:
    return f"""(
        SELECT r.*, s.affiliation, s.orcid, s.scopus_id, s.abstract
        FROM (SELECT COLUMNS(lambda c: c NOT IN {merge.SCRAPED_COLUMNS}) FROM {rows}) r
        LEFT JOIN {sql.first(sql.markers_to_null(SCOPUS), "title")} s ON {sql.null_safe_equal("r", "s", "title")})"""


def _propagate_ids_sql(rows: str, order: str) -> str:
    fill_exprs = ", ".join(
        f"""if(author_name IS NULL, {name}, coalesce(
            last_value({name} IGNORE NULLS) OVER (author ROWS UNBOUNDED PRECEDING),
            first_value({name} IGNORE NULLS) OVER (
                author ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))) AS {name}"""
        for name in merge.AUTHOR_IDS
    )
    return f"""(
        SELECT * REPLACE ({fill_exprs}) FROM {rows}
        WINDOW author AS (PARTITION BY author_name ORDER BY {order}))"""


def master_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export, scrape and metrics into the master, returning one row per article."""
    input_paths = table_paths(data_dir, MASTER, EXPORT, SCOPUS, ATTENTION)
    report = jobs.merge_master(spark, new_temp_path(spark, "merge"), *input_paths)
    return select_output_columns(report.rows, "article_index", ORIGIN, *MASTER.types)


MASTER_MERGE_SQL = f"""
WITH refreshed AS {_propagate_ids_sql(_join_scrape_sql(_APPENDED), "origin DESC, row_id")},
articles AS (
    SELECT r.* REPLACE (coalesce(r.journal, a.journal_title) AS journal)
    FROM {sql.first("refreshed", _ARTICLE_KEY, "origin DESC, row_id")} r
    LEFT JOIN {sql.first(sql.markers_to_null(ATTENTION), _ARTICLE_KEY)} a
        ON {sql.null_safe_equal("r", "a", _ARTICLE_KEY)})
SELECT {", ".join(_MERGED_COLUMNS)}
FROM (SELECT *, row_number() OVER (ORDER BY {_ARTICLE_KEY}) - 1 AS article_index FROM articles)
"""


def article_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every author of each article in the merged master, including co-authors."""
    output_path = new_temp_path(spark, "authors")
    return jobs.list_article_authors(
        spark, output_path, *table_paths(data_dir, MASTER, EXPORT)
    )


ARTICLE_AUTHORS_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY {_ARTICLE_KEY}) - 1 AS article_index,
        row_number() OVER (PARTITION BY {_ARTICLE_KEY} ORDER BY origin DESC, row_id) = 1
            AS in_merged
    FROM {_APPENDED})
SELECT article_index, author_name, origin, row_id, title,
    count(*) OVER (PARTITION BY article_index) AS n_authors, in_merged
FROM {sql.first("numbered", "article_index, author_name", "origin DESC, row_id")}
WHERE NOT {sql.is_blank("author_name")}
"""


def master_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial master by joining the export to the scraped columns and metrics."""
    input_paths = table_paths(data_dir, EXPORT, SCOPUS, ATTENTION)
    report = jobs.merge_master(
        spark, new_temp_path(spark, "first-load"), None, *input_paths
    )
    return report.rows.select(*_FIRST_LOAD_COLUMNS)


MASTER_FIRST_LOAD_SQL = f"""
WITH refreshed AS {_propagate_ids_sql(_join_scrape_sql(sql.INGESTED_EXPORT), "row_id")},
articles AS (
    SELECT r.* REPLACE (coalesce(r.journal, a.journal_title) AS journal), {_TRACKED}
    FROM {sql.first("refreshed", "doi, title")} r
    LEFT JOIN {sql.first(sql.markers_to_null(ATTENTION), "doi, title")} a
        ON {sql.null_safe_equal("r", "a", "doi, title")})
SELECT {", ".join(_FIRST_LOAD_COLUMNS)}
FROM (SELECT *, row_number() OVER (ORDER BY doi, title) - 1 AS article_index FROM articles)
"""


def master_merge_without_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge without metrics, deduplicating by author and title and preferring rows with a DOI."""
    input_paths = table_paths(data_dir, MASTER, EXPORT, SCOPUS)
    report = jobs.merge_master(spark, new_temp_path(spark, "merge"), *input_paths)
    return select_output_columns(report.rows, "article_index", ORIGIN, *MASTER.types)


MASTER_MERGE_WITHOUT_METRICS_SQL = f"""
WITH refreshed AS {_propagate_ids_sql(_join_scrape_sql(_APPENDED), "origin DESC, row_id")}
SELECT {", ".join(_MERGED_COLUMNS)} FROM (
    SELECT *, row_number() OVER (ORDER BY author_name, title) - 1 AS article_index
    FROM {sql.first("refreshed", "author_name, title", "doi IS NULL, origin DESC, row_id")})
"""


def master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged master with filled keywords, cleaned titles and per-row keyword counts."""
    input_paths = table_paths(data_dir, MASTER, EXPORT, SCOPUS, ATTENTION, REPLIES)
    refreshed = refresh_master(
        spark, new_temp_path(spark, "refresh"), datetime.date.today(), *input_paths
    )
    return select_output_columns(
        refreshed.master, "article_index", ORIGIN, *MASTER.types, N_KEYWORDS
    )


MASTER_REFRESH_SQL = f"""
WITH merged AS ({MASTER_MERGE_SQL}),
enriched AS {cleaned_titles_sql(model_keywords_sql("merged"))}
SELECT {", ".join(_MERGED_COLUMNS)}, coalesce(n, 0) AS n_keywords
FROM enriched LEFT JOIN (
    SELECT article_index, count(*) AS n
    FROM {sql.split_keywords("enriched", key="article_index")} GROUP BY ALL) USING (article_index)
"""


def master_metrics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's attention metrics after upserting the latest export."""
    store_path = new_temp_path(spark, "master")
    updated = jobs.upsert_metrics(
        spark, *table_paths(data_dir, MASTER, ATTENTION), store_path
    )
    return select_output_columns(updated, "row_id", *merge.TRACKED_COLUMNS, OUTCOME)


MASTER_METRICS_UPSERT_SQL = f"""
SELECT m.row_id,
    {", ".join(f"if(a.row_id IS NULL, m.{name}, a.{name}) AS {name}" for name in merge.TRACKED_COLUMNS)},
    CASE WHEN a.row_id IS NULL THEN 'unmatched'
        WHEN {sql.null_safe_equal("m", "a", _TRACKED)} THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {sql.CLEAN_MASTER} m
LEFT JOIN {sql.first(sql.markers_to_null(ATTENTION), "doi, title", "exported_at DESC, row_id")} a
    ON {sql.null_safe_equal("m", "a", "doi, title")} AND coalesce(a.doi, a.title) IS NOT NULL
"""


def master_scrape_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and return each master row's scraped columns, never overwriting a value with null."""
    store_path = new_temp_path(spark, "master")
    updated = jobs.upsert_scrape(
        spark, *table_paths(data_dir, MASTER, SCOPUS), store_path
    )
    return select_output_columns(updated, "row_id", *merge.SCRAPED_COLUMNS, CHANGED)


MASTER_SCRAPE_UPSERT_SQL = f"""
WITH scrape AS (SELECT *, {sql.person_key("author_name")} AS person FROM {sql.markers_to_null(SCOPUS)}),
old AS (SELECT *, {sql.person_key("author_name")} AS person FROM {sql.CLEAN_MASTER}),
personal AS (
    SELECT title, person, arg_min(COLUMNS(['affiliation', 'orcid', 'scopus_id']), row_id)
    FROM scrape GROUP BY ALL),
abstracts AS (SELECT title, arg_min(abstract, row_id) AS abstract FROM scrape GROUP BY ALL),
new AS (
    SELECT row_id, coalesce(p.affiliation, old.affiliation) AS affiliation,
        coalesce(p.orcid, old.orcid) AS orcid, coalesce(p.scopus_id, old.scopus_id) AS scopus_id,
        coalesce(a.abstract, old.abstract) AS abstract
    FROM old LEFT JOIN personal p USING (title, person) LEFT JOIN abstracts a USING (title))
SELECT new.*, NOT ({sql.null_safe_equal("new", "old", "affiliation, orcid, scopus_id, abstract")}) AS changed
FROM new JOIN old USING (row_id)
"""


def export_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records a merge would add and the master records missing from the export."""
    master = load_clean(spark, data_dir, MASTER)
    export = load_clean(spark, data_dir, EXPORT)
    return merge.preview_changes(master, export)


EXPORT_CHANGE_REPORT_SQL = f"""
SELECT author_name, title, min(kind) AS change_kind, count(*) AS n_rows, min(row_id) AS first_row_id
FROM (
    SELECT 'gone' AS kind, * FROM {sql.CLEAN_MASTER}
    UNION ALL BY NAME SELECT 'new' AS kind, * FROM {sql.INGESTED_EXPORT})
WHERE author_name IS NOT NULL AND title IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT kind) = 1
"""


def dated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of the master after each monthly export, read from its stored snapshots."""
    store_path = new_temp_path(spark, "snapshots")
    return take_monthly_snapshots(
        spark, *table_paths(data_dir, MASTER, EXPORT), store_path
    )


DATED_SNAPSHOTS_SQL = f"""
WITH months AS (
    SELECT row_id, date_trunc('month', make_timestamp(epoch_us(exported_at)))::DATE AS month
    FROM elements_export),
stored AS (
    SELECT author_name, NULL::DATE AS month FROM {sql.CLEAN_MASTER}
    UNION ALL
    SELECT author_name, month FROM {_NEW_ROWS} JOIN months USING (row_id)
    QUALIFY month = min(month) OVER (PARTITION BY author_name, title))
SELECT snapshot_date, count(*) AS n_rows, count(*) FILTER (month = snapshot_date) AS n_added,
    count(DISTINCT author_name) AS n_authors
FROM (SELECT DISTINCT month AS snapshot_date FROM months)
JOIN stored ON month IS NULL OR month <= snapshot_date
GROUP BY ALL
"""


def new_records_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full export rows that a merge would append to the master."""
    export = merge.append_subtitles(load_clean(spark, data_dir, EXPORT))
    return merge.find_new_publications(export, load_clean(spark, data_dir, MASTER))


NEW_RECORDS_ANTI_JOIN_SQL = f"SELECT * FROM {_NEW_ROWS}"


def refresh_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each master row's scraped columns from the first scrape row with the same title."""
    master = load_clean(spark, data_dir, MASTER)
    scrape = load_clean(spark, data_dir, SCOPUS)
    return merge.refresh_from_scrape(master, scrape).select(
        "row_id", *merge.SCRAPED_COLUMNS
    )


REFRESH_LEFT_JOIN_SQL = f"""
SELECT row_id, affiliation, orcid, scopus_id, abstract FROM {_join_scrape_sql(sql.CLEAN_MASTER)}
"""


def metrics_natural_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every export row, including co-authors, to its article's first metrics row."""
    export = merge.append_subtitles(load_clean(spark, data_dir, EXPORT))
    metrics = load_clean(spark, data_dir, ATTENTION)
    joined = merge.join_metrics(
        export, metrics, merge.get_shared_article_keys(export, metrics)
    )
    return joined.select(
        "row_id", "author_name", "title", "doi", "journal", *merge.TRACKED_COLUMNS
    )


METRICS_NATURAL_JOIN_SQL = f"""
SELECT e.row_id, author_name, e.title, e.doi, coalesce(journal, journal_title) AS journal,
    {_TRACKED}
FROM {sql.INGESTED_EXPORT} e
LEFT JOIN {sql.first(sql.markers_to_null(ATTENTION), "doi, title")} a ON {sql.null_safe_equal("e", "a", "doi, title")}
"""


def propagate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's author IDs, forward-filled and then back-filled per author."""
    author_ids = load_clean(spark, data_dir, MASTER).select(
        "row_id", "author_name", *merge.AUTHOR_IDS
    )
    return merge.propagate_ids(author_ids)


PROPAGATE_IDS_SQL = f"""
SELECT row_id, author_name, orcid, scopus_id FROM {_propagate_ids_sql(sql.CLEAN_MASTER, "row_id")}
"""
