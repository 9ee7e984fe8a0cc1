"""Queries over the attention tracker's exports."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs.ingest import load_attention_history
from pubworks.plans import attention
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import load, load_clean
from pubworks.sources.schemas import ATTENTION, EXPORT, MASTER, PUBMED, SCOPUS
from pubworks.workspace import new_temp_path

KEYED_ATTENTION = f"""(
    SELECT *, {sql.doi_key()} AS doi_key FROM attention_export WHERE doi_key IS NOT NULL)"""

_DOI_SOURCES = {
    "elements": EXPORT,
    "attention": ATTENTION,
    "pubmed": PUBMED,
    "scopus": SCOPUS,
}


def attention_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of an article's metrics with its validity period (SCD Type 2)."""
    return load_attention_history(
        spark, ATTENTION.path(data_dir), new_temp_path(spark, "history")
    )


ATTENTION_HISTORY_SQL = f"""
WITH versions AS (
    FROM {sql.first(KEYED_ATTENTION, "doi_key, exported_at")}
    QUALIFY row({sql.METRIC_LIST}) IS DISTINCT FROM
        lag(row({sql.METRIC_LIST})) OVER (PARTITION BY doi_key ORDER BY exported_at))
SELECT doi_key, exported_at AS valid_from, lead(exported_at) OVER article AS valid_to,
    {sql.METRIC_LIST}, citations - lag(citations) OVER article AS citations_gained
FROM versions WINDOW article AS (PARTITION BY doi_key ORDER BY exported_at)
"""


def top_attention_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three articles by attention score for each author at the institution."""
    return attention.top_articles(load(spark, data_dir, ATTENTION))


TOP_ATTENTION_ARTICLES_SQL = f"""
SELECT author,
    row_number() OVER (PARTITION BY author ORDER BY attention_score DESC, doi_key)::INTEGER
        AS place,
    doi_key, title, attention_score, news_mentions
FROM (
    SELECT *, unnest(list_distinct({sql.split_trimmed("institution_authors", ";")})) AS author
    FROM {sql.first(KEYED_ATTENTION, "doi_key", "exported_at DESC, row_id")}
    WHERE attention_score > 0 AND NOT {sql.is_nan("attention_score")})
QUALIFY place <= 3
"""


def attention_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracked articles with no exact match, and any match on normalized DOI or title."""
    metrics = load_clean(spark, data_dir, ATTENTION)
    master = load_clean(spark, data_dir, MASTER)
    return attention.unmatched_articles(metrics, master)


_LOOSE_KEYS = f"{sql.doi_key()} AS doi_key, {sql.normalized_words('title')} AS folded"

ATTENTION_UNMATCHED_SQL = f"""
WITH m AS (SELECT *, {_LOOSE_KEYS} FROM {sql.CLEAN_MASTER}),
missed AS (
    SELECT *, (SELECT min(row_id) FROM m WHERE m.doi_key = a.doi_key) AS by_doi,
        (SELECT min(row_id) FROM m WHERE m.folded = a.folded AND len(m.folded) > 0) AS by_title
    FROM (SELECT *, {_LOOSE_KEYS} FROM {sql.first(sql.markers_to_null(ATTENTION), "doi, title")}) a
    WHERE NOT EXISTS (FROM m WHERE {sql.null_safe_equal("a", "m", "doi, title")}))
SELECT row_id AS first_row_id, doi, title,
    CASE WHEN by_doi IS NOT NULL THEN 'doi' WHEN by_title IS NOT NULL THEN 'title' ELSE 'none' END
        AS found_by,
    coalesce(by_doi, by_title) AS master_row_id
FROM missed
"""


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles by the combination of sources they appear in."""
    return attention.source_overlap(
        {name: load(spark, data_dir, table) for name, table in _DOI_SOURCES.items()}
    )


_SOURCE_DOIS = " UNION ALL ".join(
    f"SELECT '{name}' AS origin, {sql.doi_key()} AS doi_key FROM {table.name}"
    for name, table in _DOI_SOURCES.items()
)

SOURCE_COVERAGE_SQL = f"""
WITH known AS (
    SELECT {", ".join(f"bool_or(origin = '{name}') AS in_{name}" for name in _DOI_SOURCES)}
    FROM ({_SOURCE_DOIS}) WHERE doi_key IS NOT NULL GROUP BY doi_key)
SELECT *, count(*) AS n_articles, count(*) / (SELECT count(*) FROM known) AS fraction
FROM known GROUP BY ALL
"""
