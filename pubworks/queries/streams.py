"""Queries that run a streaming job over all available files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.queries import sql_parts as sql
from pubworks.queries.attention import KEYED_ATTENTION
from pubworks.sources.schemas import MASTER
from pubworks.streaming.base import StreamJob
from pubworks.streaming.crawl import (
    AbstractPairing,
    FetchSessions,
    HarvestHealth,
    PapersLanding,
)
from pubworks.streaming.exports import AttentionUpsert, KeywordCounts, MasterAppend
from pubworks.streaming.replies import ReplyResults
from pubworks.workspace import new_temp_path

_RESPONSES = "(SELECT DISTINCT * FROM api_responses)"


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    source_path = job.source_table.path(data_dir)
    return job(spark, source_path, new_temp_path(spark, "stream"), **options).catch_up()


def _valid_responses_sql(endpoint: str) -> str:
    return f"""(
        FROM {sql.with_document(_RESPONSES)}
        WHERE endpoint = '{endpoint}' AND http_status = 200 AND doc IS NOT NULL)"""


def stream_master_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publications appended to the master from incoming export files."""
    appended = _run_stream_job(
        MasterAppend, spark, data_dir, master=MASTER.path(data_dir)
    )
    return appended.select(
        "row_id", "exported_at", *MasterAppend.keys, "journal", "pub_year", "doi"
    )


STREAM_MASTER_APPEND_SQL = f"""
SELECT row_id, exported_at, author_name, title, journal, pub_year, doi
FROM {sql.first(sql.INGESTED_EXPORT, "author_name, title")}
ANTI JOIN {sql.CLEAN_MASTER} USING (author_name, title)
WHERE author_name IS NOT NULL AND title IS NOT NULL
"""


def stream_attention_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest attention metrics for each article."""
    return _run_stream_job(AttentionUpsert, spark, data_dir)


STREAM_ATTENTION_UPSERT_SQL = f"""
SELECT doi_key, row_id, exported_at, min(exported_at) OVER (PARTITION BY doi_key) AS first_seen_at,
    title, {sql.METRIC_LIST}
FROM {KEYED_ATTENTION}
QUALIFY row_number() OVER (PARTITION BY doi_key ORDER BY exported_at DESC, row_id) = 1
"""


def stream_reply_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and answer for each enrichment request."""
    return _run_stream_job(ReplyResults, spark, data_dir)


STREAM_REPLY_RESULTS_SQL = f"""
SELECT min(reply_id) AS first_reply_id, task, coalesce(title, '') AS title, count(*) AS n_attempts,
    {sql.trim("arg_min(reply, reply_id) FILTER (succeeded)")} AS answer,
    arg_min(replied_at, reply_id) FILTER (succeeded) AS answered_at
FROM (SELECT DISTINCT *, http_status = 200 AND reply IS NOT NULL AS succeeded FROM model_replies)
GROUP BY task, coalesce(title, ''), coalesce(abstract, '')
"""


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count export rows and distinct titles per keyword and week."""
    return _run_stream_job(KeywordCounts, spark, data_dir)


STREAM_KEYWORD_COUNTS_SQL = f"""
SELECT date_trunc('week', make_timestamp(epoch_us(exported_at)))::DATE AS week_start, keyword,
    count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM {sql.distinct_keywords("elements_export")} GROUP BY ALL
"""


def stream_harvest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawl successes, rate limits and failures per endpoint in one-hour sliding windows."""
    return _run_stream_job(HarvestHealth, spark, data_dir)


STREAM_HARVEST_HEALTH_SQL = f"""
SELECT to_timestamp((floor(epoch(fetched_at) / 1800) - back) * 1800) AS window_start, endpoint,
    count(*) AS n_responses, count(*) FILTER (http_status = 200) AS n_ok,
    count(*) FILTER (http_status = 429) AS n_throttled,
    count(*) FILTER (http_status IS NULL) AS n_timeouts,
    count(*) FILTER (http_status NOT IN (200, 429)) AS n_failed,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT *, unnest([0, 1]) AS back FROM {_RESPONSES}) GROUP BY ALL
"""


def stream_fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the crawl's fetch attempts into retry sessions."""
    return _run_stream_job(FetchSessions, spark, data_dir)


_REQUEST_ORDER = (
    "PARTITION BY endpoint, request_key, page_no ORDER BY fetched_at, response_id"
)

STREAM_FETCH_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER ({_REQUEST_ORDER}) AS pause
    FROM {_RESPONSES})
SELECT first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    endpoint, request_key, page_no, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
    count(*) AS n_attempts, count(*) FILTER (http_status = 429) AS n_throttled,
    last(http_status ORDER BY fetched_at, response_id) AS last_status
FROM (SELECT *, count(*) FILTER (pause > 60000000) OVER ({_REQUEST_ORDER}) AS session FROM paused)
GROUP BY endpoint, request_key, page_no, session
"""


def stream_papers_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's papers across all responses, with first and last seen timestamps."""
    return _run_stream_job(PapersLanding, spark, data_dir)


STREAM_PAPERS_LANDING_SQL = f"""
SELECT request_key AS scholar_id, item ->> 'title' AS title,
    first(try_cast(item ->> 'year' AS INTEGER) ORDER BY response_id DESC, paper_no) AS pub_year,
    first(coalesce(item ->> 'venue', 'N/A') ORDER BY response_id DESC, paper_no) AS venue,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at,
    count(DISTINCT response_id) AS n_responses
FROM {sql.items(_valid_responses_sql("author_papers"), "$.data", "paper_no")}
WHERE title IS NOT NULL GROUP BY ALL
"""


def stream_abstract_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search result to its first abstract lookup within the next hour, if any."""
    return _run_stream_job(AbstractPairing, spark, data_dir)


STREAM_ABSTRACT_PAIRING_SQL = f"""
SELECT s.response_id AS search_response_id, record_id, a.response_id AS abstract_response_id,
    a.doc ->> '{sql.ABSTRACT_HEAD}.abstracts' AS abstract
FROM (
    SELECT DISTINCT response_id, fetched_at, {sql.RECORD_ID} AS record_id
    FROM {sql.items(_valid_responses_sql("scopus_search"), sql.SEARCH_ENTRIES, "entry_no")}) s
LEFT JOIN {_valid_responses_sql("scopus_abstract")} a ON a.request_key = record_id
    AND a.fetched_at BETWEEN s.fetched_at AND s.fetched_at + INTERVAL 60 MINUTES
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.response_id, record_id ORDER BY a.fetched_at, a.response_id) = 1
"""
