"""Queries on requests to external text enrichment services and their responses."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs import enrichment as jobs
from pubworks.jobs.vocabulary import read_term_codes
from pubworks.plans import enrichment
from pubworks.plans.costs import estimate_cost
from pubworks.plans.merge import append_subtitles
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import load, load_clean, table_paths, select_output_columns
from pubworks.sources.schemas import EXPORT, HEADINGS, MASTER, OUTCOME, REPLIES
from pubworks.workspace import new_temp_path

_SUCCESSES = "(FROM model_replies WHERE http_status = 200 AND reply IS NOT NULL)"

_PENDING = {
    "keywords": f"(coalesce({sql.trim('keywords')}, '') IN ('', '!ERROR'))",
    "annotator": sql.is_blank("keywords"),
    "title": "(coalesce(clean_flag, 0) = 0)",
}

_ASKS = " UNION ALL ".join(
    f"""SELECT '{task}' AS task, row_id, coalesce(title, '') AS title,
        if(task = 'title', '', coalesce(abstract, '')) AS abstract
    FROM {sql.CLEAN_MASTER} WHERE {is_pending}"""
    for task, is_pending in _PENDING.items()
)


def _join_answers_sql(rows: str, task: str) -> str:
    abstract = "''" if task == "title" else "coalesce(abstract, '')"
    join_key = f"[coalesce(title, ''), {abstract}] AS subject"
    return f"""(
        SELECT * EXCLUDE (subject)
        FROM (SELECT *, {_PENDING[task]} AS pending, {join_key} FROM {rows})
        LEFT JOIN (
            SELECT {join_key}, {sql.trim("arg_min(reply, reply_id)")} AS answer
            FROM {_SUCCESSES} WHERE task = '{task}' GROUP BY subject) USING (subject))"""


def model_keywords_sql(rows: str) -> str:
    """Build a subquery that fills missing keywords in `rows` from LLM responses."""
    return f"""(
        SELECT * EXCLUDE (pending, answer) REPLACE (
                if(pending, nullif(coalesce(answer, '!ERROR'), 'NA'), keywords) AS keywords),
            CASE WHEN NOT pending THEN 'kept' WHEN answer IS NULL THEN 'failed'
                WHEN answer = 'NA' THEN 'none' ELSE 'filled' END AS outcome
        FROM {_join_answers_sql(rows, "keywords")})"""


def cleaned_titles_sql(rows: str) -> str:
    """Build a subquery that fills cleaned titles in `rows` from LLM responses."""
    return f"""(
        SELECT * EXCLUDE (pending, answer) REPLACE (
            if(pending, coalesce(answer, clean_title), clean_title) AS clean_title,
            if(pending, (answer IS NOT NULL)::INTEGER, clean_flag) AS clean_flag)
        FROM {_join_answers_sql(rows, "title")})"""


def keywords_fill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's keywords after applying the LLM responses."""
    master_path, replies_path = table_paths(data_dir, MASTER, REPLIES)
    df = jobs.fill_keywords(
        spark, master_path, new_temp_path(spark, "fill"), replies_path
    )
    return select_output_columns(df, "row_id", "keywords", OUTCOME)


KEYWORDS_FILL_MODEL_SQL = f"""
SELECT row_id, keywords, outcome FROM {model_keywords_sql(sql.CLEAN_MASTER)}
"""


def titles_clean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master title with its LLM-cleaned version and completion flag."""
    master_path, replies_path = table_paths(data_dir, MASTER, REPLIES)
    df = jobs.clean_titles(
        spark, master_path, new_temp_path(spark, "titles"), replies_path
    )
    return df.select("row_id", "title", "clean_title", "clean_flag")


TITLES_CLEAN_MODEL_SQL = f"""
SELECT row_id, title, clean_title, clean_flag FROM {cleaned_titles_sql(sql.CLEAN_MASTER)}
"""


def keywords_fill_annotator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export row's keywords after applying the annotator's subject headings."""
    export_path, replies_path = table_paths(data_dir, EXPORT, REPLIES)
    df = jobs.annotate_export(
        spark, export_path, new_temp_path(spark, "annotate"), replies_path
    )
    return select_output_columns(df, "row_id", "keywords", OUTCOME)


KEYWORDS_FILL_ANNOTATOR_SQL = f"""
SELECT row_id,
    CASE WHEN NOT pending THEN keywords WHEN answer IS NULL THEN '!ERROR'
        ELSE coalesce(array_to_string({sql.annotator_terms("answer")}, ', '), '') END AS keywords,
    CASE WHEN NOT pending THEN 'kept' WHEN answer IS NULL THEN 'failed' ELSE 'filled' END AS outcome
FROM {_join_answers_sql(sql.INGESTED_EXPORT, "annotator")}
"""


def cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the keyword generation cost for the full export from its word counts."""
    return estimate_cost(append_subtitles(load_clean(spark, data_dir, EXPORT)))


COST_ESTIMATE_SQL = f"""
SELECT count(*) AS n_rows,
    coalesce(sum(len({sql.words("concat_ws(' ', title, abstract)")})), 0)::BIGINT AS total_words,
    count(*) FILTER (NOT {sql.is_blank("keywords")}) AS n_keyword_rows,
    avg(nullif(len({sql.words("keywords")}), 0)) AS mean_keyword_words,
    total_words * 0.10::DOUBLE / 1000000 AS prompt_cost,
    mean_keyword_words * n_rows * 0.40 / 1000000 AS completion_cost,
    prompt_cost + completion_cost AS total_cost
FROM {sql.INGESTED_EXPORT}
"""


def enrichment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pending master rows and the resume offset for each task."""
    return enrichment.summarize_progress(load_clean(spark, data_dir, MASTER))


ENRICHMENT_PROGRESS_SQL = " UNION ALL ".join(
    f"""SELECT '{task}' AS task, count(*) AS n_rows, count(*) FILTER ({is_pending}) AS n_pending,
        coalesce(min(position) FILTER ({is_pending}), count(*)) AS first_pending
    FROM (SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS position FROM {sql.CLEAN_MASTER})"""
    for task, is_pending in _PENDING.items()
)


def enrichment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated requests to send to each service."""
    return jobs.write_requests(
        spark, MASTER.path(data_dir), new_temp_path(spark, "requests")
    )


ENRICHMENT_REQUESTS_SQL = f"""
SELECT task, min(row_id) AS first_row_id,
    sha256(concat(strlen(task), ':', task, strlen(request_text), ':', request_text)) AS request_id,
    request_text, count(*) AS n_rows
FROM (
    SELECT *, CASE task
        WHEN 'keywords' THEN 'Title: ' || title || chr(10) || 'Abstract: ' || abstract
        WHEN 'annotator' THEN title || chr(10) || abstract ELSE title END AS request_text
    FROM ({_ASKS}))
GROUP BY task, request_text
"""


def enrichment_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending requests with their failure counts."""
    output = new_temp_path(spark, "resume")
    df = jobs.write_open_requests(
        spark, *table_paths(data_dir, MASTER, REPLIES), output
    )
    return df.select("task", "first_row_id", "n_rows", "n_failures", "last_tried_at")


ENRICHMENT_RESUME_SQL = f"""
WITH replies AS (
    SELECT * REPLACE (
        coalesce(title, '') AS title, if(task = 'title', '', coalesce(abstract, '')) AS abstract)
    FROM model_replies)
SELECT task, min(row_id) AS first_row_id, count(DISTINCT row_id) AS n_rows,
    count(DISTINCT reply_id) AS n_failures, max(replied_at) AS last_tried_at
FROM ({_ASKS}) LEFT JOIN replies USING (task, title, abstract)
GROUP BY task, title, abstract HAVING count(reply) FILTER (http_status = 200) = 0
"""


def model_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LLM-generated keywords that are not in the vocabulary."""
    terms_df = read_term_codes(spark, HEADINGS.path(data_dir))
    return enrichment.find_unknown_model_keywords(
        load(spark, data_dir, REPLIES), terms_df
    )


_MODEL_REPLIES = (
    f"(SELECT DISTINCT reply_id, reply FROM {_SUCCESSES} WHERE task = 'keywords')"
)

MODEL_KEYWORD_AUDIT_SQL = f"""
WITH terms AS (SELECT lower(term) AS term FROM {sql.LISTINGS})
SELECT keyword, count(*) AS n_replies, min(reply_id) AS first_reply_id,
    keyword IN (SELECT unnest({sql.split_trimmed("term", ",")}) FROM terms) AS is_fragment
FROM {sql.distinct_keywords(_MODEL_REPLIES, "reply", "reply_id")}
WHERE keyword NOT IN (FROM terms)
GROUP BY keyword
"""


def tagger_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity between LLM and annotator keywords for each title."""
    return enrichment.tagger_agreement(load(spark, data_dir, REPLIES))


TAGGER_AGREEMENT_SQL = f"""
WITH lists AS (
    SELECT reply_id, title, task,
        if(task = 'keywords', reply, array_to_string({sql.annotator_terms("reply")}, ',')) AS cell
    FROM {sql.first(_SUCCESSES, "title, task", "reply_id")}
    WHERE task IN ('keywords', 'annotator') AND title IS NOT NULL)
SELECT title, count(*) FILTER (task = 'keywords') AS n_model,
    count(*) FILTER (task = 'annotator') AS n_annotator,
    count(keyword) - count(DISTINCT keyword) AS n_shared,
    n_shared / nullif(count(DISTINCT keyword), 0) AS jaccard
FROM (SELECT title FROM lists GROUP BY title HAVING count(*) = 2)
LEFT JOIN {sql.distinct_keywords("lists", "cell", "reply_id")} USING (title)
GROUP BY title
"""
