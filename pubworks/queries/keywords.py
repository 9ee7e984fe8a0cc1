"""Queries that extract keywords and report on their use."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.functions.text import STOP_WORDS
from pubworks.jobs import enrichment as jobs
from pubworks.plans import keywords
from pubworks.plans.keyphrases import get_top_phrases
from pubworks.plans.suggestions import suggest_colleagues
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import AS_OF_YEAR, load
from pubworks.sources.schemas import DOCUMENTS, EXPORT, MASTER
from pubworks.workspace import new_temp_path


def _top_phrases_sql(texts: str) -> str:
    return rf"""(
        WITH texts AS (FROM {texts} WHERE text IS NOT NULL),
        tokenized AS (
            SELECT text_id, [
                word FOR word IN regexp_extract_all(lower(text), '[\pL\p{{Nd}}]{{2,}}')
                IF word NOT IN {tuple(STOP_WORDS)}] AS words
            FROM texts),
        tokens AS (
            SELECT text_id, unnest(words) AS word, unnest(words[2:]) AS following FROM tokenized),
        counts AS (
            SELECT text_id, phrase, count(*) AS n
            FROM (SELECT text_id, unnest([word, word || ' ' || following]) AS phrase FROM tokens)
            WHERE phrase IS NOT NULL GROUP BY ALL),
        scored AS (
            SELECT *, n * (1 + ln(
                (1 + (SELECT count(*) FROM texts)) / (1 + count(*) OVER (PARTITION BY phrase))))
                AS score
            FROM counts)
        SELECT *, row_number() OVER (PARTITION BY text_id ORDER BY score DESC, phrase) AS place
        FROM scored QUALIFY place <= 5)"""


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard keyword table by exploding each master row's keywords."""
    return jobs.reshape_keywords(
        spark, MASTER.path(data_dir), new_temp_path(spark, "keywords")
    )


_NUMBERED_MASTER = f"""(
    SELECT *, row_number() OVER (ORDER BY row_id) - 1 AS article_index FROM {sql.CLEAN_MASTER})"""

ARTICLE_KEYWORDS_SQL = f"""
SELECT article_index,
    (row_number() OVER (PARTITION BY row_id ORDER BY piece_no) - 1)::INTEGER AS keyword_no,
    title, keyword
FROM {sql.split_keywords(_NUMBERED_MASTER)}
"""


def top_keyphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five phrases (unigrams and bigrams) by TF-IDF."""
    return get_top_phrases(load(spark, data_dir, DOCUMENTS), "doc_id")


TOP_KEYPHRASES_SQL = f"""
SELECT text_id AS doc_id, place::INTEGER AS place, phrase, score
FROM {_top_phrases_sql("(SELECT doc_id AS text_id, text FROM documents)")}
"""


def keywords_fill_extractive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's keywords, filling blanks with its top TF-IDF phrases."""
    df = jobs.extract_keywords(
        spark, MASTER.path(data_dir), new_temp_path(spark, "extract")
    )
    return df.select("row_id", "keywords")


KEYWORDS_FILL_EXTRACTIVE_SQL = f"""
WITH uses AS (SELECT row_id, unnest([title, abstract]) AS text_id FROM {sql.CLEAN_MASTER}),
found AS (
    SELECT row_id, string_agg(DISTINCT phrase, ', ' ORDER BY phrase) AS phrases
    FROM uses
    JOIN {_top_phrases_sql("(SELECT DISTINCT text_id, text_id AS text FROM uses)")} USING (text_id)
    GROUP BY row_id)
SELECT row_id, if({sql.is_blank("keywords")}, phrases, keywords) AS keywords
FROM {sql.CLEAN_MASTER} LEFT JOIN found USING (row_id)
"""


def keyword_year_trends(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute each keyword's yearly article count, share and year-over-year growth."""
    return keywords.compute_yearly_trends(load(spark, data_dir, MASTER), as_of_year)


KEYWORD_YEAR_TRENDS_SQL = f"""
WITH uses AS (FROM {sql.distinct_keywords(sql.ARTICLES)} WHERE pub_year BETWEEN 1950 AND 2025),
counts AS (SELECT keyword, pub_year, count(*) AS n_articles FROM uses GROUP BY ALL),
totals AS (SELECT pub_year, count(DISTINCT row_id) AS n FROM uses GROUP BY ALL)
SELECT c.*, c.n_articles / n AS fraction, c.n_articles - coalesce(b.n_articles, 0) AS growth
FROM counts c JOIN totals USING (pub_year)
LEFT JOIN counts b ON b.keyword = c.keyword AND b.pub_year = c.pub_year - 1
"""


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least three articles, with their lift."""
    return keywords.compute_cooccurrence(load(spark, data_dir, MASTER))


KEYWORD_COOCCURRENCE_SQL = f"""
WITH uses AS (
    SELECT row_id, keyword, count(*) OVER (PARTITION BY keyword) AS n
    FROM {sql.distinct_keywords(sql.ARTICLES)})
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT row_id) FROM uses) / (a.n * b.n) AS lift
FROM uses a JOIN uses b ON a.row_id = b.row_id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n HAVING count(*) >= 3
"""


def keyword_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five authors for each keyword by publication count."""
    return keywords.rank_keyword_experts(load(spark, data_dir, MASTER))


_AUTHOR_KEYWORDS = f"""(
    SELECT keyword, author_name, count(*) AS n_publications,
        sum(greatest(citations, 0))::BIGINT AS n_citations
    FROM {sql.distinct_keywords(sql.PUBLICATIONS)} GROUP BY ALL)"""

KEYWORD_EXPERTS_SQL = f"""
SELECT keyword,
    row_number() OVER (
        PARTITION BY keyword ORDER BY n_publications DESC, n_citations DESC, author_name
    )::INTEGER AS place,
    author_name, n_publications, n_citations
FROM {_AUTHOR_KEYWORDS} QUALIFY place <= 5
"""


def collaboration_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three collaborators on each author's top keyword, excluding past co-authors."""
    return suggest_colleagues(load(spark, data_dir, MASTER))


COLLABORATION_SUGGESTIONS_SQL = f"""
WITH counts AS {_AUTHOR_KEYWORDS},
known AS (
    SELECT a.author_name, b.author_name AS colleague
    FROM {sql.PUBLICATIONS} a JOIN {sql.PUBLICATIONS} b USING (title))
SELECT a.author_name,
    row_number() OVER (
        PARTITION BY a.author_name ORDER BY c.n_publications DESC, c.author_name)::INTEGER AS place,
    c.author_name AS colleague, keyword, c.n_publications
FROM {sql.first("counts", "author_name", "n_publications DESC, keyword")} a
JOIN counts c USING (keyword)
ANTI JOIN known ON known.author_name = a.author_name AND known.colleague = c.author_name
QUALIFY place <= 3
"""


def keyword_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct author and title counts per export keyword."""
    return keywords.estimate_keyword_reach(load(spark, data_dir, EXPORT))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five related articles for each article, ranked by keyword overlap."""
    return keywords.find_related_articles(load(spark, data_dir, MASTER))
