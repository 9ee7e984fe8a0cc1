"""Queries that compute publication and citation metrics for authors and journals."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.plans import impact
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import AS_OF_YEAR, load
from pubworks.sources.schemas import MASTER

_DATED_PUBLICATIONS = f"""(
    SELECT *, greatest(citations, 0) AS cited FROM {sql.PUBLICATIONS}
    WHERE pub_year BETWEEN 1950 AND 2025)"""


def author_scorecard(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute each author's publication count, citations, attention score and h-index."""
    return impact.build_author_scorecards(load(spark, data_dir, MASTER), as_of_year)


AUTHOR_SCORECARD_SQL = f"""
SELECT author_name, count(*) AS n_publications,
    min(pub_year) FILTER (pub_year BETWEEN 1950 AND 2025) AS first_year,
    max(pub_year) FILTER (pub_year BETWEEN 1950 AND 2025) AS last_year,
    sum(cited)::BIGINT AS total_citations, sum(greatest(readers, 0))::BIGINT AS total_readers,
    sum(if({sql.is_nan("attention_score")}, 0, greatest(attention_score, 0))) AS total_attention,
    (count(*) FILTER (cited >= place))::INTEGER AS h_index, arg_min(title, place) AS top_title
FROM (
    SELECT *, greatest(citations, 0) AS cited,
        row_number() OVER (PARTITION BY author_name ORDER BY cited DESC, row_id) AS place
    FROM {sql.PUBLICATIONS})
GROUP BY author_name
"""


def author_year_trend(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute yearly, cumulative and rolling publication counts per author, zero-filling gaps."""
    return impact.compute_author_yearly_metrics(
        load(spark, data_dir, MASTER), as_of_year
    )


AUTHOR_YEAR_TREND_SQL = f"""
WITH years AS (
    SELECT author_name, unnest(range(first_year, 2026))::INTEGER AS pub_year
    FROM (SELECT author_name, min(pub_year) AS first_year FROM {_DATED_PUBLICATIONS} GROUP BY ALL)),
counts AS (
    SELECT author_name, pub_year, count(row_id) AS n_publications,
        coalesce(sum(cited), 0)::BIGINT AS n_citations
    FROM years LEFT JOIN {_DATED_PUBLICATIONS} USING (author_name, pub_year) GROUP BY ALL)
SELECT *, (sum(n_publications) OVER career)::BIGINT AS running_publications,
    (sum(n_publications) OVER (career RANGE 5 PRECEDING))::BIGINT AS recent_publications
FROM counts WINDOW career AS (PARTITION BY author_name ORDER BY pub_year)
"""


def promotion_ranking(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Rank authors by recent citations within five-year cohorts based on first publication."""
    return impact.rank_authors_by_cohort(load(spark, data_dir, MASTER), as_of_year)


PROMOTION_RANKING_SQL = f"""
SELECT *,
    rank() OVER (PARTITION BY cohort ORDER BY recent_citations DESC, recent_publications DESC)
        AS place,
    count(*) OVER (PARTITION BY cohort) AS cohort_size, 10 * (place - 1) < cohort_size AS top_tenth
FROM (
    SELECT author_name, min(pub_year) // 5 * 5 AS cohort,
        count(*) FILTER (pub_year >= 2020) AS recent_publications,
        sum(if(pub_year >= 2020, cited, 0))::BIGINT AS recent_citations
    FROM {_DATED_PUBLICATIONS} GROUP BY author_name)
"""


def journal_year_rollup(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Aggregate articles, citations and attention scores by journal and year, with subtotals."""
    return impact.build_journal_rollup(load(spark, data_dir, MASTER), as_of_year)


JOURNAL_YEAR_ROLLUP_SQL = f"""
SELECT CASE grouping(venue, year) WHEN 0 THEN 'journal_year' WHEN 1 THEN 'journal' ELSE 'total' END
        AS grain,
    coalesce(venue, '(all)') AS journal, coalesce(year, -1) AS pub_year, count(*) AS n_articles,
    count(*) FILTER (news_mentions > 0) AS n_in_news,
    sum(greatest(citations, 0))::BIGINT AS total_citations,
    avg(attention_score) FILTER (NOT {sql.is_nan("attention_score")}) AS mean_attention
FROM (
    SELECT *, coalesce(nullif({sql.trim("journal")}, ''), '(unknown)') AS venue,
        if(pub_year BETWEEN 1950 AND 2025, pub_year, 0) AS year
    FROM {sql.ARTICLES})
GROUP BY ROLLUP (venue, year) HAVING count(*) > 0
"""


def citation_quantiles_approx(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute approximate 50th, 90th and 99th citation percentiles per publication year."""
    return impact.compute_citation_quantiles(load(spark, data_dir, MASTER), as_of_year)
