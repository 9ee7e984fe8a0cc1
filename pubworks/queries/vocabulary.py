"""Queries that load the controlled vocabulary and match the master against it."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs import vocabulary as jobs
from pubworks.plans import vocabulary
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import load, table_paths
from pubworks.sources.schemas import CATEGORIES, HEADINGS, MASTER
from pubworks.workspace import new_temp_path

_CATEGORY_TERMS = f"""(
    SELECT term, min(row_id) AS term_order, arg_max_null(category, row_id) AS category
    FROM vocab_categories WHERE NOT {sql.is_blank("term")} GROUP BY term)"""


def vocabulary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headings in file order, with their codes and categories."""
    output_path = new_temp_path(spark, "vocabulary")
    return jobs.load_vocabulary(
        spark, *table_paths(data_dir, HEADINGS, CATEGORIES), output_path
    )


VOCABULARY_LOAD_SQL = f"""
SELECT term, row_number() OVER (ORDER BY min(line_no)) - 1 AS term_no,
    arg_max(code, line_no) AS code, count(*) AS n_listings, category
FROM {sql.LISTINGS} LEFT JOIN {_CATEGORY_TERMS} USING (term)
GROUP BY term, category
"""


def abstract_vocabulary_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each master row with the vocabulary terms found in its title or abstract."""
    terms = vocabulary.get_heading_terms(
        jobs.read_term_codes(spark, HEADINGS.path(data_dir))
    )
    return vocabulary.tag_articles(load(spark, data_dir, MASTER), terms)


ABSTRACT_VOCABULARY_TAGS_SQL = f"""
SELECT row_id, term, contains(title, needle) AS in_title, contains(abstract, needle) AS in_abstract
FROM (SELECT row_id, lower(coalesce(COLUMNS(['title', 'abstract']), '')) FROM pub_master),
    (SELECT DISTINCT term, lower(term) AS needle FROM {sql.LISTINGS})
WHERE in_title OR in_abstract
"""


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every keyword in use with its matching vocabulary term and category, if any."""
    master = load(spark, data_dir, MASTER)
    categories = load(spark, data_dir, CATEGORIES)
    return vocabulary.categorize_keywords(master, categories)


KEYWORD_CATEGORIES_SQL = f"""
SELECT keyword, n_uses, term, category
FROM (SELECT keyword, count(*) AS n_uses FROM {sql.normalized_keywords("pub_master")} GROUP BY keyword)
LEFT JOIN {_CATEGORY_TERMS} ON contains(keyword, lower(term)) OR contains(lower(term), keyword)
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY term_order) = 1
"""


def category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the subject categories by keyword occurrence count, in descending order."""
    output_path = new_temp_path(spark, "categories")
    return jobs.report_categories(
        spark, *table_paths(data_dir, MASTER, CATEGORIES), output_path
    )


CATEGORY_REPORT_SQL = f"""
SELECT category, sum(n_uses)::BIGINT AS n_keywords,
    row_number() OVER (ORDER BY sum(n_uses) DESC, category)::INTEGER AS place
FROM ({KEYWORD_CATEGORIES_SQL}) WHERE category IS NOT NULL GROUP BY category
"""


def vocabulary_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles and authors under every node of the subject tree."""
    term_codes = jobs.read_term_codes(spark, HEADINGS.path(data_dir))
    return vocabulary.count_by_subject_node(load(spark, data_dir, MASTER), term_codes)


VOCABULARY_TREE_ROLLUP_SQL = f"""
WITH nodes AS (
    SELECT lower(term) AS keyword, unnest(
        [code[:n] FOR n IN range(length(code) + 1) IF code[n + 1] IN ('', '.')]) AS node
    FROM {sql.LISTINGS})
SELECT node, len(string_split(node, '.'))::INTEGER AS depth, count(DISTINCT title) AS n_titles,
    count(DISTINCT author_name) AS n_authors
FROM {sql.normalized_keywords(sql.VISIBLE_ROWS)} JOIN nodes USING (keyword)
GROUP BY node
"""
