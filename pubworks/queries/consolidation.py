"""Queries that clean, combine and consolidate the harvest files."""

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from pubworks.functions.names import clean_name
from pubworks.functions.titles import MAC_ROMAN_TO_PLAIN, repair_title
from pubworks.jobs import harvest as jobs
from pubworks.plans import consolidate
from pubworks.queries import harvest
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import AS_OF_YEAR, load, load_harvests, table_paths
from pubworks.sources.schemas import (
    HEADINGS,
    MASTER,
    ORCID,
    PUBMED,
    RESPONSES,
    ROSTER,
    SCHOLAR,
    SCOPUS,
)
from pubworks.workspace import new_temp_path

HARVESTED = """(
    SELECT 'pubmed' AS origin, row_id, full_name AS author_name, title, doi FROM pubmed_export
    UNION ALL SELECT 'orcid', row_id, author, title, NULL FROM orcid_export
    UNION ALL SELECT 'scopus', row_id, author_name, title, doi FROM scopus_export
    UNION ALL SELECT 'scholar', row_id, author_name, title, NULL FROM scholar_export)"""

_CP1252_HIGH_HALF = bytes(range(0x80, 0x100)).decode("cp1252", "replace")


def _repair_title_sql(title: str) -> str:
    continuation = f"[{_CP1252_HIGH_HALF[:0x40].replace(chr(0xFFFD), '')}]"
    sequences = f"regexp_extract_all({title}, '(?s)[Â-ß]{continuation}|[à-ï]{continuation}{{2}}|[ð-ô]{continuation}{{3}}|.')"
    hex_bytes = f"[hex(127 + strpos('{_CP1252_HIGH_HALF}', c)) FOR c IN regexp_extract_all(run, '.')]"
    decoded = f"coalesce(try(decode(unhex(array_to_string({hex_bytes}, '')))), run)"
    text = f"array_to_string([if(length(run) > 1, {decoded}, run) FOR run IN {sequences}], '')"
    for mojibake, replacement in MAC_ROMAN_TO_PLAIN.items():
        text = f"replace({text}, '{mojibake}', chr({ord(replacement)}))"
    return f"""rtrim(translate(coalesce({text}, {title}), '‘’“”', '''''""'), '.')"""


def _clean_name_sql(name: str) -> str:
    """Build SQL to clean a name. DuckDB lacks NFKD, so it is emulated for Windows-1252 only."""
    for character in _CP1252_HIGH_HALF:
        decomposed = unicodedata.normalize("NFKD", character)
        if decomposed != unicodedata.normalize("NFD", character):
            name = f"replace({name}, chr({ord(character)}), '{decomposed}')"
    ascii_name = f"regexp_replace(strip_accents({name}), '[^[:ascii:]]', '', 'g')"
    base_name = sql.before_comma(
        f"trim(regexp_replace({ascii_name}, '[{sql.SPACE}]+', ' ', 'g'))"
    )
    tokens = f"[upper(r[1]) || lower(r[2:]) FOR r IN regexp_extract_all({base_name}, '[A-Za-z]+|.')]"
    is_initial = r"""regexp_full_match(run, '[A-Z]') AND runs[i + 1] = ' '
        AND (i = 1 OR NOT regexp_matches(runs[i - 1], '\w')) AND length(runs[i + 2]) > 1"""
    dotted_tokens = (
        f"list_transform(runs, lambda run, i: if({is_initial}, run || '.', run))"
    )
    return f"coalesce([array_to_string({dotted_tokens}, '') FOR runs IN [{tokens}]][1], {base_name})"


def _standardize_names_sql(rows: str, order: str) -> str:
    parts = sql.words("author_name")
    return rf"""(
        SELECT *, first_value(short_name) OVER (PARTITION BY spelling ORDER BY {order})
            AS standardized_name
        FROM (
            SELECT *,
                if(len({parts}) > 2, {parts}[1] || ' ' || {parts}[-1], author_name) AS short_name,
                trim(lower(regexp_replace(short_name, '[^\pL\pN_]', ' ', 'g'))) AS spelling
            FROM {rows}))"""


def titles_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix mojibake and strip trailing periods in all harvested titles."""
    titles_df = consolidate.union_harvests(load_harvests(spark, data_dir), "title")
    repaired_df = titles_df.withColumn("repaired_title", repair_title(col("title")))
    return repaired_df.withColumn("changed", expr("NOT repaired_title <=> title")).drop(
        "title"
    )


TITLES_REPAIR_SQL = f"""
SELECT origin, row_id, {_repair_title_sql("title")} AS repaired_title,
    repaired_title IS DISTINCT FROM title AS changed
FROM {HARVESTED}
"""


def names_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all harvested author names, stripping accents and degree suffixes."""
    names_df = consolidate.union_harvests(load_harvests(spark, data_dir), "author_name")
    cleaned_df = names_df.withColumn("clean_name", clean_name(col("author_name")))
    return cleaned_df.withColumnRenamed("author_name", "raw_name")


NAMES_CLEAN_SQL = f"""
SELECT origin, row_id, author_name AS raw_name, {_clean_name_sql("author_name")} AS clean_name
FROM {HARVESTED}
"""


def names_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each master row's author name to its canonical spelling."""
    df = jobs.standardize_names(
        spark, MASTER.path(data_dir), new_temp_path(spark, "names")
    )
    return df.select("row_id", "author_name", "short_name", "standardized_name")


NAMES_STANDARDIZE_SQL = f"""
SELECT row_id, author_name, short_name, standardized_name
FROM {_standardize_names_sql("pub_master", "row_id")}
"""


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master table's canonical author names and their normalized match keys."""
    return consolidate.canonical_names(load(spark, data_dir, MASTER))


CANONICAL_NAMES_SQL = f"""
SELECT DISTINCT spelling, standardized_name FROM {_standardize_names_sql("pub_master", "row_id")}
WHERE author_name IS NOT NULL
"""


def pubmed_orcid_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the PubMed and ORCID harvests and deduplicate by title, preferring PubMed."""
    output = new_temp_path(spark, "combine")
    df = jobs.combine_harvests(spark, *table_paths(data_dir, PUBMED, ORCID), output)
    return df.select("origin", *PUBMED.types)


_SEMICOLON_KEYWORDS = "translate(keywords, ',[]''', ';')"

PUBMED_ORCID_COMBINE_SQL = f"""
WITH stacked AS (
    SELECT 'pubmed' AS origin, * FROM {sql.markers_to_null(PUBMED)}
    UNION ALL BY NAME
    SELECT 'orcid' AS origin, * RENAME (author AS full_name, journal_title AS journal)
    FROM {sql.markers_to_null(ORCID)})
SELECT origin, row_id, full_name, title, journal, pub_year, doi,
    coalesce({sql.trim(_SEMICOLON_KEYWORDS)}, '') AS keywords
FROM {sql.first("stacked", "title", "origin DESC, row_id")}
"""


def sources_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and clean the three harvest files, keeping publications with an ORCID or Scopus ID."""
    inputs = table_paths(data_dir, PUBMED, SCOPUS, SCHOLAR)
    return jobs.consolidate_sources(spark, *inputs, new_temp_path(spark, "consolidate"))


SOURCES_CONSOLIDATE_SQL = rf"""
WITH joined AS (
    SELECT title AS raw_title, p.row_id AS p_id, s.row_id AS s_id, g.row_id AS g_id,
        coalesce(p.full_name, s.author_name, g.author_name, '') AS raw_name,
        coalesce(p.pub_year, s.pub_year, g.pub_year::VARCHAR) AS year_text,
        coalesce(p.journal, s.journal, g.venue, '') AS journal,
        coalesce(p.doi, s.doi, '') AS doi,
        concat_ws('; ', p.keywords, s.keywords, nullif(g.keywords, '')) AS keywords,
        coalesce(COLUMNS('pub_type|abstract|affiliation|orcid|scopus_id|scholar_id'), '')
    FROM {sql.markers_to_null(PUBMED)} p
    FULL JOIN {sql.markers_to_null(SCOPUS)} s USING (title)
    FULL JOIN (SELECT * REPLACE ({_SEMICOLON_KEYWORDS} AS keywords) FROM {sql.markers_to_null(SCHOLAR)}) g
        USING (title)),
cleaned AS (
    SELECT *, left(year_text, 4)::INTEGER AS pub_year FROM joined
    JOIN (
        SELECT text, {_repair_title_sql("text")} AS title
        FROM (SELECT DISTINCT coalesce(raw_title, '') AS text FROM joined))
        ON text = coalesce(raw_title, '')
    JOIN (
        SELECT raw_name, {_clean_name_sql("raw_name")} AS author_name
        FROM (SELECT DISTINCT raw_name FROM joined)) USING (raw_name)
    WHERE regexp_full_match(year_text, '\d{{4}}(\.0)?') AND year_text NOT LIKE '0000%'),
attributable AS (
    FROM {sql.first("cleaned", "title, author_name", "raw_title, p_id, s_id, g_id")}
    WHERE orcid <> '' OR scopus_id <> '')
SELECT author_name, title, pub_year, journal, pub_type, keywords, abstract,
    if(contains(doi, 'DOI not found'), '', doi) AS doi,
    affiliation, orcid, scopus_id, scholar_id, standardized_name
FROM {_standardize_names_sql("attributable", "raw_title, p_id, s_id, g_id")}
"""


def harvest_to_dataset(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Build the consolidated dataset end to end from the roster and stored crawl responses."""
    inputs = table_paths(data_dir, ROSTER, RESPONSES, HEADINGS, PUBMED)
    return jobs.harvest_dataset(
        spark, *inputs, new_temp_path(spark, "harvest"), as_of_year
    )


def _renumber_rows_sql(statement: str, order: str) -> str:
    return f"(SELECT * REPLACE (row_number() OVER (ORDER BY {order}) AS row_id) FROM ({statement}))"


HARVEST_TO_DATASET_SQL = f"""
WITH orcid_export AS
    {_renumber_rows_sql(harvest.ORCID_PUBLICATIONS_SQL, "row_id, group_no, summary_no")},
scopus_export AS {_renumber_rows_sql(harvest.SCOPUS_PUBLICATIONS_SQL, "row_id, entry_no")},
scholar_export AS (
    SELECT *, NULL::VARCHAR AS keywords
    FROM {_renumber_rows_sql(harvest.SCHOLAR_PUBLICATIONS_SQL, "row_id, paper_no")}),
combined AS {_renumber_rows_sql(PUBMED_ORCID_COMBINE_SQL, "origin DESC, row_id")}
SELECT * FROM (WITH pubmed_export AS (FROM combined) FROM ({SOURCES_CONSOLIDATE_SQL}))
"""
