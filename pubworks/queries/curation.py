"""Queries that ingest, validate and correct the export and master tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs import ingest
from pubworks.jobs import master as jobs
from pubworks.operators import dedupe
from pubworks.queries import sql_parts as sql
from pubworks.queries.inputs import load, load_clean, select_output_columns
from pubworks.sources.readers import read_table
from pubworks.sources.schemas import BLANKED, EXPORT, MASTER, NEWLY_HIDDEN
from pubworks.workspace import new_temp_path

_EXPORT_CONTENT = ", ".join(name for name in EXPORT.types if name != "row_id")


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the profile export, nulling missing-value markers and appending subtitles to titles."""
    return ingest.ingest_export(
        spark, EXPORT.path(data_dir), new_temp_path(spark, "ingest")
    )


EXPORT_INGEST_SQL = f"SELECT * FROM {sql.INGESTED_EXPORT}"


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule violation in the export and whether its row was quarantined."""
    return ingest.validate_export(
        spark, EXPORT.path(data_dir), new_temp_path(spark, "validation")
    )


def _missing_sql(name: str) -> str:
    return f"({sql.is_blank(name)} OR {name} IN ({sql.MARKERS}))"


EXPORT_VALIDATION_SQL = rf"""
WITH checked AS (
    SELECT row_id,
        {_missing_sql("author_name")} AS no_author,
        {_missing_sql("title")} AS no_title,
        pub_year < 1950 AS early_year,
        NOT {_missing_sql("doi")}
            AND NOT regexp_full_match(doi, '10\.[0-9]+/[^{sql.SPACE}]+') AS bad_doi,
        regexp_matches(lower(subtitle), 'https?://') AS url_subtitle,
        row_id > min(row_id) OVER (PARTITION BY {_EXPORT_CONTENT}) AS repeat,
        no_author OR no_title AS quarantined
    FROM elements_export)
SELECT row_id, rule_name, quarantined
FROM checked UNPIVOT (
    broken FOR rule_name IN (no_author, no_title, early_year, bad_doi, url_subtitle, repeat))
WHERE broken
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate rows from the export."""
    return dedupe.distinct_rows(load(spark, data_dir, EXPORT))


DISTINCT_ROWS_SQL = f"SELECT * FROM {sql.first('elements_export', _EXPORT_CONTENT)}"


def dedupe_prefer_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate master rows by title, preferring rows with a DOI, then the lowest `row_id`."""
    return dedupe.first_filled_per_key(
        load_clean(spark, data_dir, MASTER), ["title"], ["doi"]
    )


DEDUPE_PREFER_METADATA_SQL = f"""
SELECT * FROM {sql.first(sql.CLEAN_MASTER, "title", "doi IS NULL, row_id")}
"""


def master_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the master table to CSV and read it back with each record's index in the files."""
    csv_path = jobs.export_master(
        spark, MASTER.path(data_dir), new_temp_path(spark, "hand-over")
    )
    df = read_table(spark, csv_path, replace(MASTER, order="line_index"))
    return df.select(
        "row_id", "line_index", *(name for name in MASTER.types if name != "row_id")
    )


_WITH_LINE_FEEDS = ", ".join(
    rf"regexp_replace({name}, '\r\n?', chr(10), 'g') AS {name}"
    for name, dtype in MASTER.types.items()
    if dtype == "string"
)

MASTER_CSV_ROUNDTRIP_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS line_index,
    * EXCLUDE (row_id) REPLACE ({_WITH_LINE_FEEDS})
FROM {sql.CLEAN_MASTER}
"""


def date_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's publication date and year, with values before 1950 set to null."""
    df = jobs.blank_early_dates(
        spark, MASTER.path(data_dir), new_temp_path(spark, "dates")
    )
    return select_output_columns(
        df, "row_id", "publication_date", "published_on", "pub_year", BLANKED
    )


DATE_FLOOR_SQL = r"""
WITH parts AS (
    SELECT *, regexp_extract_all(publication_date, '\d+') AS n, CASE
        WHEN regexp_full_match(publication_date, '\d{4}-\d\d-\d\d') THEN n
        WHEN regexp_full_match(publication_date, '\d\d?/\d\d?/\d{4}') THEN [n[3], n[1], n[2]]
        WHEN regexp_full_match(publication_date, '\d{4}') THEN [n[1], '1', '1']
    END::INTEGER[] AS ymd
    FROM pub_master),
dated AS (
    SELECT *, try(make_date(nullif(ymd[1], 0), ymd[2], ymd[3])) AS day,
        coalesce(year(day) < 1950, false) AS early_day,
        coalesce(pub_year < 1950, false) AS early_year
    FROM parts)
SELECT row_id, if(early_day, NULL, publication_date) AS publication_date,
    if(early_day, NULL, day) AS published_on, if(early_year, NULL, pub_year) AS pub_year,
    early_day OR early_year AS blanked
FROM dated
"""


def hide_serial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hide installments of recurring article series and return each master row's hide flag."""
    df = jobs.hide_serials(
        spark, MASTER.path(data_dir), new_temp_path(spark, "serials")
    )
    return select_output_columns(df, "row_id", "hide_row", NEWLY_HIDDEN)


HIDE_SERIAL_ROWS_SQL = f"""
WITH issues AS (
    SELECT *, lower({sql.trim("string_split(title, ':')[1]")}) AS series FROM pub_master),
listed AS (
    SELECT DISTINCT series, 1 AS flag FROM issues WHERE series <> '' AND author_name IS NOT NULL
    GROUP BY series, author_name HAVING count(*) >= 10)
SELECT row_id, coalesce(flag, issues.hide_row) AS hide_row,
    flag IS NOT NULL AND issues.hide_row IS DISTINCT FROM 1 AS newly_hidden
FROM issues LEFT JOIN listed USING (series)
"""
