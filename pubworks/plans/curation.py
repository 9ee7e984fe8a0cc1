"""Automated data quality checks and curation rules for publication records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    least,
    lit,
    lower,
    when,
    year,
)

from pubworks.functions.dates import parse_date
from pubworks.functions.identifiers import doi_key
from pubworks.functions.text import empty_as_null, is_blank, trim
from pubworks.functions.titles import series_name
from pubworks.operators.columns import MISSING_MARKERS
from pubworks.operators.dedupe import first_per_key, find_duplicate_rows
from pubworks.operators.joins import lookup
from pubworks.sources.schemas import BLANKED, ENTRY_ID, NEWLY_HIDDEN

# Publication years before this one are treated as invalid.
MIN_YEAR = 1950


def filter_visible(master: DataFrame) -> DataFrame:
    """Return the rows that are not hidden."""
    return master.filter(~col("hide_row").eqNullSafe(1))


def distinct_articles(master: DataFrame) -> DataFrame:
    """Deduplicate visible rows by title, keeping the first."""
    return first_per_key(filter_visible(master).dropna(subset="title"), ["title"])


def distinct_publications(master: DataFrame) -> DataFrame:
    """Deduplicate visible rows by author and title, keeping the first."""
    keys = ["author_name", "title"]
    return first_per_key(filter_visible(master).dropna(subset=keys), keys)


def blank_early_dates(master: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Null out dates and years before `min_year`; add `published_on` and `BLANKED`."""
    parsed = master.withColumn("published_on", parse_date(col("publication_date")))
    is_early_date = (year("published_on") < min_year).eqNullSafe(True)
    is_early_year = (col("pub_year") < min_year).eqNullSafe(True)
    return parsed.withColumns(
        {
            "publication_date": when(~is_early_date, col("publication_date")),
            "published_on": when(~is_early_date, col("published_on")),
            "pub_year": when(~is_early_year, col("pub_year")),
            BLANKED: is_early_date | is_early_year,
        }
    )


def find_recurring_series(master: DataFrame, min_issues: int = 10) -> DataFrame:
    """Return each `series` in which a single author has at least `min_issues` rows."""
    issue_counts = master.groupBy(
        series_name(col("title")).alias("series"), "author_name"
    ).count()
    is_recurring = (col("series") != "") & (col("count") >= min_issues)
    return issue_counts.dropna().filter(is_recurring).select("series").distinct()


def hide_series(master: DataFrame, hide_list: DataFrame) -> DataFrame:
    """Set `hide_row` for each listed `series`, which must be unique; add `NEWLY_HIDDEN`."""
    listed = hide_list.select(col("series").alias("_series"), lit(1).alias("_listed"))
    joined = lookup(
        master.withColumn("_series", series_name(col("title"))), listed, ["_series"]
    )
    return _hide(joined, col("_listed").isNotNull()).drop("_series", "_listed")


def hide_listed(master: DataFrame, entries: DataFrame) -> DataFrame:
    """Set `hide_row` on rows matching a curator's hide list; add `ENTRY_ID` and `NEWLY_HIDDEN`.

    Entries with a DOI match on the normalized DOI. The rest match on title, ignoring case and
    surrounding whitespace. `ENTRY_ID` is the `row_id` of the first matching entry.
    """
    keys = {
        "_doi": doi_key(col("doi")),
        "_title": empty_as_null(lower(trim(col("title")))),
    }
    listed = entries.withColumns(keys).withColumn(
        "_title", expr("nvl2(_doi, NULL, _title)")
    )
    df = master.withColumns(keys)
    for key in keys:
        df = lookup(
            df, listed.groupBy(key).agg(F.min("row_id").alias(f"_by{key}")), [key]
        )
    with_entry_id = df.withColumn(ENTRY_ID, least("_by_doi", "_by_title"))
    return _hide(with_entry_id, col(ENTRY_ID).isNotNull()).drop(
        *keys, "_by_doi", "_by_title"
    )


def _hide(df: DataFrame, is_listed: Column) -> DataFrame:
    flag = col("hide_row")
    is_new = is_listed & ~flag.eqNullSafe(1)
    return df.withColumns(
        {"hide_row": when(is_new, 1).otherwise(flag), NEWLY_HIDDEN: is_new}
    )


def is_unlinkable() -> Column:
    """Return whether an export row lacks the author or title needed for record linkage."""
    return _is_missing("author_name") | _is_missing("title")


def export_findings(export: DataFrame, min_year: int = MIN_YEAR) -> DataFrame:
    """Validate the raw export, returning one row per input row and violated `rule_name`.

    Unlinkable rows are marked as `quarantined`. The other rules are warnings only.
    """
    rules = {
        "no_author": _is_missing("author_name"),
        "no_title": _is_missing("title"),
        "early_year": col("pub_year") < min_year,
        "bad_doi": ~_is_missing("doi") & ~col("doi").rlike(r"(?U)\A10\.[0-9]+/\S+\z"),
        "url_subtitle": col("subtitle").rlike("(?i)https?://"),
    }
    violated_rule = explode(
        array(*(when(condition, name) for name, condition in rules.items()))
    )
    quarantined = is_unlinkable().alias("quarantined")
    row_violations = export.select(
        "row_id", violated_rule.alias("rule_name"), quarantined
    ).dropna()
    duplicates = find_duplicate_rows(export, quarantined).withColumn(
        "rule_name", lit("repeat")
    )
    return row_violations.unionByName(duplicates)


def _is_missing(col_name: str) -> Column:
    return is_blank(col(col_name)) | col(col_name).isin(*MISSING_MARKERS)
