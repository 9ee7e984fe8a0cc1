"""Normalize article and author identifiers from hand-edited files."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_substr, replace, split_part, when

from pubworks.functions.text import empty_as_null

# Placeholder that harvests write when the DOI is missing.
DOI_PLACEHOLDER = "DOI not found"


def doi_key(doi: Column) -> Column:
    """Extract the lowercase DOI without a `doi:` or URL prefix, or null if there is no DOI."""
    return lower(regexp_substr(doi, lit(r"(?U)10\.[0-9]+/\S+")))


def blank_doi_placeholder(doi: Column) -> Column:
    """Replace values that contain `DOI_PLACEHOLDER` with the empty string."""
    return when(doi.contains(DOI_PLACEHOLDER), "").otherwise(doi)


def without_float_suffix(identifier: Column) -> Column:
    """Remove every `.0`, which spreadsheets append when they treat an ID as a number."""
    return replace(identifier, lit(".0"), lit(""))


def record_id(identifier: Column) -> Column:
    """Extract the second colon-delimited field (`123` in `SCOPUS_ID:123`).

    Returns null if the field is missing or empty.
    """
    return empty_as_null(split_part(identifier, lit(":"), lit(2)))
