"""Split, clean and join keyword lists that sources store as delimited strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    translate,
)

from pubworks.functions.text import empty_as_null, or_empty, split_and_trim, trim

# Sentinel values that record a service call's outcome rather than a keyword.
ERROR_MARKER = "!ERROR"
NO_KEYWORDS = "NA"

# Delimiter lines around the term list in an annotator's reply.
TERM_BLOCK_START = "-- MeSH Terms --"
TERM_BLOCK_END = "--"


def split_keywords(cell: Column, also_at: str = "") -> Column:
    """Split a comma-separated string into trimmed, non-empty keywords, preserving order.

    A numeric token stays attached to the next token, which preserves names such as `2,4-D`. Only
    the last of consecutive numeric tokens is kept. `also_at` lists extra delimiter characters.
    """
    if also_at:
        cell = translate(cell, also_at, "," * len(also_at))
    normalized = regexp_replace(trim(cell), r"(?U)(?<!\s)\s*+,[\s,]*+", ",")
    numbers_collapsed = regexp_replace(
        normalized, r"(?<![^,])[0-9]++,(?=[0-9]++(?![^,]))", ""
    )
    return regexp_extract_all(numbers_collapsed, lit(r"(?:[0-9]++,)?[^,]++"), 0)


def parse_keyword_occurrences(cell: Column) -> Column:
    """Parse lowercase keywords, dropping sentinels and keeping duplicates; null yields `[]`."""
    keywords = split_keywords(lower(or_empty(cell)))
    return array_remove(
        array_remove(keywords, ERROR_MARKER.lower()), NO_KEYWORDS.lower()
    )


def keyword_set(cell: Column) -> Column:
    """Return the distinct keywords from `parse_keyword_occurrences`."""
    return array_distinct(parse_keyword_occurrences(cell))


def semicolon_list(printed_list: Column) -> Column:
    """Convert a list repr such as `['Asthma', 'Child']` to `Asthma; Child`."""
    return translate(printed_list, ",[]'", ";")


def concat_lists(*lists: Column) -> Column:
    """Concatenate non-empty semicolon-separated lists, keeping duplicates."""
    return concat_ws("; ", *map(empty_as_null, lists))


def annotator_terms(reply: Column) -> Column:
    """Extract the lines of the first term block in an annotator's reply; empty if unterminated."""
    block = regexp_extract(reply, f"(?s){TERM_BLOCK_START}(.*?){TERM_BLOCK_END}", 1)
    return split_and_trim(block, r"\R")
