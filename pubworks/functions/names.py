"""Format and normalize person names for display, citation and matching."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    concat_ws,
    element_at,
    get,
    initcap,
    lit,
    lower,
    regexp_replace,
    size,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
)
from pyspark.sql.types import StringType

from pubworks.functions.text import empty_as_null, trim, words


def strip_degrees(name: Column) -> Column:
    """Return the trimmed text before the first comma: `Ann Lee, MD` becomes `Ann Lee`."""
    return trim(substring_index(name, ",", 1))


def full_name(given_names: Column, last_name: Column) -> Column:
    """Join the given names and last name with a space; return null if either is null."""
    return concat(given_names, lit(" "), last_name)


def capitalize_words(name: Column) -> Column:
    """Capitalize each word and collapse whitespace: `MARY-JO  ANN` becomes `Mary-jo Ann`."""

    def capitalize(word: Column) -> Column:
        return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))

    return array_join(transform(words(name), capitalize), " ")


def short_name(name: Column) -> Column:
    """Keep only the first and last words; names with fewer than three words are unchanged."""
    parts = words(name)
    first_and_last = concat_ws(" ", get(parts, 0), element_at(parts, -1))
    return when(size(parts) >= 3, first_and_last).otherwise(name)


def spelling_key(name: Column) -> Column:
    """Build a match key by lowercasing the name and replacing punctuation with spaces."""
    return F.trim(lower(regexp_replace(name, r"[^\p{L}\p{N}_]", " ")))


def person_key(name: Column) -> Column:
    """Build a lowercase match key from the first and last words before any comma; null if none."""
    first_and_last = regexp_replace(strip_degrees(name), r"(?Us)\s(?:.*\s)?", " ")
    return empty_as_null(lower(first_and_last))


def citation_name(name: Column) -> Column:
    """The last word, a space and the other words' initials: `Ann Beth Lee, MD` gives `Lee AB`."""
    parts = words(strip_degrees(name))
    initials = transform(
        F.slice(parts, 1, size(parts) - 1), lambda word: word.substr(1, 1)
    )
    formatted = concat_ws(" ", element_at(parts, -1), array_join(initials, ""))
    return when(size(parts) > 0, formatted)


def clean_name(name: Column) -> Column:
    """Normalize a name to ASCII and strip degrees: `josé  a lee, MD` becomes `Jose A. Lee`."""
    ascii_name = regexp_replace(_normalize_nfkd(name), r"\P{ASCII}", "")
    normalized = substring_index(
        F.trim(regexp_replace(ascii_name, r"\s+", " ")), ",", 1
    )
    # No tabs remain, so use them as space placeholders while spaces mark letter runs for initcap.
    delimited = regexp_replace(translate(normalized, " ", "\t"), "[A-Za-z]+", " $0")
    capitalized = translate(initcap(delimited), "\t ", " ")
    return regexp_replace(capitalized, r"(?<!\w)[A-Z](?= [A-Z][a-z])", "$0.")


def _normalize_nfkd(text: Column) -> Column:
    """Apply Unicode NFKD normalization with a UDF, since Spark has no built-in for it."""

    @arrow_udf(StringType())
    def nfkd(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFKD")

    return nfkd(text)
