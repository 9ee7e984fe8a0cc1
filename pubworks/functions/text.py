"""Text primitives. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    split,
    transform,
)

# Every code point with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Common English words that say nothing about a text's subject.
STOP_WORDS = (
    "about after among an and as at but by for from how in is no not of on or the these to under "
    "was we were with"
).split()


def trim(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def or_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def empty_as_null(text: Column) -> Column:
    """Replace the empty string with null."""
    return nullif(text, lit(""))


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def words(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def word_count(text: Column) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return size(words(or_empty(text)))


def content_words(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Extract lowercase alphanumeric tokens of length 2 or more, in order, without stop words."""
    tokens = regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]{2,}"), 0)
    return F.filter(
        tokens, lambda token: ~token.isin([word.lower() for word in stop_words])
    )


def fold(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces."""
    return lower(F.trim(regexp_replace(text, r"(?! \p{L})[^\p{L}\p{Nd}]+", " ")))


def word_set(text: Column) -> Column:
    """Return the sorted, distinct words of the text after normalizing it with `fold`."""
    return sort_array(array_distinct(array_remove(split(fold(text), " "), "")))


def split_and_trim(text: Column, separator: str) -> Column:
    """Split on the regex `separator`, trim each token and drop empty tokens."""
    return array_remove(transform(split(text, separator), trim), "")


def replace_each(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def hash_texts(*texts: Column) -> Column:
    """Hash text columns to a SHA-256 key to avoid shuffling long values. Null counts as empty."""
    prefixed = [
        concat_ws(":", octet_length(text), text) for text in map(or_empty, texts)
    ]
    return sha2(concat(*prefixed), 256)
