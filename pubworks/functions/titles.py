"""Assemble and repair the titles and abstracts of publications."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    when,
)

from pubworks.functions.encoding import repair_cp1252_misreading, convert_if_non_ascii
from pubworks.functions.text import replace_each, trim

# Mojibake from UTF-8 decoded as Mac Roman, mapped to plain replacements.
MAC_ROMAN_TO_PLAIN = {
    "Œ±": "α",
    "Œ≤": "β",
    "Œº": "μ",
    "Œî": "Δ",
    "‚Äò": "'",
    "‚Äô": "'",
    "‚Äú": '"',
    "‚Äù": '"',
    "‚Äì": "-",
}

# Mojibake from curly quotes decoded as Mac Roman, mapped to the original quotes.
MAC_ROMAN_TO_CURLY = {"‚Äô": "’", "‚Äú": "“", "‚Äù": "”"}


def title_with_subtitle(title: Column, subtitle: Column) -> Column:
    """Trim both parts and join them as `Title: Subtitle`. Omit a null, blank or `nan` subtitle."""
    subtitle = trim(subtitle)
    suffix = when(subtitle.rlike(r"(?is)\A(?!nan\z)."), concat(lit(": "), subtitle))
    return concat(trim(title), suffix.otherwise(""))


def repair_title(title: Column) -> Column:
    """Repair mojibake, replace curly quotes with straight quotes and strip trailing periods."""
    decoded = replace_each(repair_cp1252_misreading(title), MAC_ROMAN_TO_PLAIN)
    normalized = translate(decoded, "‘’“”", "''\"\"")
    return rtrim(convert_if_non_ascii(title, normalized), lit("."))


def fix_punctuation(title: Column) -> Column:
    """Repair curly-quote mojibake and unwrap `<sup>` tags that contain only digits."""
    restored = replace_each(title, MAC_ROMAN_TO_CURLY)
    return regexp_replace(restored, r"<sup>(\p{Nd}+)</sup>", "$1")


def series_name(title: Column) -> Column:
    """Return the grouping key for serial articles: the lowercase title before its first colon."""
    return lower(trim(substring_index(title, ":", 1)))


def strip_leading_symbols(abstract: Column) -> Column:
    """Remove everything before the first letter, digit or underscore, such as copyright signs."""
    return regexp_replace(abstract, r"\A[^\p{L}\p{N}_]+", "")
