"""Filter documents by quality thresholds that compile into a single Spark projection.

The signals follow Rae et al., "Scaling Language Models" (2021), appendix A. Each is computed per
row with built-in functions, so there is no shuffle and no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pubworks.llm.expressions import let, words
from pubworks.llm.frames import ROW, text_or_empty, unwrap, wrap

# The most common function words in each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from have not",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y a los del se las por un para con no una su al lo es",
    "fr": "de la le et les des en un du une que est pour qui dans par pas sur au avec",
}


class Threshold(NamedTuple):
    """Inclusive `low` and `high` bounds for a quality `signal`. A null signal always passes."""

    signal: str
    low: float | None = None
    high: float | None = None


BASE_THRESHOLDS = (
    Threshold("n_words", low=50),
    Threshold("repeat_word_ratio", high=0.5),
)

THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("mean_word_length", low=3, high=12),
    Threshold("symbol_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.01),
    Threshold("upper_case_line_ratio", high=0.5),
    Threshold("dup_line_ratio", high=0.5),
    Threshold("bullet_line_ratio", high=0.9),
    Threshold("ellipsis_line_ratio", high=0.3),
)

COUNTS = (
    *(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_stop_words",
        "n_repeat_words",
        "n_lines",
    ),
    *(
        "n_dup_lines",
        "n_bullet_lines",
        "n_ellipsis_lines",
        "line_bytes",
        "upper_case_line_bytes",
    ),
)

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "upper_case_line_ratio": ("upper_case_line_bytes", "line_bytes"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

_SYMBOL = r"[#*$%&|<>]"
_SPACES = " \t\n\x0b\x0c\r"
_BULLETS = ("- ", "* ", "• ", "– ", "· ")
_WINDOW = 3


def evaluate_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` columns, `failed` (out-of-range signals, in threshold order) and `kept`.

    A threshold may reference any of `COUNTS` or `RATIOS`. Null or empty text has zero counts and
    null ratios, so it fails only on length. Stop words from all listed languages are counted; if a
    `lang` column holds an unlisted language, `n_stop_words` is null and its rule is skipped.
    Duplicate rows get identical results, and existing columns with an output name are overwritten.
    """
    unknown = {rule.signal for rule in thresholds} - {*COUNTS, *RATIOS}
    if unknown:
        raise ValueError(f"Unknown quality signals: {', '.join(sorted(unknown))}")
    language = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    has_stop_words = language.isNull() | language.isin(*stop_words)
    vocabulary = sorted(
        {word for word_list in stop_words.values() for word in word_list.split()}
    )

    def with_failed_signals(counts: Column) -> Column:
        failures = [
            when(_violates_threshold(rule, counts), rule.signal) for rule in thresholds
        ]
        return counts.withField(
            "failed", array_compact(array(*failures).cast("array<string>"))
        )

    metrics = let(
        _compute_counts(text_or_empty(), vocabulary, has_stop_words),
        with_failed_signals,
    )
    metrics_df = wrap(docs, verdict=metrics).select(ROW, "verdict.*")
    return unwrap(
        metrics_df.withColumn("kept", size("failed") == 0), *COUNTS, "failed", "kept"
    )


def drop_low_quality(
    docs: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns unchanged."""
    input_cols = {name: col(name) for name in ("text", "lang") if name in docs.columns}
    wrapped_df = wrap(docs, **input_cols)
    return unwrap(evaluate_quality(wrapped_df, thresholds).filter("kept"))


def _violates_threshold(rule: Threshold, counts: Column) -> Column:
    if rule.signal in RATIOS:
        value = try_divide(*(counts[name] for name in RATIOS[rule.signal]))
    else:
        value = counts[rule.signal]
    return (value < lit(rule.low)) | (value > lit(rule.high))


def _compute_counts(
    text: Column, stop_words: Sequence[str], has_stop_words: Column
) -> Column:
    """Return a struct of the `COUNTS`. Blank lines are ignored."""
    variants = [
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    ]

    def build_counts(tokens: Column, lines: Column) -> Column:
        def filter_lines(predicate) -> Column:
            return F.filter(lines, lambda line: predicate(btrim(line, lit(_SPACES))))

        n_stop_words = size(F.filter(tokens, lambda word: word.isin(variants)))
        counts = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_stop_words": when(has_stop_words, n_stop_words),
            "n_repeat_words": _words_in_repeated_windows(tokens),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                filter_lines(lambda line: line.substr(1, 2).isin(*_BULLETS))
            ),
            "n_ellipsis_lines": size(filter_lines(_ends_with_ellipsis)),
            "line_bytes": octet_length(concat_ws("", lines)),
            "upper_case_line_bytes": octet_length(
                concat_ws("", filter_lines(_is_upper_case))
            ),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in COUNTS))

    non_blank = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(_SPACES)) != ""
    )
    return let(
        words(text),
        lambda tokens: let(non_blank, lambda lines: build_counts(tokens, lines)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _is_upper_case(line: Column) -> Column:
    return ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}")


def _words_in_repeated_windows(tokens: Column) -> Column:
    """Count the word positions covered by duplicate n-grams, sorting to find the duplicates."""
    starts = sequence(lit(0), size(tokens) - _WINDOW)

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (ngram.words == before.words) | (ngram.words == after.words)

        duplicates = F.filter(sorted_ngrams, is_duplicate)
        positions = transform(
            duplicates, lambda x: sequence(x.start, x.start + _WINDOW - 1)
        )
        return size(array_distinct(flatten(positions)))

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    return (
        when(size(tokens) <= _WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(tokens) - _WINDOW + 1, 0)
        .otherwise(
            let(sort_array(transform(starts, to_ngram_struct)), count_covered_words)
        )
    )
