"""Clean titles locally with a model trained on stored LLM replies.

Titles are split into segments at periods and colons. Naive Bayes over the shapes of a segment and
its neighbours learns which segments the replies drop, such as `Lee A.` or `2019;15`. The remaining
words use their most common spelling in the replies, falling back to the replies' usual casing.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    endswith,
    explode,
    get,
    initcap,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from pubworks.functions.encoding import cp1252_as_latin1
from pubworks.functions.text import empty_as_null, fold, trim, word_set, words
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import repartition_evenly
from pubworks.plans.enrichment import TITLE, is_success
from pubworks.workspace import materialize

# Split on a lookahead so that each segment keeps its leading delimiter.
_SEGMENT_START = r"(?U)(?=[.:](?:\s|\z))"


class TitleCleaner(NamedTuple):
    """A trained title-cleaning model, stored as two DataFrames."""

    trait_weights: DataFrame
    spellings: DataFrame


def build_training_examples(replies: DataFrame) -> DataFrame:
    """Return each `title` that the LLM has cleaned, with its first successful `reply`."""
    successful = replies.filter((col("task") == TITLE) & is_success()).dropna(
        subset="title"
    )
    return successful.groupBy("title").agg(
        trim(min_by("reply", "reply_id")).alias("reply")
    )


def train(examples: DataFrame) -> TitleCleaner:
    """Train a cleaner on pairs of a distinct `title` and its cleaned `reply`."""
    examples = materialize(repartition_evenly(examples))
    segment_words = word_set(col("segment"))
    n_retained = size(array_intersect(segment_words, word_set(col("reply"))))
    is_kept = when(
        size(segment_words) > 0, 2 * n_retained > size(segment_words)
    ).otherwise(endswith("reply", "segment"))
    labelled = _segments(examples).select(is_kept.alias("kept"), "traits")
    counts = (
        labelled.select("kept", explode("traits").alias("trait"))
        .groupBy("trait")
        .agg(
            count_if("kept").alias("n_kept"), count_if(~col("kept")).alias("n_dropped")
        )
    )
    weights = counts.selectExpr(
        "trait", "ln((n_kept + 0.5) / (n_dropped + 0.5)) AS weight"
    )

    reply_words = examples.select(explode(words(col("reply"))).alias("spelling"))
    variants = (
        reply_words.groupBy("spelling")
        .count()
        .withColumn("key", _word_key(col("spelling")))
    )
    spellings = first_per_key(variants, ["key"], [desc("count"), "spelling"])
    return TitleCleaner(materialize(weights), materialize(spellings))


def clean(cleaner: TitleCleaner, df: DataFrame) -> DataFrame:
    """Add `predicted_title`, falling back to the trimmed title if cleaning leaves it empty."""
    titles = repartition_evenly(df.select("title").dropna().distinct())
    features = _segments(titles).withColumn("trait", explode("traits"))
    weighted = lookup(features, cleaner.trait_weights, ["trait"])
    scores = weighted.groupBy("title", "position", "segment").agg(
        F.sum("weight").alias("score")
    )
    filtered = (
        scores.filter("score IS NULL OR score >= 0")
        .groupBy("title")
        .agg(
            regexp_replace(_concat_by_position("segment", ""), r"\A[.:]", "").alias(
                "kept"
            )
        )
    )

    spelling = col("spelling")
    is_capitalized = (spelling != lower(spelling)).cast("int")
    usually_capitalized = cleaner.spellings.agg(avg(is_capitalized) > 0.5).scalar()
    tokens = filtered.select(
        "title", posexplode(words(col("kept"))).alias("position", "word")
    )
    with_spellings = lookup(
        tokens.withColumn("key", _word_key(col("word"))), cleaner.spellings, ["key"]
    )
    word = coalesce(spelling, when(usually_capitalized, initcap("word")), "word")
    cleaned = (
        with_spellings.withColumn("word", word)
        .groupBy("title")
        .agg(_concat_by_position("word", " ").alias("predicted_title"))
    )
    predicted = coalesce(empty_as_null(col("predicted_title")), trim(col("title")))
    return lookup(df, cleaned, ["title"]).withColumn("predicted_title", predicted)


def _segments(titles: DataFrame) -> DataFrame:
    """Explode titles into one row per `segment`, with its `position` and features (`traits`)."""

    def to_shape(segment: Column) -> Column:
        for pattern, symbol in (
            (r"\p{L}{2,}(?:[ '’-]\p{L}{2,})*+", "word"),
            (r"\p{Nd}+", "9"),
        ):
            segment = regexp_replace(segment, pattern, symbol)
        return regexp_replace(segment, r"(?<!\p{L})\p{L}(?!\p{L})", "A")

    def shape_at(offset: int) -> Column:
        return concat_ws(" ", lit(f"shape{offset:+}"), get("shapes", position + offset))

    position = col("position")
    tokens = split(fold(col("segment")), " ")
    length = concat_ws(" ", lit("length"), least(size(tokens), lit(7)))
    features = array(
        shape_at(0),
        concat_ws(" ", shape_at(0), shape_at(-1)),
        concat_ws(" ", shape_at(0), shape_at(1)),
        concat_ws(" ", length, shape_at(1)),
    )
    segmented = titles.withColumn("segments", split(trim(col("title")), _SEGMENT_START))
    with_shapes = segmented.withColumn("shapes", transform("segments", to_shape))
    exploded = with_shapes.select(
        "*", posexplode("segments").alias("position", "segment")
    )
    return exploded.withColumn("traits", features).drop("segments", "shapes")


def _word_key(word: Column) -> Column:
    """Build a join key that ignores case and characters a Windows-1252 export turns into `?`."""
    return cp1252_as_latin1(lower(word))


def _concat_by_position(name: str, separator: str) -> Column:
    return array_join(
        sort_array(collect_list(struct("position", name)))[name], separator
    )
