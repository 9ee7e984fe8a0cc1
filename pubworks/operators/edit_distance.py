"""Exact nearest-neighbour matching by edit distance, using only equi-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    xxhash64,
)

from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import repartition_evenly
from pubworks.workspace import materialize


def nearest_within(
    texts: DataFrame, candidates: DataFrame, max_edits: int, length_cutoff: int = 32
) -> DataFrame:
    """Return (`text`, `candidate_id`, `n_edits`) for each distinct text's nearest candidate.

    Texts with no candidate within `max_edits` are dropped. `candidates` has `candidate_id` and
    `text`; ties go to the lowest id. Exact matches are joined first. The remaining texts are joined
    on signatures that any two texts within `max_edits` must share: deletion variants or, for
    candidates longer than `length_cutoff`, whole segments.
    """
    targets = (
        candidates.dropna()
        .groupBy("text")
        .agg(F.min("candidate_id").alias("candidate_id"))
    )
    targets = materialize(targets)
    joined = materialize(
        lookup(texts.select("text").dropna().distinct(), targets, ["text"])
    )
    exact_matches = joined.filter("candidate_id IS NOT NULL").withColumn(
        "n_edits", lit(0)
    )

    length = F.length("text")
    unmatched = repartition_evenly(joined.filter("candidate_id IS NULL").select("text"))
    probes = _deletion_signatures(
        unmatched.filter(length <= length_cutoff + max_edits), max_edits
    ).unionByName(
        _segments(
            unmatched.filter(length > length_cutoff - max_edits),
            max_edits,
            slack=max_edits,
        )
    )
    targets = repartition_evenly(targets)
    index = _deletion_signatures(
        targets.filter(length <= length_cutoff), max_edits
    ).unionByName(_segments(targets.filter(length > length_cutoff), max_edits, slack=0))
    # Force a sort-merge join: Spark underestimates the exploded signatures and might broadcast them.
    pairs = probes.join(
        index.withColumnRenamed("text", "candidate").hint("merge"), "signature"
    )
    distances = pairs.select(
        "text",
        "candidate_id",
        levenshtein("text", "candidate", max_edits).alias("n_edits"),
    )
    nearest = first_per_key(
        distances.filter("n_edits >= 0"), ["text"], ["n_edits", "candidate_id"]
    )
    return exact_matches.unionByName(nearest)


def _deletion_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    """Generate a `signature` for each way to delete up to `max_edits` characters, left to right."""
    variants = df.withColumns({"variant": col("text"), "cut": lit(1)})
    for _ in range(max_edits):
        variants = variants.withColumn(
            "cut", expr("explode(sequence(cut, length(variant) + 1))")
        )
        variants = variants.withColumn("variant", overlay("variant", lit(""), "cut", 1))
    return variants.select(*df.columns, xxhash64("variant").alias("signature"))


def _segments(df: DataFrame, max_edits: int, slack: int) -> DataFrame:
    """Generate a `signature` for each of a text's `max_edits` + 1 segments.

    By the pigeonhole principle, at least one segment is unchanged by the edits. Signatures cover
    every candidate length and segment offset within `slack` characters of the text's own.
    """
    n_segments = max_edits + 1

    def explode_range(first: int, last: int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    def segment_offset(segment: Column) -> Column:
        return floor(segment * candidate_length / n_segments).cast("int")

    candidate_length = F.length("text") + col("growth")
    segment = col("segment")
    start = segment_offset(segment) + col("shift") + 1
    segment_text = substr(
        "text", start, segment_offset(segment + 1) - segment_offset(segment)
    )
    return (
        df.withColumn("growth", explode_range(-slack, slack))
        .withColumn("shift", explode_range(-slack, slack))
        .withColumn("segment", explode_range(0, max_edits))
        .filter(start > 0)
        .select(
            *df.columns,
            xxhash64(candidate_length, segment, segment_text).alias("signature")
        )
    )
