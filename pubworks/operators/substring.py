"""Join texts to the needles they contain, in time linear in the texts."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    contains,
    explode,
    explode_outer,
    left,
    lit,
    pandas_udf,
    regexp_extract_all,
    substring,
)
from pyspark.sql.types import ArrayType, StringType

from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import repartition_evenly

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

# An automaton over this many characters takes about 100 MB on each Python worker.
BROADCAST_CHARACTERS = 2_000_000

_ANCHOR_LENGTH = 3
_PREFIX_LENGTH = 24


def substring_join(
    texts: DataFrame,
    ids: Sequence[str],
    needles: DataFrame,
    broadcast_characters: int = BROADCAST_CHARACTERS,
) -> DataFrame:
    """One row (`ids`, `needle`) for each distinct non-empty `needle` that occurs in a `text`.

    `ids` must be unique and not null. Matching is exact and ignores word boundaries. Needles
    whose measured size is within `broadcast_characters` are broadcast as an Aho-Corasick
    automaton, and the texts are not shuffled. Any larger set is matched by equi-joins.
    """
    needles = needles.select("needle").where(col("needle") != "")
    texts = texts.select(*ids, "text").where(col("text").isNotNull())
    n_characters = needles.agg(F.sum(F.length("needle"))).first()[0]
    if ahocorasick and n_characters and n_characters <= broadcast_characters:
        return _match_by_automaton(texts, ids, needles)
    return _match_by_joins(texts, ids, needles.distinct())


def _match_by_automaton(
    texts: DataFrame, ids: Sequence[str], needles: DataFrame
) -> DataFrame:
    automaton = ahocorasick.Automaton()
    for needle in needles.toArrow().column("needle").to_pylist():
        automaton.add_word(needle, needle)
    automaton.make_automaton()
    shared = texts.sparkSession.sparkContext.broadcast(automaton)

    @pandas_udf(ArrayType(StringType()))
    def find_needles(batch: pd.Series) -> pd.Series:
        matches = shared.value.iter
        return batch.map(lambda text: sorted({needle for _, needle in matches(text)}))

    # An inner explode would get a size filter pushed below it and so search each text twice.
    found = texts.select(*ids, explode_outer(find_needles("text")).alias("needle"))
    return found.where(col("needle").isNotNull())


def _match_by_joins(
    texts: DataFrame, ids: Sequence[str], needles: DataFrame
) -> DataFrame:
    """Try, at each position of a text, only the needle lengths that its next letters allow."""
    headed = needles.withColumn("head", substring("needle", 1, _PREFIX_LENGTH))
    lengths = headed.groupBy(substring("head", 1, _ANCHOR_LENGTH).alias("anchor")).agg(
        collect_set(F.length("head")).alias("lengths")
    )
    every_window = regexp_extract_all(
        "text", lit(f"(?s)(?=(.{{1,{_PREFIX_LENGTH}}}))."), 1
    )
    anchors = [
        substring("window", 1, length) for length in range(1, _ANCHOR_LENGTH + 1)
    ]
    windows = (
        repartition_evenly(texts)
        .select(*ids, explode(every_window).alias("window"))
        .withColumn("anchor", explode(array_distinct(array(*anchors))))
    )
    heads = (
        lookup(windows, lengths, ["anchor"])
        .select(*ids, "window", explode("lengths").alias("length"))
        .select(*ids, left("window", "length").alias("head"))
        .distinct()
    )
    found = lookup(heads, headed, ["head"], "inner").select(*ids, "needle")
    is_whole = F.length("needle") <= _PREFIX_LENGTH
    confirmed = lookup(found.where(~is_whole), texts, ids).where(
        contains("text", "needle")
    )
    return found.where(is_whole).unionByName(confirmed.drop("text"))
