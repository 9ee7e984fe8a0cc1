"""Test joining results back to texts and limiting the size of Arrow batches sent to Python."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from pubworks.llm import frames
from pubworks.llm.frames import (
    BATCH_SETTING,
    TEXT_BATCH_BYTES,
    materialize_in_small_batches,
)
from tests.building import make_df, session_settings

JOIN_STRATEGIES = {
    "broadcast": {},
    "filter": {"BROADCAST_BYTES": -1},
    "overfull filter": {"BROADCAST_BYTES": -1, "FILTER_WORDS": 1},
    "shuffle": {"BROADCAST_BYTES": -1, "FILTER_KEYS": 0},
}


@pytest.mark.parametrize("matches_only", [False, True])
@pytest.mark.parametrize("way", JOIN_STRATEGIES)
def test_all_join_strategies_return_same_rows(spark, monkeypatch, way, matches_only):
    for name, value in JOIN_STRATEGIES[way].items():
        monkeypatch.setattr(frames, name, value)
    keys = [*range(90), 3, 3, 4, None]
    notes = {key: f"on {key}" for key in [*range(0, 120, 3), None]}
    texts_df = make_df(spark, "key long, text string", [(key, "text") for key in keys])
    notes_df = make_df(spark, "key long, note string", notes.items())
    joined_df = frames.join_to_texts(texts_df, notes_df, ["key"], 64, matches_only)
    expected = [
        (key, "text", notes.get(key))
        for key in keys
        if key in notes or not matches_only
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


@pytest.mark.parametrize(
    ("keys_per_word", "most_false"),
    [(4, 0.01), (frames.FILTER_KEYS // frames.FILTER_WORDS, 1 / 3)],
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, keys_per_word, most_false
):
    monkeypatch.setattr(frames, "FILTER_WORDS", 1000)
    n_keys = 1000 * keys_per_word
    n_unmatched = 100_000
    df = spark.range(-n_unmatched, n_keys)
    candidates_df, rejected_df = frames.split_by_bloom_filter(
        df, spark.range(n_keys), ["id"]
    )
    assert rejected_df.filter("id >= 0").isEmpty()
    assert (
        candidates_df.count() - n_keys
        == n_unmatched - rejected_df.count()
        < most_false * n_unmatched
    )


@pytest.mark.parametrize(
    ("n_texts", "text_bytes"), [(1000, 10_000), (3, 2 * TEXT_BATCH_BYTES)]
)
def test_limits_arrow_batch_size_without_truncating_texts(spark, n_texts, text_bytes):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"n_bytes": [sum(map(len, batch["text"].to_pylist()))]}
            )

    texts_df = spark.range(0, n_texts, 1, 1).selectExpr(
        f"rpad(string(id), {text_bytes}) AS text"
    )
    sizes_df = materialize_in_small_batches(
        texts_df.mapInArrow(measure_batch_sizes, "n_bytes long")
    )
    sizes = [row.n_bytes for row in sizes_df.collect()]
    assert sum(sizes) == n_texts * text_bytes
    assert max(sizes) < TEXT_BATCH_BYTES + text_bytes


def test_restores_session_batch_limit_after_failure(spark):
    with session_settings(spark, {BATCH_SETTING: "7m"}):
        with pytest.raises(AnalysisException):
            materialize_in_small_batches(spark.range(1).select("id", "id"))
        assert spark.conf.get(BATCH_SETTING) == "7m"
