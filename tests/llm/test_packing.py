"""Test sequence packing via a tokenizer library round trip, and the local search in isolation."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pubworks.llm.bins import best_fit_decreasing, improve_by_swaps
from pubworks.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from pubworks.llm.queries import PACKING_TOKENIZER, sequence_packing
from tests.building import values
from tests.llm.corpora import make_documents, generate_text


@pytest.fixture(scope="module")
def ids_of():
    path = os.path.join(os.environ["TOKENIZER_DIR"], PACKING_TOKENIZER)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: np.array(
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
    )


def sorted_bin_sizes(bins, sizes) -> list[int]:
    return sorted(sum(sizes[item] for item in items) for items in bins)


def test_chunks_match_reference_tokenizer_and_minimize_sequence_count(
    spark, corpus, ids_of
):
    data_dir, texts = corpus("a " * 4095, "a " * 4096, generate_text(1, 9000))
    rows = sequence_packing(spark, data_dir).orderBy("sequence_id", "offset").collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in enumerate(map(ids_of, texts))
        for start in range(0, len(ids), 4096)
    ]
    assert (
        sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows)
        == expected
    )

    sequence_lengths = Counter()
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) == -(-sequence_lengths.total() // 4096)


def test_documents_round_trip_through_sharded_packing(spark, word_tokenizer, ids_of):
    texts = [generate_text(seed, 1 + seed % 14) for seed in range(300)]
    chunks_df = chunk_documents(
        make_documents(spark, texts * 2, ids=[*range(300)] * 2), word_tokenizer, 96, 1
    )
    sequences_df = assemble_sequences(pack_chunks(chunks_df, 96, shard_pieces=100))
    doc_counts = Counter()
    for ids, doc_ids, lengths in values(
        sequences_df, "ids", "doc_ids", "lengths", by="sequence_id"
    ):
        assert ids == b"".join(ids_of(texts[doc_id]).tobytes() for doc_id in doc_ids)
        assert len(ids) == 4 * sum(lengths) <= 4 * 96
        doc_counts.update(doc_ids)
    assert doc_counts == dict.fromkeys(range(300), 2)


@pytest.mark.parametrize(
    ("contents", "expected"),
    [
        pytest.param([[6], [4]], [10], id="move"),
        pytest.param([[6, 3], [4, 4]], [7, 10], id="one for one"),
        pytest.param([[3, 3, 3], [7]], [6, 10], id="two for one"),
    ],
)
def test_local_search_applies_each_swap_type(contents, expected):
    sizes = [size for items in contents for size in items]
    item_ids = iter(range(len(sizes)))
    bins = [[next(item_ids) for _ in items] for items in contents]
    assert sorted_bin_sizes(improve_by_swaps(bins, sizes, 10), sizes) == expected


def test_swaps_use_fewer_bins_than_best_fit():
    rng = random.Random(1)
    sizes = [rng.randint(800, 1700) for _ in range(3000)]
    initial_bins = best_fit_decreasing(sizes, 4096)
    lower_bound = sum(sizes) / 4096
    assert (
        len(initial_bins) > 1.04 * lower_bound
        and len(improve_by_swaps(initial_bins, sizes, 4096)) < 1.015 * lower_bound
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_and_never_decrease_sum_of_squared_loads(sizes):
    initial_bins = best_fit_decreasing(sizes, 30)
    bins = improve_by_swaps(initial_bins, sizes, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < load <= 30 for load in sorted_bin_sizes(bins, sizes))
    assert (
        np.square(sorted_bin_sizes(bins, sizes)).sum()
        >= np.square(sorted_bin_sizes(initial_bins, sizes)).sum()
    )
