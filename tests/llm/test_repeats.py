"""Test repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pubworks.llm.burrows_wheeler import lcp_array, suffix_array, transform
from pubworks.llm.queries import repeated_passages
from pubworks.llm.repeats import remove_repeats
from tests.building import values
from tests.llm.corpora import make_documents, replace_random_words, generate_text


def reference_remove_repeats(
    texts: list[str], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes of each text. Texts must be ordered by id."""
    seen_windows, results = set(), []
    for data in map(str.encode, texts):
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                mask[start : start + length] = b"x" * length
        seen_windows.update(windows)
        remaining = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(([run.span() for run in re.finditer(b"x+", mask)], remaining))
    return results


def assert_matches_reference(spark, texts: list[str], length: int, **options) -> None:
    deduplicated_df = remove_repeats(make_documents(spark, texts), length, **options)
    actual = values(deduplicated_df, "removed", "kept", by="doc_id")
    assert actual == reference_remove_repeats(texts, length)


@settings(max_examples=300, deadline=None)
@given(
    text=st.lists(st.sampled_from([b"\0", b"a", b"ab" * 9, b"\xff"])).map(b"".join),
    limit=st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    starts = suffix_array(data)
    suffixes = [text[start:] for start in starts]
    assert suffixes == sorted(text[start:] for start in range(len(text) + 1))
    lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    actual = lcp_array(transform(data, starts), limit)
    assert actual.tolist() == [min(length, limit) for length in lengths]


def test_digests_match_reference(spark, corpus):
    a = "".join(f"{n:03}" for n in range(60))
    b = "é" * 40
    split_passage = [a[:30], a[30:60], a[:60]]
    boundary_cases = [a[100:149] + "!", a[100:150], "?" + a[100:150]]
    data_dir, texts = corpus(
        *split_passage, *boundary_cases, a[:50] + a[100:150], b, b + "è"
    )
    expected = [
        (
            n,
            len(text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            digest,
        )
        for n, (text, (spans, remaining)) in enumerate(
            zip(texts, reference_remove_repeats(texts, 50))
        )
        for digest in [hashlib.sha256(remaining).hexdigest()]
    ]
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == expected


@pytest.mark.parametrize(("length", "crowd"), [(10, 20_000), (13, 2), (50, 3), (64, 1)])
def test_matches_reference_with_skewed_anchors_and_small_blocks(spark, length, crowd):
    rng = random.Random(length)
    passage = generate_text(1, 40)
    texts = [
        "".join(rng.choices("ab", [9, 1], k=rng.randrange(300))) for _ in range(60)
    ]
    texts += [
        f"{generate_text(seed, 9)} {replace_random_words(passage, seed % 2, seed)} {seed}"
        for seed in range(90)
    ]
    texts += [passage] * 50
    rng.shuffle(texts)
    assert_matches_reference(spark, texts, length, block_bytes=6000, crowd=crowd)


def test_handles_very_long_and_repetitive_texts(spark):
    long_text = generate_text(1, 60_000)
    assert_matches_reference(
        spark,
        [
            long_text,
            "-" * 300_000,
            replace_random_words(long_text, 500, 1),
            "ab" * 200 + "-" * 99_999,
        ],
        50,
    )


def test_deduplicates_only_against_smaller_ids(spark):
    a, b = generate_text(1, 20), generate_text(2, 20)
    docs_df = make_documents(spark, [a + a, a, a, b, b], ids=[-4, -4, None, None, None])
    actual = [row.text for row in remove_repeats(docs_df).collect()]
    assert sorted(actual) == sorted([a + a, a, "", b, b])
