"""Test the similarity join against a brute-force pairwise comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pubworks.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    fewest_matches,
    link_near_duplicates,
)
from pubworks.llm.queries import near_duplicate_classes
from pubworks.llm.shingles import minhashes
from tests.building import values
from tests.llm.corpora import make_documents, replace_random_words, generate_text


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    n_common = len(a & b)
    return n_common / (len(a) + len(b) - n_common)


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    """Return the cluster ID and number of near-duplicate links for each text."""
    shingle_sets, cluster_ids, n_links = (
        list(map(shingles, texts)),
        list(range(len(texts))),
        Counter(),
    )
    for a, b in combinations(range(len(texts)), 2):
        if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8:
            n_links.update([a, b])
            if cluster_ids[a] != cluster_ids[b]:
                low, high = sorted([cluster_ids[a], cluster_ids[b]])
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return [
        (cluster_id, n_links[doc_id]) for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def test_clusters_and_links_match_brute_force(spark, corpus):
    words = generate_text(1, 400).split()
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 9)]
    at_threshold = [
        " ".join(words[300 : 304 + n_shingles]) for n_shingles in (50, 40, 39, 31)
    ]
    variants = [
        replace_random_words(generate_text(2, 150), 1 + seed % 5, seed)
        for seed in range(40)
    ]
    data_dir, texts = corpus(
        *chain, *at_threshold, *variants, *variants[:9], "two\twords", "ONE"
    )
    actual = values(
        near_duplicate_classes(spark, data_dir), "class_id", "n_links", by="doc_id"
    )
    assert actual == brute_force_clusters(texts)


def test_tiling_large_buckets_preserves_all_links(spark, many_partitions):
    passage = generate_text(3, 100)
    texts = [
        replace_random_words(passage, 1 + seed % 2, seed) for seed in range(120)
    ] + [passage] * 150
    texts += [f"{passage} {generate_text(seed, 30)}" for seed in range(10, 130)]
    linked_df = link_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(tile_texts=16)
    )
    assert values(
        linked_df, "class_id", "n_links", by="doc_id"
    ) == brute_force_clusters(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    a = generate_text(1, 200)
    b = generate_text(2, 200)
    texts = [
        replace_random_words(a, 1, 1),
        a,
        a,
        a,
        b,
        replace_random_words(b, 1, 1),
        generate_text(3),
        generate_text(3),
        None,
        "",
    ]
    docs_df = make_documents(spark, texts, ids=[5, 2, 2, None, 8, 8, None, None, 4, 3])
    assert values(drop_near_duplicates(docs_df), "doc_id", by="doc_id") == [
        None,
        2,
        3,
        8,
    ]


def test_minhash_agreement_estimates_jaccard_similarity():
    for seed in range(20):
        texts = [
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), 1 + seed, seed),
        ]
        signature_a, signature_b = minhashes(pa.array(texts), 5, 1600)
        assert np.mean(signature_a == signature_b) == pytest.approx(
            jaccard(*map(shingles, texts)), abs=0.05
        )


@pytest.mark.parametrize("n_compared", [32, 96, 160])
def test_pruning_starts_when_posterior_falls_below_tolerance(n_compared):
    def posterior(n_matches: int) -> float:
        grid = np.linspace(0, 1, 200_001)
        likelihood = grid**n_matches * (1 - grid) ** (n_compared - n_matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    min_matches = fewest_matches(n_compared, 0.8, 1e-6)
    assert posterior(min_matches - 1) < 1e-6 <= posterior(min_matches)


def test_rejects_lsh_bands_with_insufficient_recall():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(threshold=0.5)
