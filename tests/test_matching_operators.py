"""Test the substring, similarity and connected component operators against brute-force results."""

import random
from itertools import accumulate

import pytest

from pubworks.operators import set_similarity
from pubworks.operators.components import component_roots
from pubworks.operators.edit_distance import nearest_within
from pubworks.operators.set_similarity import nearest_sets, similar_sets
from pubworks.operators.substring import substring_join
from pubworks.workspace import materialize
from tests import plain
from tests.building import make_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def random_text(rng: random.Random, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def random_token_sets(seed: int, n_sets: int) -> dict[int, set[str]]:
    rng = random.Random(seed)
    tokens = "abcdefghijklmnop"
    weights = range(16, 0, -1)
    samples = [rng.choices(tokens, weights, k=rng.randint(0, 9)) for _ in range(n_sets)]
    return dict(enumerate(map(set, [*samples, *[["a", "b", "c"]] * 12, ["lonely"]])))


def make_token_sets_df(spark, sets: dict[int, set[str]]):
    return make_df(
        spark,
        "id bigint, tokens array<string>",
        [(n, list(s)) for n, s in sets.items()],
    )


@pytest.mark.parametrize(
    "broadcast_characters", [0, 10_000], ids=["joins", "automaton"]
)
def test_substring_join_finds_every_occurrence(spark, broadcast_characters):
    rng = random.Random(1)
    texts = [random_text(rng, "ab𝒜\n", 70) for _ in range(40)] + ["a" * 40, None]
    patterns = [random_text(rng, "ab𝒜\n", 6) for _ in range(60)]
    patterns += [text[3:40] for text in texts[:5]] + [
        "a" * 24,
        "a" * 25,
        "a" * 30 + "b",
        None,
    ]

    result_df = substring_join(
        make_df(spark, "id int, text string", enumerate(texts)),
        ["id"],
        make_df(spark, "needle string", zip(patterns)),
        broadcast_characters,
    )
    expected = {
        (n, s)
        for n, text in enumerate(texts)
        for s in patterns
        if s and s in (text or "")
    }
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize(("max_edits", "long_above"), [(2, 32), (2, 6), (1, 0), (3, 7)])
def test_finds_nearest_text_within_edit_distance(spark, max_edits, long_above):
    rng = random.Random(2)
    texts = [random_text(rng, "abé𝒜", 11) for _ in range(250)]
    candidates = [random_text(rng, "abé𝒜", 11) for _ in range(250)]

    result_df = nearest_within(
        make_df(spark, "text string", zip([*texts, None])),
        make_df(spark, "candidate_id int, text string", enumerate([*candidates, None])),
        max_edits,
        long_above,
    )
    nearest = {
        text: min(
            (plain.edit_distance(text, other), n) for n, other in enumerate(candidates)
        )
        for text in texts
    }
    expected = [
        (text, n, edits) for text, (edits, n) in nearest.items() if edits <= max_edits
    ]
    assert sorted(result_df.collect()) == sorted(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_similar_sets_finds_all_pairs_meeting_threshold(spark, threshold):
    left = random_token_sets(3, 120)
    right = random_token_sets(4, 120)
    result_df = similar_sets(
        make_token_sets_df(spark, left), make_token_sets_df(spark, right), threshold
    )
    scored_pairs = [
        (a, b, plain.jaccard(left[a], right[b])) for a in left for b in right
    ]
    assert sorted(result_df.collect()) == [
        pair for pair in scored_pairs if pair[2] >= threshold
    ]


@pytest.mark.parametrize(("wide_above", "tile_sets"), [(16, 2048), (4, 20)])
@pytest.mark.parametrize("among_themselves", [True, False])
def test_nearest_sets_returns_exact_top_k(
    spark, among_themselves, wide_above, tile_sets
):
    sets = random_token_sets(5, 300)
    candidates = (
        sets
        if among_themselves
        else {-1 - n: s for n, s in random_token_sets(6, 200).items()}
    )
    right_df = None if among_themselves else make_token_sets_df(spark, candidates)
    nearest_df = nearest_sets(
        make_token_sets_df(spark, sets), right_df, 3, 0.25, wide_above, tile_sets
    )

    rows = nearest_df.orderBy("place").collect()
    assert all(
        row.similarity == plain.jaccard(sets[row.id], candidates[row.other_id])
        for row in rows
    )
    assert len(
        {(row.id, row.other_id) for row in rows if row.id != row.other_id}
    ) == len(rows)
    for set_id, tokens in sets.items():
        scores = sorted(
            plain.jaccard(tokens, candidates[n]) for n in candidates if n != set_id
        )
        top_scores = [score for score in scores[:-4:-1] if score >= 0.25]
        assert [row.similarity for row in rows if row.id == set_id] == top_scores


def test_nearest_sets_avoids_pairwise_comparison_of_near_duplicates(spark):
    shared_tokens = ", ".join(f"'k{n}'" for n in range(20))
    sets_df = spark.range(10_000).selectExpr(
        "id", f"array({shared_tokens}, string(id)) AS tokens"
    )
    counts_df = nearest_sets(sets_df, None, 2, 0.25).groupBy("similarity").count()
    assert counts_df.collect() == [(20 / 22, 20_000)]


@pytest.mark.parametrize(
    "n_tokens",
    [
        pytest.param(
            14, marks=pytest.mark.xfail(reason="the rows grow 5.2 times", strict=True)
        ),
        18,
    ],
)
def test_nearest_sets_intermediate_rows_scale_linearly(spark, monkeypatch, n_tokens):
    rng, row_counts = random.Random(7), []
    cum_weights = list(accumulate(1 / rank for rank in range(1, 3001)))
    verify = set_similarity._verified

    def sample_zipf_set() -> set[str]:
        tokens = set()
        while len(tokens) < n_tokens:
            tokens.update(map(str, rng.choices(range(3000), cum_weights=cum_weights)))
        return tokens

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts[-1] += materialized_df.count()
        return materialized_df

    monkeypatch.setattr(set_similarity, "materialize", materialize_and_count)
    monkeypatch.setattr(
        set_similarity,
        "_verified",
        lambda df, *args: verify(materialize_and_count(df), *args),
    )
    for n_sets in (1000, 4000):
        row_counts.append(0)
        nearest_sets(
            make_token_sets_df(spark, {n: sample_zipf_set() for n in range(n_sets)}),
            None,
            5,
            0.25,
        )
    assert row_counts[1] <= 5 * row_counts[0]


@pytest.mark.parametrize("chunk_edges", [1, 1000])
def test_component_roots_handles_chain_star_and_disconnected_graphs(spark, chunk_edges):
    rng = random.Random(6)
    chain = [f"é{n}" for n in rng.sample(range(1000), 120)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"{rng.choice('az')}{n}") for n in range(60)),
        *((f"i{rng.randrange(60)}", f"i{rng.randrange(60)}") for _ in range(35)),
        ("\uffff", "𝒜"),
        ("x\0a", "x\0b"),
    ]
    edges_df = make_df(
        spark, "a string, b string", [*edges, *edges[:9], ("x", None), ("y", "y")]
    )
    expected = [
        (node, root)
        for node, root in plain.find_component_roots(edges).items()
        if node != root
    ]
    assert sorted(component_roots(edges_df, chunk_edges).collect()) == sorted(expected)
