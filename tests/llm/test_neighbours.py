"""Test nearest-neighbour search against exact pairwise cosine similarity."""

import math

import numpy as np
import pytest

from pubworks.llm.neighbours import build_index, search
from pubworks.llm.queries import load, nearest_neighbours
from tests.building import make_df, values
from tests.llm.corpora import write_data_dir


def make_embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def assert_recall(result_df, vectors: np.ndarray, query_ids, k: int) -> None:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -2)
    rows = values(result_df, "query_id", "rank", "vec_id", "score", by="query_id rank")
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert all(
        score == pytest.approx(similarities[q, v], abs=1e-12) for q, _, v, score in rows
    )
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = {(q, v) for q in query_ids for v in np.argsort(-similarities[q])[:k]}
    assert len(ground_truth & {(q, v) for q, _, v, _ in rows}) >= 0.97 * len(
        ground_truth
    )


def test_recall_on_generated_embeddings(spark, tables):
    vectors = np.array(
        values(load(spark, tables("sf0.1"), "embeddings"), "embedding", by="vec_id")
    )
    result_df = nearest_neighbours(spark, tables("sf0.1"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert_recall(result_df, vectors, range(0, len(vectors), 50), k=5)


@pytest.mark.parametrize("dimension", [3, 203])
def test_recall_on_off_centre_clusters_across_multiple_blocks(spark, dimension):
    rng = np.random.default_rng(1)
    centres = 3 + rng.normal(size=(6, dimension))
    vectors = centres[rng.integers(6, size=900)] + rng.normal(size=(900, dimension)) / 2
    df = make_embeddings(spark, list(enumerate(vectors.tolist())))
    result_df = search(build_index(df), df, k=3, block_bytes=2500 * (dimension + 8))
    assert_recall(result_df, vectors, range(900), k=3)


def test_ignores_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(50 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (0, [3.0, 4.0]),
        (1, [-3e300, -4e300]),
        (2, [4e-300, 3e-300]),
        (2, [4e-300, 3e-300]),
    ]
    rows += [(None, [3.0, 4.0]), (3, [3.0, 4.0, 0.0]), (400, [1.0])]
    result_df = nearest_neighbours(
        spark, write_data_dir(tmp_path, embeddings=make_embeddings(spark, rows))
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score", by="rank") == [
        (0, 1, 2, pytest.approx(0.96)),
        (0, 2, 1, pytest.approx(-1)),
    ]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = make_embeddings(spark, [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(3000)])
    result_df = search(build_index(df), df.filter("vec_id IN (1, 2000)"), k=3)
    assert values(result_df, "vec_id", by="query_id rank") == [0, 2, 3, 0, 1, 2]
