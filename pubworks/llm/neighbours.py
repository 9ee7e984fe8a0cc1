"""Approximate nearest neighbour search by cosine similarity, using one-bit quantization.

This uses the estimator of Gao and Long, "RaBitQ" (2024). A unit vector's residual from the centroid
is randomly rotated, and only the signs are kept. With two correction scalars, those bits give an
unbiased estimate of any inner product and a bound on its error. A vector is scored exactly only if
that bound shows it could be among the nearest neighbours.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from pubworks.llm.batches import (
    to_byte_buffers,
    factorize,
    chunk_slices,
    concat_ranges,
    rows_as_bytes,
    run_offsets,
)
from pubworks.llm.frames import group_round_robin
from pubworks.operators.dedupe import top_per_key
from pubworks.operators.partitioning import task_count
from pubworks.workspace import materialize

_CODES_SCHEMA = (
    "vec_id long, dimension int, vector array<double>, "
    "bits binary, scale float, error float, centre_product float"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Lookup table from a code byte to the eight signs it encodes.
_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * np.float32(2) - 1
)
_CELLS_PER_STEP = 1 << 19
_SEEDS_PER_NEIGHBOUR = 4
_ROUNDING_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """Encodes vectors in at least `min_bits`, relative to the mean unit vector per dimension."""

    centres: dict[int, np.ndarray]
    min_bits: int
    seed: int

    def rotated_offsets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Subtract the centroid from unit vectors and rotate the residuals into the code space."""
        dimension = unit_vectors.shape[1]
        n_bits = 8 * math.ceil(max(dimension, self.min_bits) / 8)
        return (unit_vectors - self.centres[dimension]) @ _rotation(
            dimension, n_bits, self.seed
        )

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array | np.ndarray]:
        """Return packed `bits`, `scale`, `error` per unit of query norm, and `centre_product`."""
        unit_vectors = _l2_normalize(vectors)
        centroid = self.centres[vectors.shape[1]]
        residuals = self.rotated_offsets(unit_vectors)
        n_bits = residuals.shape[1]
        squared_norms = np.square(residuals).sum(axis=1)
        scales = squared_norms / np.maximum(np.abs(residuals).sum(axis=1), 1e-300)
        errors = np.sqrt(
            np.maximum(n_bits * scales**2 - squared_norms, 0) / (n_bits - 1)
        )
        return {
            "bits": rows_as_bytes(np.packbits(residuals > 0, axis=1)),
            "scale": scales.astype(np.float32),
            "error": errors.astype(np.float32),
            "centre_product": ((unit_vectors - centroid) @ centroid).astype(np.float32),
        }


@dataclass(frozen=True)
class VectorIndex:
    """Materialized `codes`, one row per valid vector, and the quantizer that produced them."""

    codes: DataFrame
    quantizer: Quantizer


def build_index(vectors: DataFrame, min_bits: int = 128, seed: int = 0) -> VectorIndex:
    """Encode each row's `embedding`, keyed by `vec_id`, with at least one bit per dimension.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Other columns are not read.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    sums = valid_vectors.mapInArrow(
        _sum_unit_vectors, "dimension int, place long, total double, n long"
    )
    means = sums.groupBy("dimension", "place").agg(F.sum("total") / F.sum("n"))
    centroids = {}
    for dimension, position, mean in means.collect():
        # Round off differences caused by summation order, so that reruns produce the same codes.
        centroids.setdefault(dimension, np.zeros(dimension))[position] = round(mean, 4)
    quantizer = Quantizer(centroids, min_bits, seed)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            input_columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                input_columns | quantizer.encode(_to_scaled_matrix(batch))
            )

    return VectorIndex(
        materialize(valid_vectors.mapInArrow(encode, _CODES_SCHEMA)), quantizer
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    confidence: float = 2.5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return the top `k` per query: `query_id`, 1-based `rank`, `vec_id` and exact cosine `score`.

    Queries have the same columns and validity rules as indexed rows. Candidates have the query's
    dimension and a different id; ties go to the smaller id, and duplicate rows count once.
    `confidence` is the error bound in standard deviations: at 2.5, a true neighbour is missed less
    than 1% of the time.

    Both sides are hash-partitioned into blocks of about `block_bytes`, and each query block is
    paired with each code block. Task size is bounded regardless of table size or duplicate vectors.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    codes = index.codes
    quantizer = index.quantizer
    queries = materialize(_filter_valid_vectors(queries))
    n_query_blocks = _n_blocks(queries, block_bytes)
    min_code_blocks = math.ceil(spark.sparkContext.defaultParallelism / n_query_blocks)
    n_code_blocks = max(_n_blocks(codes, block_bytes), min_code_blocks)
    n_tasks = min(n_code_blocks * n_query_blocks, task_count(spark))

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(xxhash64("vec_id", "vector"), lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n_blocks - 1)))

    def group_by_tile(rows: DataFrame, code_block: Column, query_block: Column):
        with_blocks = rows.withColumn("code_block", code_block).withColumn(
            "query_block", query_block
        )
        tile = col("code_block") * n_query_blocks + col("query_block")
        with_tile = with_blocks.select(*rows.columns, tile.alias("tile"))
        with_task = with_tile.withColumn("task", (col("tile") % n_tasks).cast("int"))
        return group_round_robin(with_task, "task", n_tasks, "tile", "dimension")

    def search_tile(tile_codes: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if not (len(tile_codes) and len(tile_queries)):
            return _RESULT_SCHEMA.empty_table()
        scanner = _Scanner(
            _limit_duplicate_vectors(tile_codes, k + 1), quantizer, k, confidence
        )
        chunks = chunk_slices(
            np.full(len(tile_queries), len(tile_codes)), _CELLS_PER_STEP
        )
        return pa.concat_tables(
            scanner.nearest(tile_queries[chunk]) for chunk in chunks
        )

    cogrouped = group_by_tile(
        codes, hash_to_block(n_code_blocks), explode_blocks(n_query_blocks)
    ).cogroup(
        group_by_tile(
            queries, explode_blocks(n_code_blocks), hash_to_block(n_query_blocks)
        )
    )
    candidates = cogrouped.applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    top_k = top_per_key(
        candidates.distinct(), ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


class _Scanner:
    """Searches one block of codes."""

    def __init__(
        self, codes: pa.Table, quantizer: Quantizer, k: int, confidence: float
    ):
        self._quantizer, self._k = quantizer, k
        self._ids = codes["vec_id"].to_numpy()
        self._vectors = _to_scaled_matrix(codes)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._bytes = to_byte_buffers(codes["bits"])[0].reshape(len(codes), -1).T.copy()
        self._scales = codes["scale"].to_numpy()[:, None]
        self._errors = codes["error"].to_numpy()[:, None] * np.float32(confidence)
        self._centre_products = codes["centre_product"].to_numpy()[:, None]

    def nearest(self, queries: pa.Table) -> pa.Table:
        """Return the `k` nearest neighbours in this block for each query."""
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(queries)
        bounds = np.ascontiguousarray(self._upper_bounds(_l2_normalize(vectors)).T)
        is_not_self = query_ids[:, None] != self._ids
        bounds[~is_not_self] = -np.inf

        # Score the candidates with the highest bounds exactly to get a pruning threshold per query.
        thresholds = np.full(len(queries), -np.inf)
        if (n_seeds := _SEEDS_PER_NEIGHBOUR * self._k) < len(self._ids):
            seed_rows = np.argpartition(bounds, -n_seeds)[:, -n_seeds:].ravel()
            query_rows = np.repeat(np.arange(len(queries)), n_seeds)
            scores = self._cosines(vectors, query_rows, seed_rows)
            scores[~is_not_self[query_rows, seed_rows]] = -np.inf
            thresholds = np.sort(scores.reshape(-1, n_seeds))[:, -self._k]

        query_rows, code_rows = np.nonzero(
            is_not_self & (bounds >= thresholds[:, None] - _ROUNDING_TOLERANCE)
        )
        scores = self._cosines(vectors, query_rows, code_rows)
        ranked = np.lexsort([self._ids[code_rows], -scores, query_rows])
        top_k = ranked[concat_ranges(0, np.diff(run_offsets(query_rows))) < self._k]
        return pa.table(
            [query_ids[query_rows], self._ids[code_rows], scores], schema=_RESULT_SCHEMA
        ).take(top_k)

    def _upper_bounds(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return estimate plus error bound per code and query, using one lookup per code byte."""
        residuals = self._quantizer.rotated_offsets(unit_vectors).astype(np.float32)
        products = np.zeros((len(self._ids), len(unit_vectors)), np.float32)
        for i, values in enumerate(self._bytes):
            products += (_SIGNS @ residuals[:, 8 * i : 8 * i + 8].T).take(
                values, axis=0
            )
        query_centroid_products = (
            unit_vectors @ self._quantizer.centres[unit_vectors.shape[1]]
        ).astype(np.float32)
        estimates = (
            products * self._scales + self._centre_products + query_centroid_products
        )
        return estimates + self._errors * np.linalg.norm(residuals, axis=1)

    def _cosines(
        self, queries: np.ndarray, query_rows: np.ndarray, code_rows: np.ndarray
    ) -> np.ndarray:
        products = np.zeros(len(code_rows))
        for chunk in chunk_slices(
            np.full(len(code_rows), queries.shape[1]), _CELLS_PER_STEP
        ):
            products[chunk] = (
                queries[query_rows[chunk]] * self._vectors[code_rows[chunk]]
            ).sum(axis=1)
        return products / (
            np.linalg.norm(queries, axis=1)[query_rows] * self._norms[code_rows]
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"),
        size("embedding").alias("dimension"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    is_not_zero = exists("vector", lambda component: component != 0)
    return rows.filter(col("vec_id").isNotNull() & is_finite & is_not_zero)


def _n_blocks(rows: DataFrame, block_bytes: int) -> int:
    n_components = rows.agg(F.sum(col("dimension") + 8)).first()[0] or 1
    return math.ceil(8 * n_components / block_bytes)


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimension in batch["dimension"].unique():
            yield batch.filter(pc.equal(batch["dimension"], dimension))


def _sum_unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _split_by_dimension(batches):
        totals = _l2_normalize(_to_scaled_matrix(batch)).sum(axis=0)
        yield pa.record_batch(
            {
                "dimension": np.full(len(totals), len(totals), np.int32),
                "place": np.arange(len(totals)),
                "total": totals,
                "n": np.full(len(totals), len(batch)),
            }
        )


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the vectors, each scaled by a power of two to avoid overflow and preserve cosines."""
    vectors = pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _limit_duplicate_vectors(codes: pa.Table, max_copies: int) -> pa.Table:
    """Keep the `max_copies` smallest ids per distinct vector, since ties go to the smaller id."""
    group_ids = factorize(rows_as_bytes(_to_scaled_matrix(codes)))[0]
    keys = np.column_stack([group_ids, codes["vec_id"].to_numpy()])
    keys, rows = np.unique(keys, axis=0, return_index=True)
    return codes.take(
        rows[concat_ranges(0, np.diff(run_offsets(keys[:, 0]))) < max_copies]
    )


@lru_cache(maxsize=8)
def _rotation(dimension: int, n_bits: int, seed: int) -> np.ndarray:
    """Return a row-orthonormal matrix that randomly rotates vectors zero-padded to `n_bits`."""
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, dimension))
    )[0].T
