"""Join documents by the Jaccard similarity of their word shingles, with Bayesian pruning.

The method is BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012):

1. Identical texts are deduplicated, and each distinct text gets a MinHash signature.
2. Texts that match on a signature band share a bucket. Large buckets are split into tiles.
3. Within a tile, signatures are compared a few values at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold falls below the tolerance.
4. Only texts in a remaining candidate pair are fetched, and those pairs are verified on the words.

Pairs exist only inside a task, which outputs just a link count and one edge for each text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from pubworks.llm.batches import (
    to_byte_buffers,
    chunk_slices,
    concat_ranges,
    releasing_memory,
    rows_as_bytes,
    run_offsets,
    mix64,
    rebatch_by_key,
)
from pubworks.llm.frames import (
    join_to_texts,
    materialize_in_small_batches,
    text_or_empty,
    unwrap,
    wrap,
)
from pubworks.llm.shingles import ShingleSets, minhashes
from pubworks.operators.components import component_roots, merge_roots
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import task_count
from pubworks.workspace import materialize

# A text is paired with every other text in its tile, or only with those on the opposite side.
_BOTH_SIDES, _LEFT, _RIGHT = 0, 1, 2
_HASHES_PER_STEP = 32
_PAIRS_PER_STEP = 1 << 17
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose `n_words`-word shingle sets reach the Jaccard `threshold`.

    With the defaults, banding misses a pair exactly at the threshold with probability 3e-6, and
    pruning drops it about as rarely. More similar pairs are missed far less often. A lower
    threshold needs shorter bands. Each side of a tile is limited to roughly `tile_texts` texts
    and `tile_bytes` bytes of text.
    """

    threshold: float = 0.8
    n_words: int = 5
    n_bands: int = 32
    band_hashes: int = 5
    tolerance: float = 1e-6
    tile_texts: int = 1024
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must lie above 0 and at most at 1")
        if (1 - self.threshold**self.band_hashes) ** self.n_bands > 0.01:
            raise ValueError("These bands miss over 1% of the pairs at the threshold")

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return one row of MinHash values per text."""
        return minhashes(texts, self.n_words, self.n_bands * self.band_hashes)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket per signature and band: a hash of the band's index and values."""
        bands = signatures.reshape(len(signatures), self.n_bands, self.band_hashes)
        hashes = mix64(np.arange(1, self.n_bands + 1, dtype=np.uint64))
        for i in range(self.band_hashes):
            hashes = mix64(hashes + bands[:, :, i])
        return hashes.view(np.int64)


@lru_cache
def fewest_matches(n_compared: int, threshold: float, tolerance: float) -> int:
    """Return how many of `n_compared` MinHash values must match for a pair to stay a candidate.

    Under a uniform prior, `m` matches give a Beta(m + 1, n - m + 1) posterior on the similarity.
    Its mass above the threshold equals the probability of at most `m` successes in `n + 1` trials
    at that rate.
    """
    n = n_compared + 1
    pmf = (
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(n)
    )
    return min(sum(posterior < tolerance for posterior in accumulate(pmf)), n_compared)


def link_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` and `n_links` (the number of other similar rows) for each row.

    A class is a connected component of the similarity graph, identified by its smallest `doc_id`;
    a document without links forms a singleton class. Identical texts and duplicate rows are linked
    to each other, as are all texts without words, including nulls. A class with only null ids has
    a null `class_id`. Other columns are not read.
    """
    doc_digests, duplicates = _cluster_documents(docs, config)
    return lookup(doc_digests, duplicates, ["digest"]).select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per class, choosing the smallest `doc_id` and preserving all columns."""
    doc_digests, duplicates = _cluster_documents(docs, config)
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    members = lookup(doc_digests, duplicates, ["digest"], "inner").groupBy(
        "digest", "leads", "class_id"
    )
    canonical_counts = materialize(
        members.agg(count_if(is_canonical).alias("n_firsts"))
    )

    texts = wrap(docs, doc_id=col("doc_id").cast("long"), digest=_text_digest())
    joined = join_to_texts(texts, canonical_counts, ["digest"], 96)
    canonical = joined.filter(col("leads").isNull() | is_canonical)
    if canonical_counts.filter("n_firsts > 1").isEmpty():
        return unwrap(canonical)
    # Rows with the same id and text can only be deduplicated with a shuffle.
    is_tied = coalesce(col("n_firsts") > 1, lit(False))
    deduplicated = first_per_key(canonical.filter(is_tied), ["digest"], ["doc_id"])
    return unwrap(canonical.filter(~is_tied).unionByName(deduplicated))


def _text_digest() -> Column:
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return (`doc_id`, `digest`) for all rows, and one row per text with exact or near duplicates.

    The latter has `class_id`, `n_links` and `leads`, which flags the canonical text of each class.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        text_or_empty().alias("text"),
    )
    sketches = materialize_in_small_batches(_compute_signatures(texts, config))
    distinct = materialize(
        sketches.groupBy("digest", "n_bytes", "signature", "buckets").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
    )
    candidates = materialize(_prune_candidates(_assign_tiles(distinct, config), config))
    links = materialize_in_small_batches(
        _verify_candidates(_with_texts(candidates, texts), config)
    )
    return sketches.select("doc_id", "digest"), materialize(
        _build_classes(distinct, links)
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    @releasing_memory
    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures = config.signatures(batch["text"])
            row_offsets = np.arange(len(batch) + 1, dtype=np.int32)
            buckets = config.buckets(signatures).ravel()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": batch["digest"],
                    "n_bytes": np.diff(to_byte_buffers(batch["text"])[1]),
                    "signature": rows_as_bytes(signatures),
                    "buckets": pa.ListArray.from_arrays(
                        row_offsets * config.n_bands, buckets
                    ),
                }
            )

    schema = "doc_id long, digest binary, n_bytes long, signature binary, buckets array<long>"
    return texts.mapInArrow(compute_sketches, schema)


def _assign_tiles(distinct: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's tile assignments (`tile`, `side`, `band`) for the buckets it shares.

    Each bucket is split into slices, with one tile per slice and one per pair of slices.
    """
    entries = distinct.select(
        "digest", "n_bytes", posexplode("buckets").alias("band", "bucket")
    )
    load_factor = greatest(
        count("*") / config.tile_texts, F.sum("n_bytes") / config.tile_bytes
    )
    n_slices = when(count("*") > 1, least(ceil(load_factor), count("*")))
    shared_buckets = entries.groupBy("bucket").agg(n_slices.alias("n_slices")).dropna()
    members = lookup(entries.drop("n_bytes"), shared_buckets, ["bucket"], "inner")
    signatures = distinct.select("digest", "signature", "n_copies")
    with_signatures = lookup(members, signatures, ["digest"], "inner")

    own_slice = pmod(xxhash64("digest"), col("n_slices"))
    other_slice = col("other")
    side = (
        when(own_slice < other_slice, _LEFT)
        .when(own_slice > other_slice, _RIGHT)
        .otherwise(_BOTH_SIDES)
    )
    tile = xxhash64(
        "bucket", least(own_slice, other_slice), greatest(own_slice, other_slice)
    )
    replicated = with_signatures.withColumn(
        "other", explode(sequence(lit(0), col("n_slices") - 1))
    )
    return replicated.select(
        tile.alias("tile"),
        side.alias("side"),
        "band",
        "digest",
        "n_copies",
        "signature",
    )


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    partitioned = assignments.repartition(task_count(assignments.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "side", "digest")


def _prune_candidates(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the tile assignments that still have a candidate pair after comparing signatures."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _BATCH_BYTES):
            signatures = (
                to_byte_buffers(tiles["signature"])[0]
                .view(np.uint16)
                .reshape(len(tiles), -1)
            )
            is_paired = np.zeros(len(tiles), bool)
            for left, right in _candidate_pairs(tiles, signatures, config):
                is_paired[left] = is_paired[right] = True
            yield from tiles.drop_columns("signature").filter(is_paired).to_batches()

    return _partition_by_tile(assignments).mapInArrow(
        prune, assignments.drop("signature").schema
    )


def _with_texts(assignments: DataFrame, texts: DataFrame) -> DataFrame:
    """Join texts to their tile assignments, deduplicating so each assignment yields one row."""
    assignment_list = collect_list(struct("tile", "side", "band")).alias("seats")
    by_text = materialize(
        assignments.groupBy("digest", "n_copies").agg(assignment_list)
    )
    row_bytes = 96 + 40 * size("seats")
    joined = join_to_texts(
        texts.drop("doc_id"), by_text, ["digest"], row_bytes, matches_only=True
    )
    deduplicated = first_per_key(joined, ["digest"], ["n_copies"])
    return deduplicated.select("digest", "n_copies", "text", inline("seats"))


def _verify_candidates(assignments: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the tile-local `n_links` and component `root` per assignment with a verified link."""

    @releasing_memory
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", _BATCH_BYTES):
            texts = tiles["text"].combine_chunks()
            n_copies = tiles["n_copies"].to_numpy()
            shingles = ShingleSets(texts, _tile_numbers(tiles), config.n_words)
            n_links = np.zeros(len(tiles), np.int64)
            roots = np.arange(len(tiles))
            for left, right in _candidate_pairs(
                tiles, config.signatures(texts), config
            ):
                edges = np.stack([left, right])[
                    :, shingles.jaccard(left, right) >= config.threshold
                ]
                np.add.at(n_links, edges.ravel(), n_copies[edges[::-1].ravel()])
                roots = merge_roots(roots, edges)
            digests = tiles["digest"]
            links = pa.table(
                {"digest": digests, "root": digests.take(roots), "n_links": n_links}
            )
            yield from links.filter(n_links > 0).to_batches()

    return _partition_by_tile(assignments).mapInArrow(
        verify, "digest binary, root binary, n_links long"
    )


def _tile_numbers(tiles: pa.Table) -> np.ndarray:
    sizes = np.diff(run_offsets(tiles["tile"].to_numpy()))
    return np.repeat(np.arange(len(sizes)), sizes)


def _candidate_pairs(
    tiles: pa.Table, signatures: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate row pairs. A pair is emitted only for its first matching band."""
    sides = tiles["side"].to_numpy()
    bands = tiles["band"].to_numpy()
    tile_ids = _tile_numbers(tiles)
    rows = np.arange(len(tiles))
    buckets = config.buckets(signatures).T.copy()
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    right_starts = np.searchsorted(3 * tile_ids + sides, 3 * tile_ids + _RIGHT)
    candidate_starts = np.choose(sides, [rows + 1, right_starts, tile_ends])
    n_candidates = tile_ends - candidate_starts

    for chunk in chunk_slices(n_candidates, _PAIRS_PER_STEP):
        left = np.repeat(rows[chunk], n_candidates[chunk])
        right = concat_ranges(candidate_starts[chunk], n_candidates[chunk])
        for band in range(bands[chunk].max()):
            is_new_pair = (bands[left] <= band) | (
                buckets[band][left] != buckets[band][right]
            )
            left = left[is_new_pair]
            right = right[is_new_pair]
        n_matches = np.zeros(len(left), np.int64)
        for start in range(0, signatures.shape[1], _HASHES_PER_STEP):
            values = signatures[:, start : start + _HASHES_PER_STEP]
            n_matches += np.count_nonzero(values[left] == values[right], axis=1)
            n_compared = start + values.shape[1]
            min_matches = fewest_matches(n_compared, config.threshold, config.tolerance)
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        yield left, right


def _build_classes(distinct: DataFrame, links: DataFrame) -> DataFrame:
    """Return `class_id`, `n_links` and `leads` for each `digest` with exact or near duplicates."""
    roots = component_roots(links.select("digest", "root")).toDF("digest", "root")
    link_counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    with_counts = lookup(
        distinct.select("digest", "first_id", "n_copies"), link_counts, ["digest"]
    )
    n_links = coalesce("n_links", lit(0)) + col("n_copies") - 1
    duplicates = with_counts.withColumn("n_links", n_links).filter("n_links > 0")
    with_roots = lookup(duplicates, roots, ["digest"]).withColumn(
        "root", coalesce("root", "digest")
    )
    members = materialize(with_roots)

    sort_key = struct(col("first_id").isNull(), "first_id", "digest")
    canonical = members.groupBy("root").agg(F.min(sort_key).alias("leader"))
    return lookup(members, canonical, ["root"], "inner").select(
        "digest",
        col("leader.first_id").alias("class_id"),
        "n_links",
        (col("leader.digest") == col("digest")).alias("leads"),
    )
