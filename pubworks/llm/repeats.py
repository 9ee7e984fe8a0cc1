"""Exact byte-level substring deduplication: remove passages that occur in an earlier document.

Implements Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), without a
corpus-wide suffix array. A window is a substring of the minimum match length.

1. Select an anchor substring in each window based only on its content, so identical windows get
   identical anchors. Adjacent windows usually share an anchor; such a run forms a segment.
2. Count the anchor fingerprints. A segment with a unique anchor cannot contain a duplicate.
3. Shuffle the remaining segments by anchor. Each task builds Burrows-Wheeler transforms of its
   segments and uses bounded interval expansion to find identical windows and their first document.
4. Send the windows that occur in an earlier document back to their own documents and remove them.

Documents are hash-partitioned into blocks once, and every stage reuses that shuffle. Data exchanged
between a block and an anchor bucket is batched into a message: a single row of arrays.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from pubworks.llm import burrows_wheeler
from pubworks.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    factorize,
    sliding_uint64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
    mix64,
)
from pubworks.llm.frames import ROW, group_round_robin, text_or_empty, unwrap, wrap

_NO_DOCUMENT = np.iinfo(np.int64).max
_WINDOWS_PER_STEP = 1 << 15
_TRANSFORM_BYTES = 1 << 17

_MESSAGE_KEY_SCHEMA = "block int, bucket int"
_COUNTS_SCHEMA = f"{_MESSAGE_KEY_SCHEMA}, anchor array<int>, n array<int>"
_SHARED_ANCHORS_SCHEMA = (
    f"{_MESSAGE_KEY_SCHEMA}, anchor array<int>, is_crowded array<boolean>"
)
_SEGMENTS_SCHEMA = (
    f"{_MESSAGE_KEY_SCHEMA}, anchor array<int>, doc_id array<long>, start array<int>, n_windows array<int>, "
    "text binary"
)
_REPEATS_SCHEMA = f"{_MESSAGE_KEY_SCHEMA}, start array<int>, n_windows array<int>"
_RESULT_SCHEMA = (
    "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
)


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 8 << 20,
    crowd: int = 20_000,
) -> DataFrame:
    """Remove every `min_length`-byte substring that also occurs under a smaller `doc_id`.

    Adds `n_bytes` (input size), `removed` (maximal `start`, `end` byte spans) and `kept` (remaining
    bytes). `text` is set to those bytes, with U+FFFD where a removal split a character. Null and
    empty texts become empty. Duplicates within a document or between rows with the same `doc_id`
    are retained; a null `doc_id` sorts last. Existing columns with an output name are overwritten.

    `block_bytes` controls task size. An anchor with more than `crowd` segments is treated as a hot
    key and spread across all tasks. Neither setting affects the result.
    """
    if not 10 <= min_length <= 1000:
        raise ValueError("min_length must lie from 10 to 1000")
    n_bytes = docs.agg(F.sum(octet_length(text_or_empty()) + 32)).first()[0] or 0
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_bytes / block_bytes), n_cores)
    stages = _DedupStages(min_length, n_blocks, crowd)

    def group_by(df: DataFrame, key: str):
        return group_round_robin(df, key, n_blocks)

    wrapped_df = wrap(
        docs,
        block=pmod(xxhash64("doc_id", text_or_empty()), lit(n_blocks)).cast("int"),
        doc_id=coalesce(col("doc_id").cast("long"), lit(_NO_DOCUMENT)),
        text=text_or_empty().cast("binary"),
    ).withColumn(ROW, col(ROW).withField("text", lit("")))
    blocks = group_by(wrapped_df, "block")

    counts_df = blocks.applyInArrow(
        lambda block: stages.count_anchors(block), _COUNTS_SCHEMA
    )
    shared_df = group_by(counts_df, "bucket").applyInArrow(
        lambda messages: stages.find_shared(messages), _SHARED_ANCHORS_SCHEMA
    )
    segments_df = blocks.cogroup(group_by(shared_df, "block")).applyInArrow(
        lambda block, messages: stages.send_segments(block, messages), _SEGMENTS_SCHEMA
    )
    repeats_df = group_by(segments_df, "bucket").applyInArrow(
        lambda messages: stages.find_repeats(messages), _REPEATS_SCHEMA
    )
    result_schema = StructType(
        [wrapped_df.schema[ROW], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    deduped_df = blocks.cogroup(group_by(repeats_df, "block")).applyInArrow(
        lambda block, messages: stages.cut_out(block, messages), result_schema
    )
    decoded_df = deduped_df.withColumn(
        "text", make_valid_utf8(col("kept").cast("string"))
    )
    return unwrap(decoded_df, "text", "n_bytes", "removed", "kept")


class _Block(NamedTuple):
    """A block's documents, sorted identically in every stage, and their concatenated texts."""

    docs: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Block":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(docs, *to_byte_buffers(docs["text"]))

    @property
    def number(self) -> int:
        return self.docs["block"][0].as_py()

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.docs["doc_id"].to_numpy()[self.rows_at(positions)]


@dataclass(frozen=True)
class _DedupStages:
    """Executor-side logic for each stage. The number of buckets equals the number of blocks."""

    min_length: int
    n_buckets: int
    crowd: int

    def count_anchors(self, docs: pa.Table) -> pa.Table:
        """Count the anchors in this block and emit the counts per bucket."""
        block = _Block.of(docs)
        anchors, counts = np.unique(self._segments(block)[2], return_counts=True)
        return _pack_messages(
            block.number, anchors >> 32, anchor=_to_int32(anchors), n=_to_int32(counts)
        )

    def find_shared(self, messages: pa.Table) -> pa.Table:
        """Emit, per block, the anchors in this bucket that occur more than once in the corpus."""
        anchors = _flatten_payload(messages, "anchor").to_numpy()
        blocks = _repeat_message_key(messages, "block")
        codes = factorize(pa.array(anchors))[0]
        totals = np.bincount(codes, _flatten_payload(messages, "n").to_numpy())[codes]
        shared = np.flatnonzero(totals > 1)
        bucket = messages["bucket"][0].as_py()
        is_hot = totals[shared] > self.crowd
        return _pack_messages(
            blocks[shared], bucket, anchor=anchors[shared], is_crowded=is_hot
        )

    def send_segments(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Route each segment with a shared anchor to that anchor's bucket.

        To avoid skew, segments with a hot anchor go to their block's own bucket. To match across
        blocks, each block's first document containing a window also sends it, keyed by its hash.
        """
        block = _Block.of(docs)
        starts, n_windows, anchors = self._segments(block)
        shared_hashes = _flatten_payload(messages, "anchor").to_numpy().view(np.uint32)
        match_idx = pc.index_in(
            anchors,
            pa.array(_repeat_message_key(messages, "bucket") << 32 | shared_hashes),
        )
        is_hot = np.asarray(
            _flatten_payload(messages, "is_crowded").take(match_idx.drop_null())
        )
        shared = np.flatnonzero(match_idx.is_valid())
        starts = starts[shared]
        n_windows = n_windows[shared]
        anchors = anchors[shared]
        buckets = np.where(is_hot, block.number, anchors >> 32)

        hot_idx = np.flatnonzero(is_hot)
        hot_idx = hot_idx[
            self._is_in_first_document(block, starts[hot_idx], n_windows[hot_idx])
        ]
        windows = concat_ranges(starts[hot_idx], n_windows[hot_idx])
        is_first = self._is_in_first_document(block, windows, np.ones_like(windows))
        windows = windows[is_first]
        segment_idx = np.repeat(hot_idx, n_windows[hot_idx])[is_first]
        window_buckets = self._fingerprints(block, windows, self.min_length) >> 32

        starts = np.r_[starts, windows]
        outgoing = _pack_messages(
            block.number,
            np.r_[buckets, window_buckets],
            anchor=_to_int32(np.r_[anchors, anchors[segment_idx]]),
            doc_id=block.doc_ids_at(starts),
            start=_to_int32(starts),
            n_windows=_to_int32(np.r_[n_windows, np.ones_like(windows)]),
        )
        return outgoing.append_column("text", self._packed_texts(block, outgoing))

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Emit, per block, the runs of windows in this bucket that occur in an earlier document."""
        codes, texts = factorize(self._unpacked_texts(messages))
        doc_ids = _flatten_payload(messages, "doc_id").to_numpy()
        min_doc_ids = np.full(len(texts), _NO_DOCUMENT)
        anchors = np.empty(len(texts), np.int32)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        anchors[codes] = _flatten_payload(messages, "anchor").to_numpy()

        # Segments with different anchors share no windows, so cache-sized transforms are enough.
        lengths = pc.binary_length(texts).to_numpy()
        n_windows = lengths - self.min_length + 1
        window_offsets = lengths_to_offsets(n_windows)
        owner_ids = np.empty(window_offsets[-1], np.int64)
        anchor_order = np.argsort(anchors)
        bounds = run_offsets(anchors[anchor_order])
        for chunk in chunk_slices(
            np.add.reduceat(lengths[anchor_order], bounds[:-1]), _TRANSFORM_BYTES
        ):
            indices = anchor_order[bounds[chunk.start] : bounds[chunk.stop]]
            chunk_owner_ids = self._first_owners(
                texts.take(indices), min_doc_ids[indices]
            )
            owner_ids[concat_ranges(window_offsets[indices], n_windows[indices])] = (
                chunk_owner_ids
            )

        n_windows = n_windows[codes]
        is_repeat = owner_ids[
            concat_ranges(window_offsets[codes], n_windows)
        ] < np.repeat(doc_ids, n_windows)
        global_starts = (
            _repeat_message_key(messages, "block") << 32
            | _flatten_payload(messages, "start").to_numpy()
        )
        positions = concat_ranges(global_starts, n_windows)[is_repeat]
        runs = run_offsets(positions - np.arange(len(positions)))
        run_starts = positions[runs[:-1]]
        bucket = messages["bucket"][0].as_py()
        return _pack_messages(
            run_starts >> 32,
            bucket,
            start=_to_int32(run_starts),
            n_windows=_to_int32(np.diff(runs)),
        )

    def cut_out(self, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge each document's duplicate windows into spans and remove them from its text."""
        block = _Block.of(docs)
        starts = _flatten_payload(messages, "start").to_numpy().astype(np.int64)
        ends = (
            starts
            + _flatten_payload(messages, "n_windows").to_numpy()
            + self.min_length
            - 1
        )
        starts, ends = np.sort(starts), np.sort(ends)
        rows = block.rows_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        rows = rows[is_boundary[:-1]]

        run_lengths = np.diff(
            np.r_[0, np.column_stack([starts, ends]).ravel(), len(block.data)]
        )
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        span_offsets = np.searchsorted(rows, np.arange(len(block.offsets)))
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        doc_starts = block.offsets[rows]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                ROW: block.docs[ROW],
                "n_bytes": np.diff(block.offsets),
                "removed": pa.ListArray.from_arrays(_to_int32(span_offsets), spans),
                "kept": from_byte_buffers(block.data[keep_mask], kept_offsets),
            }
        )

    @property
    def _reach(self) -> int:
        """Number of possible anchor offsets in a window, and so the maximum windows per segment."""
        return (self.min_length - 7) // 2

    def _segments(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each segment's start offset, window count and anchor fingerprint."""
        lengths = np.diff(block.offsets)
        n_windows = np.maximum(lengths - self.min_length + 1, 0)
        run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
        is_window = np.repeat(np.tile([True, False], len(lengths)), run_lengths)

        anchor_offsets = _anchor_offsets(block.data, self._reach)
        same_anchor = np.zeros(len(anchor_offsets) + 1, bool)
        same_anchor[1:-1] = (
            is_window[1:]
            & is_window[:-1]
            & (anchor_offsets[1:] == anchor_offsets[:-1] - 1)
        )
        starts = np.flatnonzero(is_window & ~same_anchor[:-1])
        last_windows = np.flatnonzero(is_window & ~same_anchor[1:])
        anchor_length = self.min_length - self._reach + 1
        anchors = self._fingerprints(
            block, starts + anchor_offsets[starts], anchor_length
        )
        return starts, last_windows - starts + 1, anchors

    def _fingerprints(
        self, block: _Block, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return `bucket << 32 | hash32`. Collisions add work but never affect correctness."""
        words64 = sliding_uint64(block.data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in (*range(0, length - 8, 8), length - 8):
            hashes = mix64(hashes ^ words64[starts + offset])
        return ((hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def _texts(
        self, block: _Block, starts: np.ndarray, n_windows: np.ndarray
    ) -> pa.Array:
        lengths = n_windows + self.min_length - 1
        max_length = self._reach + self.min_length
        padded = sliding_window_view(
            np.r_[block.data, np.zeros(max_length, np.uint8)], max_length
        )
        offsets = lengths_to_offsets(lengths)
        texts = np.empty(offsets[-1], np.uint8)
        for chunk in chunk_slices(lengths, _TRANSFORM_BYTES):
            mask = np.arange(max_length) < lengths[chunk, None]
            texts[offsets[chunk.start] : offsets[chunk.stop]] = padded[starts[chunk]][
                mask
            ]
        return from_byte_buffers(texts, offsets)

    def _packed_texts(self, block: _Block, messages: pa.Table) -> pa.Array:
        """Compress each message's segments into a zstd frame, half the shuffle codec's output."""
        starts, n_windows = (
            _flatten_payload(messages, name).to_numpy()
            for name in ("start", "n_windows")
        )
        data, offsets = to_byte_buffers(self._texts(block, starts, n_windows))
        bounds = offsets[messages["start"].combine_chunks().offsets]
        frames = [
            pa.compress(data[a:b], "zstd", asbytes=True) for a, b in pairwise(bounds)
        ]
        return pa.array(frames, pa.binary())

    def _unpacked_texts(self, messages: pa.Table) -> pa.Array:
        frames = pa.BufferReader(pa.py_buffer(to_byte_buffers(messages["text"])[0]))
        data = np.frombuffer(pa.CompressedInputStream(frames, "zstd").read(), np.uint8)
        lengths = (
            _flatten_payload(messages, "n_windows").to_numpy() + self.min_length - 1
        )
        return from_byte_buffers(data, lengths_to_offsets(lengths))

    def _is_in_first_document(
        self, block: _Block, starts: np.ndarray, n_windows: np.ndarray
    ) -> np.ndarray:
        """Flag segments with the lowest `doc_id` among identical ones. `starts` must be sorted."""
        codes = factorize(self._texts(block, starts, n_windows))[0]
        doc_ids = block.doc_ids_at(starts)
        return doc_ids == doc_ids[np.unique(codes, return_index=True)[1]][codes]

    def _first_owners(self, segments: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return each window's owner: the lowest `doc_id` among the segments that contain it."""
        text, offsets = to_byte_buffers(segments)
        n_windows = np.diff(offsets) - self.min_length + 1
        windows = concat_ranges(offsets[:-1], n_windows)
        # Suffixes that cross a segment boundary within `min_length` bytes have no owner.
        owner_ids = np.full(len(text) + 1, _NO_DOCUMENT)
        owner_ids[windows] = np.repeat(doc_ids, n_windows)

        suffix_array = burrows_wheeler.suffix_array(text)
        bwt = burrows_wheeler.transform(text, suffix_array)
        lcp = burrows_wheeler.lcp_array(bwt, self.min_length)
        group_starts = np.flatnonzero(lcp < self.min_length)
        min_doc_ids = np.minimum.reduceat(owner_ids[suffix_array], group_starts)
        owner_ids[suffix_array] = np.repeat(
            min_doc_ids, np.diff(group_starts, append=len(suffix_array))
        )
        return owner_ids[windows]


def _anchor_offsets(data: np.ndarray, n_offsets: int) -> np.ndarray:
    """Return the anchor's relative offset for the window starting at each byte.

    This is the position of the minimum hash among the window's first `2 * n_offsets` 8-byte
    substrings, modulo `n_offsets` (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    words64 = sliding_uint64(data)
    offsets = np.zeros(len(data), np.int16)
    width = 2 * n_offsets
    positions = np.arange(_WINDOWS_PER_STEP + width, dtype=np.uint32)
    for start in range(0, len(data) - width, _WINDOWS_PER_STEP):
        n_windows = min(_WINDOWS_PER_STEP, len(data) - width - start)
        hashes = words64[start : start + n_windows + width - 1] * np.uint64(
            0x9E3779B97F4A7C15
        )
        minima = (hashes >> 48).astype(np.uint32) << 16 | positions[: len(hashes)]
        covered = 1
        while step := min(covered, width - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        distances = (minima - positions[:n_windows]).astype(np.uint16)
        offsets[start : start + n_windows] = np.minimum(
            distances, distances - n_offsets
        )
    return offsets


def _to_int32(values: np.ndarray) -> np.ndarray:
    """Truncate to the low 32 bits."""
    return values.astype(np.int32)


def _pack_messages(
    blocks: np.ndarray | int,
    buckets: np.ndarray | int,
    **payload: np.ndarray | pa.Array,
) -> pa.Table:
    """Group items into one row per (block, bucket), with each `payload` field as an array."""
    keys = blocks << 32 | buckets
    order = np.argsort(keys, kind="stable")
    bounds = run_offsets(keys[order])
    unique_keys = keys[order[bounds[:-1]]]
    arrays = {
        name: pa.ListArray.from_arrays(_to_int32(bounds), values.take(order))
        for name, values in payload.items()
    }
    return pa.table(
        {
            "block": _to_int32(unique_keys >> 32),
            "bucket": _to_int32(unique_keys),
            **arrays,
        }
    )


def _flatten_payload(messages: pa.Table, name: str) -> pa.Array:
    return messages[name].combine_chunks().flatten()


def _repeat_message_key(messages: pa.Table, name: str) -> np.ndarray:
    """Repeat each message's `block` or `bucket` key once per payload item."""
    n_items = pc.list_value_length(messages.columns[2]).to_numpy()
    return np.repeat(messages[name].to_numpy().astype(np.int64), n_items)
