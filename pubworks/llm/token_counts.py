"""Count tokens with a two-tier map-side lookup, without shuffling texts or pre-tokens.

The first tier is a small broadcast hash table with the token counts of the corpus's most frequent
pre-tokens, probed one batch at a time. Misses fall back to the second tier: a per-worker cache
backed by the tokenizer. The table only affects performance; the counts are always exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pubworks.llm.batches import (
    keep_first_bytes,
    to_byte_buffers,
    sliding_uint64,
    mix64,
    text_chunk_slices,
)
from pubworks.llm.frames import text_or_empty, unwrap, wrap
from pubworks.llm.tokenizer import Tokenizer
from pubworks.workspace import materialize

_MAX_KEY_BYTES = 15
_SLOTS_PER_ENTRY = 4
_CHUNK_BYTES = 2 << 20
_SUMMARIES_PER_MERGE = 64
_SUMMARY_SCHEMA = "pre_token binary, n long"


@dataclass(frozen=True)
class LengthTable:
    """Hash table from pre-token to token count. Each 17-byte slot stores the full key."""

    heads: np.ndarray
    tails: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(cls, pre_tokens: pa.Array, tokenizer: Tokenizer) -> "LengthTable":
        """Build a table from short pre-tokens, keeping the first one on a hash collision."""
        data, offsets = to_byte_buffers(pre_tokens)
        heads, tails = _pack_keys(data, offsets[:-1], offsets[1:])
        n_slots = 1 << (_SLOTS_PER_ENTRY * len(pre_tokens) - 1).bit_length()
        table = cls(*np.zeros((2, n_slots), np.uint64), np.zeros(n_slots, np.uint8))
        slots, first_indices = np.unique(table._slots(heads, tails), return_index=True)
        table.heads[slots], table.tails[slots] = (
            heads[first_indices],
            tails[first_indices],
        )
        table.n_tokens[slots] = _encoded_lengths(
            pre_tokens.take(first_indices), tokenizer
        )
        return table

    def probe(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-pre-token counts and the indices of misses, whose counts are invalid."""
        heads, tails = _pack_keys(data, starts, ends)
        slots = self._slots(heads, tails)
        is_miss = (self.heads[slots] != heads) | (self.tails[slots] != tails)
        return self.n_tokens[slots].astype(np.int64), np.flatnonzero(is_miss)

    def _slots(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        return mix64(heads + 31 * tails).view(np.int64) & (len(self.heads) - 1)


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, table: LengthTable | None = None
) -> DataFrame:
    """Add `n_tokens`, the number of tokens in `text`, without adding special tokens.

    If `table` is omitted, it is built in an extra pass over `docs`; reuse one to skip that pass.
    Null or empty text has 0 tokens. Only `text` is read, duplicate rows get the same count, and an
    existing `n_tokens` column is overwritten.
    """
    table_bc = docs.sparkSession.sparkContext.broadcast(
        table or build_length_table(docs, tokenizer)
    )

    def count_chunk_tokens(texts: pa.Array) -> np.ndarray:
        pre_tokens = tokenizer.splitter.split(texts)
        lengths, misses = table_bc.value.probe(
            pre_tokens.data, pre_tokens.starts, pre_tokens.ends
        )
        lengths[misses] = _encoded_lengths(pre_tokens.column(misses), tokenizer)
        return np.add.reduceat(lengths, pre_tokens.offsets[:-1])

    @arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for chunk_slice in text_chunk_slices(texts, _CHUNK_BYTES):
            counts[chunk_slice] = count_chunk_tokens(texts[chunk_slice])
        return pa.array(counts)

    return unwrap(wrap(docs, n_tokens=count_tokens_udf(text_or_empty())), "n_tokens")


def build_length_table(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = 65_536
) -> LengthTable:
    """Build a lookup table of up to `capacity` frequent pre-tokens in `docs` (4.5 MB by default).

    Each task reduces its texts to a Misra-Gries summary. The materialized summaries are tree-merged
    using narrow transformations, and only the final summary is collected to the driver.
    """

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch[0], _CHUNK_BYTES):
                spans = tokenizer.splitter.split(batch[0][chunk_slice])
                counts = spans.column(
                    spans.ends - spans.starts <= _MAX_KEY_BYTES
                ).value_counts()
                yield pa.record_batch(counts.flatten(), ["pre_token", "n"])

    texts = docs.select(text_or_empty().alias("text"))
    summaries = materialize(
        texts.mapInArrow(
            lambda batches: _summarize(count_pre_tokens(batches), capacity),
            _SUMMARY_SCHEMA,
        )
    )
    while (n_entries := summaries.count()) > capacity:
        coalesced = summaries.coalesce(
            math.ceil(n_entries / capacity / _SUMMARIES_PER_MERGE)
        )
        summaries = materialize(
            coalesced.mapInArrow(
                lambda batches: _summarize(batches, capacity), _SUMMARY_SCHEMA
            )
        )
    heavy_hitters = summaries.toArrow().sort_by([("n", "descending")])
    return LengthTable.of(heavy_hitters["pre_token"].combine_chunks(), tokenizer)


def _summarize(
    count_batches: Iterable[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Merge batches of counts into a Misra-Gries summary of at most `capacity` entries."""
    summary = []
    for batch in count_batches:
        grouped = pa.Table.from_batches([*summary, batch]).group_by(
            "pre_token", use_threads=False
        )
        sums = grouped.aggregate([("n", "sum")])
        counts = sums["n_sum"].to_numpy()
        if len(counts) > capacity:
            counts = counts - np.partition(counts, -capacity - 1)[-capacity - 1]
        decremented = pa.table([sums["pre_token"], counts], schema=batch.schema)
        summary = decremented.filter(counts > 0).to_batches()
    yield from summary


def _pack_keys(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each pre-token's first 15 bytes and length into two uint64s, never both zero."""
    windows = sliding_uint64(data)
    lengths = ends - starts
    length_tags = (np.minimum(lengths, _MAX_KEY_BYTES + 1) + 1).astype(np.uint64) << 56
    tails = keep_first_bytes(
        windows[starts + 8], np.minimum(lengths, _MAX_KEY_BYTES) - 8
    )
    return keep_first_bytes(windows[starts], lengths), tails | length_tags


def _encoded_lengths(pre_tokens: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    return pc.binary_length(tokenizer.encode(pre_tokens)).to_numpy() // 4
