"""MinHash signatures and exact Jaccard similarity over the word shingles of a batch of texts.

Words are split on ASCII whitespace and are case-sensitive. A text shorter than the shingle size
produces a single shingle containing all of its words.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from pubworks.llm.batches import (
    slice_bytes,
    keep_first_bytes,
    to_byte_buffers,
    factorize,
    sliding_uint64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    rows_as_bytes,
    run_offsets,
    mix64,
    text_chunk_slices,
)

_CACHE_BYTES = 1 << 19
_CELLS_PER_STEP = 1 << 19


def minhashes(texts: pa.Array, n_words: int, n_hashes: int) -> np.ndarray:
    """Return a MinHash signature for each text, as a row of 16-bit values."""
    signatures = np.empty((n_hashes, len(texts)), np.uint32)
    for chunk in text_chunk_slices(texts, _CACHE_BYTES):
        data, starts, ends, word_counts = _split_words(texts[chunk])
        padded, shingle_starts, n_shingles = _pad_short_texts(
            _word_hashes(data, starts, ends), word_counts, n_words
        )
        hashes = padded[: len(padded) - n_words + 1]
        for step in range(1, n_words):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + padded[step : step + len(hashes)]
            )
        shingles = mix64(hashes[shingle_starts]).astype(np.uint32) | 1
        offsets = lengths_to_offsets(n_shingles)[:-1]
        permuted = np.empty_like(shingles)
        for row, multiplier in zip(signatures, _multipliers(n_hashes)):
            row[chunk] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), offsets
            )
    return np.ascontiguousarray(mix64(signatures.T.astype(np.uint64)), np.uint16)


class ShingleSets:
    """Exact shingle sets for texts arranged in contiguous `groups`, numbered from 0.

    Shingles are compared by their words rather than by hash. Each text is stored as a bitset with
    one bit per shingle that occurs in more than one text of its group.
    """

    def __init__(self, texts: pa.Array, groups: np.ndarray, n_words: int):
        data, starts, ends, word_counts = _split_words(texts)
        word_ids = factorize(slice_bytes(data, starts, ends))[0] + 1
        padded, shingle_starts, n_shingles = _pad_short_texts(
            word_ids, word_counts, n_words
        )
        rows = np.repeat(np.arange(len(texts)), n_shingles)
        windows = sliding_window_view(padded, n_words)[shingle_starts]
        keys = np.column_stack([groups[rows].astype(np.int32), windows])
        shingles = factorize(rows_as_bytes(keys))[0]
        pairs = np.sort(shingles.astype(np.int64) << 32 | rows)
        pairs = pairs[run_offsets(pairs)[:-1]]
        shingles, rows = pairs >> 32, pairs & 0xFFFFFFFF
        self._sizes = np.bincount(rows, minlength=len(texts))

        # Shingle ids are assigned in order of first appearance, so each group's ids are contiguous.
        bounds = run_offsets(shingles)
        is_shared = np.diff(bounds) > 1
        n_columns = np.bincount(
            groups[rows[bounds[:-1][is_shared]]], minlength=groups[-1] + 1
        )
        rows = rows[is_shared[shingles]]
        shingles = shingles[is_shared[shingles]]
        columns = (
            lengths_to_offsets(is_shared)[shingles]
            - lengths_to_offsets(n_columns)[groups[rows]]
        )
        self._widths = (n_columns // 64 + 1)[groups]
        self._offsets = lengths_to_offsets(self._widths)
        self._bits = np.zeros(self._offsets[-1], np.uint64)
        cells = self._offsets[rows] + columns // 64
        np.add.at(self._bits, cells, np.uint64(1) << (columns % 64).astype(np.uint64))

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each pair. Both texts must be in the same group."""
        n_common = np.zeros(len(left), np.int64)
        for chunk in chunk_slices(self._widths[left], _CELLS_PER_STEP):
            widths = self._widths[left[chunk]]
            a, b = (
                self._bits[concat_ranges(self._offsets[side[chunk]], widths)]
                for side in (left, right)
            )
            counts = np.bitwise_count(a & b).astype(np.int64)
            n_common[chunk] = np.add.reduceat(counts, lengths_to_offsets(widths)[:-1])
        return n_common / (self._sizes[left] + self._sizes[right] - n_common)


def _split_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, the word start and end offsets, and the word count per text."""
    data, offsets = to_byte_buffers(texts)
    in_word = np.r_[False, (data != 0x20) & (data - np.uint8(0x09) > 4), False]
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum the hashes of each word's 8-byte chunks, salted by their distance from the word's end."""
    chunks = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        salts = n_remaining.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03)
        return mix64(keep_first_bytes(chunks[positions], n_remaining) + salts)

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    positions = starts[word_idx] + 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(hashes, word_idx, hash_chunks(positions, ends[word_idx] - positions))
    return hashes


def _pad_short_texts(
    words: np.ndarray, word_counts: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad short texts. Return the padded words, shingle starts and shingle count per text."""
    n_missing = np.maximum(n_words - word_counts, 0)
    padded = np.insert(
        words, np.repeat(lengths_to_offsets(word_counts)[1:], n_missing), 0
    )
    n_shingles = word_counts + n_missing - n_words + 1
    return (
        padded,
        concat_ranges(lengths_to_offsets(word_counts + n_missing)[:-1], n_shingles),
        n_shingles,
    )


@lru_cache(maxsize=4)
def _multipliers(n_hashes: int) -> np.ndarray:
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
