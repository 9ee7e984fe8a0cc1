"""NumPy views of the Arrow batches that Spark passes to a task, and ragged-array utilities.

A ragged array is a flat array with `offsets`: row `i` spans `offsets[i]` to `offsets[i + 1]`.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing_memory(step: BatchTransform) -> BatchTransform:
    """Wrap a `mapInArrow` step to release freed memory to the OS at the end of each task.

    Python workers are reused across tasks, and their allocators would otherwise retain peak memory.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            trim(0)

    return wrapper


def to_byte_buffers(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from data and offset buffers; the inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_as_bytes(matrix: np.ndarray) -> pa.Array:
    """Return a binary column with the raw bytes of each matrix row."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return from_byte_buffers(
        np.ascontiguousarray(matrix), np.arange(len(matrix) + 1) * row_bytes
    )


def slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return slices of `data` as a binary column. Ranges must be sorted and non-overlapping."""
    with_gaps = from_byte_buffers(
        data, np.r_[0, np.column_stack([starts, ends]).ravel()]
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` into codes and distinct values in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged-array offsets."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each exceeding `target_size` by less than its last row."""
    boundaries = run_offsets(lengths_to_offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_chunk_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Apply `chunk_slices` to a text column to bound the memory used by vectorised operations."""
    return chunk_slices(np.diff(to_byte_buffers(texts)[1]) + 1, n_bytes)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `n_bytes` without splitting any key."""
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        boundaries = run_offsets(table[key].to_numpy())[:-1]
        if not len(boundaries):
            continue
        row_bytes = table.nbytes // len(table) + 1
        for chunk in chunk_slices(np.diff(boundaries) * row_bytes, n_bytes):
            yield table[boundaries[chunk.start] : boundaries[chunk.stop]]
        pending = table[boundaries[-1] :]
    if pending is not None:
        yield pending


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset of `data`, zero-padded at the end."""
    padded = np.r_[data, np.zeros(16, np.uint8)]
    return np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Zero all but the first `n_bytes` of each value from `sliding_uint64`."""
    return values & _BYTE_MASKS[np.clip(n_bytes, 0, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
