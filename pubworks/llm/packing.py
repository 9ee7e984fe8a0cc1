"""Pack documents into training sequences, splitting only those that exceed the sequence length.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Token ids are stored as
little-endian uint32 bytes, the format that trainers memory-map.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from pubworks.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    text_chunk_slices,
)
from pubworks.llm.bins import best_fit_decreasing, improve_by_swaps
from pubworks.llm.frames import (
    ROW,
    TEXT_BATCH_BYTES,
    group_round_robin,
    materialize_in_small_batches,
    text_or_empty,
    unwrap,
    wrap,
)
from pubworks.llm.tokenizer import Tokenizer


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into chunks with `doc_id`, 0-based `piece`, `start`, `length` and `ids`.

    `eos_id` is appended to each document, so a null or empty text yields one chunk of length 1.
    Every chunk except a document's last has `capacity` tokens, and `start` is its token offset in
    the document. Duplicate rows and null ids get no special handling. Other columns are not read.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def tokenize_and_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens = tokenizer.splitter.split(batch["text"])
        token_bytes, byte_offsets = to_byte_buffers(
            tokenizer.encode(pre_tokens.column())
        )
        text_offsets = byte_offsets[pre_tokens.offsets] // 4
        token_ids = np.insert(token_bytes.view("<u4"), text_offsets[1:], eos_id)
        n_tokens = np.diff(text_offsets) + 1
        n_chunks = -(-n_tokens // capacity)
        rows = np.repeat(np.arange(len(batch)), n_chunks)
        chunk_indices = concat_ranges(0, n_chunks)
        lengths = np.minimum(n_tokens[rows] - chunk_indices * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": from_byte_buffers(token_ids, 4 * lengths_to_offsets(lengths)),
            }
        )

    @releasing_memory
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_chunk_slices(batch["text"], TEXT_BATCH_BYTES):
                yield tokenize_and_chunk(batch[row_slice])

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 16_384
) -> DataFrame:
    """Add `sequence_id` and a contiguous `offset` to chunks with a `length` from 1 to `capacity`.

    Rows are distributed evenly, regardless of content, into shards of about `shard_pieces` rows,
    and one task bin-packs each shard. A shard that large reflects the table's length distribution,
    so sharding costs about one partially filled sequence per shard. Other columns are carried
    through the shuffle; drop `ids` first if only the layout is needed.
    """
    shuffle_key = xxhash64(monotonically_increasing_id())
    wrapped = wrap(chunks, length=col("length").cast("long"), dealt=shuffle_key)
    materialized = materialize_in_small_batches(wrapped)
    n_shards = max(math.ceil(materialized.count() / shard_pieces), 1)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("dealt")
        lengths = shard["length"].to_numpy()
        if not np.all((lengths >= 1) & (lengths <= capacity)):
            raise ValueError(f"Every piece must have a length from 1 to {capacity}")
        sizes = lengths.tolist()
        bins = improve_by_swaps(best_fit_decreasing(sizes, capacity), sizes, capacity)
        order = np.concatenate(bins)
        n_items = np.array([len(items) for items in bins])
        starts = lengths_to_offsets(lengths[order])[:-1]
        sequence_ids = np.arange(len(bins)) * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {
                ROW: shard[ROW].take(order),
                "sequence_id": np.repeat(sequence_ids, n_items),
                "offset": starts
                - np.repeat(starts[lengths_to_offsets(n_items)[:-1]], n_items),
            }
        )

    shards = materialized.withColumn("shard", pmod("dealt", lit(n_shards)).cast("int"))
    schema = (
        StructType([materialized.schema[ROW]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed_chunks = group_round_robin(shards, "shard", n_shards).applyInArrow(
        pack_shard, schema
    )
    return unwrap(packed_chunks, "sequence_id", "offset")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunk `ids` per `sequence_id`, and list the chunks' `doc_ids` and `lengths`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = packed_chunks.groupBy("sequence_id").agg(parts.alias("parts"))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
