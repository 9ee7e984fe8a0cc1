"""Isolate working columns from the caller's columns, and join results back to the texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import task_count
from pubworks.workspace import materialize

ROW = "_row"

# Spark's in-memory hash table for this many bytes of rows stays under about 150 MB.
BROADCAST_BYTES = 48 << 20

# A Bloom filter has at most this many rows of two 64-bit integers, regardless of input size. Beyond
# `FILTER_KEYS` keys its false positive rate would exceed one third.
FILTER_WORDS = 2 << 20
FILTER_KEYS = 24 * FILTER_WORDS

TEXT_BATCH_BYTES = 2 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Composite key that identifies a document even when rows with different texts share a `doc_id`.
DOCUMENT_KEY = ("doc_id", "text_hash")


def wrap(docs: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the caller's columns in one struct to avoid name collisions with `working_columns`."""
    aliased = (column.alias(name) for name, column in working_columns.items())
    return docs.select(struct("*").alias(ROW), *aliased)


def unwrap(rows: DataFrame, *outputs: str) -> DataFrame:
    """Restore the caller's columns from wrapped `rows` and add `outputs`, overwriting by name."""
    names = rows.schema[ROW].dataType.names
    original_columns = {name.lower(): col(ROW)[name].alias(name) for name in names}
    return rows.select(
        *(original_columns | {name: col(name) for name in outputs}).values()
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def wrap_with_key(docs: DataFrame) -> DataFrame:
    """Wrap documents, with their `text` and `DOCUMENT_KEY` as working columns."""
    text = text_or_empty()
    return wrap(
        docs, doc_id=col("doc_id").cast("long"), text_hash=F.hash(text), text=text
    )


def broadcast_if_small(table: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Add a broadcast hint to a materialized table if its size is at most `BROADCAST_BYTES`.

    This avoids shuffling the texts it is joined to. A larger table gets a shuffle join.
    """
    return broadcast(table) if _is_small(table, row_bytes) else table


def join_to_texts(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_bytes: Column | int,
    matches_only: bool = False,
) -> DataFrame:
    """Join a materialized table to `rows` containing texts, shuffling as few texts as possible.

    A small table is broadcast. For a larger one only a Bloom filter is, and the rows it rules out
    skip the shuffle. Above `FILTER_KEYS` rows a regular join is used. All strategies give the same
    result. Join keys must have the same types on both sides, and the comparison is null-safe.
    """
    how = "inner" if matches_only else "left"
    if _is_small(table, row_bytes):
        return lookup(rows, broadcast(table), keys, how, nulls_match=True)
    if table.count() > FILTER_KEYS:
        return lookup(rows, table, keys, how, nulls_match=True)
    candidates, unmatched = split_by_bloom_filter(rows, table, keys)
    joined = lookup(candidates, table, keys, how, nulls_match=True)
    return (
        joined
        if matches_only
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible and definite non-matches in `table`.

    Each key sets three bits in one of `FILTER_WORDS` words, which bounds the broadcast size.
    """
    word_index = pmod(xxhash64(*keys), lit(FILTER_WORDS))
    bit_positions = (
        pmod(xxhash64(*keys, lit(seed)), lit(64)).cast("int") for seed in range(3)
    )
    a, b, c = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    mask = a.bitwiseOR(b).bitwiseOR(c)
    bloom_filter = materialize(
        table.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )

    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop(*bloom_filter.columns)
        for condition in (may_match, ~may_match)
    )


def _is_small(table: DataFrame, row_bytes: Column | int) -> bool:
    return (
        table.agg(F.sum(lit(row_bytes).cast("long"))).first()[0] or 0
    ) <= BROADCAST_BYTES


def materialize_in_small_batches(rows: DataFrame) -> DataFrame:
    """Materialize a plan that sends texts to Python, in Arrow batches of about `TEXT_BATCH_BYTES`.

    Spark builds Arrow batches off-heap, up to 64 MB by default, and the allocator retains
    much of each thread's peak memory. The session's original limit is restored afterwards.
    """
    conf = rows.sparkSession.conf
    original_limit = conf.get(BATCH_SETTING)
    conf.set(BATCH_SETTING, TEXT_BATCH_BYTES)
    try:
        return materialize(rows)
    finally:
        conf.set(BATCH_SETTING, original_limit)


def group_round_robin(
    rows: DataFrame, id_column: str, n_ids: int, *keys: str
) -> GroupedData:
    """Group by the integer `id_column`, then by `keys`, assigning IDs to partitions round-robin.

    Hash partitioning so few large groups would cause skew: some tasks get several and others none.
    """
    n_partitions = min(n_ids, task_count(rows.sparkSession))
    return rows.repartitionById(n_partitions, id_column).groupBy(id_column, *keys)
