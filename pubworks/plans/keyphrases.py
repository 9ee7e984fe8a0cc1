"""Extract keyphrases from a corpus of texts using TF-IDF."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    explode_outer,
    lit,
    ln,
    size,
    sort_array,
    unhex,
    when,
    zip_with,
)

from pubworks.functions.text import STOP_WORDS, content_words, hash_texts, is_blank
from pubworks.operators.columns import quoted
from pubworks.operators.dedupe import top_per_key
from pubworks.operators.joins import absent_from, lookup, semi_join
from pubworks.operators.partitioning import task_count
from pubworks.sources.schemas import OUTCOME
from pubworks.workspace import materialize

# Maximum number of phrases whose document frequency is broadcast. The rest are looked up by join.
_COMMON_PHRASES = 1_000_000
_PORTION_PHRASES = 2_000_000


def extract_phrases(
    texts: DataFrame, id_col: str, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return `id_col` and the `phrases` of each `text`: its content-word unigrams and bigrams."""
    tokenized = texts.select(
        id_col, content_words(col("text"), stop_words).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    return tokenized.select(
        id_col, concat("words", array_compact(bigrams)).alias("phrases")
    )


def smoothed_idf(n_texts: Column, n_holders: Column) -> Column:
    """Return the smoothed IDF (at least 1) of a phrase found in `n_holders` of `n_texts` texts."""
    return 1 + ln((1 + n_texts) / (1 + n_holders))


def get_top_phrases(
    texts: DataFrame,
    id_col: str,
    limit: int = 5,
    predicate: Column | None = None,
    stop_words: Sequence[str] = STOP_WORDS,
    n_reserves: int = 30,
) -> DataFrame:
    """Return each text's top phrases by TF-IDF as (`id_col`, `place`, `phrase`, `score`).

    All texts count towards document frequency; `predicate` selects those to rank phrases for. Only
    each text's top `limit` + `n_reserves` candidates by score upper bound are shuffled for exact
    scoring. If a pruned phrase could still rank, or rows share an ID, all its phrases are scored.
    """
    texts = texts.dropna(subset="text")
    spark, n_texts = texts.sparkSession, texts.count()
    target_texts = texts if predicate is None else texts.filter(predicate)
    has_few_partitions = (
        2 * texts.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
    )

    def tokenize(df: DataFrame, repartition: bool = has_few_partitions) -> DataFrame:
        partitioned = df.repartition(task_count(spark), id_col) if repartition else df
        return extract_phrases(partitioned, id_col, stop_words)

    doc_freqs = materialize(_count_document_frequencies(tokenize(texts)))

    def rank_phrases(counts: DataFrame, *n_holders: str) -> DataFrame:
        score = col("count") * smoothed_idf(lit(n_texts), coalesce(*n_holders, lit(1)))
        scored = (
            lookup(counts, doc_freqs, ["phrase"])
            .withColumn("score", score)
            .drop("count")
        )
        return top_per_key(
            scored.drop("n_holders"), [id_col], [desc("score"), "phrase"], limit
        )

    candidates = _select_candidate_phrases(
        tokenize(target_texts), id_col, doc_freqs, n_texts, limit + n_reserves
    )
    top_phrases = materialize(rank_phrases(candidates, "fewest_holders", "n_holders"))
    duplicate_ids = (
        target_texts.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    inconclusive_ids = top_phrases.filter("fewest_holders IS NOT NULL").select(id_col)
    fallback_ids = materialize(inconclusive_ids.union(duplicate_ids))
    output_cols = [id_col, "place", "phrase", "score"]
    if fallback_ids.isEmpty():
        return top_phrases.select(output_cols)

    fallback_phrases = tokenize(
        semi_join(target_texts, fallback_ids, [id_col]), repartition=True
    )
    occurrences = fallback_phrases.select(
        id_col, explode_outer("phrases").alias("phrase")
    ).dropna()
    rescored = rank_phrases(
        occurrences.groupBy(id_col, "phrase").count(), "n_holders"
    ).select(output_cols)
    return (
        absent_from(top_phrases, fallback_ids, [id_col])
        .select(output_cols)
        .union(rescored)
    )


def _count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count texts per `phrase` as `n_holders`. Most phrases occur in only one and are omitted."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            phrases, _, phrase_ids, _ = _count_phrases(chunk["phrases"])
            yield pa.record_batch(
                {"phrase": phrases, "n_holders": np.bincount(phrase_ids)}
            )

    partial_counts = texts.select("phrases").mapInArrow(
        count_partition, "phrase string, n_holders long"
    )
    # Repartition first: map-side aggregation of a whole input partition's phrases would spill.
    by_phrase = partial_counts.repartition(
        task_count(texts.sparkSession), "phrase"
    ).groupBy("phrase")
    return by_phrase.agg(F.sum("n_holders").alias("n_holders")).filter("n_holders > 1")


def _select_candidate_phrases(
    texts: DataFrame, id_col: str, doc_freqs: DataFrame, n_texts: int, length: int
) -> DataFrame:
    """Return each text's top `length` phrases by score upper bound, with their `count`.

    The next phrase is added as a sentinel for all pruned phrases, with `fewest_holders` set to the
    lower bound of its document frequency.
    """
    total_doc_freq = doc_freqs.agg(F.sum("n_holders")).first()[0] or 0
    common_phrases = doc_freqs.filter(
        col("n_holders") >= total_doc_freq / _COMMON_PHRASES
    ).toArrow()
    broadcast_freqs = texts.sparkSession.sparkContext.broadcast(common_phrases)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_batches(batches):
            phrases, row_indices, phrase_ids, counts = _count_phrases(chunk["phrases"])
            known_freqs = broadcast_freqs.value["n_holders"].take(
                pc.index_in(phrases, broadcast_freqs.value["phrase"])
            )
            min_freqs = known_freqs.fill_null(1).to_numpy()[phrase_ids]
            order = np.lexsort(
                (-counts * (1 + np.log((1 + n_texts) / (1 + min_freqs))), row_indices)
            )
            ranks = np.arange(len(row_indices)) - np.searchsorted(
                row_indices, row_indices
            )
            selected = order[ranks <= length]
            ranks = ranks[ranks <= length]
            yield pa.record_batch(
                {
                    id_col: chunk[id_col].take(row_indices[selected]),
                    "phrase": phrases.take(phrase_ids[selected]),
                    "count": counts[selected],
                    "fewest_holders": pa.array(
                        min_freqs[selected], mask=ranks < length
                    ),
                }
            )

    id_type = texts.schema[id_col].dataType.simpleString()
    schema = (
        f"{quoted(id_col)} {id_type}, phrase string, count long, fewest_holders long"
    )
    return texts.dropna(subset=id_col).mapInArrow(select_candidates, schema)


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `_PORTION_PHRASES` phrases to bound task memory."""
    for batch in batches:
        end_offsets = np.cumsum(pc.list_value_length(batch["phrases"]).to_numpy())
        _, starts, sizes = np.unique(
            end_offsets // _PORTION_PHRASES, True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _count_phrases(
    phrase_lists: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and (row index, phrase ID, count) arrays in row-major order."""
    encoded = pc.list_flatten(phrase_lists).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    phrase_ids = np.argsort(order)[encoded.indices.to_numpy()]
    row_indices = np.repeat(
        np.arange(len(phrase_lists)), pc.list_value_length(phrase_lists).to_numpy()
    )
    packed_keys, counts = np.unique(row_indices << 32 | phrase_ids, return_counts=True)
    return (
        encoded.dictionary.take(order),
        packed_keys >> 32,
        packed_keys & 0xFFFFFFFF,
        counts,
    )


def explode_text_fields(master: DataFrame) -> DataFrame:
    """Unpivot titles and abstracts into `row_id`, `field`, `text`, `text_id` and `wanted`.

    Identical texts share a `text_id`. `wanted` is true where the row's keywords are blank.
    """
    flagged = master.withColumn("wanted", is_blank(col("keywords")))
    fields = flagged.unpivot(
        ["row_id", "wanted"], ["title", "abstract"], "field", "text"
    ).dropna()
    return fields.withColumn("text_id", unhex(hash_texts(col("text"))))


def get_distinct_texts(master: DataFrame) -> DataFrame:
    """Return each distinct `text_id` and `text`, flagged `wanted` if any of its rows is."""
    return (
        explode_text_fields(master)
        .groupBy("text_id", "text")
        .agg(bool_or("wanted").alias("wanted"))
    )


def fill_from_phrases(master: DataFrame, phrases: DataFrame) -> DataFrame:
    """Fill blank keywords with the sorted phrases of the row's texts; add `OUTCOME`."""
    needs_keywords = is_blank(col("keywords"))
    keywords = array_join(sort_array(collect_set("phrase")), ", ").alias("keywords")
    row_phrases = lookup(
        explode_text_fields(master).filter("wanted"), phrases, ["text_id"], "inner"
    )
    row_keywords = row_phrases.groupBy("row_id").agg(keywords)
    filled = lookup(
        master.filter(needs_keywords).drop("keywords"), row_keywords, ["row_id"]
    )
    outcome = when(col("keywords").isNull(), "none").otherwise("filled")
    unchanged = master.filter(~needs_keywords).withColumn(OUTCOME, lit("kept"))
    return unchanged.unionByName(filled.withColumn(OUTCOME, outcome))


def fill_keywords_from_text(
    master: DataFrame, phrases_per_text: int = 5, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Fill blank keywords with the top TF-IDF phrases from the row's abstract and title."""
    texts = materialize(get_distinct_texts(master))
    phrases = get_top_phrases(
        texts, "text_id", phrases_per_text, col("wanted"), stop_words
    )
    return fill_from_phrases(master, phrases)
