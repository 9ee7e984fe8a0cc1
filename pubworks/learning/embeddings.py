"""Train word vectors on a corpus and extract keyphrases by similarity to their source text.

The vectors use reflective random indexing (Cohen, Schvaneveldt and Widdows, 2010). It needs only
joins and sums, so unlike Word2Vec it never collects the vocabulary on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lead,
    lit,
    log1p,
    posexplode,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from pubworks.functions.text import STOP_WORDS, content_words
from pubworks.operators.dedupe import first_per_key, top_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import repartition_evenly, task_count
from pubworks.plans.keyphrases import (
    get_distinct_texts,
    fill_from_phrases,
    explode_text_fields,
)
from pubworks.workspace import materialize

# At most 64, because the signs of a word's initial random vector come from its 64-bit hash.
DIMENSIONS = 32


def train_word_vectors(texts_df: DataFrame, emphasis: int = 1) -> DataFrame:
    """Train an IDF-weighted `vector` for each word in `texts_df` (`text_id`, `words`).

    Each text vector is the normalized, weighted sum of its words' random vectors. A word vector
    is the mean of its text vectors minus the corpus mean, so words in similar contexts get similar
    vectors. Its norm is the inverse document frequency (IDF) raised to the power `emphasis`.
    """
    words_df = _distinct_words(texts_df)
    n_texts = texts_df.agg(count("*")).scalar()
    weight = F.pow(log1p(n_texts / col("count")), emphasis).alias("rarity")
    idf_df = materialize(words_df.groupBy("word").count().select("word", weight))

    hashed_df = lookup(words_df, idf_df, ["word"]).withColumn("signs", xxhash64("word"))
    sums_df = hashed_df.groupBy("text_id").agg(
        _build_vector("sum(rarity * (2 * bit_get(signs, {i}) - 1))")
    )
    contexts_df = materialize(_scale_vectors(sums_df, lit(1)))

    means_df = (
        lookup(words_df, contexts_df, ["text_id"])
        .groupBy("word")
        .agg(_build_vector("avg(vector[{i}])"))
    )
    centroid = contexts_df.agg(_build_vector("avg(vector[{i}])")).scalar()
    centered_df = means_df.withColumn("centre", centroid).select(
        "word", zip_with("vector", "centre", lambda x, mean: x - mean).alias("vector")
    )
    return _scale_vectors(lookup(centered_df, idf_df, ["word"]), col("rarity")).drop(
        "rarity"
    )


def embed_texts(texts_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    """Return a unit `vector` per `text_id`: the normalized sum of its distinct words' vectors."""
    words_df = lookup(_distinct_words(texts_df), vectors_df, ["word"], "inner")
    return _scale_vectors(
        words_df.groupBy("text_id").agg(_build_vector("sum(vector[{i}])")), lit(1)
    )


def rank_phrases(
    texts_df: DataFrame, vectors_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each text's top unigrams and bigrams as `place` (rank), `phrase` and `similarity`.

    A word's score is its cosine similarity to the sum of the text's distinct word vectors, damped
    for low-norm vectors because those words are less informative. A bigram scores the mean of its
    two words, so filler words lower it. Words without a vector are ignored. Each vector is
    shuffled at most once per distinct word of a text; phrases are then scored within partitions.
    """
    squared_norm = _dot("vector", "vector")
    dimensions, mean_squared_norm = vectors_df.agg(
        F.max(size("vector")), avg(squared_norm)
    ).first()
    n_partitions = task_count(texts_df.sparkSession)
    text_window = Window.partitionBy("text_id")
    exploded_words = posexplode("words").alias("position", "word")
    tokens_df = texts_df.repartition(n_partitions, "text_id").select(
        "text_id", exploded_words
    )
    words_df = tokens_df.groupBy("text_id", "word").agg(
        collect_list("position").alias("positions")
    )
    words_df = lookup(words_df, vectors_df, ["word"], "inner").repartition(
        n_partitions, "text_id"
    )

    text_vector = _build_vector(
        "sum(get(own, {i})) OVER (PARTITION BY text_id)", dimensions or 1
    )
    normalized_df = _scale_vectors(
        words_df.withColumnRenamed("vector", "own").select("*", text_vector), lit(1)
    )
    cosine = _dot("own", "vector") / sqrt(_dot("own", "own") + (mean_squared_norm or 1))
    cosines_df = normalized_df.withColumn("cosine", cosine).select(
        "text_id", "word", "cosine", explode("positions").alias("position")
    )

    next_token = lead(struct("position", "word", "cosine")).over(
        text_window.orderBy("position")
    )
    phrases_df = cosines_df.withColumn("next", next_token).selectExpr(
        "text_id",
        """stack(2, word, cosine, concat(word, ' ', next.word),
            IF(next.position = position + 1, (cosine + next.cosine) / 2, NULL)
        ) AS (phrase, mean)""",
    )
    scored_df = phrases_df.select(
        "text_id", "phrase", F.round("mean", 6).alias("similarity")
    )
    candidates_df = scored_df.dropna().distinct()
    top_df = top_per_key(
        candidates_df, ["text_id"], [desc("similarity"), "phrase"], limit
    )
    return top_df.select("text_id", "place", "phrase", "similarity")


def extract_keyphrases(
    master_df: DataFrame,
    vectors_df: DataFrame | None = None,
    limit: int = 5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Apply `rank_phrases` to each row's title and abstract, recording the source in `field`.

    If `vectors_df` (`word`, `vector`) is omitted, vectors are trained on all texts in the master.
    """
    phrases_df = rank_phrases(
        *_prepare_texts_and_vectors(master_df, vectors_df, stop_words), limit
    )
    fields_df = explode_text_fields(master_df).select("row_id", "field", "text_id")
    return lookup(fields_df, phrases_df, ["text_id"], "inner").drop("text_id")


def fill_keywords_from_embeddings(
    master_df: DataFrame,
    vectors_df: DataFrame | None = None,
    limit: int = 5,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Fill blank keywords with the row's keyphrases, ranked as in `extract_keyphrases`."""
    texts_df, vectors_df = _prepare_texts_and_vectors(master_df, vectors_df, stop_words)
    return fill_from_phrases(
        master_df, rank_phrases(texts_df.filter("wanted"), vectors_df, limit)
    )


def _prepare_texts_and_vectors(
    master_df: DataFrame, vectors_df: DataFrame | None, stop_words: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the master's distinct texts tokenized into `words`, and one vector per word."""
    words = content_words(col("text"), stop_words).alias("words")
    texts_df = materialize(
        repartition_evenly(get_distinct_texts(master_df)).select(
            "text_id", "wanted", words
        )
    )
    if vectors_df is None:
        # Square the IDF so that boilerplate in abstracts does not outweigh topical words.
        return texts_df, materialize(train_word_vectors(texts_df, emphasis=2))
    pretrained_df = vectors_df.select(
        "word", col("vector").cast("array<float>")
    ).dropna()
    return texts_df, materialize(first_per_key(pretrained_df, ["word"], ["vector"]))


def _distinct_words(texts_df: DataFrame) -> DataFrame:
    return texts_df.select("text_id", explode(array_distinct("words")).alias("word"))


def _build_vector(expr_template: str, dimensions: int = DIMENSIONS) -> Column:
    components = ", ".join(expr_template.format(i=i) for i in range(dimensions))
    return expr(f"array({components})").alias("vector")


def _dot(left_col: str, right_col: str) -> Column:
    products = zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _scale_vectors(df: DataFrame, target_norm: Column) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(1e-24), lambda acc, x: acc + x * x))
    with_factor_df = df.withColumn("factor", explode(array(target_norm / norm)))
    vector = transform("vector", lambda x: (x * col("factor")).cast("float"))
    return with_factor_df.withColumn("vector", vector).drop("factor")
