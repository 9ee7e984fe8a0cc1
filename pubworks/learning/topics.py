"""Discover research topics by k-means clustering of abstract embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    lit,
    lower,
    sort_array,
    struct,
)

from pubworks.functions.text import hash_texts, word_set
from pubworks.learning.embeddings import embed_texts, train_word_vectors
from pubworks.operators.dedupe import first_per_key, top_per_key
from pubworks.operators.joins import lookup
from pubworks.operators.partitioning import repartition_evenly
from pubworks.plans.curation import distinct_articles
from pubworks.workspace import materialize


def assign_topics(master: DataFrame, n_topics: int = 20, seed: int = 7) -> DataFrame:
    """Assign a `topic` and five `topic_words` to each article whose abstract contains a letter.

    Abstracts are deduplicated first, so duplicates share a topic and do not bias the clusters.
    """
    abstracts = distinct_articles(master).filter(col("abstract").rlike(r"\p{L}"))
    hashed = abstracts.select(
        "row_id", "abstract", hash_texts(lower("abstract")).alias("text_id")
    )
    words = word_set(col("abstract")).alias("words")
    deduplicated = repartition_evenly(first_per_key(hashed, ["text_id"]))
    texts = materialize(deduplicated.select("text_id", words))

    clustered = materialize(_cluster(texts, n_topics, seed))
    assignments = lookup(hashed.drop("abstract"), clustered.drop("words"), ["text_id"])
    with_topic_words = lookup(assignments, _top_topic_words(clustered), ["topic"])
    return with_topic_words.select("row_id", "topic", "topic_words")


def _cluster(texts: DataFrame, n_topics: int, seed: int) -> DataFrame:
    if texts.isEmpty():
        return texts.withColumn("topic", lit(0))
    vectors = materialize(embed_texts(texts, materialize(train_word_vectors(texts))))
    features = vectors.select(
        "text_id", array_to_vector(col("vector")).alias("features")
    )
    # The default solver fails when there are fewer distinct texts than topics.
    kmeans = KMeans(
        k=n_topics, predictionCol="topic", seed=seed, tol=0.01, solver="row"
    )
    return lookup(
        texts, kmeans.fit(features).transform(features).drop("features"), ["text_id"]
    )


def _top_topic_words(clustered: DataFrame, n_words: int = 5) -> DataFrame:
    """Return words frequent in each topic and rare elsewhere; words with digits rank last."""
    occurrences = clustered.select("topic", explode("words").alias("word"))
    counts = occurrences.groupBy("topic", "word").count()
    totals = counts.groupBy("word").agg(F.sum("count").alias("overall"))
    score = col("count") * F.pow(col("count") / col("overall"), 2)
    order = [col("word").rlike(r"\p{Nd}"), score.desc(), "word"]
    top_words = top_per_key(lookup(counts, totals, ["word"]), ["topic"], order, n_words)
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        array_join(ranked_words, ", ").alias("topic_words")
    )
