"""Predict a keyword's subject category from its spelling, e.g. `-itis` or `... Syndrome`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    lower,
    max_by,
    right,
    substring_index,
)

from pubworks.functions.text import fold, or_empty
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup
from pubworks.plans.vocabulary import count_keyword_uses

_SUFFIX_LENGTHS = (2, 3, 4, 5, 6)


def predict_categories(master_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Return each keyword in use with its `known_category`, if any, and `predicted_category`.

    Each spelling feature votes for the categories of the terms that share it. Counts from the
    keyword's own term are subtracted first (leave-one-out) to prevent label leakage.
    """
    terms_df = categories_df.select(
        "row_id", lower("term").alias("keyword"), "category"
    )
    known_df = terms_df.groupBy("keyword").agg(
        max_by("category", "row_id").alias("known_category")
    )
    training_df = _with_spelling_features(terms_df.dropna(subset="category"))
    totals_df = training_df.groupBy("trait", "category").agg(
        count("*").alias("n_terms")
    )
    self_counts_df = terms_df.groupBy("keyword", "category").agg(
        count("*").alias("n_own")
    )

    features_df = _with_spelling_features(
        count_keyword_uses(master_df).select("keyword")
    )
    candidates_df = lookup(
        lookup(features_df, totals_df, ["trait"]),
        self_counts_df,
        ["keyword", "category"],
    )
    n_others = col("n_terms") - coalesce("n_own", lit(0))
    # Window partitions stay small: a keyword has few features, each with one row per category.
    votes_df = candidates_df.repartition("keyword").withColumn("n_others", n_others)
    share = expr("n_others / (1 + sum(n_others) OVER (PARTITION BY keyword, trait))")
    scores_df = (
        votes_df.withColumn("share", share)
        .groupBy("keyword", "category")
        .agg(F.round(F.sum(F.pow("share", 2)), 9).alias("score"))
    )
    best_df = first_per_key(scores_df, ["keyword"], [desc("score"), "category"])
    return lookup(best_df, known_df, ["keyword"]).select(
        "keyword", "known_category", col("category").alias("predicted_category")
    )


def _with_spelling_features(df: DataFrame) -> DataFrame:
    """Return one row per spelling feature (`trait`) of the keyword's head word.

    The head word is the last word, or the last word before the comma in an inverted heading.
    """
    main_term = substring_index(or_empty(col("keyword")), ", ", 1)
    head_words_df = df.withColumn("head", substring_index(fold(main_term), " ", -1))
    suffixes = [concat(lit("-"), right("head", lit(n))) for n in _SUFFIX_LENGTHS]
    features = array_distinct(array(lit("*"), col("head"), *suffixes))
    return head_words_df.withColumn("trait", explode(features)).drop("head")
