"""Record linkage: match articles across two sources using only title, author, journal and year."""

from itertools import compress, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    ln,
    log1p,
    regexp_substr,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pubworks.functions.identifiers import doi_key
from pubworks.functions.names import person_key
from pubworks.functions.text import empty_as_null, fold, word_set
from pubworks.functions.titles import fix_punctuation, repair_title
from pubworks.learning.folds import cross_predict
from pubworks.operators.dedupe import first_per_key
from pubworks.operators.joins import lookup, semi_join
from pubworks.operators.set_similarity import nearest_sets
from pubworks.plans.consolidate import COMMON_NAMES
from pubworks.workspace import materialize

_DETAILS = ("person", "journal", "year")
_SCOPES = ((), ("person",), ("journal", "year"), _DETAILS)


def match_records(
    left_df: DataFrame,
    right_df: DataFrame,
    min_similarity: float = 0.6,
    min_confidence: float = 0.5,
    n_folds: int = 2,
) -> DataFrame:
    """Return each left record's `match_row_id` in `right_df` and `confidence`, null if unmatched.

    An exact token-set similarity search finds the nearest titles that reach `min_similarity` in
    four blocks: all rows, same author, same journal and year, and same author, journal and year.
    Logistic regression then scores the candidate rows with those titles. It is trained on other
    records' candidate pairs where both sides have a DOI.
    """
    left_df = _normalize_records(left_df)
    right_df = _normalize_records(right_df)
    candidates_df = _find_candidates(left_df, right_df, min_similarity)
    features = {
        "similarity": col("similarity"),
        "log_words": log1p(size(split("title", " "))),
        "log_editions": ln("n_editions"),
    }
    for name in _DETAILS:
        is_equal = col(name) == col(f"other.{name}")
        features[f"same_{name}"] = when(is_equal, 1).when(~is_equal, -1).otherwise(0)
    label = (col("doi") == col("other.doi")).cast("double").alias("label")
    pairs_df = candidates_df.withColumns(features).select(
        "row_id", "match_row_id", label, *features
    )

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    scored_df = cross_predict(
        assembler.transform(materialize(pairs_df)),
        "row_id",
        LogisticRegression(regParam=0.001, maxIter=15, tol=1e-3),
        prediction=vector_to_array(col("probability"))[1],
        fallback=col("similarity"),
        n_folds=n_folds,
        min_classes=2,
    )
    confident_df = scored_df.filter(col("predicted") >= min_confidence)
    best_df = first_per_key(
        confident_df, ["row_id"], [desc("predicted"), "match_row_id"]
    )
    matches_df = best_df.select(
        "row_id", "match_row_id", col("predicted").alias("confidence")
    )
    return lookup(left_df.select("row_id"), matches_df, ["row_id"])


def _normalize_records(harvest: DataFrame) -> DataFrame:
    title_words = word_set(repair_title(fix_punctuation(col("title"))))
    normalized_df = harvest.withColumnsRenamed(COMMON_NAMES).select(
        "row_id",
        empty_as_null(array_join(title_words, " ")).alias("title"),
        person_key(col("author_name")).alias("person"),
        empty_as_null(fold(col("journal"))).alias("journal"),
        regexp_substr(col("pub_year").cast("string"), lit("[0-9]{4}")).alias("year"),
        doi_key(col("doi")).alias("doi"),
    )
    return materialize(normalized_df)


def _find_candidates(
    left_df: DataFrame, right_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each left record with its candidate matches, stored in the `other` struct.

    The model can distinguish rows with the same title only by which `_DETAILS` fields match, so
    only the first matching row is kept for each subset of those fields. This caps candidates at
    eight per record and title, even for a recurring title with thousands of rows on both sides.
    """

    def explode_join_keys(title_col: str) -> Column:
        masks = product((True, False), repeat=len(_DETAILS))
        keys = [
            xxhash64(title_col, lit(i), *compress(_DETAILS, mask))
            for i, mask in enumerate(masks)
        ]
        return explode(array(*keys)).alias("key")

    right_keys_df = (
        right_df.select("row_id", explode_join_keys("title"))
        .groupBy("key")
        .agg(F.min("row_id").alias("match_row_id"))
    )
    nearest_df = materialize(_with_nearest_titles(left_df, right_df, min_similarity))
    left_keys_df = nearest_df.select(
        "row_id", "other_title", explode_join_keys("other_title")
    )
    pairs_df = (
        lookup(left_keys_df, right_keys_df, ["key"], "inner").drop("key").distinct()
    )
    right_structs_df = right_df.selectExpr(
        "row_id AS match_row_id", "struct(*) AS other"
    )
    return lookup(
        lookup(pairs_df, nearest_df, ["row_id", "other_title"]),
        right_structs_df,
        ["match_row_id"],
    )


def _with_nearest_titles(
    left_df: DataFrame, right_df: DataFrame, min_similarity: float
) -> DataFrame:
    """Join each left record to its nearest `other_title` per block, with its edition count.

    Tokens are hashed with their blocking key, so one search covers all blocks without a cross join
    within any block. A title on both sides of a block is an exact match, so the search runs only
    on blocks where some left title is missing from the right side.
    """

    def explode_blocks(df: DataFrame) -> DataFrame:
        blocking_keys = [
            when(concat("title", *cols).isNotNull(), xxhash64(lit(i), *cols))
            for i, cols in enumerate(_SCOPES)
        ]
        exploded_df = df.withColumn(
            "scope", explode(array_compact(array(*blocking_keys)))
        )
        return exploded_df.withColumn("id", struct("scope", "title")).drop("scope")

    def tokenize_titles(df: DataFrame) -> DataFrame:
        tokens = transform(
            split("id.title", " "), lambda word: xxhash64("id.scope", word)
        )
        return df.select("id", tokens.alias("tokens"))

    left_ids_df = explode_blocks(left_df).selectExpr("id", "true AS is_own")
    grouped_ids = left_ids_df.union(
        explode_blocks(right_df).selectExpr("id", "false")
    ).groupBy("id")
    presence_df = materialize(
        grouped_ids.agg(expr("any(is_own) is_own"), expr("any(NOT is_own) is_other"))
    )
    presence_df = presence_df.withColumn("scope", col("id.scope"))
    blocks_df = presence_df.groupBy("scope").agg(
        expr("any(is_other) AND any(NOT is_other) AS is_open")
    )
    search_df = materialize(
        semi_join(presence_df, blocks_df.filter("is_open"), ["scope"]).drop("scope")
    )
    queries_df, candidates_df = (
        tokenize_titles(search_df.filter(side)) for side in ("NOT is_other", "is_other")
    )
    exact_df = presence_df.filter("is_own AND is_other").selectExpr(
        "id", "id other_id", "1D similarity"
    )
    nearest_df = exact_df.unionByName(
        nearest_sets(queries_df, candidates_df, 1, min_similarity).drop("place")
    )
    joined_df = lookup(explode_blocks(left_df), nearest_df, ["id"], "inner")
    matches_df = joined_df.select(
        *left_df.columns, expr("other_id.title AS other_title"), "similarity"
    )
    editions_df = right_df.groupBy(col("title").alias("other_title")).agg(
        count_distinct(struct("journal", "year")).alias("n_editions")
    )
    return lookup(matches_df.distinct(), editions_df, ["other_title"])
