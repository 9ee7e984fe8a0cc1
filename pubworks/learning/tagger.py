"""Predict keywords from word-keyword co-occurrence in already tagged articles.

The model is a table of (`word`, `keyword`, `weight`), so it is trained by aggregation, applied with
a join and never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    monotonically_increasing_id,
    nth_value,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from pubworks.functions.keywords import keyword_set
from pubworks.functions.text import content_words
from pubworks.operators.columns import union_all
from pubworks.operators.dedupe import top_per_key
from pubworks.operators.joins import absent_from, fan_out, lookup
from pubworks.operators.partitioning import repartition_evenly, task_count
from pubworks.workspace import materialize

# This token is appended to every text, so its weights capture the keywords' base rates.
_BIAS_TOKEN = ""

# Pseudo-counts that prevent overconfident estimates for words seen only once or twice.
_SMOOTHING = 2

# A word's lifts sum to less than the keywords per article, so few of its weights can be this large.
_HEAVY_WEIGHT_THRESHOLD = 0.02**2

# Bounds are quantized to multiples of this step, as integers are far cheaper to shuffle than floats.
_QUANTIZATION_STEP = 2.0**-18


def is_training_article(before_year: int) -> Column:
    """Return whether an article has keywords and was published before `before_year`; never null."""
    is_tagged = size(keyword_set(col("keywords"))) > 0
    return (col("pub_year") < before_year).eqNullSafe(True) & is_tagged


def train(tagged: DataFrame) -> DataFrame:
    """Weight each word-keyword pair by its squared lift over the keyword's base rate."""
    keywords = keyword_set(col("keywords")).alias("keywords")
    occurrences = _explode_words(
        repartition_evenly(tagged.select("title", "abstract", keywords)), "keywords"
    )
    counts = materialize(
        occurrences.select("word", posexplode("keywords").alias("position", "keyword"))
        .groupBy("word", "keyword")
        .agg(count("*").alias("n_both"), count_if(col("position") == 0).alias("n_led"))
    )
    article_counts = counts.groupBy("word").agg(F.sum("n_led").alias("n_word"))
    rate = (col("n_both") / (col("n_word") + _SMOOTHING)).alias("rate")
    rates = lookup(counts, article_counts, ["word"]).select("word", "keyword", rate)

    is_bias = col("word") == _BIAS_TOKEN
    base_rates = rates.filter(is_bias).select("keyword", col("rate").alias("base_rate"))
    lift = when(is_bias, col("rate")).otherwise(col("rate") - col("base_rate"))
    positive_lifts = (
        lookup(rates, base_rates, ["keyword"])
        .withColumn("lift", lift)
        .filter("lift > 0")
    )
    return positive_lifts.select("word", "keyword", F.pow("lift", 2).alias("weight"))


def predict_keywords(
    model: DataFrame, untagged: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each row's top keywords by total weight, as (`row_id`, `place`, `keyword`).

    A common word has a small weight for nearly every keyword, so joining all weights to all texts
    would be expensive. The heavy weights bound each score, and only keywords that can still reach
    the top `limit` are scored exactly. If a row's bounds are inconclusive, all its keywords are.
    """
    words = materialize(
        _explode_words(
            repartition_evenly(untagged.select("row_id", "title", "abstract")), "row_id"
        )
    )
    candidates = materialize(_find_candidate_keywords(model, words, limit))
    candidate_weights = lookup(
        words.join(candidates, "row_id"), model, ["word", "keyword"], "inner"
    )
    fallback_weights = fan_out(
        absent_from(words, candidates, ["row_id"]), model, "word"
    )
    weights = candidate_weights.unionByName(fallback_weights)
    scores = weights.groupBy("row_id", "keyword").agg(
        F.round(F.sum("weight"), 9).alias("score")
    )
    top_keywords = top_per_key(scores, ["row_id"], [desc("score"), "keyword"], limit)
    return top_keywords.select("row_id", "place", "keyword")


def _find_candidate_keywords(
    model: DataFrame, words: DataFrame, limit: int
) -> DataFrame:
    """Return (`row_id`, `keyword`) candidates guaranteed to include each row's top keywords.

    Rows with inconclusive bounds are omitted. Each word's bounds are shuffled as two arrays of
    small integers and only exploded after repartitioning by `row_id`.
    """
    is_heavy = col("weight") >= _HEAVY_WEIGHT_THRESHOLD
    steps = col("weight") / _QUANTIZATION_STEP
    keywords = model.filter(is_heavy).select("keyword").distinct()
    keywords = materialize(keywords.withColumn("number", monotonically_increasing_id()))
    heavy_weights = lookup(model.filter(is_heavy), keywords, ["keyword"])
    # A null `number` marks a word's error bound: the most a small weight or rounding adds to a score.
    error_bounds = model.groupBy("word").agg(
        F.max(when(is_heavy, 1).otherwise(ceil(steps))).alias("steps")
    )
    bounds = union_all(
        [
            heavy_weights.select("word", "number", floor(steps).alias("steps")),
            error_bounds,
        ]
    )
    sorted_bounds = sort_array(collect_list(struct("steps", "number"))).alias("bounds")
    word_bounds = (
        bounds.groupBy("word")
        .agg(sorted_bounds)
        .select("word", "bounds.number", "bounds.steps")
    )

    row_bounds = lookup(words, materialize(word_bounds), ["word"], "inner")
    repartitioned = row_bounds.repartition(task_count(words.sparkSession), "row_id")
    exploded = repartitioned.select("row_id", inline(arrays_zip("number", "steps")))
    scores = exploded.groupBy("row_id", "number").agg(F.sum("steps").alias("score"))

    is_error_bound = col("number").isNull()
    score = col("score")
    window = Window.partitionBy("row_id").orderBy(is_error_bound, score.desc())
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    margin = F.max(when(is_error_bound, score).otherwise(0)).over(window) + 1
    kth_score = nth_value(when(~is_error_bound, score), limit).over(window)
    candidates = scores.withColumn("needed", kth_score - margin).filter(
        "needed > 0 AND score >= needed"
    )
    return lookup(candidates, keywords, ["number"], "inner").select("row_id", "keyword")


def _explode_words(df: DataFrame, column: str) -> DataFrame:
    words = array_distinct(content_words(concat_ws(" ", "title", "abstract")))
    return df.select(column, explode(array_append(words, _BIAS_TOKEN)).alias("word"))
