"""Estimate the cost of tagging a table with a language model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, nullifzero, zeroifnull

from pubworks.functions.text import word_count

# Prices in dollars per million prompt or completion words.
PROMPT_PRICE = 0.10
COMPLETION_PRICE = 0.40


def word_statistics(df: DataFrame) -> DataFrame:
    """Aggregate row counts, total title and abstract words, and mean keyword words into one row."""
    text_words = word_count(col("title")) + word_count(col("abstract"))
    keyword_words = nullifzero(word_count(col("keywords")))
    return df.agg(
        count("*").alias("n_rows"),
        zeroifnull(F.sum(text_words)).alias("total_words"),
        count(keyword_words).alias("n_keyword_rows"),
        avg(keyword_words).alias("mean_keyword_words"),
    )


def estimate_cost(
    df: DataFrame,
    prompt_price: float = PROMPT_PRICE,
    completion_price: float = COMPLETION_PRICE,
) -> DataFrame:
    """Return `word_statistics` and the cost to tag every row, assuming average-length completions."""
    prompt_cost = col("total_words") * prompt_price / 1_000_000
    completion_cost = (
        col("mean_keyword_words") * col("n_rows") * completion_price / 1_000_000
    )
    return word_statistics(df).withColumns(
        {
            "prompt_cost": prompt_cost,
            "completion_cost": completion_cost,
            "total_cost": prompt_cost + completion_cost,
        }
    )
