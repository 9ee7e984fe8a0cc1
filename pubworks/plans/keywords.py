"""Build the dashboard's keyword table and keyword usage reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    size,
    when,
    xxhash64,
)

from pubworks.functions.keywords import keyword_set, split_keywords
from pubworks.functions.metrics import metric_or_zero
from pubworks.operators.columns import ensure_columns
from pubworks.operators.dedupe import top_per_key
from pubworks.operators.joins import lookup, tiled_join
from pubworks.operators.ordering import with_position
from pubworks.operators.set_similarity import nearest_sets
from pubworks.plans.curation import MIN_YEAR, distinct_articles, distinct_publications
from pubworks.workspace import materialize


def keyword_table(master: DataFrame, extra_delimiters: str = "") -> DataFrame:
    """Return one row per keyword of each master row, with `article_index` as the join key.

    If `master` lacks that column, its rows are numbered from 0 in `row_id` order.
    """
    master = ensure_columns(master, {"keywords": "string"})
    if "article_index" not in master.columns:
        projected = master.select("row_id", "title", "keywords")
        master = with_position(projected, ["row_id"], "article_index")
    keywords = posexplode(split_keywords(col("keywords"), extra_delimiters))
    exploded = master.select(
        "article_index", "title", keywords.alias("keyword_no", "keyword")
    )
    return exploded.select("article_index", "keyword_no", "title", "keyword")


def explode_keywords(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each row into one row per distinct `keyword`, keeping `columns`."""
    return df.select(*columns, explode(keyword_set(col("keywords"))).alias("keyword"))


def get_tagged_articles(master: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` and an array of distinct `keywords` for articles that have keywords."""
    parsed = distinct_articles(master).select(
        *columns, keyword_set(col("keywords")).alias("keywords")
    )
    return materialize(parsed).filter(size("keywords") > 0)


def compute_yearly_trends(master: DataFrame, as_of_year: int) -> DataFrame:
    """Compute the article count, share and year-over-year change per keyword and year."""
    articles = distinct_articles(master).filter(
        col("pub_year").between(MIN_YEAR, as_of_year)
    )
    keywords = posexplode(keyword_set(col("keywords"))).alias("position", "keyword")
    # Counting each article under its first keyword gives the yearly totals in the same pass.
    counts = materialize(
        articles.select("pub_year", keywords)
        .groupBy("keyword", "pub_year")
        .agg(
            count("*").alias("n_articles"),
            count_if(col("position") == 0).alias("n_led"),
        )
    )
    totals = counts.groupBy("pub_year").agg(F.sum("n_led").alias("n_in_year"))
    prev_year_window = (
        Window.partitionBy("keyword").orderBy("pub_year").rangeBetween(-1, -1)
    )
    prev_year_count = coalesce(F.sum("n_articles").over(prev_year_window), lit(0))
    return lookup(counts, totals, ["pub_year"]).select(
        "keyword",
        "pub_year",
        "n_articles",
        (col("n_articles") / col("n_in_year")).alias("fraction"),
        (col("n_articles") - prev_year_count).alias("growth"),
    )


def compute_cooccurrence(
    master: DataFrame, min_articles: int = 3, short_list: int = 64
) -> DataFrame:
    """Return keyword pairs that co-occur in at least `min_articles` articles, with their lift.

    Lists of up to `short_list` keywords are paired within the row. Longer lists are pruned of
    keywords below `min_articles`, then paired with a tiled self-join to spread work across tasks.
    """
    tagged = get_tagged_articles(master, "row_id").withColumn("size", size("keywords"))
    occurrences = tagged.select("*", explode("keywords").alias("keyword"))
    frequent = (
        occurrences.groupBy("keyword").count().filter(col("count") >= min_articles)
    )

    is_short = col("size") <= short_list
    in_row_pairs = occurrences.filter(is_short).select(
        "keyword", explode("keywords").alias("other")
    )
    long_lists = lookup(
        occurrences.filter(~is_short).drop("keywords"),
        frequent,
        ["keyword"],
        "left_semi",
    )
    other_keywords = long_lists.withColumnRenamed("keyword", "other")
    tiled_pairs = tiled_join(long_lists, other_keywords, "row_id", "size").select(
        "keyword", "other"
    )

    pairs = (
        in_row_pairs.unionByName(tiled_pairs)
        .toDF("keyword_a", "keyword_b")
        .filter("keyword_a < keyword_b")
        .groupBy("keyword_a", "keyword_b")
        .agg(count("*").alias("n_both"))
        .filter(col("n_both") >= min_articles)
    )
    for side in "ab":
        pairs = lookup(
            pairs, frequent.toDF(f"keyword_{side}", f"n_{side}"), [f"keyword_{side}"]
        )
    n_tagged = tagged.agg(count("*").cast("double")).scalar()
    marginal_product = col("n_a").cast("double") * col("n_b")
    return pairs.withColumn("lift", col("n_both") * n_tagged / marginal_product)


def count_author_keywords(publications: DataFrame) -> DataFrame:
    """Count publications and citations per keyword and author."""
    occurrences = explode_keywords(publications, "author_name", "citations")
    return occurrences.groupBy("keyword", "author_name").agg(
        count("*").alias("n_publications"),
        F.sum(metric_or_zero("citations")).alias("n_citations"),
    )


def rank_keyword_experts(master: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top `limit` authors per keyword by publication count; citations break ties."""
    order_by = [desc("n_publications"), desc("n_citations"), "author_name"]
    top_authors = top_per_key(
        count_author_keywords(distinct_publications(master)),
        ["keyword"],
        order_by,
        limit,
    )
    return top_authors.select(
        "keyword", "place", "author_name", "n_publications", "n_citations"
    )


def estimate_keyword_reach(export: DataFrame, sketch_bits: int = 12) -> DataFrame:
    """Return each keyword's row count and HyperLogLog estimates of distinct authors and titles.

    The default sketch has a standard error of 1.6% and is nearly exact for small counts.
    """

    def hash_column(col_name: str) -> Column:
        return when(col(col_name).isNotNull(), xxhash64(col_name)).alias(col_name)

    def estimate_distinct(col_name: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(col_name, sketch_bits))

    return (
        explode_keywords(export, hash_column("author_name"), hash_column("title"))
        .groupBy("keyword")
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct("author_name").alias("approx_authors"),
            estimate_distinct("title").alias("approx_titles"),
        )
    )


def find_related_articles(
    master: DataFrame, limit: int = 5, threshold: float = 0.25
) -> DataFrame:
    """Find each article's nearest neighbors by the Jaccard similarity of their keywords."""
    keyword_sets = get_tagged_articles(master, "row_id").toDF("id", "tokens")
    neighbors = nearest_sets(keyword_sets, None, limit, threshold)
    return neighbors.selectExpr(
        "id AS row_id", "other_id AS related_row_id", "place", "similarity"
    )
