"""Publication and citation metrics by author, journal and year."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnan,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    percentile_approx,
    sequence,
    struct,
    try_element_at,
    when,
)

from pubworks.functions.metrics import metric_or_zero
from pubworks.functions.text import empty_as_null, trim
from pubworks.operators.joins import lookup
from pubworks.operators.ordering import scan_groups, sum_before
from pubworks.plans.curation import MIN_YEAR, distinct_articles, distinct_publications
from pubworks.plans.harvest import RECENT_YEARS
from pubworks.workspace import materialize

COHORT_YEARS = 5


def _has_plausible_year(as_of_year: int) -> Column:
    return col("pub_year").between(MIN_YEAR, as_of_year)


def build_author_scorecards(master: DataFrame, as_of_year: int) -> DataFrame:
    """Return each author's publication count, year range, totals, h-index and most cited title.

    The h-index is computed from a histogram of each author's citation counts, so the window holds
    one row per distinct count regardless of the number of publications.
    """
    year = when(_has_plausible_year(as_of_year), col("pub_year"))
    citations = metric_or_zero("citations").alias("cited")
    histogram = (
        distinct_publications(master)
        .groupBy("author_name", citations)
        .agg(
            count("*").alias("n"),
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum(metric_or_zero("readers")).alias("readers"),
            F.sum(metric_or_zero("attention_score")).alias("attention"),
            min_by("title", "row_id").alias("title"),
        )
    )
    cumulative_count = F.sum("n").over(
        Window.partitionBy("author_name").orderBy(desc("cited"))
    )
    h_candidates = histogram.withColumn("h", least("cited", cumulative_count))
    return h_candidates.groupBy("author_name").agg(
        F.sum("n").alias("n_publications"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.sum(col("cited") * col("n")).alias("total_citations"),
        F.sum("readers").alias("total_readers"),
        F.sum("attention").alias("total_attention"),
        F.max("h").cast("int").alias("h_index"),
        max_by("title", "cited").alias("top_title"),
    )


def compute_author_yearly_metrics(master: DataFrame, as_of_year: int) -> DataFrame:
    """Compute annual, cumulative and rolling counts per author for each year since their first."""
    publications = distinct_publications(master).filter(_has_plausible_year(as_of_year))
    metrics = struct(
        count("*").alias("n"), F.sum(metric_or_zero("citations")).alias("cited")
    )
    active_years = publications.groupBy("author_name", "pub_year").agg(
        metrics.alias("figures")
    )
    timelines = active_years.groupBy("author_name").agg(
        sequence(F.min("pub_year"), lit(as_of_year)).alias("years"),
        map_from_entries(collect_list(struct("pub_year", "figures"))).alias("by_year"),
    )
    year_metrics = try_element_at("by_year", "pub_year")
    author_years = timelines.withColumn("pub_year", explode("years")).select(
        "author_name",
        "pub_year",
        coalesce(year_metrics["n"], lit(0)).alias("n_publications"),
        coalesce(year_metrics["cited"], lit(0)).alias("n_citations"),
    )
    author_window = Window.partitionBy("author_name").orderBy("pub_year")
    total = F.sum("n_publications")
    return author_years.withColumns(
        {
            "running_publications": total.over(author_window),
            "recent_publications": total.over(
                author_window.rowsBetween(-RECENT_YEARS, 0)
            ),
        }
    )


def rank_authors_by_cohort(master: DataFrame, as_of_year: int) -> DataFrame:
    """Rank authors by recent citations within five-year cohorts based on first publication."""
    is_recent = col("pub_year") >= as_of_year - RECENT_YEARS
    publications = distinct_publications(master).filter(_has_plausible_year(as_of_year))
    authors = materialize(
        publications.groupBy("author_name").agg(
            (F.min("pub_year") - F.min("pub_year") % COHORT_YEARS).alias("cohort"),
            count_if(is_recent).alias("recent_publications"),
            F.sum(when(is_recent, metric_or_zero("citations")).otherwise(0)).alias(
                "recent_citations"
            ),
        )
    )
    score_cols = ["recent_citations", "recent_publications"]
    ties = authors.groupBy("cohort", *score_cols).agg(count("*").alias("n_tied"))
    ties = scan_groups(ties, ["cohort"], score_cols, n_behind=sum_before(col("n_tied")))
    cohort_sizes = ties.groupBy("cohort").agg(F.sum("n_tied").alias("cohort_size"))
    ranks = lookup(ties, cohort_sizes, ["cohort"]).selectExpr(
        "cohort",
        *score_cols,
        "cohort_size - n_behind - n_tied + 1 AS place",
        "cohort_size",
    )
    ranked = lookup(authors, ranks, ["cohort", *score_cols])
    return ranked.withColumn("top_tenth", expr("10 * (place - 1) < cohort_size"))


def build_journal_rollup(master: DataFrame, as_of_year: int) -> DataFrame:
    """Roll up totals by journal and year, by journal and overall. Year 0 is unknown, -1 is all."""
    articles = distinct_articles(master).withColumns(
        {
            "journal": coalesce(empty_as_null(trim(col("journal"))), lit("(unknown)")),
            "pub_year": when(
                _has_plausible_year(as_of_year), col("pub_year")
            ).otherwise(0),
        }
    )
    score = col("attention_score")
    totals = articles.rollup("journal", "pub_year").agg(
        count("*").alias("n_articles"),
        count_if(col("news_mentions") > 0).alias("n_in_news"),
        F.sum(metric_or_zero("citations")).alias("total_citations"),
        avg(when(~isnan(score), score)).alias("mean_attention"),
    )
    grain = (
        when(col("journal").isNull(), "total")
        .when(col("pub_year").isNull(), "journal")
        .otherwise("journal_year")
    )
    with_grain = totals.filter("n_articles > 0").select(grain.alias("grain"), "*")
    return with_grain.fillna({"journal": "(all)", "pub_year": -1})


def compute_citation_quantiles(
    master: DataFrame, as_of_year: int, accuracy: int = 1000
) -> DataFrame:
    """Estimate p50, p90 and p99 citations per year, within a rank error of 1 / `accuracy`."""
    articles = distinct_articles(master).filter(
        _has_plausible_year(as_of_year) & (col("citations") >= 0)
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx("citations", [p / 100 for p in percentiles], accuracy)
    yearly_stats = articles.groupBy("pub_year").agg(
        count("*").alias("n_articles"), quantiles.alias("sketch")
    )
    estimates = [
        get("sketch", index).alias(f"p{p}") for index, p in enumerate(percentiles)
    ]
    return yearly_stats.select("pub_year", "n_articles", *estimates)
