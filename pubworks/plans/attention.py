"""Track article attention metrics over time and reconcile articles across sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    struct,
    when,
)

from pubworks.functions.identifiers import doi_key
from pubworks.functions.metrics import is_positive
from pubworks.functions.text import empty_as_null, fold, split_and_trim
from pubworks.operators.columns import union_with_label
from pubworks.operators.dedupe import first_per_key, top_per_key
from pubworks.operators.joins import absent_from, lookup
from pubworks.operators.ordering import first_after, last_before, scan_groups
from pubworks.sources.schemas import METRICS


def with_doi_key(df: DataFrame) -> DataFrame:
    """Add the normalized DOI as `doi_key` and drop the rows without one."""
    return df.withColumn("doi_key", doi_key(col("doi"))).filter("doi_key IS NOT NULL")


def build_observations(
    metrics: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """Union `metrics` with `existing` observations, keeping the first row per article and export."""
    observations = with_doi_key(metrics).select(
        "doi_key", "exported_at", "row_id", *METRICS
    )
    if existing is not None:
        observations = observations.unionByName(existing)
    return first_per_key(observations, ["doi_key", "exported_at"])


def build_metric_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from the output of `build_observations`.

    Each version of an article is valid until one of its metrics changes.
    """
    metric_values = struct(*METRICS)
    timeline = observations.select(
        "doi_key", col("exported_at").alias("valid_from"), *METRICS
    )
    with_previous = scan_groups(
        timeline, ["doi_key"], ["valid_from"], previous=last_before(metric_values)
    )
    versions = (
        with_previous.filter(~metric_values.eqNullSafe(col("previous")))
        .withColumn("citations_gained", col("citations") - col("previous.citations"))
        .drop("previous")
    )
    history = scan_groups(
        versions, ["doi_key"], ["valid_from"], valid_to=first_after(col("valid_from"))
    )
    return history.select(
        "doi_key", "valid_from", "valid_to", *METRICS, "citations_gained"
    )


def top_articles(metrics: DataFrame, limit: int = 3) -> DataFrame:
    """Return each listed author's top `limit` articles, ranked by their latest attention score."""
    latest = first_per_key(
        with_doi_key(metrics), ["doi_key"], [desc("exported_at"), "row_id"]
    )
    authors = array_distinct(split_and_trim(col("institution_authors"), ";"))
    by_author = latest.filter(is_positive("attention_score")).withColumn(
        "author", explode(authors)
    )
    ranked = top_per_key(
        by_author, ["author"], [desc("attention_score"), "doi_key"], limit
    )
    return ranked.select(
        "author", "place", "doi_key", "title", "attention_score", "news_mentions"
    )


def unmatched_articles(metrics: DataFrame, master: DataFrame) -> DataFrame:
    """Return the tracked articles with no exact DOI and title match in `master`.

    `found_by` names the fallback key that matches, if any: normalized DOI, then normalized title.
    """
    exact_keys = ["doi", "title"]
    tracked = metrics.groupBy(*exact_keys).agg(F.min("row_id").alias("first_row_id"))
    master_articles = master.groupBy(*exact_keys).agg(F.min("row_id").alias("row_id"))
    unmatched = absent_from(tracked, master_articles, exact_keys, nulls_match=True)

    fallback_keys = {
        "doi": doi_key(col("doi")),
        "title": empty_as_null(fold(col("title"))),
    }
    for name, key in fallback_keys.items():
        first_ids = master_articles.groupBy(key.alias("loose")).agg(
            F.min("row_id").alias(f"by_{name}")
        )
        unmatched = lookup(unmatched.withColumn("loose", key), first_ids, ["loose"])
    found_by = (
        when(col("by_doi").isNotNull(), "doi")
        .when(col("by_title").isNotNull(), "title")
        .otherwise("none")
    )
    master_row_id = coalesce("by_doi", "by_title").alias("master_row_id")
    return unmatched.select(
        "first_row_id", *exact_keys, found_by.alias("found_by"), master_row_id
    )


def source_overlap(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct DOIs by the combination of sources (`in_NAME`) that contain them."""
    flags = {f"in_{name}": col("origin") == name for name in sources}
    dois = with_doi_key(
        union_with_label({name: df.select("doi") for name, df in sources.items()})
    )
    membership = dois.groupBy("doi_key").agg(
        *(bool_or(is_in).alias(f) for f, is_in in flags.items())
    )
    counts = membership.groupBy(*flags).agg(count("*").alias("n_articles"))
    n_dois = counts.agg(F.sum("n_articles")).scalar()
    return counts.withColumn("fraction", col("n_articles") / n_dois)
