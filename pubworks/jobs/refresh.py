"""End-to-end refresh: merge, fill keywords, write the keyword table and clean titles."""

import datetime
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from pubworks.functions.keywords import split_keywords
from pubworks.functions.text import or_empty
from pubworks.jobs.enrichment import Answers
from pubworks.jobs.master import merge_inputs
from pubworks.operators.calls import Service
from pubworks.plans.enrichment import (
    KEYWORDS,
    TITLE,
    clean_titles,
    fill_keywords_from_model,
)
from pubworks.plans.keywords import keyword_table
from pubworks.plans.merge import MergeRules
from pubworks.sources.schemas import KEYWORDS_LAYOUT, MASTER_LAYOUT, N_KEYWORDS, OUTCOME
from pubworks.sources.writers import StagedOutput


class RefreshResult(NamedTuple):
    """The two dashboard tables, which share the join key `article_index`."""

    master: DataFrame
    keywords: DataFrame


def refresh_master(
    spark: SparkSession,
    output: str,
    run_date: datetime.date,
    master: str | None = None,
    export: str | None = None,
    scrape: str | None = None,
    metrics: str | None = None,
    replies: str | None = None,
    service: Service | None = None,
    vendor_headers: bool = False,
    scrape_keys: Sequence[str] = ("title",),
    keep_existing: bool = False,
    metric_keys: Sequence[str] = (),
    article_keys: Sequence[str] = (),
) -> RefreshResult:
    """Merge and enrich the master. Writes `master` and `keywords` under `run_date=DATE`.

    Each stage is checkpointed before the next begins, and a failed stage aborts the run. A rerun
    with the same inputs resumes after the last completed stage. See `merge_master` for the key
    parameters and `keep_existing`.
    """
    rules = MergeRules(
        list(scrape_keys), keep_existing, list(metric_keys), list(article_keys)
    )
    input_paths = [master, export, scrape, metrics]
    answers = Answers(spark, output, replies, service)
    run = StagedOutput(
        spark,
        f"{output}/run_date={run_date.isoformat()}",
        [*input_paths, replies],
        parameters=f"with service: {service is not None}, {rules}",
    )

    def fill_keywords() -> DataFrame:
        n_keywords = size(split_keywords(or_empty(col("keywords")))).cast("bigint")
        filled_df = fill_keywords_from_model(merged_df, answers.to(KEYWORDS, merged_df))
        return filled_df.drop(OUTCOME).withColumn(N_KEYWORDS, n_keywords)

    def fill_titles() -> DataFrame:
        return clean_titles(tagged_df, answers.to(TITLE, tagged_df))

    merged_df = run.stage(
        "merged", lambda: merge_inputs(spark, *input_paths, rules).rows
    )
    tagged_df = run.stage("tagged", fill_keywords)
    keywords_df = run.stage("keywords", lambda: keyword_table(tagged_df))
    master_df = run.stage("master", fill_titles)
    run.csv(
        "master",
        master_df.orderBy("article_index"),
        MASTER_LAYOUT if vendor_headers else None,
    )
    run.csv("keywords", keywords_df, KEYWORDS_LAYOUT if vendor_headers else None)
    return RefreshResult(master_df, keywords_df)
