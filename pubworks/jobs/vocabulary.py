"""Load the vocabulary files and report on subject categories in the master table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from pubworks.operators.joins import lookup
from pubworks.plans import vocabulary
from pubworks.sources.readers import read_table
from pubworks.sources.schemas import (
    CATEGORIES,
    CATEGORIES_LAYOUT,
    HEADINGS,
    KEYWORD_LIST,
)
from pubworks.sources.writers import Output
from pubworks.workspace import materialize

log = logging.getLogger(__name__)


def read_term_codes(spark: SparkSession, headings: str) -> DataFrame:
    """Read term/code pairs from a headings file. Logs and drops a trailing term with no code."""
    terms_df = materialize(
        vocabulary.parse_heading_listings(read_table(spark, headings, HEADINGS))
    )
    unpaired = terms_df.filter("code IS NULL").first()
    if unpaired:
        log.warning(
            "The last term of %s, %r, has no code and is left out",
            headings,
            unpaired.term,
        )
    return terms_df.filter("code IS NOT NULL")


def load_vocabulary(
    spark: SparkSession, headings: str, categories: str, output: str
) -> DataFrame:
    """Join the headings and their categories into one ordered table. Writes `vocabulary`."""
    terms_df = read_term_codes(spark, headings)
    vocab_df = vocabulary.build_vocabulary_table(
        terms_df, read_table(spark, categories, CATEGORIES)
    )
    return Output(spark, output, [headings, categories]).table("vocabulary", vocab_df)


def report_categories(
    spark: SparkSession,
    keywords: str,
    categories: str,
    output: str,
    vendor_headers: bool = False,
) -> DataFrame:
    """Count keyword occurrences by category. Writes `keyword_categories` and `category_counts`.

    `keywords` is the path to a master table, a keyword table or a plain keyword list. If
    `vendor_headers` is set, the counts are written to the dashboard's `categories` file instead.
    """
    keywords_df = read_table(spark, keywords, KEYWORD_LIST)
    matched_df = vocabulary.categorize_keywords(
        keywords_df, read_table(spark, categories, CATEGORIES)
    )
    occurrences_df = vocabulary.get_keyword_occurrences(keywords_df)
    categorized_df = lookup(
        occurrences_df,
        materialize(matched_df.select("keyword", "category")),
        ["keyword"],
    )

    writer = Output(spark, output, [keywords, categories])
    written_df = writer.table("keyword_categories", categorized_df)
    counts_df = materialize(vocabulary.count_by_category(written_df))
    if vendor_headers:
        writer.csv("categories", counts_df, CATEGORIES_LAYOUT)
    else:
        writer.csv(
            "category_counts", counts_df.coalesce(1).sortWithinPartitions("place")
        )
    return counts_df
