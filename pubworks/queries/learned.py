"""Queries that train a model on the tables and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.jobs.enrichment import extract_keywords
from pubworks.jobs.tagging import propose_keywords, train_tagger
from pubworks.learning import titles, topics
from pubworks.learning.authors import disambiguate
from pubworks.learning.categories import predict_categories
from pubworks.learning.citations import predict_citations
from pubworks.learning.embeddings import extract_keyphrases
from pubworks.learning.matching import match_records
from pubworks.queries.inputs import AS_OF_YEAR, load, load_clean, select_output_columns
from pubworks.sources.schemas import (
    CATEGORIES,
    MASTER,
    OUTCOME,
    PUBMED,
    REPLIES,
    ROSTER,
    SCOPUS,
)
from pubworks.workspace import new_temp_path

# The tagger is trained on articles published before this year.
TRAINING_CUTOFF_YEAR = 2023


def keyword_tagger_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three keywords for each article that is recent or has no keywords."""
    master_path = MASTER.path(data_dir)
    output_dir = new_temp_path(spark, "tagger")
    train_tagger(spark, master_path, f"{output_dir}/model", TRAINING_CUTOFF_YEAR)
    return propose_keywords(
        spark, master_path, f"{output_dir}/model", output_dir, TRAINING_CUTOFF_YEAR
    )


def keyword_category_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and known subject categories for every keyword in use."""
    return predict_categories(
        load(spark, data_dir, MASTER), load(spark, data_dir, CATEGORIES)
    )


def expected_citations_learned(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each article's log citations and the value predicted from comparable articles."""
    return predict_citations(load(spark, data_dir, MASTER), as_of_year)


def research_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of twenty topics learned from the abstracts."""
    return topics.assign_topics(load(spark, data_dir, MASTER))


def record_match_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each PubMed record to the Scopus record most likely to be the same article."""
    return match_records(
        load_clean(spark, data_dir, PUBMED), load_clean(spark, data_dir, SCOPUS)
    )


def keyphrases_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top five keyphrases for each master title and abstract by embedding similarity."""
    return extract_keyphrases(load_clean(spark, data_dir, MASTER))


def keywords_fill_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master row's keywords, filling blanks with embedding-based keyphrases."""
    output_path = new_temp_path(spark, "extract")
    keywords_df = extract_keywords(
        spark, MASTER.path(data_dir), output_path, by_meaning=True
    )
    return select_output_columns(keywords_df, "row_id", "keywords", OUTCOME)


def title_cleaner_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each master title with a local model trained on the stored replies."""
    model = titles.train(titles.build_training_examples(load(spark, data_dir, REPLIES)))
    return titles.clean(
        model, load_clean(spark, data_dir, MASTER).select("row_id", "title")
    )


def author_disambiguation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author name in the master, scrape and roster to a person."""
    roster = load_clean(spark, data_dir, ROSTER).withColumnRenamed(
        "listed_name", "author_name"
    )
    master = load_clean(spark, data_dir, MASTER)
    scrape = load_clean(spark, data_dir, SCOPUS)
    return disambiguate({"master": master, "scopus": scrape, "roster": roster})
