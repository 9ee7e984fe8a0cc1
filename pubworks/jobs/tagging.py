"""Train the local keyword tagger once, and apply it in later refreshes."""

from pyspark.sql import DataFrame, SparkSession

from pubworks.learning import tagger
from pubworks.plans.curation import distinct_articles
from pubworks.sources.readers import read_table
from pubworks.sources.schemas import MASTER
from pubworks.sources.stores import VersionedTable
from pubworks.sources.writers import Output


def train_tagger(
    spark: SparkSession, master: str, model: str, before_year: int
) -> DataFrame:
    """Train on tagged articles before `before_year` and commit a version to the `model` store."""
    articles_df = distinct_articles(read_table(spark, master, MASTER, ["keywords"]))
    weights_df = tagger.train(
        articles_df.filter(tagger.is_training_article(before_year))
    )
    return VersionedTable(spark, model).commit(weights_df)


def propose_keywords(
    spark: SparkSession, master: str, model: str, output: str, before_year: int
) -> DataFrame:
    """Predict keywords for articles outside the training set. Writes `proposals`."""
    articles_df = distinct_articles(read_table(spark, master, MASTER))
    unseen_df = articles_df.filter(~tagger.is_training_article(before_year))
    proposals_df = tagger.predict_keywords(
        VersionedTable(spark, model).read(), unseen_df
    )
    return Output(spark, output, [master, model]).table("proposals", proposals_df)
