"""Predict an article's expected citations from its age, venue and attention metrics."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, nanvl, when

from pubworks.functions.text import fold
from pubworks.learning.folds import cross_predict
from pubworks.plans.curation import MIN_YEAR, distinct_articles
from pubworks.workspace import materialize

_ATTENTION_COLUMNS = ("readers", "news_mentions", "x_mentions")


def predict_citations(
    master_df: DataFrame, as_of_year: int, n_folds: int = 3
) -> DataFrame:
    """Return each article's `actual` ln(1 + citations) and its out-of-fold `predicted` value."""

    def log_transform(count: Column) -> Column:
        return when(count >= 0, log1p(count))

    year = when(col("pub_year") >= MIN_YEAR, col("pub_year"))
    numeric_features = {name: log_transform(col(name)) for name in _ATTENTION_COLUMNS}
    numeric_features["age"] = log_transform(as_of_year - year)
    features = {name: fold(col(name)) for name in ("journal", "pub_type")}
    for name, value in numeric_features.items():
        features[f"log_{name}"] = value
        features[f"lacks_{name}"] = value.isNull().cast("double")

    examples_df = distinct_articles(master_df).withColumns(
        {**features, "label": log_transform(col("citations"))}
    )
    hasher = FeatureHasher(
        numFeatures=512, inputCols=list(features), outputCol="features"
    )
    predictions_df = cross_predict(
        hasher.transform(materialize(examples_df.select("row_id", "label", *features))),
        "row_id",
        LinearRegression(solver="normal", regParam=0.02),
        prediction=greatest(nanvl("prediction", lit(0.0)), lit(0.0)),
        fallback=lit(0.0),
        n_folds=n_folds,
    )
    return predictions_df.select("row_id", col("label").alias("actual"), "predicted")
