"""Cross-fitting: predict every row with a model that was not trained on it."""

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from pubworks.operators.columns import union_all


def cross_predict(
    df: DataFrame,
    key: str,
    estimator: Estimator,
    prediction: Column,
    fallback: Column,
    n_folds: int,
    min_classes: int = 1,
) -> DataFrame:
    """Add out-of-fold `predicted` values to rows with `features` and a `label` (null if unknown).

    Rows with the same `key` share a fold. A fold uses `fallback` if the other folds contain fewer
    than `min_classes` (1 or 2) distinct labels.
    """
    folds_df = df.withColumn("fold", pmod(xxhash64(key), lit(n_folds)))
    labelled_df = folds_df.dropna(subset="label")
    label_ranges = (
        labelled_df.groupBy("fold").agg(F.min("label"), F.max("label")).collect()
    )

    def predict_fold(fold: int) -> DataFrame:
        held_out_df = folds_df.filter(col("fold") == fold)
        labels = {
            label
            for fold_id, *bounds in label_ranges
            if fold_id != fold
            for label in bounds
        }
        if len(labels) < min_classes:
            return held_out_df.select(*df.columns, fallback.alias("predicted"))
        model = estimator.fit(labelled_df.filter(col("fold") != fold))
        return model.transform(held_out_df).select(
            *df.columns, prediction.alias("predicted")
        )

    return union_all(map(predict_fold, range(n_folds)))
