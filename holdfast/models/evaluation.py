"""Train/test splitting and model evaluation metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import first_match, zero_if_null
from holdfast.operators.ranking import rows_before_current

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_PER_MILLE = 200


def with_train_test_split(df: DataFrame, key: str, label: str) -> DataFrame:
    """Add ``data_split``, assigning 20% of the labelled rows to the test set by key hash.

    The split depends only on the key, so it is stable across runs and as the table grows.
    """
    is_test = F.pmod(F.xxhash64(key), F.lit(1000)) < TEST_PER_MILLE
    return df.withColumn(
        "data_split",
        first_match([(F.isnull(label), UNLABELLED), (is_test, TEST)], TRAIN),
    )


def in_split(name: str) -> Column:
    return F.col("data_split") == name


def compute_roc_auc(
    df: DataFrame, label: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Compute each predictor's ROC AUC from a histogram of its values rounded to four decimal places."""
    values = F.map_from_arrays(
        F.lit(list(predictors)),
        F.array(*(F.round(value, 4) for value in predictors.values())),
    )
    histogram = (
        df.select(label, F.explode(values).alias("predictor", "value"))
        .groupBy("predictor", "value")
        .agg(
            F.count_if(label).alias("positives"),
            F.count_if(~F.col(label)).alias("negatives"),
        )
    )
    negatives_below = zero_if_null(
        F.sum("negatives").over(
            rows_before_current(Window.partitionBy("predictor").orderBy("value"))
        )
    )
    return (
        histogram.withColumn(
            "pairs_won", F.col("positives") * (negatives_below + F.col("negatives") / 2)
        )
        .groupBy("predictor")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            F.try_divide(
                F.sum("pairs_won"),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("roc_area"),
        )
    )
