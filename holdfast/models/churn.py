"""Models trained on observed churn: per-account churn probabilities and fitted weights for the four signals."""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.analytics.outcomes import join_known_outcomes
from holdfast.functions.dates import days_until
from holdfast.functions.numbers import zero_if_null
from holdfast.models.evaluation import (
    TEST,
    TRAIN,
    in_split,
    compute_roc_auc,
    with_train_test_split,
)
from holdfast.schemas import LONG, DOUBLE, TEXT
from holdfast.scoring.rules import SIGNALS
from holdfast.sources.literal import literal_table
from holdfast.sources.scratch import checkpointed, materialize

log = logging.getLogger(__name__)

# L2 penalty expressed as a row count, so it stabilises small samples and has little effect on large ones.
PRIOR_ROWS = 40.0


def _log1p_count(count: Column | str) -> Column:
    return F.log1p(F.greatest(count, F.lit(0)))


def account_features(as_of: date) -> dict[str, Column]:
    """Return the feature expressions for a scored account. Nulls are later imputed as 0, with missing-value flags."""
    return {
        "recent_events": _log1p_count("events_last_30d"),
        "usage_trend": _log1p_count("events_last_30d")
        - _log1p_count("events_prev_30d"),
        "active_users": _log1p_count("active_users_30d"),
        "open_critical_tickets": _log1p_count("open_critical_tickets"),
        "reopened_tickets": _log1p_count("reopened_tickets_30d"),
        "satisfaction": F.col("avg_csat_90d") - 3,
        "satisfaction_unknown": F.isnull("avg_csat_90d"),
        "health": F.col("health_score") - 60,
        "health_unknown": F.isnull("health_score"),
        "nps": F.col("nps_score") - 6,
        "nps_unknown": F.isnull("nps_score"),
        "marked_at_risk": F.col("crm_status") == "At Risk",
        "revenue": _log1p_count("mrr"),
        "days_as_customer": _log1p_count(-days_until("created_date", as_of)),
        **{
            name: F.col(name)
            for name in (
                "has_overdue",
                "contract_expiring_soon",
                "has_not_renewed",
                *SIGNALS,
            )
        },
    }


def _build_feature_array(as_of: date) -> Column:
    return F.array(
        *(
            zero_if_null(value.cast("double"))
            for value in account_features(as_of).values()
        )
    )


def _with_churn_probability(examples: DataFrame, folder: str) -> DataFrame:
    model = LogisticRegressionModel.load(f"{folder}/model")
    predictions = model.transform(
        examples.withColumn("features", array_to_vector(F.col("inputs")))
    )
    return predictions.withColumn(
        "churn_probability", vector_to_array(F.col("probability"))[1]
    )


def train_churn_model(
    scores: DataFrame, outcomes: DataFrame, as_of: date, folder: str
) -> DataFrame:
    """Fit a logistic regression, save it to the new path ``<folder>/model``, and reload it to score all accounts.

    The test-set ROC AUC of both the model and the rule-based score is written to ``<folder>/quality``.
    """
    spark = scores.sparkSession
    labelled = scores.join(outcomes, "account_id", "left").select(
        "account_id",
        "churned",
        "churn_score",
        _build_feature_array(as_of).alias("inputs"),
    )
    examples = with_train_test_split(checkpointed(labelled), "account_id", "churned")
    train_df = examples.filter(in_split(TRAIN)).select(
        "inputs", F.col("churned").cast("long"), F.lit(1.0)
    )
    # Add one dummy example per class with negligible weight, so the fit succeeds even when a class is missing.
    zero_features = F.array_repeat(F.lit(0.0), len(account_features(as_of)))
    dummy_examples = spark.range(2, numPartitions=1).select(
        zero_features, "id", F.lit(1e-3)
    )
    weighted = train_df.union(dummy_examples).toDF("inputs", "label", "weight")
    estimator = LogisticRegression(
        weightCol="weight", regParam=PRIOR_ROWS / max(train_df.count(), 1), tol=1e-5
    )
    estimator.fit(
        weighted.withColumn("features", array_to_vector(F.col("inputs")))
    ).save(f"{folder}/model")

    predictions = _with_churn_probability(examples, folder)
    predictors = {
        "learned model": F.col("churn_probability"),
        "rule-based score": F.col("churn_score"),
    }
    metrics = materialize(
        compute_roc_auc(predictions.filter(in_split(TEST)), "churned", predictors),
        f"{folder}/quality",
    )
    log.info(
        "ROC area on held-out accounts: %s",
        dict(metrics.select("predictor", "roc_area").collect()),
    )
    return predictions.select(
        "account_id", "churned", "data_split", "churn_probability"
    )


def predict_churn(scores: DataFrame, as_of: date, folder: str) -> DataFrame:
    """Predict each scored account's churn probability using the model saved by ``train_churn_model``."""
    examples = scores.select("account_id", _build_feature_array(as_of).alias("inputs"))
    return _with_churn_probability(examples, folder).select(
        "account_id", "churn_probability"
    )


def fit_signal_weights(scores: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit an intercept and the churn log-odds per point of each signal. Weights are null unless both classes occur.

    Signals have low cardinality, so Spark aggregates any number of accounts into at most 1,296 combinations under
    the default rules. These counts are sufficient statistics for the fit.
    """
    outcome_counts = (
        join_known_outcomes(scores, outcomes)
        .groupBy(*SIGNALS)
        .agg(F.count("*").alias("accounts"), F.count_if("churned").alias("cancelled"))
    )
    table = np.array(sorted(outcome_counts.collect()), dtype=np.int64).reshape(
        -1, len(SIGNALS) + 2
    )
    features = table[:, :-2]
    accounts = table[:, -2]
    churned = table[:, -1]
    terms = ("intercept", *SIGNALS)
    has_both_classes = 0 < churned.sum() < accounts.sum()
    weights = (
        _fit_ridge_logistic(features, accounts, churned).tolist()
        if has_both_classes
        else [None] * len(terms)
    )
    rows = (
        {"term": term, "weight": weight, "accounts": int(accounts.sum())}
        for term, weight in zip(terms, weights)
    )
    return literal_table(
        scores.sparkSession, rows, {"term": TEXT, "weight": DOUBLE, "accounts": LONG}
    )


def _fit_ridge_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimise summed logistic loss plus an L2 penalty (intercept excluded) using the damped Newton method."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            trials @ np.logaddexp(0, log_odds)
            - successes @ log_odds
            + weights @ penalty @ weights / 2
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probability = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (trials * probability - successes) + penalty @ weights
        step = np.linalg.solve(
            design.T * (trials * probability * (1 - probability)) @ design + penalty,
            gradient,
        )
        while loss(weights - step) > loss(weights) * (1 + 1e-12):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-12:
            break
    return weights
