"""Entry points for training and applying models on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import churn, forecast, segments, tickets
from holdfast.scoring.signals import is_live
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import new_folder


def churn_model(
    spark: SparkSession, folder: str, model_folder: str | None = None
) -> DataFrame:
    """Train a churn model, save it with its test metrics, and return each live account's churn probability."""
    snapshot = Snapshot(spark, folder)
    return churn.train_churn_model(
        snapshot.scores,
        snapshot.outcomes,
        snapshot.as_of,
        model_folder or new_folder(spark, "model"),
    )


def learned_signal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each signal's weight per point from observed churn, to help tune the scoring rules."""
    snapshot = Snapshot(spark, folder)
    return churn.fit_signal_weights(snapshot.scores, snapshot.outcomes)


def usage_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into five usage segments for targeted outreach, and save the centroids."""
    centroid_table = Lakehouse.fresh(spark).table("gold", "usage_segment_means")
    return segments.cluster_accounts_by_usage(
        Snapshot(spark, folder).events, centroid_table
    )


def ticket_category_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each ticket's category from its subject, to fill in categories that agents left blank."""
    return tickets.predict_categories(Snapshot(spark, folder).tickets)


def usage_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next month's usage for each live account, with a backtest on last month."""
    snapshot = Snapshot(spark, folder)
    return forecast.forecast_usage(
        snapshot.accounts.filter(is_live()), snapshot.events, snapshot.as_of
    )
