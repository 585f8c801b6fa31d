"""Signal, score and score history queries for a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.scoring import history, signals
from holdfast.scoring.gold import priority_order
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse


def churn_score(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Write the gold table of churn scores and signals for live accounts, and return it in priority order."""
    return (
        Lakehouse.fresh(spark)
        .gold.replace(Snapshot(spark, folder, as_of).gold)
        .orderBy(*priority_order())
    )


def engagement_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk points for declining product usage, based on event counts."""
    snapshot = Snapshot(spark, folder)
    return signals.compute_engagement_signal(snapshot.events, snapshot.as_of)


def support_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk points for open critical and reopened tickets, with average CSAT for context."""
    snapshot = Snapshot(spark, folder)
    return signals.compute_support_signal(snapshot.tickets, snapshot.as_of)


def contract_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk points for overdue payments, expiring contracts and non-renewals."""
    snapshot = Snapshot(spark, folder)
    return signals.compute_contract_signal(snapshot.contracts, snapshot.as_of)


def crm_signal(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk points based on each live account's health score and NPS."""
    return signals.compute_crm_signal(Snapshot(spark, folder).accounts)


def score_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill one quarter of weekly scores and ranks, so trends are available before any history is collected."""
    snapshot = Snapshot(spark, folder)
    table = Lakehouse.fresh(spark).table("gold", "score_history")
    return history.backfill_scores(
        table, snapshot.silver, history.weekly_dates(snapshot.as_of)
    )


def risk_level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-over-week risk level transitions, which show whether the customer base is getting riskier."""
    snapshot = Snapshot(spark, folder)
    return history.compute_level_transitions(
        history.score_dates(snapshot.silver, history.weekly_dates(snapshot.as_of))
    )
