"""Intermediate scoring steps for a snapshot folder, used to trace how points are derived from the silver tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.analytics.portfolio import percent_of_total
from holdfast.functions.dates import is_age_at_most
from holdfast.functions.numbers import percent
from holdfast.scoring import gold, queries, signals
from holdfast.scoring.rules import SIGNALS
from holdfast.snapshot import Snapshot


def live_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts eligible for scoring, with the attributes used in scoring and reports."""
    attributes = (
        "company_name",
        "segment",
        "plan",
        "mrr",
        "status",
        "cs_owner",
        "health_score",
        "nps_score",
    )
    return (
        Snapshot(spark, folder)
        .accounts.filter(signals.is_live())
        .select("account_id", *attributes)
    )


def live_accounts_with_crm_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return live accounts with the CRM signal, the only signal that needs no join."""
    return live_accounts(spark, folder).withColumn("sinal_crm", signals.crm_points())


def lookback_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count silver events per date and flag dates within the 30-, 60- and 90-day lookback windows."""
    snapshot = Snapshot(spark, folder)
    flags = {
        f"within_{days}d": is_age_at_most("event_date", snapshot.as_of, days)
        for days in (30, 60, 90)
    }
    return (
        snapshot.events.groupBy("event_date")
        .agg(F.count("*").alias("events"))
        .withColumns(flags)
    )


def engagement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's event counts for the last 30 days and the previous 30 days."""
    return queries.engagement_signal(spark, folder).select(
        "account_id", "events_last_30d", "events_prev_30d"
    )


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's exact distinct user count for the last 30 days."""
    return queries.engagement_signal(spark, folder).select(
        "account_id", "active_users_30d"
    )


def engagement_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's percentage change in usage."""
    return queries.engagement_signal(spark, folder).select(
        "account_id", "engagement_change_pct"
    )


def support_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's counts of open critical tickets and recent tickets that were reopened."""
    return queries.support_signal(spark, folder).select(
        "account_id", "open_critical_tickets", "reopened_tickets_30d"
    )


def recent_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's average CSAT over the last 90 days."""
    return queries.support_signal(spark, folder).select("account_id", "avg_csat_90d")


def contract_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's flags for overdue, expiring and non-renewed contracts."""
    return queries.contract_signal(spark, folder).drop("sinal_contrato")


def account_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four signals for every live account, including those without events, tickets or contracts."""
    return Snapshot(spark, folder).scores.select("account_id", *SIGNALS)


def capped_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live account's total points before and after capping."""
    return Snapshot(spark, folder).scores.select(
        "account_id", gold.total_points().alias("points"), "churn_score"
    )


def signal_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Return each signal's exact percentage of an account's total points; null if the total is zero."""
    shares = [
        percent(F.col(name), gold.total_points()).alias(name.replace("sinal", "pct"))
        for name in SIGNALS
    ]
    return Snapshot(spark, folder).scores.select("account_id", *shares)


def risk_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live account's churn score and risk level."""
    return Snapshot(spark, folder).scores.select(
        "account_id", "churn_score", "risk_level"
    )


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and percentage of accounts at each score."""
    histogram = (
        Snapshot(spark, folder)
        .scores.groupBy("churn_score")
        .agg(F.count("*").alias("accounts"))
    )
    return histogram.withColumn("pct_accounts", percent_of_total("accounts"))


def risk_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank live accounts by score. Ties share a rank and leave a gap after it, as in SQL ``RANK``."""
    return Snapshot(spark, folder).ranked("account_id", "churn_score", "risk_rank")


def accounts_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Return live accounts sorted by score and then MRR, both descending."""
    return (
        Snapshot(spark, folder)
        .scores.select("account_id", "churn_score", "mrr")
        .orderBy(*gold.priority_order())
    )
