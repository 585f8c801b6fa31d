"""Analytics queries over a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.analytics import contracts, outcomes, portfolio, sketches, support, usage
from holdfast.cleaning.silver import clean_accounts
from holdfast.functions.dates import is_age_at_most
from holdfast.ingest.queries import load_accounts
from holdfast.scoring.gold import has_risk_level, with_rank
from holdfast.scoring.rules import HIGH
from holdfast.scoring.signals import is_live
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return account counts and MRR by risk level."""
    return portfolio.revenue_at_risk(Snapshot(spark, folder).scores)


def owner_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank owners by the MRR of their high-risk accounts."""
    return portfolio.owner_ranking(Snapshot(spark, folder).scores)


def segment_plan_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return risk level counts and the share of high-risk accounts by segment and plan."""
    return portfolio.segment_plan_risk(Snapshot(spark, folder).scores)


def signal_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the churn score at each risk level by signal: usage, support, contracts and CRM ratings."""
    return portfolio.signal_contribution(Snapshot(spark, folder).scores)


def high_risk_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ranked high-risk accounts with their points per signal."""
    # An account's rank depends only on higher scores, so the other risk levels can be filtered out before ranking.
    columns = (name for name in portfolio.HIGH_RISK_COLUMNS if name != "risk_rank")
    high_risk = (
        Snapshot(spark, folder)
        .scores.filter(has_risk_level(HIGH))
        .select("account_id", *columns)
    )
    return portfolio.high_risk_accounts(with_rank(high_risk))


def priority_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Return a prioritized worklist for the whole team, with cumulative MRR to help choose a cutoff."""
    return portfolio.priority_worklist(
        Snapshot(spark, folder).ranked("account_id", "risk_rank", "churn_score", "mrr")
    )


def owner_top_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's ten largest paying accounts at high or medium risk."""
    return portfolio.owner_top_accounts(Snapshot(spark, folder).scores)


def risk_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Precompute totals so a dashboard can slice risk by any combination of four account dimensions."""
    return portfolio.risk_cube(Snapshot(spark, folder).scores)


def signal_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of risk levels to each signal by setting its weight to 0 and to 2."""
    return portfolio.signal_what_if(Snapshot(spark, folder).scores)


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change in live MRR after loading the incoming account files, by previous risk level."""
    live_after = clean_accounts(load_accounts(spark, folder)).filter(is_live())
    return portfolio.mrr_movements(Snapshot(spark, folder).scores, live_after)


def score_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each possible alert threshold against actual churn."""
    snapshot = Snapshot(spark, folder)
    return outcomes.score_backtest(snapshot.scores, snapshot.outcomes)


def signal_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate the signals with each other and with actual churn, to identify redundant and predictive signals."""
    snapshot = Snapshot(spark, folder)
    return outcomes.signal_correlation(snapshot.scores, snapshot.outcomes)


def retention_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return a survival curve per risk level, showing how soon accounts churn after being scored."""
    snapshot = Snapshot(spark, folder)
    return outcomes.retention_curves(snapshot.scores, snapshot.outcomes, snapshot.as_of)


def renewal_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ARR due for renewal in the next twelve months, by month and risk level."""
    snapshot = Snapshot(spark, folder)
    return contracts.renewal_calendar(snapshot.contracts, snapshot.scores)


def contract_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's continuous contract coverage periods and the gaps between them."""
    return contracts.contract_coverage(Snapshot(spark, folder).contracts)


def revenue_retention_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical churn as a monthly bridge from opening to closing ARR."""
    snapshot = Snapshot(spark, folder)
    return contracts.revenue_movements(snapshot.contracts, snapshot.as_of)


def usage_outside_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Find unbilled usage: accounts with activity on dates that none of their contracts cover."""
    snapshot = Snapshot(spark, folder)
    return contracts.usage_outside_contract(snapshot.events, snapshot.contracts)


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count each account's active users over trailing daily, weekly and monthly windows."""
    return usage.rolling_active_users(Snapshot(spark, folder).events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return user retention by weekly cohort and weeks since first activity."""
    return usage.cohort_retention(Snapshot(spark, folder).events)


def feature_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the adoption of each product module across risk levels."""
    snapshot = Snapshot(spark, folder)
    return usage.feature_adoption(snapshot.events, snapshot.scores, snapshot.as_of)


def usage_drop_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sudden drops in an account's weekly activity before the 30-day signal reflects them."""
    snapshot = Snapshot(spark, folder)
    return usage.usage_drop_weeks(snapshot.events, snapshot.as_of)


def ticket_backlog_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return opened, resolved and backlog ticket counts by day and priority."""
    snapshot = Snapshot(spark, folder)
    return support.ticket_backlog_daily(snapshot.tickets, snapshot.as_of)


def support_resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return ticket resolution times, reopen counts and satisfaction by category and priority."""
    return support.resolution_stats(Snapshot(spark, folder).tickets)


def usage_around_critical_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return usage in the two weeks before and after each critical ticket."""
    snapshot = Snapshot(spark, folder)
    return support.usage_around_critical_tickets(
        snapshot.tickets, snapshot.events, snapshot.as_of
    )


def approx_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily user sketches per account and use them to estimate 30-, 60- and 90-day active users."""
    data = Snapshot(spark, folder)
    lookbacks = (30, 60, 90)
    daily = sketches.daily_user_sketches(
        data.events.filter(is_age_at_most("event_date", data.as_of, max(lookbacks)))
    )
    stored_sketches = (
        Lakehouse.fresh(spark).table("gold", "daily_user_sketches").replace(daily)
    )
    return sketches.estimate_active_users(stored_sketches, data.as_of, lookbacks)


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 event duration per product module and platform."""
    return sketches.duration_quantiles(Snapshot(spark, folder).events)
