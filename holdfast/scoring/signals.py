"""The four risk signals: engagement, support, contract and CRM.

Each has two stages: *measures* aggregate an account's silver rows, and *points* are computed from those measures,
referenced by column name. Daily scoring, backfills and streaming all share these expressions.
Larger expressions are cached per date and rule set, since building each subexpression requires a JVM call.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import is_age_at_most, is_age_between, days_until
from holdfast.functions.numbers import (
    ONE_DECIMAL_TYPE,
    first_match,
    percent,
    rounded_ratio,
)
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _conditional_counts(conditions: Mapping[str, Column]) -> Mapping[str, Column]:
    return {name: F.count_if(condition) for name, condition in conditions.items()}


@cache
def usage_periods(
    as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> Mapping[str, Column]:
    """Return the event filter for each usage count. The recent period includes ``as_of``, so it is a day longer."""
    days = rules.usage_days
    return {
        "events_last_30d": is_age_between("event_date", as_of, 0, days),
        "events_prev_30d": is_age_between("event_date", as_of, days + 1, 2 * days),
    }


def affects_score(as_of: date, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Check whether an event falls in either usage period."""
    return is_age_between("event_date", as_of, 0, 2 * rules.usage_days)


def engagement_measures(
    as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> Mapping[str, Column]:
    return _conditional_counts(usage_periods(as_of, rules))


@cache
def active_users(as_of: date, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return an aggregate expression for the exact distinct user count in the recent period."""
    return F.count_distinct(
        F.when(
            is_age_between("event_date", as_of, 0, rules.usage_days), F.col("user_id")
        )
    )


@cache
def engagement_change() -> Column:
    """Return the percentage change in usage: 0 if only the previous period has no events, -100 if both have none."""
    recent = F.col("events_last_30d")
    previous = F.col("events_prev_30d")
    return first_match(
        [(previous > 0, percent(recent - previous, previous)), (recent > 0, 0)], -100
    ).cast(ONE_DECIMAL_TYPE)


@cache
def engagement_points(rules: ScoringRules = DEFAULT_RULES) -> Column:
    recent = F.col("events_last_30d")
    previous = F.col("events_prev_30d")
    decline_cases = [
        (recent * 100 < previous * threshold, points)
        for threshold, points in rules.usage_below_percent
    ]
    return first_match([(recent == 0, rules.silent_points), *decline_cases], 0)


def compute_engagement_signal(
    events: DataFrame, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Score recent usage against the previous period for every account with at least one event of any age."""
    return (
        events.groupBy("account_id")
        .agg(
            *alias_columns(engagement_measures(as_of, rules)),
            active_users(as_of, rules).alias("active_users_30d"),
        )
        .withColumns(
            {
                "engagement_change_pct": engagement_change(),
                "sinal_engajamento": engagement_points(rules),
            }
        )
    )


def is_critical(rules: ScoringRules = DEFAULT_RULES) -> Column:
    return F.col("priority").isin(*rules.critical_priorities)


def is_open_critical(rules: ScoringRules = DEFAULT_RULES) -> Column:
    return is_critical(rules) & F.col("status").isin(*rules.open_statuses)


@cache
def ticket_findings(
    as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> Mapping[str, Column]:
    """Return the ticket filter for each support count. Open critical tickets count regardless of age."""
    return {
        "open_critical_tickets": is_open_critical(rules),
        "reopened_tickets_30d": F.col("reopened")
        & is_age_at_most("created_date", as_of, rules.reopened_days),
    }


def support_measures(
    as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> Mapping[str, Column]:
    return _conditional_counts(ticket_findings(as_of, rules))


@cache
def recent_satisfaction(as_of: date, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return an aggregate expression for the average CSAT of recent tickets. It is reported but not scored."""
    rating = F.when(
        is_age_at_most("created_date", as_of, rules.satisfaction_days),
        F.col("satisfaction"),
    )
    return rounded_ratio(F.sum(rating), F.count(rating))


def critical_ticket_points(rules: ScoringRules = DEFAULT_RULES) -> Column:
    return first_match(
        (
            (F.col("open_critical_tickets") >= n, points)
            for n, points in rules.critical_at_least
        ),
        0,
    )


@cache
def support_points(rules: ScoringRules = DEFAULT_RULES) -> Column:
    reopened_points = first_match(
        (
            (F.col("reopened_tickets_30d") >= n, points)
            for n, points in rules.reopened_at_least
        ),
        0,
    )
    return critical_ticket_points(rules) + reopened_points


def compute_support_signal(
    tickets: DataFrame, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count and score open critical and reopened tickets for every account with at least one ticket."""
    return (
        tickets.groupBy("account_id")
        .agg(
            *alias_columns(support_measures(as_of, rules)),
            recent_satisfaction(as_of, rules).alias("avg_csat_90d"),
        )
        .withColumn("sinal_suporte", support_points(rules))
    )


def is_overdue() -> Column:
    return F.col("payment_status") == "Overdue"


def is_unrenewed() -> Column:
    """Check whether a contract has not been renewed yet; null if its renewal status is null."""
    return F.col("renewal_status") != "Renewed"


@cache
def contract_measures(
    as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> Mapping[str, Column]:
    """Return risk flags aggregated over all of an account's contracts.

    Overdue payments and non-renewals count regardless of how long ago the contract ended.
    """
    conditions = {
        "has_overdue": is_overdue(),
        "contract_expiring_soon": days_until("end_date", as_of).between(
            0, rules.expiry_days
        )
        & is_unrenewed(),
        "has_not_renewed": F.col("renewal_status") == "Not Renewed",
    }
    return {
        name: F.bool_or(condition.eqNullSafe(True))
        for name, condition in conditions.items()
    }


@cache
def contract_points(rules: ScoringRules = DEFAULT_RULES) -> Column:
    return (
        F.col("has_overdue").cast("int") * rules.overdue_points
        + F.col("contract_expiring_soon").cast("int") * rules.expiring_points
        + F.col("has_not_renewed").cast("int") * rules.not_renewed_points
    )


def compute_contract_signal(
    contracts: DataFrame, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Flag and score overdue, expiring and non-renewed contracts for every account with at least one contract."""
    return (
        contracts.groupBy("account_id")
        .agg(*alias_columns(contract_measures(as_of, rules)))
        .withColumn("sinal_contrato", contract_points(rules))
    )


def is_live(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Check whether a silver account is still a customer and therefore eligible for scoring."""
    return F.col("status").isin(*rules.live_statuses)


@cache
def crm_points(rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Return points for low health score and NPS. A null health score adds none; a null NPS counts as a mild risk."""
    health = F.col("health_score")
    nps = F.col("nps_score")
    health_cases = [
        (health < threshold, points) for threshold, points in rules.health_below
    ]
    nps_cases = [(nps <= threshold, points) for threshold, points in rules.nps_at_most]
    return first_match(health_cases, 0) + first_match(
        [(nps.isNull(), rules.no_nps_points), *nps_cases], 0
    )


def compute_crm_signal(
    accounts: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the CRM signal from the health score and NPS of every live account."""
    return accounts.filter(is_live(rules)).select(
        "account_id", "health_score", "nps_score", crm_points(rules).alias("sinal_crm")
    )
