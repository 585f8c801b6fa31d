"""The gold table: a ranked, explainable churn score for every live account."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning.silver import (
    accounts_with_events,
    build_silver_layer,
    build_domain_lookup,
)
from holdfast.functions.numbers import first_match
from holdfast.operators.ranking import rank_by_score
from holdfast.schemas import Layer
from holdfast.scoring import signals
from holdfast.scoring.rules import (
    DEFAULT_RULES,
    HIGH,
    LOW,
    MEDIUM,
    SIGNALS,
    ScoringRules,
)
from holdfast.sources.scratch import ScratchSpace, checkpointed

SCORE_COLUMNS = (
    "account_id",
    "company_name",
    "segment",
    "plan",
    "mrr",
    "crm_status",
    "cs_owner",
    "risk_level",
    "churn_score",
    *SIGNALS,
    "events_last_30d",
    "engagement_change_pct",
    "active_users_30d",
    "open_critical_tickets",
    "avg_csat_90d",
    "has_overdue",
    "contract_expiring_soon",
    "health_score",
    "nps_score",
)

# Default measures for accounts with no events, no tickets or no contracts.
_NO_ACTIVITY_DEFAULTS = {
    "events_last_30d": 0,
    "events_prev_30d": 0,
    "active_users_30d": 0,
    "open_critical_tickets": 0,
    "reopened_tickets_30d": 0,
    "has_overdue": False,
    "contract_expiring_soon": False,
    "has_not_renewed": False,
}


def has_risk_level(*levels: str) -> Column:
    return F.col("risk_level").isin(*levels)


def is_at_risk() -> Column:
    return has_risk_level(HIGH, MEDIUM)


def priority_order() -> list[Column]:
    """Return the sort order for account outreach. Within a score, null MRR sorts first as it might be the largest."""
    return [F.desc("churn_score"), F.desc_nulls_first("mrr"), F.asc("account_id")]


def total_points() -> Column:
    first, *rest = map(F.col, SIGNALS)
    return sum(rest, first)


def cap_score(points: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    return F.least(points, F.lit(rules.max_score))


def risk_level_for_score(score: Column, rules: ScoringRules = DEFAULT_RULES) -> Column:
    return first_match(
        [(score >= rules.high_from, HIGH), (score >= rules.medium_from, MEDIUM)], LOW
    )


def with_score(measures: DataFrame, rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Derive the four signals, churn score and risk level from each row's measures. Null measures mean no activity."""
    points = (
        signals.engagement_points(rules),
        signals.support_points(rules),
        signals.contract_points(rules),
        signals.crm_points(rules),
    )
    return (
        measures.fillna(
            {
                name: _NO_ACTIVITY_DEFAULTS[name]
                for name in measures.columns
                if name in _NO_ACTIVITY_DEFAULTS
            }
        )
        .withColumns(dict(zip(SIGNALS, points)))
        .withColumn("churn_score", cap_score(total_points(), rules))
        .withColumn("risk_level", risk_level_for_score(F.col("churn_score"), rules))
    )


def score_accounts(
    silver: Layer, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Return every live account with its attributes, measures, signals, score and risk level, without ranking.

    Each source is aggregated to one row per account before the join to avoid skew from hot keys.
    """
    measures = (
        silver.accounts.filter(signals.is_live(rules))
        .withColumnRenamed("status", "crm_status")
        .join(
            signals.compute_engagement_signal(silver.events, as_of, rules),
            "account_id",
            "left",
        )
        .join(
            signals.compute_support_signal(silver.tickets, as_of, rules),
            "account_id",
            "left",
        )
        .join(
            signals.compute_contract_signal(silver.contracts, as_of, rules),
            "account_id",
            "left",
        )
    )
    return with_score(measures, rules)


def score_recent(
    silver: Layer, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Run ``score_accounts`` on recent events only, omitting ``engagement_change_pct``.

    Only that column needs the full event history, to distinguish an account that became inactive (-100) from one
    that never had an event (null). Without it, the date filter is pushed down to the scan and older events are skipped.
    """
    recent_silver = silver._replace(
        events=silver.events.filter(signals.affects_score(as_of, rules))
    )
    return score_accounts(recent_silver, as_of, rules).drop("engagement_change_pct")


def with_rank(scores: DataFrame) -> DataFrame:
    """Add ``risk_rank``: 1 plus the number of accounts with a higher score."""
    return rank_by_score(checkpointed(scores), "churn_score", "risk_rank")


def build_gold_table(scores: DataFrame, scored_at: datetime | None = None) -> DataFrame:
    """Build the gold table by ranking the scored accounts and adding the run timestamp."""
    run_timestamp = F.lit(scored_at or datetime.now(timezone.utc))
    return with_rank(scores.select(*SCORE_COLUMNS)).select(
        "risk_rank", *SCORE_COLUMNS, run_timestamp.alias("scored_at")
    )


def build_gold_from_bronze(
    bronze: Layer, as_of: date, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Build the gold table without materializing silver tables. Only recent events are cleaned and sorted."""
    silver = build_silver_layer(bronze, as_of)
    with ScratchSpace(bronze.events.sparkSession) as scratch:
        ever_active_accounts = accounts_with_events(
            bronze.events, build_domain_lookup(silver.accounts), as_of, scratch
        )
        return build_gold_table(
            score_recent(silver, as_of, rules)
            .join(
                ever_active_accounts.withColumn("has_events", F.lit(True)),
                "account_id",
                "left",
            )
            .withColumn(
                "engagement_change_pct",
                F.when(F.col("has_events"), signals.engagement_change()),
            )
        )


def score_changes(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Compare two sets of scores and return the accounts that were added, were removed or have changed signals."""

    def select_with_prefix(scores: DataFrame, prefix: str) -> DataFrame:
        return scores.select(
            "account_id",
            F.col("churn_score").alias(f"{prefix}_score"),
            F.col("risk_level").alias(f"{prefix}_level"),
            F.array(*SIGNALS).alias(f"{prefix}_signals"),
        )

    change_type = first_match(
        [(F.isnull("old_score"), "added"), (F.isnull("new_score"), "removed")],
        "changed",
    )
    return (
        select_with_prefix(old_scores, "old")
        .join(select_with_prefix(new_scores, "new"), "account_id", "full")
        .filter(~F.col("old_signals").eqNullSafe(F.col("new_signals")))
        .select(
            "account_id",
            change_type.alias("change_type"),
            "old_score",
            "new_score",
            "old_level",
            "new_level",
        )
    )
