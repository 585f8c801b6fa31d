"""Product usage over time.

Events are pre-aggregated by day or week, so the size of an account or user window partition is bounded by the
date range, regardless of the largest customer's event volume.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.dates import is_age_between, week_start
from holdfast.functions.numbers import zero_if_null, percent
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import rows_through_current
from holdfast.sources.scratch import checkpointed

# Window length in days per active-user metric. The monthly window is 31 days, to match the score's recent period.
ACTIVE_USER_LOOKBACKS = {"users_1d": 1, "users_7d": 7, "users_30d": 31}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active users for each day on which an account has events.

    A user's active day emits +1 if they had no activity in the preceding window, and -1 one window length later if
    they have not returned by then. Running sums of these deltas give the counts without collecting sets of users.
    """
    user_window = Window.partitionBy("account_id", "user_id").orderBy("event_date")
    activity = (
        events.groupBy("account_id", "user_id", "event_date")
        .agg(F.count("*").alias("events"))
        .withColumn(
            "since_last",
            F.datediff("event_date", F.lag("event_date").over(user_window)),
        )
        .withColumn(
            "until_next",
            F.datediff(F.lead("event_date").over(user_window), "event_date"),
        )
    )

    def flag_inactivity(gap_col: str, window_days: int) -> Column:
        return (
            F.isnotnull("user_id")
            & (F.isnull(gap_col) | (F.col(gap_col) > window_days))
        ).cast("int")

    def make_delta(day: Column, event_count: Column, **user_deltas: Column) -> Column:
        delta_cols = (
            user_deltas.get(name, F.lit(0)).alias(name)
            for name in ACTIVE_USER_LOOKBACKS
        )
        return F.struct(
            day.alias("event_date"),
            event_count.cast("long").alias("events"),
            *delta_cols,
        )

    entry_flags = {
        name: flag_inactivity("since_last", days)
        for name, days in ACTIVE_USER_LOOKBACKS.items()
    }
    exit_deltas = [
        make_delta(
            F.date_add("event_date", days),
            F.lit(0),
            **{name: -flag_inactivity("until_next", days)},
        )
        for name, days in ACTIVE_USER_LOOKBACKS.items()
    ]
    entry_delta = make_delta(F.col("event_date"), F.col("events"), **entry_flags)
    deltas = activity.select("account_id", F.inline(F.array(entry_delta, *exit_deltas)))
    running_window = rows_through_current(
        Window.partitionBy("account_id").orderBy("event_date")
    )
    return (
        deltas.filter((F.col("events") > 0) | (F.least(*ACTIVE_USER_LOOKBACKS) < 0))
        .groupBy("account_id", "event_date")
        .agg(*(F.sum(name).alias(name) for name in ("events", *ACTIVE_USER_LOOKBACKS)))
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ACTIVE_USER_LOOKBACKS}
        )
        .filter(F.col("events") > 0)
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute the share active in each subsequent week."""
    keys = ["account_id", "user_id"]
    active_weeks = (
        events.filter(F.isnotnull("user_id"))
        .select(*keys, week_start("event_date").alias("week"))
        .distinct()
    )
    cohorts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*keys))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every user is active in their first week, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_users"),
        "active_users",
        percent(F.col("active_users"), cohort_size).alias("retained_pct"),
    )


def feature_adoption(
    events: DataFrame, scores: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compute recent usage and the account adoption rate per product module and risk level."""
    risk_levels = checkpointed(scores.select("account_id", "risk_level"))
    per_account = (
        events.filter(
            is_age_between("event_date", as_of, 0, days) & F.isnotnull("feature_module")
        )
        .groupBy("account_id", "feature_module")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.sum("duration_sec").alias("duration_sec"),
        )
    )
    per_level = (
        lookup(per_account, risk_levels, "account_id")
        .groupBy("risk_level", "feature_module")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("accounts"),
            F.sum("users").alias("users"),
            zero_if_null(F.sum("duration_sec")).alias("duration_sec"),
        )
    )
    return (
        lookup(per_level, risk_levels.groupBy("risk_level").count(), "risk_level")
        .withColumn("adoption_pct", percent(F.col("accounts"), F.col("count")))
        .drop("count")
    )


def usage_drop_weeks(
    events: DataFrame, as_of: date, baseline_weeks: int = 8, min_baseline: int = 24
) -> DataFrame:
    """Find completed weeks in which an account's event count fell below half its trailing weekly average.

    Each active week is exploded into the baselines of the following weeks, which also creates rows for inactive weeks.
    """
    weekly_counts = events.groupBy(
        "account_id", week_start("event_date").alias("week")
    ).count()
    is_same_week = F.col("weeks_later") == 0
    scaled_events = F.col("events") * baseline_weeks
    baseline = F.col("baseline_events")
    return (
        weekly_counts.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_weeks)))
        )
        .withColumn("week_start", F.date_add("week", F.col("weeks_later") * 7))
        .filter(F.col("week_start") <= as_of - timedelta(6))
        .groupBy("account_id", "week_start")
        .agg(
            F.sum(F.when(is_same_week, F.col("count")).otherwise(0)).alias("events"),
            F.sum(F.when(is_same_week, 0).otherwise(F.col("count"))).alias(
                "baseline_events"
            ),
        )
        .filter((baseline >= min_baseline) & (scaled_events * 2 < baseline))
        .withColumn("change_pct", percent(scaled_events - baseline, baseline))
    )
