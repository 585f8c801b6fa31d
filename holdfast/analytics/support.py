"""Support analytics: ticket backlog, resolution times and usage around critical tickets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import clamp, zero_if_null, rounded_ratio
from holdfast.operators.joins import lookup, union_all
from holdfast.operators.ranking import rows_through_current
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.scoring.signals import is_critical


def ticket_backlog_daily(tickets: DataFrame, as_of: date, days: int = 90) -> DataFrame:
    """Count opened, resolved and still-open tickets per recent day and priority, based on dates rather than status."""
    opening_date = as_of - timedelta(days + 1)
    valid = tickets.filter(
        F.col("created_date") <= F.coalesce("resolved_date", "created_date")
    )

    def make_delta(date_col: str, opened: int, resolved: int) -> Column:
        """Build a backlog delta. Dates are clamped to one day outside the range to bound the days per priority."""
        clamped_date = clamp(
            F.coalesce(date_col, F.lit(date.max)), opening_date, as_of + timedelta(1)
        )
        return F.struct(
            clamped_date.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(resolved).alias("resolved"),
        )

    per_priority = (
        valid.select(
            "priority",
            F.inline(
                F.array(
                    make_delta("created_date", 1, 0), make_delta("resolved_date", 0, 1)
                )
            ),
        )
        .groupBy("priority", "day")
        .agg(
            F.struct(
                F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved")
            ).alias("moves")
        )
        .groupBy("priority")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "moves"))).alias("by_day")
        )
    )
    deltas = F.try_element_at("by_day", F.col("backlog_date"))
    running_window = rows_through_current(
        Window.partitionBy("priority").orderBy("backlog_date")
    )
    return (
        per_priority.withColumn(
            "backlog_date", F.explode(F.sequence(F.lit(opening_date), F.lit(as_of)))
        )
        .select(
            "backlog_date",
            "priority",
            *(zero_if_null(deltas[col]).alias(col) for col in ("opened", "resolved")),
        )
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("resolved")).over(running_window)
        )
        .filter(F.col("backlog_date") > opening_date)
    )


def resolution_stats(tickets: DataFrame) -> DataFrame:
    """Aggregate resolution times, reopen counts and satisfaction by category and priority.

    The median and 90th percentile are exact, computed from a histogram of ``resolution_days``.
    """
    group_cols = ["category", "priority"]
    histogram = tickets.groupBy(*group_cols, "resolution_days").agg(
        F.count("*").alias("tickets"),
        F.count_if("reopened").alias("reopened_tickets"),
        F.count("resolution_days").alias("timed_tickets"),
        F.sum("satisfaction").alias("rating_sum"),
        F.count("satisfaction").alias("ratings"),
    )
    resolution_window = Window.partitionBy(*group_cols).orderBy("resolution_days")
    cumulative = histogram.withColumns(
        {
            "timed_so_far": F.sum("timed_tickets").over(
                rows_through_current(resolution_window)
            ),
            "timed_in_all": F.sum("timed_tickets").over(
                Window.partitionBy(*group_cols)
            ),
        }
    )

    def percentile(pct: int) -> Column:
        return F.min(
            F.when(
                F.col("timed_so_far") * 100 >= F.col("timed_in_all") * pct,
                F.col("resolution_days"),
            )
        )

    return cumulative.groupBy(*group_cols).agg(
        *(
            F.sum(name).alias(name)
            for name in ("tickets", "reopened_tickets", "timed_tickets")
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        rounded_ratio(F.sum("rating_sum"), F.sum("ratings")).alias("avg_csat"),
    )


def usage_around_critical_tickets(
    tickets: DataFrame,
    events: DataFrame,
    as_of: date,
    days: int = 14,
    rules: ScoringRules = DEFAULT_RULES,
) -> DataFrame:
    """Count account events in the ``days`` before and after each critical ticket old enough to have both periods.

    To avoid a range join, tickets and events are unioned into a timeline with one row per account and day.
    Each ticket is then joined back to the timeline on account and creation date.
    """
    critical_tickets = tickets.filter(
        is_critical(rules) & (F.col("created_date") <= as_of - timedelta(days))
    ).select("ticket_id", "account_id", "created_date")
    timeline_inputs = [
        critical_tickets.select(
            "account_id",
            F.col("created_date").alias("day"),
            F.lit(False).alias("is_event"),
        ),
        events.select(
            "account_id",
            F.col("event_date").alias("day"),
            F.lit(True).alias("is_event"),
        ),
    ]
    timeline = (
        union_all(timeline_inputs)
        .groupBy("account_id", "day")
        .agg(
            F.count_if("is_event").alias("events"),
            F.bool_or(~F.col("is_event")).alias("has_ticket"),
        )
        .withColumn("day_no", F.unix_date("day"))
    )
    account_window = Window.partitionBy("account_id").orderBy("day_no")
    last_active = F.max(F.when(F.col("events") > 0, F.col("day")))
    usage_stats = timeline.select(
        "account_id",
        F.col("day").alias("created_date"),
        "has_ticket",
        zero_if_null(
            F.sum("events").over(account_window.rangeBetween(-days, -1))
        ).alias("events_before"),
        zero_if_null(F.sum("events").over(account_window.rangeBetween(1, days))).alias(
            "events_after"
        ),
        last_active.over(
            account_window.rangeBetween(Window.unboundedPreceding, -1)
        ).alias("last_active_date"),
    )
    return lookup(
        critical_tickets,
        usage_stats.filter("has_ticket").drop("has_ticket"),
        ["account_id", "created_date"],
    )
