"""Contract analytics: renewals, coverage periods, ARR movements and out-of-contract usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import MONEY_TOTAL_TYPE, sum_money, zero_if_null
from holdfast.operators.intervals import merge_intervals
from holdfast.operators.joins import union_all
from holdfast.operators.ranking import rows_before_current, rows_through_current
from holdfast.scoring.signals import is_unrenewed, is_overdue
from holdfast.sources.scratch import checkpointed


def renewal_calendar(
    contracts: DataFrame, scores: DataFrame, horizon_days: int = 365
) -> DataFrame:
    """Aggregate the ARR due for renewal by expiry month and account risk level."""
    arr_filters = {
        "arr_total": None,
        "arr_open": is_unrenewed(),
        "arr_overdue": is_overdue(),
    }
    per_account = (
        contracts.filter(F.col("days_until_expiry").between(0, horizon_days))
        .groupBy("account_id", F.trunc("end_date", "month").alias("expiry_month"))
        .agg(
            F.count("*").alias("contracts"),
            *(sum_money("arr", cond).alias(col) for col, cond in arr_filters.items()),
        )
    )
    return (
        per_account.join(scores.select("account_id", "risk_level"), "account_id")
        .groupBy("expiry_month", "risk_level")
        .agg(
            F.sum("contracts").alias("contracts"),
            F.count("*").alias("accounts"),
            *(sum_money(col).alias(col) for col in arr_filters),
        )
    )


def contract_coverage(contracts: DataFrame) -> DataFrame:
    """Merge each account's contracts into continuous coverage periods, with the gap in days before each period."""
    periods = contracts.select(
        "account_id",
        F.unix_date("start_date").alias("start"),
        F.unix_date("end_date").alias("end"),
        F.lit(1).alias("weight"),
    )
    previous_end = F.lag("end").over(Window.partitionBy("account_id").orderBy("start"))
    return merge_intervals(periods, ["account_id"], reach=1).select(
        "account_id",
        F.date_from_unix_date("start").alias("cover_start"),
        F.date_from_unix_date("end").alias("cover_end"),
        F.col("weight").alias("contracts"),
        (F.col("start") - previous_end - 1).alias("lapse_days"),
    )


def usage_outside_contract(events: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find accounts that used the product on days without an active contract.

    To avoid a range join, events and contracts are unioned into a timeline with one row per account and day.
    A running sum of contract starts (+1) and ends (-1) then gives the number of active contracts.
    """
    contract_boundaries = F.array(
        F.struct(F.col("start_date").alias("day"), F.lit(1).alias("started")),
        F.struct(F.date_add("end_date", 1).alias("day"), F.lit(-1).alias("started")),
    )
    timeline_inputs = [
        contracts.select("account_id", F.inline(contract_boundaries)),
        events.select(
            "account_id",
            F.col("event_date").alias("day"),
            F.lit(True).alias("is_event"),
        ),
    ]
    active_contracts = F.sum("started").over(
        rows_through_current(Window.partitionBy("account_id").orderBy("day"))
    )
    timeline = (
        union_all(timeline_inputs, fill=True)
        .groupBy("account_id", "day")
        .agg(
            zero_if_null(F.sum("started")).alias("started"),
            F.count("is_event").alias("events"),
        )
        .withColumn(
            "uncovered_day",
            F.when((active_contracts == 0) & (F.col("events") > 0), F.col("day")),
        )
    )
    return (
        timeline.groupBy("account_id")
        .agg(
            F.sum("events").alias("events"),
            F.sum(F.when(F.isnotnull("uncovered_day"), F.col("events"))).alias(
                "uncovered_events"
            ),
            F.count("uncovered_day").alias("uncovered_days"),
            F.min("uncovered_day").alias("first_uncovered"),
            F.max("uncovered_day").alias("last_uncovered"),
        )
        .filter(F.col("uncovered_days") > 0)
    )


def revenue_movements(contracts: DataFrame, as_of: date) -> DataFrame:
    """Compute new, reactivation, expansion, contraction and churned ARR per month, through the month of ``as_of``.

    An account's ARR in a month is the sum of positive ``arr`` over the silver contracts active on the month's last day.
    Each contract emits just two deltas (start and end) regardless of its length, and windows see one row per month.
    """
    as_of_month = F.lit(as_of.replace(day=1))
    contract_deltas = F.array(
        F.struct(
            F.trunc("start_date", "month").alias("month_start"),
            F.col("arr").alias("step"),
        ),
        F.struct(
            F.trunc(F.date_add("end_date", 1), "month").alias("month_start"),
            (-F.col("arr")).alias("step"),
        ),
    )
    prior_delta_sum = F.sum("step").over(
        rows_before_current(Window.partitionBy("account_id").orderBy("month_start"))
    )
    arr_delta = F.col("step")
    prior_arr = F.col("before")
    is_won = zero_if_null(prior_arr) == 0
    is_lost = prior_arr + arr_delta == 0
    movement_conditions = {
        "arr_new": prior_arr.isNull(),
        "arr_returned": prior_arr == 0,
        "arr_expansion": (prior_arr > 0) & (arr_delta > 0),
        "arr_contraction": (arr_delta < 0) & ~is_lost,
        "arr_lost": is_lost,
    }
    monthly_totals = checkpointed(
        contracts.filter(F.col("arr") > 0)
        .select("account_id", F.inline(contract_deltas))
        .filter(F.col("month_start") <= as_of_month)
        .groupBy("account_id", "month_start")
        .agg(F.sum("step").alias("step"))
        .filter(arr_delta != 0)
        .withColumns({"before": prior_delta_sum, "amount": F.abs(arr_delta)})
        .groupBy("month_start")
        .agg(
            *(
                sum_money("amount", cond).alias(col)
                for col, cond in movement_conditions.items()
            ),
            sum_money("step").alias("step"),
            F.count_if(is_won).alias("accounts_won"),
            F.count_if(is_lost).alias("accounts_lost"),
        )
    )
    months = monthly_totals.select(
        F.explode(
            F.sequence(F.min("month_start"), as_of_month, F.expr("INTERVAL 1 MONTH"))
        )
    )
    preceding = rows_before_current(Window.orderBy("month_start"))
    opening_arr = zero_if_null(F.sum("step").over(preceding))
    return (
        months.toDF("month_start")
        .join(monthly_totals, "month_start", "left")
        .fillna(0)
        .select(
            "month_start",
            opening_arr.cast(MONEY_TOTAL_TYPE).alias("arr_opening"),
            *movement_conditions,
            (opening_arr + arr_delta).cast(MONEY_TOTAL_TYPE).alias("arr_closing"),
            zero_if_null(
                F.sum(F.col("accounts_won") - F.col("accounts_lost")).over(preceding)
            ).alias("accounts_opening"),
            "accounts_lost",
        )
    )
