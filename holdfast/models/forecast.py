"""Per-account usage forecasts from a regression trained on the usage history of all accounts."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import is_age_between
from holdfast.functions.numbers import clamp
from holdfast.session import run_concurrently
from holdfast.sources.scratch import checkpointed

HORIZON_DAYS = 30
# Events in each horizon-length period are bucketed by age in days. The short recent buckets capture declining usage.
DAY_BUCKETS = ((0, 6), (7, 13), (14, HORIZON_DAYS - 1))
# Periods are numbered backwards from 0, the latest. The backtest is trained to predict period 1 from periods 2 and 3.
NUM_PERIODS = 4
_MAX_LOG_COUNT = 40


def _count_column_name(period: int, bucket: int) -> str:
    return f"events_{period}_{bucket}"


def _period_total(period: int) -> Column:
    return sum(
        F.col(_count_column_name(period, bucket)) for bucket in range(len(DAY_BUCKETS))
    )


def _period_features(period: int) -> list[Column]:
    """Build the usage trend and inactivity features available at the end of a period.

    Features for active accounts are ratios, so the error does not keep growing with account size.
    """
    last_week, prev_week, _ = (
        F.col(_count_column_name(period, bucket)) for bucket in range(len(DAY_BUCKETS))
    )
    log_total = F.log1p(_period_total(period))
    prev_log_total = F.log1p(_period_total(period + 1))
    inactive_flags = [
        (count == 0).cast("double")
        for count in (last_week, last_week + prev_week, _period_total(period))
    ]
    return [
        *(
            F.log1p(count * (HORIZON_DAYS / 7)) - log_total
            for count in (last_week, prev_week)
        ),
        prev_log_total - log_total,
        F.exp(-log_total / 2),
        *inactive_flags,
        *(
            flag * baseline
            for flag, baseline in zip(
                inactive_flags, (log_total, log_total, prev_log_total)
            )
        ),
    ]


def _predict_next_period(history: DataFrame, period: int) -> Column:
    """Predict the next period's event count by regressing log growth on data up to the end of ``period`` only."""
    growth = F.log1p(_period_total(period)) - F.log1p(_period_total(period + 1))
    examples = history.select(
        array_to_vector(F.array(*_period_features(period + 1))).alias("features"),
        growth.alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=0.01).fit(examples)
    terms = (
        feature * float(weight)
        for feature, weight in zip(_period_features(period), model.coefficients)
    )
    return F.expm1(
        clamp(
            sum(terms, F.log1p(_period_total(period)) + model.intercept),
            0,
            _MAX_LOG_COUNT,
        )
    )


def forecast_usage(
    live_accounts: DataFrame, events: DataFrame, as_of: date
) -> DataFrame:
    """Forecast each account's event count for the next 30 days and backtest the method on the last 30."""
    counts = [
        F.count_if(
            is_age_between(
                "event_date", as_of - timedelta(period * HORIZON_DAYS), *age_range
            )
        ).alias(_count_column_name(period, bucket))
        for period in range(NUM_PERIODS)
        for bucket, age_range in enumerate(DAY_BUCKETS)
    ]
    recent_events = events.filter(
        is_age_between("event_date", as_of, 0, NUM_PERIODS * HORIZON_DAYS - 1)
    )
    usage = recent_events.groupBy("account_id").agg(*counts)
    history = checkpointed(
        live_accounts.select("account_id").join(usage, "account_id", "left").fillna(0)
    )
    if history.isEmpty():
        backtest = forecast = F.lit(0.0)
    else:
        backtest, forecast = run_concurrently(
            history.sparkSession, partial(_predict_next_period, history), (1, 0)
        )
    return history.select(
        "account_id",
        _period_total(1).alias("prior_events"),
        _period_total(0).alias("actual_events"),
        backtest.alias("backtest_events"),
        forecast.alias("forecast_events"),
    )
