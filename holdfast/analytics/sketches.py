"""Approximate aggregates from bounded-size sketches, for queries that run too often to rescan the events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.dates import is_age_between, days_until

# 2^13 registers: at most 8 KiB per sketch, about 1.2% standard error, and nearly exact for small accounts.
USER_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
DURATION_QUANTILES = {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of users per account and day."""
    # Hash the ids first, because the sketch ignores empty strings.
    users = events.filter(F.isnotnull("user_id")).select(
        "account_id", "event_date", F.xxhash64("user_id").alias("user")
    )
    return users.groupBy("account_id", "event_date").agg(
        F.hll_sketch_agg("user", USER_SKETCH_BITS).alias("users")
    )


def estimate_active_users(
    sketches: DataFrame, as_of: date, lookbacks: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Estimate distinct users per account and lookback window (in days) by merging the daily sketches."""
    return (
        sketches.filter(is_age_between("event_date", as_of, 0, max(lookbacks)))
        .withColumn("lookback_days", F.explode(F.lit(list(lookbacks))))
        .filter(-days_until("event_date", as_of) <= F.col("lookback_days"))
        .groupBy("account_id", "lookback_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_estimate"))
    )


def duration_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate event duration quantiles per product module and platform."""
    quantiles = F.percentile_approx(
        "duration_sec", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        events.filter(F.isnotnull("duration_sec"))
        .groupBy("feature_module", "platform")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
        )
    )
