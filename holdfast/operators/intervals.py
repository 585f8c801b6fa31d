"""Merging of overlapping intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ranking import rows_before_current, rows_through_current


def merge_intervals(intervals: DataFrame, key: Sequence[str], reach: int) -> DataFrame:
    """Merge each key's intervals that overlap or are separated by a gap of at most ``reach``.

    Input and output have the key columns, integer ``start`` and ``end``, and a ``weight`` that is summed.
    Intervals that start in the same bucket of width ``reach`` always merge, so they are pre-aggregated.
    The window then processes at most one row per time bucket, however many rows the key has.
    """
    aggregations = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("weight").alias("weight"),
    ]
    buckets = intervals.groupBy(
        *key, F.floor(F.col("start") / reach).alias("_stretch")
    ).agg(*aggregations)
    window = Window.partitionBy(*key).orderBy("start")
    is_after_gap = (
        F.col("start") > F.max("end").over(rows_before_current(window)) + reach
    )
    return (
        buckets.withColumn("_after_gap", is_after_gap)
        .withColumn("_run", F.count_if("_after_gap").over(rows_through_current(window)))
        .groupBy(*key, "_run")
        .agg(*aggregations)
        .drop("_run")
    )
