"""Data quality checks on a snapshot folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.quality import checks
from holdfast.schemas import EVENTS
from holdfast.snapshot import Snapshot
from holdfast.sources.lakehouse import Lakehouse


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each bronze text column: nulls, placeholders, and distinct values before and after normalization."""
    return checks.profile_text_columns(Snapshot(spark, folder).bronze)


def silver_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows dropped during cleaning, and count all bronze rows by outcome."""
    snapshot = Snapshot(spark, folder)
    return checks.reconcile(
        snapshot.bronze,
        snapshot.as_of,
        Lakehouse.fresh(spark).table("ops", "dropped_rows"),
    )


def event_arrival_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count late, misdated and duplicate events per load date, as a health check of the event tracker."""
    return checks.summarize_event_arrivals(Snapshot(spark, folder).raw(EVENTS))
