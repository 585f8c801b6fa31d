"""Silver events and daily usage totals, maintained incrementally from the event stream.

``domain_lookup`` is the result of ``build_domain_lookup`` on the silver accounts, which are static while a job runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning.silver import clean_events, silver_event_columns
from holdfast.functions.dates import utc_date
from holdfast.functions.numbers import null_if_negative, zero_if_null
from holdfast.functions.text import normalized
from holdfast.operators.joins import union_all
from holdfast.schemas import EVENTS
from holdfast.session import bounded_tasks
from holdfast.sources.literal import empty_table
from holdfast.streaming.copies import COPY_COLUMNS, EventDeduplicator
from holdfast.streaming.job import MicroBatch, StreamJob


def is_error() -> Column:
    """Return whether a raw event reports a product error."""
    return normalized("event_type") == "error"


class SilverEvents(StreamJob):
    """Maintains the silver events table. A batch rewrites only the date partitions where a retry supersedes a row."""

    inputs = {"events": EVENTS.schema.names}

    def __init__(self, folder: str, domain_lookup: DataFrame, as_of: date):
        super().__init__(domain_lookup.sparkSession, folder)
        self.copies = EventDeduplicator(self, domain_lookup, as_of)
        schema = clean_events(
            empty_table(self.spark, EVENTS.schema), domain_lookup, as_of
        ).schema
        self.silver = self.table(
            "silver_events", schema, by="event_date", runs=utc_date("ingested_at")
        )

    def apply(self, batch: MicroBatch, events: DataFrame) -> None:
        changes = self.copies.changes(batch, events)
        retracted_keys = changes.rows.filter(F.col("weight") < 0).select(
            "event_id", "ingested_at", "event_date"
        )
        batch.merge(
            self.silver, changes.winners.select(*silver_event_columns()), retracted_keys
        )
        self.copies.commit(batch, changes)

    def read(self) -> DataFrame:
        return self.silver.read()


class DailyUsage(StreamJob):
    """Maintains daily event, user and error counts and total duration per account.

    Each batch adds its deltas to the stored totals. The distinct user count increases when a user's event count
    for the day becomes nonzero, and decreases when it returns to zero.
    """

    inputs = {"events": (*COPY_COLUMNS, "duration_sec")}
    _COLUMNS = "account_id string, event_date date, events long, users long, error_events long, duration_sec long"

    def __init__(self, folder: str, domain_lookup: DataFrame, as_of: date):
        super().__init__(domain_lookup.sparkSession, folder)
        extra_columns = [
            F.trim("user_id").alias("user_id"),
            is_error().alias("is_error"),
            null_if_negative(F.col("duration_sec")).alias("duration_sec"),
        ]
        self.copies = EventDeduplicator(self, domain_lookup, as_of, extra_columns)
        self.totals = self.table("daily_usage", self._COLUMNS, by="event_date")

    def apply(self, batch: MicroBatch, events: DataFrame) -> None:
        changes = self.copies.changes(batch, events)
        group_keys = ["account_id", "event_date"]
        weight = F.col("weight")
        is_new = F.col("is_new")
        prior_changes = self.copies.logged_with(
            batch, changes, [*group_keys, "user_id"]
        )
        stored_totals = self.totals.read(changes.dates)
        metrics = {
            "events": weight,
            "error_events": F.when(F.col("is_error"), weight),
            "duration_sec": weight * F.col("duration_sec"),
        }
        per_user = (
            union_all(
                [changes.rows.withColumn("is_new", F.lit(True)), prior_changes],
                fill=True,
            )
            .groupBy(*group_keys, "user_id")
            .agg(
                F.sum(weight).alias("events_now"),
                F.bool_or(is_new).alias("is_new"),
                *(
                    zero_if_null(F.sum(F.when(is_new, value))).alias(name)
                    for name, value in metrics.items()
                ),
            )
            .filter(is_new)
        )
        user_count_delta = F.signum("events_now") - F.signum(
            F.col("events_now") - F.col("events")
        )
        deltas = per_user.withColumn(
            "users",
            F.when(F.isnull("user_id"), 0).otherwise(user_count_delta.cast("long")),
        )
        totals = (
            union_all([deltas, stored_totals], fill=True)
            .groupBy(*group_keys)
            .agg(*(F.sum(name).alias(name) for name in (*metrics, "users")))
        )
        stored_event_count = stored_totals.agg(zero_if_null(F.sum("events"))).first()[0]
        with bounded_tasks(totals.sparkSession, changes.size + stored_event_count):
            batch.append(
                self.totals, totals.filter(F.col("events") > 0), replacing=changes.dates
            )
        self.copies.commit(batch, changes)

    def read(self) -> DataFrame:
        return self.totals.read()
