"""Deduplication of retried events in the event stream.

A retry can arrive weeks late and even belong to another account, so it must be able to retract the record that it
supersedes. Event keys go into an append-only changelog, with a ``weight`` of 1 for an insert and -1 for a
retraction. Any weighted count or sum over the changelog equals the same aggregate over the silver events.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning.silver import (
    EVENT_DEDUP_KEY,
    build_duplicate_filter,
    latest_first_order,
    get_latest_valid_events,
)
from holdfast.functions.dates import utc_date
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import first_per_key
from holdfast.operators.repeats import build_duplicate_key_filter
from holdfast.operators.sifting import KeyBloomFilter, hash_keys, without_keys
from holdfast.schemas import EVENTS
from holdfast.session import bounded_tasks
from holdfast.sources.literal import empty_table
from holdfast.streaming.job import MicroBatch, StreamJob

# The raw columns needed to deduplicate an event and resolve its account.
COPY_COLUMNS = ("event_id", "ingested_at", "admin_email", *EVENT_DEDUP_KEY)

_IDENTITY = ("event_id", "ingested_at")
# Duplicates are matched on raw values, which the changelog stores under these aliases alongside any cleaned values.
_RAW_COLUMN_NAMES = {
    name: f"raw_{name}" for name in EVENT_DEDUP_KEY if name != "event_date"
}
_DEDUP_KEY = (*_RAW_COLUMN_NAMES.values(), "event_date")


class DedupChanges(NamedTuple):
    """A batch's deduplicated raw events with their accounts, new changelog rows, affected dates and input row count."""

    winners: DataFrame
    rows: DataFrame
    dates: list[str]
    size: int


class EventDeduplicator:
    """Deduplicates events against a changelog of their keys. ``extra_columns`` of each raw event are stored too."""

    def __init__(
        self,
        job: StreamJob,
        domain_lookup: DataFrame,
        as_of: date,
        extra_columns: Sequence[Column] = (),
    ):
        self._directory = domain_lookup
        self._as_of = as_of
        raw_columns = (
            F.col(name).alias(alias) for name, alias in _RAW_COLUMN_NAMES.items()
        )
        self._columns = [
            *_IDENTITY,
            "account_id",
            "event_date",
            *raw_columns,
            *extra_columns,
            F.lit(1).alias("weight"),
        ]
        schema = (
            get_latest_valid_events(
                empty_table(job.spark, EVENTS.schema), domain_lookup, as_of
            )
            .select(*self._columns)
            .schema
        )
        self.log = job.table(
            "copies", schema, by="event_date", runs=utc_date("ingested_at")
        )

    def changes(self, batch: MicroBatch, events: DataFrame) -> DedupChanges:
        """Compute the inserts and retractions for these raw events. The changelog is unchanged until ``commit``."""
        row_count = events.count()
        with bounded_tasks(events.sparkSession, row_count):
            new_events = batch.keep(
                get_latest_valid_events(
                    events, self._directory, self._as_of, build_duplicate_filter(events)
                )
            )
        dates = self.log.partitions_of(new_events)

        # A record is only ever superseded by a newer one, so the latest insert per key is the current record.
        incoming = new_events.select(*self._columns).select(
            *_DEDUP_KEY, F.struct(*_IDENTITY).alias("new")
        )
        existing = self.log.read(dates).filter(F.col("weight") > 0)
        if self.log.head.folders(dates):
            duplicate_filter = build_duplicate_key_filter(
                [existing, incoming], _DEDUP_KEY
            )
            existing, incoming = (
                duplicate_filter.sift(df, _DEDUP_KEY).candidates
                for df in (existing, incoming)
            )
        conflicts = batch.keep(
            first_per_key(
                lookup(existing, incoming, _DEDUP_KEY), _DEDUP_KEY, latest_first_order()
            )
        )
        wins_tiebreak = (F.col("new.ingested_at") == F.col("ingested_at")) & (
            F.col("new.event_id") < F.col("event_id")
        )
        is_superseded = (
            F.col("new.ingested_at") > F.col("ingested_at")
        ) | wins_tiebreak
        retractions = (
            conflicts.filter(is_superseded).drop("new").withColumn("weight", F.lit(-1))
        )

        inserts = without_keys(
            new_events, conflicts.filter(~is_superseded).select("new.*")
        )
        return DedupChanges(
            inserts,
            inserts.select(*self._columns).unionByName(retractions),
            dates,
            row_count,
        )

    def logged_with(
        self, batch: MicroBatch, changes: DedupChanges, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return stored rows matching a change on ``key_columns`` (date included), plus Bloom filter false positives."""
        dates = [
            partition
            for partition in self.log.head.partitions
            if partition in changes.dates
        ]
        existing = self.log.read(dates)
        if not dates:
            return existing
        late_changes = changes.rows.filter(
            F.col("event_date").cast("string").isin(dates)
        )
        return (
            KeyBloomFilter(batch.keep(hash_keys(late_changes, key_columns)))
            .sift(existing, key_columns)
            .candidates
        )

    def commit(self, batch: MicroBatch, changes: DedupChanges) -> None:
        batch.append(self.log, changes.rows)
