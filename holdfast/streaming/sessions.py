"""Sessionization of each user's events by inactivity gap."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.cleaning.silver import EVENT_DEDUP_KEY, is_past_event
from holdfast.functions.dates import SECONDS_PER_DAY, epoch_day, epoch_second, utc_date
from holdfast.functions.numbers import any_of
from holdfast.operators.intervals import merge_intervals
from holdfast.operators.joins import semi_join, not_matching
from holdfast.streaming.job import MicroBatch, StreamJob, compute_day_ranges

SESSION_GAP_SECONDS = 1800
_USER_KEY = ["org_id", "user_id"]


class UserSessions(StreamJob):
    """Maintains the sessions table. A late event can extend a stored session or merge two.

    Spark's session windows would need a watermark and so drop late events; sessions are merged as intervals instead.
    """

    inputs = {"events": EVENT_DEDUP_KEY}
    _SEEN = "org_id string, user_id string, event_type string, second long"
    _SESSIONS = "org_id string, user_id string, session_start timestamp, session_end timestamp, events long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date,
        gap_seconds: int = SESSION_GAP_SECONDS,
    ):
        super().__init__(spark, folder)
        self.as_of, self.gap = as_of, gap_seconds
        self.seen = self.table(
            "seen", self._SEEN, by=F.date_from_unix_date(epoch_day(F.col("second")))
        )
        self.sessions = self.table(
            "sessions", self._SESSIONS, by=utc_date("session_start")
        )

    def apply(self, batch: MicroBatch, events: DataFrame) -> None:
        valid_events = batch.keep(self._timed(events))
        day_ranges = compute_day_ranges(valid_events, epoch_day(F.col("second")))
        time_ranges = [
            (first * SECONDS_PER_DAY, (last + 1) * SECONDS_PER_DAY)
            for first, last in day_ranges
        ]
        new_events = batch.keep(
            not_matching(
                valid_events, self.seen.read(self.seen.partitions_of(valid_events))
            )
        )
        event_intervals = self._moments(new_events)

        overlaps_batch = any_of(
            (F.col("session_end") >= F.timestamp_seconds(F.lit(start - self.gap)))
            & (F.col("session_start") <= F.timestamp_seconds(F.lit(end + self.gap)))
            for start, end in time_ranges
        )
        affected_sessions = batch.keep(
            self._near(self.sessions.read().filter(overlaps_batch), event_intervals)
        )
        merged_sessions = merge_intervals(
            event_intervals.unionByName(affected_sessions), _USER_KEY, self.gap
        ).select(
            *_USER_KEY,
            F.timestamp_seconds("start").alias("session_start"),
            F.timestamp_seconds("end").alias("session_end"),
            F.col("weight").alias("events"),
        )
        stale_keys = affected_sessions.select(
            *_USER_KEY, F.timestamp_seconds("start").alias("session_start")
        )
        batch.merge(self.sessions, merged_sessions, stale_keys)
        batch.append(self.seen, new_events)

    def _timed(self, events: DataFrame) -> DataFrame:
        """Return the distinct events that have a user and a valid timestamp, converted to epoch seconds."""
        return (
            events.filter(is_past_event(self.as_of))
            .select(
                *_USER_KEY,
                "event_type",
                epoch_second("event_date", "event_time").alias("second"),
            )
            .dropna(subset=["user_id", "second"])
            .distinct()
        )

    def _moments(self, events: DataFrame) -> DataFrame:
        """Convert each event to a zero-length interval."""
        return events.select(
            "org_id",
            F.trim("user_id").alias("user_id"),
            F.col("second").alias("start"),
            F.col("second").alias("end"),
            F.lit(1).alias("weight"),
        )

    def _near(self, sessions: DataFrame, event_intervals: DataFrame) -> DataFrame:
        """Return, as intervals, the sessions within the inactivity gap of a day on which their user has a new event."""
        session_intervals = sessions.select(
            *_USER_KEY,
            F.unix_seconds("session_start").alias("start"),
            F.unix_seconds("session_end").alias("end"),
            F.col("events").alias("weight"),
        )
        days = F.explode(
            F.sequence(
                epoch_day(F.col("start") - self.gap), epoch_day(F.col("end") + self.gap)
            )
        )
        active_user_days = event_intervals.select(
            *_USER_KEY, epoch_day(F.col("start")).alias("day")
        )
        return (
            semi_join(
                session_intervals.withColumn("day", days), active_user_days.distinct()
            )
            .drop("day")
            .distinct()
        )

    def read(self) -> DataFrame:
        return self.sessions.read()
