"""Early warnings from the ticket stream. Each ticket is assumed to arrive exactly once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.functions.numbers import zero_if_null
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import top_n_per_group
from holdfast.schemas import TICKETS
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.scoring.signals import critical_ticket_points, is_live, is_open_critical
from holdfast.streaming.copies import COPY_COLUMNS, EventDeduplicator
from holdfast.streaming.events import is_error
from holdfast.streaming.job import MicroBatch, StreamJob, with_missing_columns


class TicketEscalations(StreamJob):
    """Appends an escalation whenever a live account's open critical ticket count reaches a support signal threshold.

    Batches must arrive in ingestion order. Counting stops at the highest threshold, which bounds state per account.
    """

    inputs = {
        "tickets": ["ticket_id", "requester_email", "priority", "status", "ingested_at"]
    }
    _COLUMNS = (
        "account_id string, open_critical_tickets int, points int, "
        "ticket_id string, raised_at timestamp, cs_owner string"
    )

    def __init__(
        self,
        folder: str,
        accounts: DataFrame,
        domain_lookup: DataFrame,
        rules: ScoringRules = DEFAULT_RULES,
    ):
        super().__init__(accounts.sparkSession, folder)
        self.owners = accounts.filter(is_live(rules)).select("account_id", "cs_owner")
        self.directory, self.rules = domain_lookup, rules
        self.counted = self.table(
            "counted_tickets", "account_id string, ticket_id string"
        )
        self.escalations = self.table("escalations", self._COLUMNS)

    def apply(self, batch: MicroBatch, tickets: DataFrame) -> None:
        thresholds = [count for count, _ in self.rules.critical_at_least]
        critical_tickets = silver.clean_tickets(
            with_missing_columns(tickets, TICKETS), self.directory
        ).filter(is_open_critical(self.rules))
        ranked_tickets = batch.keep(
            top_n_per_group(
                critical_tickets,
                ["account_id"],
                ["ingested_at", "ticket_id"],
                max(thresholds),
                "place",
            )
            .join(self.owners, "account_id")
            .join(
                self.counted.read().groupBy("account_id").count(), "account_id", "left"
            )
            .withColumn(
                "open_critical_tickets",
                (F.col("place") + zero_if_null("count")).cast("int"),
            )
            .filter(F.col("open_critical_tickets") <= max(thresholds))
            .withColumnRenamed("ingested_at", "raised_at")
            .select(
                "account_id",
                "open_critical_tickets",
                "ticket_id",
                "raised_at",
                "cs_owner",
            )
        )
        new_escalations = ranked_tickets.filter(
            F.col("open_critical_tickets").isin(thresholds)
        )
        batch.append(
            self.escalations,
            new_escalations.withColumn("points", critical_ticket_points(self.rules)),
        )
        batch.append(self.counted, ranked_tickets)

    def read(self) -> DataFrame:
        return self.escalations.read()


class ErrorsBeforeTickets(StreamJob):
    """Maintains, for each ticket, its account's product error count over a lookback window ending on its creation date.

    Either stream may arrive first, and the other may be arbitrarily late. Errors are pre-aggregated per account
    and day before the join, which avoids a many-to-many join between tickets and errors.
    """

    inputs = {
        "tickets": ["ticket_id", "requester_email", "created_date"],
        "events": COPY_COLUMNS,
    }
    _TICKET_COLUMNS = "ticket_id string, account_id string, created_date date"
    _MATCH_COLUMNS = f"{_TICKET_COLUMNS}, error_events long, last_error_date date"

    def __init__(
        self, folder: str, domain_lookup: DataFrame, as_of: date, days_before: int = 2
    ):
        super().__init__(domain_lookup.sparkSession, folder)
        self.directory = domain_lookup
        self.days_before = days_before
        self.errors = EventDeduplicator(self, domain_lookup, as_of)
        self.tickets = self.table("tickets", self._TICKET_COLUMNS, by="created_date")
        self.matches = self.table("matches", self._MATCH_COLUMNS, by="created_date")

    def apply(self, batch: MicroBatch, tickets: DataFrame, events: DataFrame) -> None:
        # Duplicates share the same raw event type, so other types can be filtered out before deduplication.
        changes = self.errors.changes(batch, events.filter(is_error()))
        valid_tickets = silver.clean_tickets(
            with_missing_columns(tickets, TICKETS), self.directory
        ).filter(F.isnotnull("created_date"))
        new_tickets = batch.keep(
            valid_tickets.select("ticket_id", "account_id", "created_date")
        )

        join_keys = ["account_id", "created_date"]
        keys_from_errors = changes.rows.select(
            "account_id",
            _explode_date_range("event_date", 0, self.days_before).alias(
                "created_date"
            ),
        )
        affected_keys = batch.keep(
            new_tickets.select(*join_keys).unionByName(keys_from_errors).distinct()
        )
        lookback_dates = affected_keys.withColumn(
            "event_date", _explode_date_range("created_date", -self.days_before, 0)
        )
        daily_errors = (
            self.errors.log.read(self.errors.log.partitions_of(lookback_dates))
            .unionByName(changes.rows)
            .groupBy("account_id", "event_date")
            .agg(F.sum("weight").alias("errors"))
            .filter(F.col("errors") > 0)
        )
        error_totals = (
            lookback_dates.join(daily_errors, ["account_id", "event_date"])
            .groupBy(*join_keys)
            .agg(
                F.sum("errors").alias("error_events"),
                F.max("event_date").alias("last_error_date"),
            )
        )
        candidates = self.tickets.read(
            self.tickets.partitions_of(affected_keys)
        ).unionByName(new_tickets)
        batch.merge(
            self.matches, lookup(candidates, error_totals, join_keys), affected_keys
        )
        batch.append(self.tickets, new_tickets)
        self.errors.commit(batch, changes)

    def read(self) -> DataFrame:
        return self.matches.read()


def _explode_date_range(date_column: str, start_offset: int, end_offset: int) -> Column:
    """Generate one row per date from ``start_offset`` to ``end_offset`` days after ``date_column``, inclusive."""
    return F.explode(
        F.sequence(
            F.date_add(date_column, start_offset), F.date_add(date_column, end_offset)
        )
    )
