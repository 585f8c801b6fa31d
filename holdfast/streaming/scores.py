"""Intraday churn scores, updated incrementally from the event and ticket streams."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.cleaning import silver
from holdfast.functions.numbers import any_of, zero_if_null
from holdfast.operators.joins import union_all
from holdfast.schemas import TICKETS
from holdfast.scoring import signals
from holdfast.scoring.gold import with_score
from holdfast.scoring.rules import DEFAULT_RULES, SIGNALS, ScoringRules
from holdfast.sources.table import VersionedTable
from holdfast.streaming.copies import COPY_COLUMNS, EventDeduplicator
from holdfast.streaming.job import MicroBatch, StreamJob, with_missing_columns


class LiveScores(StreamJob):
    """Maintains each live account's score for one as-of date, given static silver accounts and contracts.

    The table stores the counts that each score is computed from. A batch adds its own counts, subtracts those of
    records superseded by retries, and rescores only the accounts whose counts changed.
    """

    inputs = {
        "events": COPY_COLUMNS,
        "tickets": [
            "ticket_id",
            "requester_email",
            "priority",
            "status",
            "created_date",
            "reopened",
        ],
    }

    def __init__(
        self,
        folder: str,
        accounts: DataFrame,
        domain_lookup: DataFrame,
        contracts: DataFrame,
        as_of: date,
        rules: ScoringRules = DEFAULT_RULES,
    ):
        super().__init__(accounts.sparkSession, folder)
        self.directory = domain_lookup
        self.as_of = as_of
        self.rules = rules
        self.usage = signals.usage_periods(as_of, rules)
        self.findings = signals.ticket_findings(as_of, rules)
        self.counts = [*self.usage, *self.findings]
        self.copies = EventDeduplicator(self, domain_lookup, as_of)
        self.scores = VersionedTable(self.spark, f"{folder}/scores")
        if not self.scores.exists:
            initial_signals = (
                signals.compute_crm_signal(accounts, rules)
                .join(
                    signals.compute_contract_signal(contracts, as_of, rules),
                    "account_id",
                    "left",
                )
                .withColumns(dict.fromkeys(self.counts, F.lit(0).cast("long")))
            )
            self.scores.replace(
                with_score(initial_signals, rules), as_of=as_of.isoformat()
            )
        elif self.scores.notes["as_of"] != as_of.isoformat():
            raise ValueError(
                f"{folder} holds scores as of {self.scores.notes['as_of']}; give each date its own folder"
            )

    def apply(self, batch: MicroBatch, events: DataFrame, tickets: DataFrame) -> None:
        changes = self.copies.changes(
            batch, events.filter(signals.affects_score(self.as_of, self.rules))
        )
        new_tickets = silver.clean_tickets(
            with_missing_columns(tickets, TICKETS), self.directory
        ).withColumn("weight", F.lit(1))
        row_deltas = [
            df.select(
                "account_id",
                *(
                    F.when(condition, F.col("weight")).alias(name)
                    for name, condition in conditions.items()
                ),
            )
            for df, conditions in (
                (changes.rows, self.usage),
                (new_tickets, self.findings),
            )
        ]
        account_deltas = (
            union_all(row_deltas, fill=True)
            .groupBy("account_id")
            .agg(
                F.struct(
                    *(zero_if_null(F.sum(name)).alias(name) for name in self.counts)
                ).alias("step")
            )
            .filter(any_of(F.col("step")[name] != 0 for name in self.counts))
        )
        changed_accounts = self.scores.read().join(account_deltas, "account_id")
        updated_counts = changed_accounts.withColumns(
            {name: F.col(name) + F.col("step")[name] for name in self.counts}
        ).drop("step")
        rescored = batch.keep(with_score(updated_counts, self.rules))
        batch.merge(self.scores, rescored, rescored.select("account_id"))
        self.copies.commit(batch, changes)

    def read(self) -> DataFrame:
        return self.scores.read().select(
            "account_id",
            "risk_level",
            "churn_score",
            *SIGNALS,
            "events_last_30d",
            "open_critical_tickets",
        )
