"""Queries that replay a snapshot folder's history through each streaming job in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import EVENTS, TICKETS
from holdfast.snapshot import Snapshot
from holdfast.sources.scratch import checkpointed, new_folder
from holdfast.streaming.events import DailyUsage, SilverEvents
from holdfast.streaming.loads import ContinuousLoad
from holdfast.streaming.replay import replay_exports, replay_tables
from holdfast.streaming.scores import LiveScores
from holdfast.streaming.sessions import UserSessions
from holdfast.streaming.tickets import ErrorsBeforeTickets, TicketEscalations


def stream_ticket_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each delivered ticket file through a watched inbox and return the bronze tickets."""
    lake = Snapshot(spark, folder).lakehouse()
    job = ContinuousLoad(lake, new_folder(spark, "inbox"), new_folder(spark, "stream"))
    replay_exports(job, folder, [TICKETS])
    return lake.bronze(TICKETS).read()


def stream_silver_events(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver events from the event stream: linked to accounts, cleaned and deduplicated."""
    snapshot = Snapshot(spark, folder)
    job = SilverEvents(
        new_folder(spark, "stream"), checkpointed(snapshot.directory), snapshot.as_of
    )
    return replay_tables(job, {"events": snapshot.raw(EVENTS)})


def stream_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily usage per account from the event stream, correcting for late events and retries."""
    snapshot = Snapshot(spark, folder)
    job = DailyUsage(
        new_folder(spark, "stream"), checkpointed(snapshot.directory), snapshot.as_of
    )
    return replay_tables(job, {"events": snapshot.raw(EVENTS)})


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the event stream per user, starting a new session after more than 30 minutes of inactivity."""
    snapshot = Snapshot(spark, folder)
    return replay_tables(
        UserSessions(spark, new_folder(spark, "stream"), snapshot.as_of),
        {"events": snapshot.raw(EVENTS)},
    )


def stream_ticket_escalations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the escalations raised on each live account's first and third open critical ticket."""
    snapshot = Snapshot(spark, folder)
    job = TicketEscalations(
        new_folder(spark, "stream"), snapshot.accounts, checkpointed(snapshot.directory)
    )
    return replay_tables(job, {"tickets": snapshot.raw(TICKETS)})


def stream_errors_before_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Join the ticket and event streams to find tickets created shortly after product errors."""
    snapshot = Snapshot(spark, folder)
    job = ErrorsBeforeTickets(
        new_folder(spark, "stream"), checkpointed(snapshot.directory), snapshot.as_of
    )
    return replay_tables(
        job, {"tickets": snapshot.raw(TICKETS), "events": snapshot.raw(EVENTS)}
    )


def stream_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each live account's churn score from the event and ticket streams."""
    snapshot = Snapshot(spark, folder)
    domain_lookup = checkpointed(snapshot.directory)
    job = LiveScores(
        new_folder(spark, "stream"),
        snapshot.accounts,
        domain_lookup,
        snapshot.contracts,
        snapshot.as_of,
    )
    return replay_tables(
        job, {"events": snapshot.raw(EVENTS), "tickets": snapshot.raw(TICKETS)}
    )
