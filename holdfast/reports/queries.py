"""Report and alert message queries for a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.reports import documents, export, recipients, summaries
from holdfast.reports.outbox import MESSAGE_COLUMNS, MailingConfig, queue_alerts
from holdfast.snapshot import Snapshot
from holdfast.sources.database import Database
from holdfast.sources.lakehouse import GOLD_TABLE, Lakehouse
from holdfast.sources.scratch import checkpointed, new_folder

SNAPSHOT_MAILING = MailingConfig(manager_address="manager@success.example")


def report_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline metrics shown at the top of each report and message."""
    return summaries.headline(
        summaries.compute_report_metrics(Snapshot(spark, folder).scores)
    )


def report_level_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the totals by risk level shown in the three coloured boxes at the top of each report."""
    return summaries.level_totals(
        summaries.compute_report_metrics(Snapshot(spark, folder).scores)
    )


def recipient_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return the owner email addresses parsed from the ``name=address`` lines."""
    return recipients.parse_recipient_directory(Snapshot(spark, folder).recipient_lines)


def owner_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Return each owner's alert routing status and portfolio size, including owners who will get no alert."""
    metrics = summaries.compute_report_metrics(Snapshot(spark, folder).scores)
    return recipients.build_owner_routing(metrics, recipient_directory(spark, folder))


def alert_outbox(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    mailing: MailingConfig = SNAPSHOT_MAILING,
) -> DataFrame:
    """Queue and return the daily alerts for the manager and every owner with a known email address."""
    snapshot = Snapshot(spark, folder, as_of)
    metrics = summaries.compute_report_metrics(snapshot.scores)
    directory = recipient_directory(spark, folder)
    return queue_alerts(
        Lakehouse.fresh(spark), metrics, directory, snapshot.as_of, mailing
    ).select(*MESSAGE_COLUMNS)
