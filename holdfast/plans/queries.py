"""End-to-end jobs, each run once on a fresh lakehouse initialized from a snapshot folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.ingest.loading import AUDIT_COLUMNS, load_exports
from holdfast.plans import daily, erasure, refresh, rescore
from holdfast.reports.outbox import MESSAGE_COLUMNS
from holdfast.reports.queries import SNAPSHOT_MAILING
from holdfast.schemas import SOURCE_TABLES
from holdfast.session import run_concurrently
from holdfast.snapshot import Snapshot
from holdfast.sources.archive import load_archived_exports, unpack_archive
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import new_folder


def refresh_layers(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Rebuild everything downstream of bronze, and return per-table counts for validation."""
    snapshot = Snapshot(spark, folder, as_of)
    lake = snapshot.lakehouse()
    refresh.refresh_layers(lake, snapshot.as_of)
    return refresh.summarize_refresh(lake)


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files, refresh silver and gold, and return the audit log."""
    snapshot = Snapshot(spark, folder)
    return daily.ingest(
        snapshot.lakehouse(), unpack_archive(spark, folder), snapshot.as_of
    ).select(*AUDIT_COLUMNS)


def exports_to_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Load, clean, join and score the export files, and return the stored gold table."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    daily.ingest(lake, unpack_archive(spark, folder), snapshot.as_of)
    return lake.gold.read()


def exports_to_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline: load the export files, rescore, write all reports, and return the queued messages."""
    snapshot = Snapshot(spark, folder)
    inbox = unpack_archive(spark, folder)
    output = new_folder(spark, "reports")
    lake = snapshot.lakehouse()
    recipient_lines = snapshot.recipient_lines
    outbox = daily.run_daily_pipeline(
        lake,
        inbox,
        output,
        snapshot.as_of,
        recipient_lines,
        SNAPSHOT_MAILING,
        pdf=False,
    )
    return outbox.select(*MESSAGE_COLUMNS)


def incremental_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, load the export files, update gold incrementally, and return the accounts that changed."""
    snapshot = Snapshot(spark, folder)
    lake = snapshot.lakehouse()
    rescore.score_bronze(lake, snapshot.as_of)
    load_exports(lake, load_archived_exports(spark, folder))
    return rescore.rescore(lake, snapshot.as_of)


def erase_former_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase churned customers from every layer of a copy of the tables, and return per-table erasure counts."""
    snapshot = Snapshot(spark, folder)
    lake = Lakehouse.fresh(spark)
    run_concurrently(
        spark, lambda spec: lake.bronze(spec).replace(snapshot.raw(spec)), SOURCE_TABLES
    )
    return erasure.erase_former_customers(lake, snapshot.as_of)
