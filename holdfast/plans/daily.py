"""Daily pipeline. Every stage is idempotent, so an interrupted run can be restarted from the beginning."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.ingest.loading import load_exports, read_audit
from holdfast.plans.refresh import refresh_layers
from holdfast.reports.documents import render_documents
from holdfast.reports.export import export_reports
from holdfast.reports.outbox import MailingConfig, queue_alerts
from holdfast.reports.recipients import parse_recipient_directory
from holdfast.reports.rows import FEED_COLUMNS
from holdfast.reports.summaries import compute_report_metrics
from holdfast.scoring.rules import DEFAULT_RULES, ScoringRules
from holdfast.sources.deliveries import find_exports
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.scratch import checkpointed


def ingest(
    lake: Lakehouse,
    inbox: str,
    as_of: date,
    rules: ScoringRules = DEFAULT_RULES,
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load new inbox files into bronze, refresh silver and gold even if files are rejected, and return the audit log."""
    load_exports(lake, find_exports(lake.spark, inbox, single_line=single_line))
    refresh_layers(lake, as_of, rules)
    return read_audit(lake)


class Reports(NamedTuple):
    figures: DataFrame
    listing: DataFrame
    documents: DataFrame | None


def write_reports(
    lake: Lakehouse, output: str, as_of: date, title: str, pdf: bool = True
) -> Reports:
    """Write the overall and per-owner reports from the stored gold table, as CSV and optionally as PDF."""
    gold = lake.gold.read().select(*FEED_COLUMNS)
    metrics = checkpointed(compute_report_metrics(gold))
    documents = render_documents(gold, metrics, output, as_of, title) if pdf else None
    return Reports(metrics, export_reports(gold, metrics, output, as_of), documents)


def alert(
    lake: Lakehouse,
    output: str,
    as_of: date,
    recipient_lines: DataFrame,
    mailing: MailingConfig,
    pdf: bool = True,
) -> DataFrame:
    """Queue and return the day's alerts, writing the reports first so no alert references a missing report."""
    reports = write_reports(lake, output, as_of, mailing.title, pdf)
    return queue_alerts(
        lake,
        reports.figures,
        parse_recipient_directory(recipient_lines),
        as_of,
        mailing,
    )


def run_daily_pipeline(
    lake: Lakehouse,
    inbox: str,
    output: str,
    as_of: date,
    recipient_lines: DataFrame,
    mailing: MailingConfig,
    rules: ScoringRules = DEFAULT_RULES,
    pdf: bool = True,
) -> DataFrame:
    """Run the pipeline from file ingestion to alerting, and return the queued messages."""
    ingest(lake, inbox, as_of, rules)
    return alert(lake, output, as_of, recipient_lines, mailing, pdf)
