"""Command-line interface: ``python -m holdfast <job>``, or ``spark-submit holdfast/__main__.py <job>`` on a cluster."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.analytics import portfolio
from holdfast.cleaning.silver import build_silver_layer, row_counts
from holdfast.ingest import loading
from holdfast.ingest.bronze import BronzeTable
from holdfast.ingest.history import update_account_history
from holdfast.plans import daily, erasure, refresh, rescore
from holdfast.reports.days import ReportStore
from holdfast.reports.outbox import MailingConfig
from holdfast.reports.recipients import read_address_list
from holdfast.reports.rows import action_workload
from holdfast.schemas import LONG, SOURCE_TABLES, SPECS_BY_NAME, TEXT
from holdfast.scoring.history import backfill_scores, weekly_dates
from holdfast.session import build_session
from holdfast.snapshot import Snapshot
from holdfast.sources.database import Database
from holdfast.sources.deliveries import find_exports
from holdfast.sources.lakehouse import GOLD_TABLE, Lakehouse
from holdfast.sources.literal import literal_table
from holdfast.streaming.loads import ContinuousLoad

# Read credentials from the environment, since command-line arguments are visible to other users of the machine.
DATABASE_CREDENTIALS = {"user": "HOLDFAST_DB_USER", "password": "HOLDFAST_DB_PASSWORD"}

GOLD_ANALYSES = {
    "revenue-at-risk": portfolio.revenue_at_risk,
    "owner-ranking": portfolio.owner_ranking,
    "segment-plan-risk": portfolio.segment_plan_risk,
    "signal-contribution": portfolio.signal_contribution,
    "high-risk-accounts": portfolio.high_risk_accounts,
    "priority-worklist": portfolio.priority_worklist,
    "owner-top-accounts": portfolio.owner_top_accounts,
    "signal-what-if": portfolio.signal_what_if,
    "action-workload": action_workload,
}

OPTIONS = {
    "analysis": {"choices": GOLD_ANALYSES},
    "--snapshot": {
        "help": "folder of <table>.parquet files to start bronze from; empty tables if left out"
    },
    "--inbox": {"required": True, "help": "folder of CSV deliveries"},
    "--single-line": {
        "nargs": "+",
        "choices": SPECS_BY_NAME,
        "default": (),
        "metavar": "TABLE",
        "help": "tables in which no cell holds a line break, so that their large files can be split",
    },
    "--reports": {"help": "folder of reports, whose replaced sets are then listed too"},
    "--output": {"required": True, "help": "folder for the reports"},
    "--addresses": {
        "help": "text file of name=address lines; without it only the manager gets a message"
    },
    "--manager": {"help": "address that gets the overall report"},
    "--title": {
        "default": MailingConfig.title,
        "help": "title of reports and messages",
    },
    "--no-pdf": {"action": "store_true", "help": "write the reports as CSV only"},
    "--weeks": {
        "type": int,
        "default": 13,
        "help": "number of weekly dates, ending with the as-of date",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the dates that the history already holds",
    },
    "--url": {
        "required": True,
        "help": f"JDBC URL; credentials are in {' and '.join(DATABASE_CREDENTIALS.values())}",
    },
    "--keep": {
        "type": int,
        "default": 3,
        "help": "number of versions of each table that readers may still use",
    },
    "--every": {
        "help": "interval such as '1 minute'; if left out, load what has arrived and stop"
    },
}


def _init(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """create the layers and the bronze tables"""
    loading.create_layers(
        lake, Snapshot(lake.spark, args.snapshot).bronze if args.snapshot else None
    )
    return row_counts(lake.read_layer("bronze"))


def _ingest(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """load new CSV exports, then refresh silver and gold"""
    audit = daily.ingest(lake, args.inbox, args.as_of, single_line=args.single_line)
    lake.publish()
    return audit.select(*loading.AUDIT_COLUMNS).orderBy(
        F.desc("delivered_at"), "table_name"
    )


def _check(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """quarantine the records that get exports rejected, loading nothing"""
    quarantined = loading.quarantine_exports(
        lake, find_exports(lake.spark, args.inbox, single_line=args.single_line)
    )
    return (
        quarantined.groupBy("table_name", "file_id", "reason", "column_name")
        .count()
        .orderBy("table_name", "file_id")
    )


def _watch(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """load CSV exports into bronze as they land"""
    job = ContinuousLoad(
        lake,
        args.inbox,
        f"{lake.root}/ops/inbox_stream",
        args.single_line,
        publish=True,
    )
    job.start({"files": job.watch_inbox()}, args.every).awaitTermination()
    return job.read().select(*loading.AUDIT_COLUMNS)


def _refresh(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """rebuild silver and gold from bronze"""
    refresh.refresh_layers(lake, args.as_of)
    lake.publish()
    return refresh.summarize_refresh(lake)


def _rescore(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """merge the latest loads into gold and list the accounts that changed"""
    changes = rescore.rescore(lake, args.as_of)
    lake.publish()
    return changes


def _history(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """start or extend the version history of the accounts"""
    return (
        update_account_history(lake).groupBy("version_no").count().orderBy("version_no")
    )


def _backfill(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """store weekly scores for earlier dates"""
    silver = build_silver_layer(lake.read_layer("bronze"), args.as_of)
    dates = weekly_dates(args.as_of, args.weeks)
    history = backfill_scores(
        lake.table("gold", "score_history"), silver, dates, resume=args.resume
    )
    return (
        history.groupBy("as_of_date")
        .agg(*portfolio.risk_level_counts("alto", "medio", "baixo"))
        .orderBy("as_of_date")
    )


def _analyze(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """run an analysis of the stored gold table"""
    return GOLD_ANALYSES[args.analysis](lake.gold.read())


def _report(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """write the reports from the stored gold table, without queueing messages"""
    return daily.write_reports(
        lake, args.output, args.as_of, args.title, pdf=not args.no_pdf
    ).listing


def _alert(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """write the reports from the stored gold table and queue the messages"""
    address_lines = read_address_list(lake.spark, args.addresses)
    mailing_config = MailingConfig(args.title, args.manager)
    messages = daily.alert(
        lake,
        args.output,
        args.as_of,
        address_lines,
        mailing_config,
        pdf=not args.no_pdf,
    )
    return messages.select("recipient", "subject")


def _daily(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """ingest, then alert"""
    _ingest(lake, args)
    return _alert(lake, args)


def _publish(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """copy the gold table to a SQL database"""
    credentials = {
        name: os.environ[env_var]
        for name, env_var in DATABASE_CREDENTIALS.items()
        if env_var in os.environ
    }
    database = Database(lake.spark, args.url, credentials)
    database.replace(GOLD_TABLE, lake.gold.read(), key="account_id")
    return database.read(GOLD_TABLE).groupBy("risk_level").count()


def _compact(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """write the loads so far into new bronze snapshots, which read faster"""
    compacted = [
        {"table_name": spec.name, "loads": BronzeTable(lake, spec).fold()}
        for spec in SOURCE_TABLES
    ]
    lake.publish()
    return literal_table(lake.spark, compacted, {"table_name": TEXT, "loads": LONG})


def _erase(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """erase churned customers, with their contracts, events and tickets, from bronze, silver and gold"""
    counts = erasure.erase_former_customers(lake, args.as_of)
    lake.publish()
    return counts


def _list_unused(lake: Lakehouse, args: argparse.Namespace) -> DataFrame:
    """list the data folders that no recent version of any table needs, for a clean-up job to remove"""
    unused = [
        folder for table in lake.tables() for folder in table.unused_folders(args.keep)
    ]
    for report_format in ReportStore.INDEXES if args.reports else ():
        unused += ReportStore(lake.spark, args.reports, report_format).replaced_sets()
    return literal_table(
        lake.spark, ({"folder": folder} for folder in unused), {"folder": TEXT}
    )


_LOAD_OPTIONS = ("--inbox", "--single-line")
_REPORT_OPTIONS = ("--output", "--title", "--no-pdf")
_MAIL_OPTIONS = ("--addresses", "--manager")
JOBS = {
    "init": (_init, ("--snapshot",)),
    "ingest": (_ingest, _LOAD_OPTIONS),
    "check": (_check, _LOAD_OPTIONS),
    "watch": (_watch, (*_LOAD_OPTIONS, "--every")),
    "refresh": (_refresh, ()),
    "rescore": (_rescore, ()),
    "history": (_history, ()),
    "backfill": (_backfill, ("--weeks", "--resume")),
    "analyze": (_analyze, ("analysis",)),
    "report": (_report, _REPORT_OPTIONS),
    "alert": (_alert, (*_REPORT_OPTIONS, *_MAIL_OPTIONS)),
    "daily": (_daily, (*_LOAD_OPTIONS, *_REPORT_OPTIONS, *_MAIL_OPTIONS)),
    "publish": (_publish, ("--url",)),
    "fold": (_compact, ()),
    "erase": (_erase, ()),
    "unused": (_list_unused, ("--keep", "--reports")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Customer-retention jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    today = datetime.now(timezone.utc).date()
    for name, (handler, options) in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument(
            "--lake", required=True, help="folder that holds the stored tables"
        )
        job_parser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            default=today,
            help="YYYY-MM-DD; today (UTC) if left out",
        )
        for option in options:
            job_parser.add_argument(option, **OPTIONS[option])
        job_parser.add_argument(
            "--save",
            help="write the whole result to this new Parquet folder instead of showing its top",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    result = args.run(Lakehouse(build_session(), args.lake), args)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=False)
