"""Unpack a Parquet archive of deliveries into the CSV files that the loader reads.

``export_files`` is the manifest, with one row per delivered file, including its header line. Each source has one
table containing the records from all of its files, with every value stored as a string.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    TIMESTAMP,
    LONG,
    SOURCE_TABLES,
    SPECS_BY_NAME,
    TEXT,
    TICKETS,
    TableSpec,
    build_schema,
)
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import (
    Export,
    export_relative_path,
    find_exports,
    write_csv,
)
from holdfast.sources.files import Files
from holdfast.sources.scratch import new_folder

FILE_MANIFEST_SCHEMA = build_schema(
    {
        "file_id": LONG,
        "table_name": TEXT,
        "delivered_at": TIMESTAMP,
        "header_line": TEXT,
    }
)
RECORD_TABLES = {
    ACCOUNTS: "account_exports",
    CONTRACTS: "contract_exports",
    EVENTS: "event_exports",
    TICKETS: "ticket_exports",
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def unpack_archive(
    spark: SparkSession, archive_path: str, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> str:
    """Write the archived files for the given tables to a new inbox as CSV exports, and return its path."""
    inbox = new_folder(spark, "inbox")
    Files(spark, inbox).make_folder(inbox)

    def unpack_file(entry: Row) -> None:
        spec = SPECS_BY_NAME[entry.table_name]
        schema = build_schema({"file_id": LONG, **dict.fromkeys(spec.columns, TEXT)})
        records_df = spark.read.schema(schema).parquet(
            f"{archive_path}/{RECORD_TABLES[spec]}.parquet"
        )
        header = dict.fromkeys(entry.header_line.split(","))
        column_exprs = (name if name in spec.columns else "''" for name in header)
        export_df = (
            records_df.filter(F.col("file_id") == entry.file_id)
            .selectExpr(*column_exprs)
            .toDF(*header)
        )
        relative_path = export_relative_path(
            spec, entry.file_id, _EPOCH + timedelta(microseconds=entry.delivered_at)
        )
        # Quote all fields: otherwise a record with a single empty field becomes a blank line, which readers skip.
        write_csv(export_df, f"{inbox}/{relative_path}", quote_all=True)

    manifest_df = (
        spark.read.schema(FILE_MANIFEST_SCHEMA)
        .parquet(f"{archive_path}/export_files.parquet")
        .filter(F.col("table_name").isin([spec.name for spec in specs]))
        .withColumn("delivered_at", F.unix_micros("delivered_at"))
    )
    run_concurrently(spark, unpack_file, manifest_df.collect())
    return inbox


def load_archived_exports(
    spark: SparkSession, archive_path: str, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> list[Export]:
    """Unpack the archived files for the given tables and return the exports in load order."""
    return find_exports(spark, unpack_archive(spark, archive_path, specs))
