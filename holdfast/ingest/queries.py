"""Ingestion and validation queries for a snapshot folder and its archived exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.ingest import loading, profiles
from holdfast.ingest.history import update_account_history
from holdfast.ingest.validation import (
    ExportValidator,
    read_typed_records,
    validation_results_to_df,
)
from holdfast.operators.joins import union_all
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    EVENTS,
    SOURCE_TABLES,
    TICKETS,
    TableSpec,
)
from holdfast.snapshot import Snapshot
from holdfast.sources.archive import load_archived_exports
from holdfast.sources.lakehouse import Lakehouse


def _load_lakehouse(spark: SparkSession, folder: str, *specs: TableSpec) -> Lakehouse:
    lake = Snapshot(spark, folder).lakehouse()
    loading.load_exports(lake, load_archived_exports(spark, folder, specs))
    return lake


def _describe_table(df: DataFrame, layer: str, table_name: str) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(ordinal).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(column).alias("filled_count"),
        )
        for ordinal, (column, data_type) in enumerate(df.dtypes, 1)
    ]
    summary = df.agg(F.array(*column_stats).alias("columns"))
    return summary.select(
        F.lit(layer).alias("layer"),
        F.lit(table_name).alias("table_name"),
        F.inline("columns"),
    )


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Create the three layers, write the raw tables to bronze, and describe each column as read from the catalog."""
    lake = Lakehouse.fresh(spark)
    loading.create_layers(lake, Snapshot(spark, folder).bronze)
    return union_all(
        _describe_table(lake.published("bronze", spec.name), "bronze", spec.name)
        for spec in SOURCE_TABLES
    )


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and missing cells per export file and column."""
    return profiles.profile_raw_cells(spark, load_archived_exports(spark, folder))


def type_export_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count the cells that cast successfully, become null or are out of range, per export file and column."""
    return profiles.profile_type_conversion(spark, load_archived_exports(spark, folder))


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each export file's validation errors and whether it is accepted for loading."""
    exports = load_archived_exports(spark, folder)
    validator = ExportValidator(
        exports,
        read_typed_records(spark, exports),
        Snapshot(spark, folder).raw(ACCOUNTS),
    )
    return validation_results_to_df(spark, validator.verdicts().values())


def quarantine_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine and return the records to fix in the source system, each with its error and failing column."""
    quarantine = loading.quarantine_exports(
        Snapshot(spark, folder).lakehouse(), load_archived_exports(spark, folder)
    )
    return quarantine.drop("cells", "ragged_text")


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account exports and return the bronze accounts table."""
    return _load_lakehouse(spark, folder, ACCOUNTS).bronze(ACCOUNTS).read()


def load_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the contract exports and the accounts they may reference, and return the bronze contracts table."""
    return _load_lakehouse(spark, folder, ACCOUNTS, CONTRACTS).bronze(CONTRACTS).read()


def load_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the event exports and return the bronze events table."""
    return _load_lakehouse(spark, folder, EVENTS).bronze(EVENTS).read()


def load_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ticket exports and return the bronze tickets table."""
    return _load_lakehouse(spark, folder, TICKETS).bronze(TICKETS).read()


def upsert_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted, updated and unchanged rows, and values overwritten with null, for each loaded file."""
    load_results = loading.read_audit(_load_lakehouse(spark, folder, *SOURCE_TABLES))
    return load_results.filter(F.isnull("message")).select(
        "file_id", "table_name", "inserted", "updated", "unchanged", "nulled_cells"
    )


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the account exports and return the SCD Type 2 history of status, plan, MRR, owner and health score."""
    lake = Snapshot(spark, folder).lakehouse()
    update_account_history(lake)
    loading.load_exports(lake, load_archived_exports(spark, folder, [ACCOUNTS]))
    return update_account_history(lake)
