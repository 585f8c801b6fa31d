"""Run individual ingestion steps on a snapshot folder's exports to debug parsing and validation results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.cells import missing_to_null
from holdfast.ingest import loading, profiles
from holdfast.ingest.queries import load_accounts
from holdfast.ingest.validation import (
    ExportValidator,
    count_validation_errors,
    required_null_checks,
    read_typed_records,
)
from holdfast.operators.joins import union_all
from holdfast.schemas import (
    ACCOUNTS,
    CONTRACTS,
    DATE,
    BOOLEAN,
    SOURCE_TABLES,
    TableSpec,
)
from holdfast.snapshot import Snapshot
from holdfast.sources.archive import load_archived_exports
from holdfast.sources.deliveries import read_records


def _read_text_records(spark: SparkSession, folder: str) -> dict[TableSpec, DataFrame]:
    exports = load_archived_exports(spark, folder)
    return {spec: read_records(spark, spec, exports) for spec in SOURCE_TABLES}


def _count_raw_values(
    spark: SparkSession, folder: str, get_columns: Callable[[TableSpec], list[str]]
) -> DataFrame:
    specs = [spec for spec in SOURCE_TABLES if get_columns(spec)]
    exports = load_archived_exports(spark, folder, specs)
    records = {spec: read_records(spark, spec, exports) for spec in specs}
    cells = union_all(
        profiles.converted_cells(df, spec, get_columns(spec))
        for spec, df in records.items()
    )
    return cells.groupBy("column_name", "cell", "value", "invalid").agg(
        F.count("*").alias("cells")
    )


def delivered_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw text and column name of every cell in the CSV exports."""
    return profiles.read_raw_cells(spark, load_archived_exports(spark, folder))


def missing_value_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Count occurrences of each raw value that is parsed as null, per column."""
    missing = delivered_cells(spark, folder).filter(
        missing_to_null(F.col("cell")).isNull()
    )
    return missing.groupBy("column_name", "cell").agg(F.count("*").alias("cells"))


def boolean_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value per boolean column, with its parsed value and count."""
    return _count_raw_values(spark, folder, lambda spec: spec.columns_of(BOOLEAN)).drop(
        "invalid"
    )


def date_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value per date column, with its parsed value and count."""
    return _count_raw_values(spark, folder, lambda spec: spec.columns_of(DATE)).drop(
        "invalid"
    )


def number_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct raw value per numeric column, with its parsed value, overflow flag and count."""
    return _count_raw_values(spark, folder, lambda spec: spec.number_columns)


def key_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and duplicate keys in each non-empty file."""
    records = read_typed_records(spark, load_archived_exports(spark, folder))
    counts = (
        count_validation_errors(df.withColumn("is_orphan", F.lit(False)), spec)
        for spec, df in records.items()
    )
    return union_all(counts).select(
        "file_id", "row_count", "null_keys", "duplicate_keys"
    )


def required_value_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls per required column in each non-empty file."""
    return union_all(
        records.groupBy("file_id")
        .agg(
            *(
                F.count_if(is_null).alias(name)
                for name, is_null in required_null_checks(spec).items()
            )
        )
        .unpivot("file_id", list(spec.required), "column_name", "null_rows")
        for spec, records in _read_text_records(spark, folder).items()
    )


def orphan_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return exported contracts whose account is neither in bronze nor in an export accepted by their delivery time."""
    exports = load_archived_exports(spark, folder, [ACCOUNTS, CONTRACTS])
    validator = ExportValidator(
        exports,
        read_typed_records(spark, exports),
        Snapshot(spark, folder).raw(ACCOUNTS),
    )
    return (
        validator.with_orphan_flag(CONTRACTS)
        .filter("is_orphan")
        .select("file_id", "contract_id", "account_id")
    )


def typed_account_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exported account records cast to the bronze schema, each with its first invalid column, if any."""
    records = read_typed_records(
        spark, load_archived_exports(spark, folder, [ACCOUNTS])
    )[ACCOUNTS]
    return records.select(
        "file_id",
        *ACCOUNTS.columns,
        F.col("delivered_at").alias("ingested_at"),
        "invalid_column",
    )


def upserted_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accounts that are new or changed after loading the exports."""
    return load_accounts(spark, folder).subtract(Snapshot(spark, folder).raw(ACCOUNTS))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into bronze, skipping the usual downstream refresh, and return the audit table."""
    lake = Snapshot(spark, folder).lakehouse()
    loading.load_exports(lake, load_archived_exports(spark, folder))
    return loading.read_audit(lake).select(*loading.AUDIT_COLUMNS).drop("message")


def registered_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register the raw tables in place in the catalog's bronze layer, and query their row counts via the catalog."""
    lake = Snapshot(spark, folder).lakehouse()
    lake.publish()
    return union_all(
        spark.table(name).agg(
            F.lit(name).alias("name"), F.count("*").alias("row_count")
        )
        for name in (f"bronze.{spec.name}" for spec in SOURCE_TABLES)
    )
