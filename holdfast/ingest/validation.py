"""Type casting and file-level validation of delivered records. A single invalid record rejects the whole file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.cells import typed_cells
from holdfast.functions.numbers import first_match
from holdfast.operators.joins import lookup, union_all
from holdfast.schemas import (
    ACCOUNTS,
    BOOLEAN,
    LONG,
    SOURCE_TABLES,
    TEXT,
    TableSpec,
    parallel_load_groups,
)
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import Export, read_records
from holdfast.sources.literal import literal_table

# Placeholder column name reported when a record has more cells than its header.
WHOLE_RECORD = "*"

VALIDATION_ERRORS = {
    "null_keys": "rows without a key",
    "duplicate_keys": "rows that repeat a key",
    "required_nulls": "rows without a required value",
    "invalid_rows": "rows that cannot be stored",
    "unknown_columns": "unknown columns",
    "orphan_rows": "rows of unknown accounts",
}


@dataclass(frozen=True)
class ValidationResult:
    """Validation error counts for one file. A row may count towards several error types."""

    file_id: int
    table_name: str
    row_count: int = 0
    null_keys: int = 0
    duplicate_keys: int = 0
    required_nulls: int = 0
    invalid_rows: int = 0
    unknown_columns: int = 0
    orphan_rows: int = 0

    @property
    def message(self) -> str | None:
        errors = [
            f"{label}: {getattr(self, field)}"
            for field, label in VALIDATION_ERRORS.items()
            if getattr(self, field)
        ]
        return "; ".join(errors) or None

    @property
    def accepted(self) -> bool:
        return self.message is None


def required_null_checks(spec: TableSpec) -> dict[str, Column]:
    """Return a post-cast null check for each required column. Invalid cells are reported as a separate error."""
    cells = typed_cells(spec)
    return {
        name: (
            cells[name].value.isNull() & ~cells[name].invalid.eqNullSafe(True)
            if name in cells
            else F.isnull(name)
        )
        for name in spec.required
    }


def cast_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast text records to the table's types and add each row's first ``missing_column`` and ``invalid_column``."""
    cells = typed_cells(spec)
    null_checks = required_null_checks(spec)
    invalid_checks = {
        WHOLE_RECORD: F.isnotnull("ragged_text"),
        **{name: cell.invalid for name, cell in cells.items()},
    }
    return records.withColumns(
        {
            **{name: cell.value for name, cell in cells.items()},
            "missing_column": first_match(
                (check, name) for name, check in null_checks.items()
            ),
            "invalid_column": first_match(
                (check, name) for name, check in invalid_checks.items()
            ),
        }
    )


def read_typed_records(
    spark: SparkSession, exports: Sequence[Export]
) -> dict[TableSpec, DataFrame]:
    """Read the exports into one typed DataFrame per source table."""
    return {
        spec: cast_records(read_records(spark, spec, exports), spec)
        for spec in SOURCE_TABLES
    }


class ExportValidator:
    """Validates a set of exports, including referential integrity against the bronze ``accounts`` table.

    ``records`` must contain the typed records of every table that has an export.
    """

    def __init__(
        self,
        exports: Sequence[Export],
        records: Mapping[TableSpec, DataFrame],
        accounts: DataFrame,
    ):
        self._exports = exports
        self._records = records
        self._accounts = accounts
        self._verdicts: dict[TableSpec, dict[Export, ValidationResult]] = {}

    def verdicts(self) -> dict[Export, ValidationResult]:
        """Return each export's validation result, in input order. Accounts are validated before contracts."""
        groups = parallel_load_groups(list(self._records))
        run_concurrently(
            self._accounts.sparkSession,
            lambda group: [self._verdicts_on(spec) for spec in group],
            groups,
        )
        return {export: self._verdicts[export.spec][export] for export in self._exports}

    def with_orphan_flag(self, spec: TableSpec) -> DataFrame:
        """Add ``is_orphan``, which flags records whose account is neither stored nor accepted as of their delivery."""
        records = self._records[spec]
        join_key = spec.account_column
        if join_key is None:
            return records.withColumn("is_orphan", F.lit(False))
        sources = [
            self._accounts.select("account_id", F.lit(-(1 << 63)).alias("known_since"))
        ]
        accepted_file_ids = [
            export.file_id
            for export, result in self._verdicts_on(ACCOUNTS).items()
            if result.accepted
        ]
        if accepted_file_ids:
            accepted_accounts = self._records[ACCOUNTS].filter(
                F.col("file_id").isin(accepted_file_ids)
            )
            sources.append(
                accepted_accounts.select(
                    "account_id", F.unix_micros("delivered_at").alias("known_since")
                )
            )
        known_accounts = (
            union_all(sources)
            .groupBy(F.col("account_id").alias(join_key))
            .agg(F.min("known_since").alias("since"))
        )
        is_known = (F.col("since") <= F.unix_micros("delivered_at")).eqNullSafe(True)
        flagged = lookup(records, known_accounts, join_key, "left").withColumn(
            "is_orphan", F.isnotnull(join_key) & ~is_known
        )
        return flagged.drop("since")

    def faulty_records(self) -> DataFrame:
        """Return one row per invalid record and rejection reason, including the record's raw cells."""
        return union_all(map(self._faulty_records_of, self._records))

    def _verdicts_on(self, spec: TableSpec) -> dict[Export, ValidationResult]:
        if spec not in self._verdicts:
            exports = [export for export in self._exports if export.spec is spec]
            count_rows = (
                count_validation_errors(self.with_orphan_flag(spec), spec).collect()
                if exports
                else []
            )
            counts_by_file = {row.file_id: row.asDict() for row in count_rows}
            self._verdicts[spec] = {
                export: ValidationResult(
                    **counts_by_file.get(export.file_id, {"file_id": export.file_id}),
                    table_name=spec.name,
                    unknown_columns=len(export.unknown_columns),
                )
                for export in exports
            }
        return self._verdicts[spec]

    def _faulty_records_of(self, spec: TableSpec) -> DataFrame:
        duplicate_keys = (
            self._records[spec]
            .filter(F.isnotnull(spec.key))
            .groupBy("file_id", spec.key)
            .agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1)
        )
        column_by_reason = {
            "null_key": F.when(F.isnull(spec.key), spec.key),
            "duplicate_key": F.when(F.isnotnull("copies"), spec.key),
            "required_null": F.col("missing_column"),
            "invalid_value": F.col("invalid_column"),
            "unknown_account": F.when(F.col("is_orphan"), spec.account_column).cast(
                "string"
            ),
        }
        reasons = F.map_from_arrays(
            F.lit(list(column_by_reason)), F.array(*column_by_reason.values())
        )
        return (
            lookup(
                self.with_orphan_flag(spec),
                duplicate_keys,
                ["file_id", spec.key],
                "left",
            )
            .select(
                "file_id",
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).alias("record_key"),
                F.explode(reasons).alias("reason", "column_name"),
                "cells",
                "ragged_text",
            )
            .filter(F.isnotnull("column_name"))
        )


def count_validation_errors(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the total rows and the rows with each error type, per file."""
    key_counts = records.groupBy("file_id", spec.key).agg(
        F.count("*").alias("row_count"),
        F.count("missing_column").alias("required_nulls"),
        F.count("invalid_column").alias("invalid_rows"),
        F.count_if("is_orphan").alias("orphan_rows"),
    )
    is_null_key = F.isnull(spec.key)
    row_count = F.col("row_count")
    return key_counts.groupBy("file_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "required_nulls", "invalid_rows", "orphan_rows")
        ),
        F.sum(F.when(is_null_key, row_count).otherwise(0)).alias("null_keys"),
        F.sum(F.when(is_null_key, 0).otherwise(row_count - 1)).alias("duplicate_keys"),
    )


def validation_results_to_df(
    spark: SparkSession, results: Iterable[ValidationResult]
) -> DataFrame:
    schema = {
        "file_id": LONG,
        "table_name": TEXT,
        "row_count": LONG,
        **dict.fromkeys(VALIDATION_ERRORS, LONG),
        "accepted": BOOLEAN,
    }
    return literal_table(
        spark,
        (asdict(result) | {"accepted": result.accepted} for result in results),
        schema,
    )
