"""Load export files into bronze. Each file is loaded atomically or rejected, and gets one row in the audit table."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.ingest.bronze import BronzeTable
from holdfast.ingest.validation import (
    ExportValidator,
    ValidationResult,
    cast_records,
    read_typed_records,
)
from holdfast.operators.joins import semi_join, union_all
from holdfast.schemas import (
    ACCOUNTS,
    TIMESTAMP,
    LONG,
    SOURCE_TABLES,
    TEXT,
    Layer,
    TableSpec,
    parallel_load_groups,
    build_schema,
)
from holdfast.session import bounded_tasks, run_concurrently
from holdfast.sources.deliveries import Export, read_records
from holdfast.sources.lakehouse import Lakehouse
from holdfast.sources.literal import empty_table, literal_table
from holdfast.sources.scratch import ScratchSpace
from holdfast.sources.table import VersionedTable

log = logging.getLogger(__name__)

# Files are loaded in batches, with one upsert per table. The batch size is capped to keep query plans small.
FILES_PER_PASS = 100

AUDIT_COLUMNS = (
    "file_id",
    "table_name",
    "delivered_at",
    "status",
    "rows_loaded",
    "table_rows",
    "message",
)
_FILE_COLUMNS = {"file_id": LONG, "table_name": TEXT}
_COUNT_COLUMNS = dict.fromkeys(
    ("rows_loaded", "table_rows", "inserted", "updated", "nulled_cells"), LONG
)
_OUTCOME_COLUMNS = {
    **_FILE_COLUMNS,
    "delivered_at": TIMESTAMP,
    **_COUNT_COLUMNS,
    "message": TEXT,
}


def create_layers(lake: Lakehouse, raw: Layer | None = None) -> None:
    """Register the layers in the catalog, creating missing bronze tables from ``raw`` if given, otherwise empty."""

    def create_table(spec: TableSpec) -> None:
        if raw is not None and not lake.bronze(spec).exists:
            lake.bronze(spec).replace(raw[SOURCE_TABLES.index(spec)].to(spec.schema))
        BronzeTable(lake, spec)

    run_concurrently(lake.spark, create_table, SOURCE_TABLES)
    lake.publish()


def load_exports(
    lake: Lakehouse,
    exports: Sequence[Export],
    specs: Sequence[TableSpec] = SOURCE_TABLES,
) -> None:
    """Validate, upsert and audit any unprocessed exports. ``specs`` must include their target tables."""
    tables = {spec: BronzeTable(lake, spec) for spec in specs}
    audit = _get_audit_table(lake)
    processed = {
        (result.file_id, spec.name)
        for spec, table in tables.items()
        for result in table.outcomes
    }
    if audit.notes:
        processed.update(
            semi_join(
                audit.read().select(*_FILE_COLUMNS), _file_list(lake, exports)
            ).collect()
        )
    pending = [
        export
        for export in exports
        if (export.file_id, export.spec.name) not in processed
    ]
    pending.sort(key=lambda export: export.load_order)
    _update_audit(audit, tables)
    # Run at least one batch, even with no pending files, to finalise the results of an interrupted load.
    for start in range(0, max(len(pending), 1), FILES_PER_PASS):
        _load_batch(lake, tables, pending[start : start + FILES_PER_PASS])
        _update_audit(audit, tables)


def _load_batch(
    lake: Lakehouse, tables: Mapping[TableSpec, BronzeTable], pending: Sequence[Export]
) -> None:
    """Load a batch of files. Each is parsed once into a staging table, so validation and upsert see the same rows."""
    spark = lake.spark
    batch_specs = list(dict.fromkeys(export.spec for export in pending))
    accounts = (
        lake.bronze(ACCOUNTS).read()
        if lake.bronze(ACCOUNTS).exists
        else empty_table(spark, ACCOUNTS.schema)
    )

    with ScratchSpace(spark, compact=True) as scratch, ExitStack() as stack:

        def stage_records(spec: TableSpec) -> DataFrame:
            return scratch.keep(
                cast_records(read_records(spark, spec, pending), spec).drop(
                    "cells", "ragged_text"
                )
            )

        staged = dict(
            zip(batch_specs, run_concurrently(spark, stage_records, batch_specs))
        )
        if staged:
            stack.enter_context(
                bounded_tasks(
                    spark, union_all(df.select() for df in staged.values()).count()
                )
            )
        validations = ExportValidator(pending, staged, accounts).verdicts()

        def filter_validations(
            spec: TableSpec, accepted: bool
        ) -> dict[Export, ValidationResult]:
            return {
                export: validation
                for export, validation in validations.items()
                if export.spec is spec and validation.accepted == accepted
            }

        def upsert_group(load_group: Sequence[TableSpec]) -> None:
            for spec in load_group:
                tables[spec].upsert(
                    filter_validations(spec, accepted=True), staged.get(spec)
                )

        # Record rejections before changing any rows. Otherwise, after a restart, a contract file could pass the
        # foreign key check against accounts that were delivered after it.
        for spec, table in tables.items():
            table.reject(filter_validations(spec, accepted=False))
        run_concurrently(spark, upsert_group, parallel_load_groups(list(tables)))

    for export, validation in validations.items():
        if validation.accepted:
            log.info("loaded %d rows from %s", validation.row_count, export.path)
        else:
            log.warning("rejected %s (%s)", export.path, validation.message)


def _get_audit_table(lake: Lakehouse) -> VersionedTable:
    audit = lake.table("ops", "load_audit")
    audit.create(build_schema(_OUTCOME_COLUMNS))
    return audit


def _update_audit(
    audit: VersionedTable, tables: Mapping[TableSpec, BronzeTable]
) -> None:
    """Append each table's latest load results to the audit table, skipping incomplete or already audited loads."""
    audited_versions = audit.notes.get("versions", {})
    versions, rows = dict(audited_versions), []
    for spec, table in tables.items():
        for result in (
            table.outcomes
            if table.loaded_version > audited_versions.get(spec.name, 0)
            else ()
        ):
            if result.table_rows is not None:
                delivered_at = datetime.fromisoformat(result.delivered_at)
                rows.append(
                    asdict(result)
                    | {"table_name": spec.name, "delivered_at": delivered_at}
                )
                versions[spec.name] = table.loaded_version
    if rows:
        audit.append(
            literal_table(audit.spark, rows, _OUTCOME_COLUMNS).coalesce(1),
            versions=versions,
        )


def _file_list(lake: Lakehouse, exports: Sequence[Export]) -> DataFrame:
    files = (
        {"file_id": export.file_id, "table_name": export.spec.name}
        for export in exports
    )
    return literal_table(lake.spark, files, _FILE_COLUMNS)


def read_audit(lake: Lakehouse) -> DataFrame:
    """Read ``ops/load_audit``, returning one row per processed file with its status and change counts."""
    load_results = _get_audit_table(lake).read()
    return load_results.withColumns(
        {
            "unchanged": F.col("rows_loaded") - F.col("inserted") - F.col("updated"),
            "status": F.when(F.isnull("message"), "ok").otherwise("erro"),
        }
    )


def quarantine_exports(lake: Lakehouse, exports: Sequence[Export]) -> DataFrame:
    """Write the records that fail validation to ``ops/export_quarantine`` and return that table.

    Replaces any records previously quarantined for the same files. Bronze data is not modified.
    """
    spark = lake.spark
    accounts = BronzeTable(lake, ACCOUNTS).table.read()
    invalid_records = ExportValidator(
        exports, read_typed_records(spark, exports), accounts
    ).faulty_records()
    quarantine = lake.table("ops", "export_quarantine")
    quarantine.merge(invalid_records, stale=_file_list(lake, exports))
    return quarantine.read()
