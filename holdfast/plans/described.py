"""Metadata-driven ingestion of additional sources into bronze and silver, using only their table specs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from holdfast.cleaning.silver import drop_incomplete
from holdfast.ingest.loading import load_exports, read_audit
from holdfast.schemas import TableSpec
from holdfast.session import run_concurrently
from holdfast.sources.deliveries import find_exports
from holdfast.sources.lakehouse import Lakehouse


def ingest_from_specs(
    lake: Lakehouse,
    inbox: str,
    specs: Sequence[TableSpec],
    single_line: Collection[str] = (),
) -> DataFrame:
    """Load new inbox files for ``specs`` (given in load order), write their silver tables, and return the audit log.

    Files are validated and upserted like those of the built-in tables, with dates in each table's ``date_format``.
    Silver contains the bronze rows with no nulls in the table's required (``needed``) columns.
    """

    def write_silver(spec: TableSpec) -> None:
        lake.silver(spec).replace(
            drop_incomplete(lake.bronze(spec).read(), spec.needed)
        )

    load_exports(lake, find_exports(lake.spark, inbox, specs, single_line), specs)
    run_concurrently(lake.spark, write_silver, specs)
    return read_audit(lake)
