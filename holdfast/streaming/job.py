"""Shared infrastructure for streaming jobs: state tables and exactly-once micro-batch processing.

Late rows must never be dropped, so a watermark cannot be used to bound a state store. Jobs store their state in
date-partitioned tables instead, and each batch reads and writes only the partitions that it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdfast.operators.joins import union_all
from holdfast.schemas import TableSpec
from holdfast.sources.scratch import ScratchSpace
from holdfast.sources.table import VersionedTable

MAX_DAY_RANGES = 8


def read_parquet_stream(
    spark: SparkSession,
    schema: StructType,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders. By default, each batch reads all new files."""
    rate_limit_options = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(folder)
    )


def with_missing_columns(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the table's missing columns as typed nulls, so that its cleaning logic works on a job's pruned input."""
    missing_fields = [field for field in spec.schema if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def compute_day_ranges(rows: DataFrame, day_number: Column) -> list[tuple[int, int]]:
    """Return a few ranges covering the rows' day numbers, split at the largest gaps so outliers don't widen scans.

    Only distinct days are collected to the driver, so their number is bounded by the calendar.
    """
    days = sorted(
        day
        for (day,) in rows.select(day_number.alias("day_no"))
        .dropna()
        .distinct()
        .collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_DAY_RANGES - 1]
    )
    bounds = [*days[:1], *(bound for gap in largest_gaps for bound in gap), *days[-1:]]
    return list(zip(bounds[::2], bounds[1::2]))


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes: each records the batch number and is skipped if already committed.

    Spark replays the last batch after a restart. A job must therefore write the table that its changes are derived
    from last, so that the replay computes the same changes for the tables that have not committed them yet.
    """

    number: int
    scratch: ScratchSpace

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.scratch.keep(rows)

    def is_in(self, table: VersionedTable) -> bool:
        return table.notes.get("batch", -1) >= self.number

    def append(
        self, table: VersionedTable, rows: DataFrame, replacing: Sequence[str] = ()
    ) -> None:
        if not self.is_in(table):
            table.append(rows, replacing, batch=self.number)

    def merge(self, table: VersionedTable, rows: DataFrame, stale: DataFrame) -> None:
        if not self.is_in(table):
            table.merge(rows, stale, batch=self.number)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``folder``. Start it on the same folder to resume."""

    # Maps each stream's argument name in ``apply`` to the columns that the job reads from it.
    inputs: Mapping[str, Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: str | StructType,
        by: Column | str | None = None,
        runs: Column | None = None,
    ) -> VersionedTable:
        """Return one of the job's tables, creating it empty with this schema if it does not exist."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}", by, runs)
        table.create(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        return table

    @abstractmethod
    def apply(self, batch: MicroBatch, **input_dfs: DataFrame) -> None:
        """Update the job's tables with the new rows from each stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored result."""

    def process(self, number: int, **input_dfs: DataFrame) -> None:
        """Apply one micro-batch. Batch numbers must increase; replaying the latest batch is a no-op."""
        with ScratchSpace(self.spark, compact=True) as scratch:
            self.apply(MicroBatch(number, scratch), **input_dfs)

    def start(
        self, streams: Mapping[str, DataFrame], trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Run a batch every ``trigger_interval``, such as ``"1 minute"``. If unset, process available data and stop."""

        def process_batch(rows: DataFrame, number: int) -> None:
            self.process(
                number,
                **{
                    name: rows.filter(F.isnotnull(name)).select(f"{name}.*")
                    for name in streams
                },
            )

        tagged_streams = (
            stream.select(F.struct(*self.inputs[name]).alias(name))
            for name, stream in streams.items()
        )
        combined_stream = union_all(tagged_streams, fill=True)
        writer = combined_stream.writeStream.option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        ).foreachBatch(process_batch)
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()
