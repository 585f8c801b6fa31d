"""Replay of historical data through a streaming job, to backfill its tables before it goes live."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.schemas import SOURCE_TABLES, TableSpec
from holdfast.session import bounded_tasks, run_concurrently
from holdfast.sources.archive import load_archived_exports
from holdfast.sources.deliveries import export_relative_path
from holdfast.sources.files import Files
from holdfast.sources.scratch import compressed_writer
from holdfast.streaming.job import StreamJob, read_parquet_stream
from holdfast.streaming.loads import ContinuousLoad

REPLAY_BATCHES = 3


def replay_tables(
    job: StreamJob, tables: Mapping[str, DataFrame], num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream raw tables through a new job in ingestion order and return its result.

    Each table lands in ``<job folder>/landing/<name>``, in batches of about equal size. A load is never split.
    """
    fs = Files(job.spark, job.folder)

    def prepare_stream(name: str) -> DataFrame:
        df = tables[name]
        ingested_seconds = F.unix_seconds("ingested_at")
        cutoffs = df.agg(
            F.percentile_approx(
                ingested_seconds,
                [i / num_batches for i in range(1, num_batches + 1)],
                100,
            )
        ).first()[0]
        batch_column = sum(
            (
                (ingested_seconds > cutoff).cast("int")
                for cutoff in (cutoffs or [])[:-1]
            ),
            F.lit(0),
        )
        batched = df.select(*job.inputs[name], batch_column.alias("batch"))
        compressed_writer(batched).partitionBy("batch").parquet(
            f"{job.folder}/waiting/{name}"
        )
        fs.make_folder(f"{job.folder}/landing/{name}")
        return read_parquet_stream(
            job.spark, batched.drop("batch").schema, f"{job.folder}/landing/{name}"
        )

    with bounded_tasks(job.spark):
        streams = dict(zip(tables, run_concurrently(job.spark, prepare_stream, tables)))
    for batch_number in range(num_batches):
        for name in tables:
            staging_path = f"{job.folder}/waiting/{name}/batch={batch_number}"
            if fs.exists(staging_path):
                fs.move(staging_path, f"{job.folder}/landing/{name}/{batch_number}")
        with bounded_tasks(job.spark):
            job.start(streams).awaitTermination()
    return job.read()


def replay_exports(
    job: ContinuousLoad, archive_path: str, specs: Sequence[TableSpec] = SOURCE_TABLES
) -> DataFrame:
    """Ingest these tables' archived files through the job's inbox one at a time and return the job's result."""
    fs = Files(job.spark, job.inbox)
    for export in load_archived_exports(job.spark, archive_path, specs):
        target_path = f"{job.inbox}/{export_relative_path(export.spec, export.file_id, export.delivered_at)}"
        fs.make_folder(target_path.rpartition("/")[0])
        fs.move(export.path, target_path)
        job.start({"files": job.watch_inbox()}).awaitTermination()
    return job.read()
