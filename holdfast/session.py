"""Spark session setup, partition sizing, and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Keep tasks small: rows expand to over ten times their Parquet size in a sort or a hash table.
BYTES_PER_SPLIT, ROWS_PER_TASK = 16 << 20, 500_000

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. By default, master, memory and partition counts come from ``spark-submit``."""
    builder = SparkSession.builder.appName("holdfast").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism, so every core is used."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def tasks_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, raised if needed to limit tasks to about ``ROWS_PER_TASK`` rows."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), row_count // ROWS_PER_TASK
    )


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int = 0) -> Iterator[None]:
    """Temporarily cap the partition size for file scans and for shuffles of ``row_count`` rows.

    Settings that already produce smaller partitions are left unchanged. Overrides are reverted on exit.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    overrides = {}
    if sql_conf.filesMaxPartitionBytes() > BYTES_PER_SPLIT:
        overrides["spark.sql.files.maxPartitionBytes"] = BYTES_PER_SPLIT
    if sql_conf.defaultNumShufflePartitions() < tasks_for(spark, row_count):
        overrides["spark.sql.shuffle.partitions"] = tasks_for(spark, row_count)
    previous_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool. A failure is raised only after all jobs have finished."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
