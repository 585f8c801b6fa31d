"""Helpers for running NumPy code over Arrow batches in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.text import CHUNK_BYTES, iter_chunks
from holdfast.sources.files import Files
from holdfast.sources.scratch import new_folder

COUNTERS_PER_STRIPE = 1 << 14
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "3m"


@cache
def _add_package_to_context(sc: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The package was imported from an archive that spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{new_folder(spark, 'code')}.zip"
    Files(spark, path).create(path, archive.getvalue())
    sc.addPyFile(path)


def prepare_workers() -> None:
    """Make this package importable in the executors' Python workers and limit the Arrow batch size.

    Workers hold several copies of each text batch outside the JVM heap. An existing session limit is preserved.
    """
    spark = SparkSession.active()
    _add_package_to_context(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def run_and_release_memory(
    func: Callable[[Iterator], Iterable], batches: Iterator
) -> Iterator:
    """Yield the results of ``func(batches)``, then release unused memory to the OS.

    Python workers are reused across tasks, and the Arrow and NumPy allocators retain freed pages. An idle worker
    would otherwise stay at peak memory usage while the executor's JVM needs that memory for later stages.
    """
    yield from func(batches)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""
    prepare_workers()
    return df.mapInArrow(lambda batches: run_and_release_memory(func, batches), schema)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield size-bounded row chunks, each paired with its ``text`` column with nulls replaced by empty strings."""
    for batch in batches:
        for texts in iter_chunks(batch["text"], chunk_bytes):
            yield batch[: len(texts)], texts
            batch = batch[len(texts) :]


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF with the given return type.

    ``func`` receives size-bounded chunks, with nulls replaced by empty strings, and returns one value per text.
    """
    prepare_workers()
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                pa.array(func(chunk), arrow_type)
                for chunk in iter_chunks(texts, chunk_bytes)
            ]
            yield pa.chunked_array(results, arrow_type).combine_chunks()

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_and_release_memory(apply_in_chunks, batches)

    return F.arrow_udf(evaluate, spark_type)(text_col)


def aggregate_counters(
    df: DataFrame, get_indices: Callable[[pa.Array], np.ndarray], num_counters: int
) -> np.ndarray:
    """Count the occurrences of each counter index returned by ``get_indices`` over the ``text`` column.

    Each task builds one array of partial counts. The arrays are summed by stripe (a contiguous index range), so the
    driver collects at most ``num_counters`` counts.
    """

    def serialize_stripes(
        stripes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for start, counts in stripes:
            downcast = counts.astype(np.min_scalar_type(counts.max()))
            yield pa.record_batch(
                {
                    "start": [start],
                    "dtype": [downcast.dtype.str],
                    "counts": [downcast.tobytes()],
                }
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for _, chunk in text_chunks(batches):
            np.add.at(counts, get_indices(chunk), 1)
        starts = range(0, num_counters, COUNTERS_PER_STRIPE) if counts.any() else ()
        return serialize_stripes(
            (start, counts[start : start + COUNTERS_PER_STRIPE]) for start in starts
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["start"]] = sums.get(row["start"], 0) + np.frombuffer(
                    row["counts"], row["dtype"]
                ).astype(int)
        return serialize_stripes(sums.items())

    schema = "start long, dtype string, counts binary"
    partial_counts = map_batches(df.select("text"), count_partition, schema)
    totals = np.zeros(num_counters, np.int64)
    for start, dtype, counts in map_batches(
        partial_counts.repartition("start"), merge_counts, schema
    ).collect():
        totals[start : start + COUNTERS_PER_STRIPE] = np.frombuffer(counts, dtype)
    return totals
