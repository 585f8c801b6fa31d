"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from holdfast.sources.files import Files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="holdfast-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/holdfast-{label}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to avoid recomputation in a plan that reads them several times."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that uses the session's Parquet compression codec, defaulting to Zstandard."""
    return rows.write.option(
        "compression",
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


def materialize(
    rows: DataFrame,
    path: str,
    read_schema: StructType | None = None,
    compact: bool = False,
) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back, giving the planner size statistics."""
    (compressed_writer(rows) if compact else rows.write).parquet(path)
    return rows.sparkSession.read.schema(read_schema or rows.schema).parquet(path)


class ScratchSpace:
    """A context manager that stores intermediate tables in a temporary folder and deletes it on exit.

    ``compact`` uses stronger compression, trading a little time for disk space. Use it for full copies of job input.
    """

    def __init__(self, spark: SparkSession, compact: bool = False):
        self._compact = compact
        self._files = Files(spark, get_shared_folder(spark))
        self._folder = self._files.new_folder(
            get_shared_folder(spark), "holdfast-scratch-"
        )

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, rows: DataFrame, read_schema: StructType | None = None) -> DataFrame:
        return materialize(rows, self.new_path(), read_schema, self._compact)

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.discard(self._folder)
