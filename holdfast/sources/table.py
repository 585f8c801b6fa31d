"""A versioned Parquet table with atomic commits.

An interrupted in-place overwrite loses data, so each write goes to a new folder and a small commit file then lists
the folders that make up the table. Readers get snapshot isolation. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, field
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.operators.joins import not_matching
from holdfast.operators.sifting import without_keys
from holdfast.session import bounded_tasks
from holdfast.sources.files import Files
from holdfast.sources.literal import empty_table
from holdfast.sources.scratch import compressed_writer

# Partition name used for unpartitioned tables.
UNPARTITIONED = ""

# Skip the shuffle for rows that fill at least one file and would produce either few files or sufficiently large ones.
FEW_FILES, ROWS_PER_FILE = 16, 5_000


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, the data folders of each partition, and writer-supplied metadata (``notes``)."""

    version: int = 0
    schema: dict = field(default_factory=dict)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def folders(self, names: Collection[str] | None = None) -> list[str]:
        return [
            folder
            for name, paths in self.partitions.items()
            if names is None or name in names
            for folder in paths
        ]


class VersionedTable:
    """A versioned table at ``path``. Extra keyword arguments to a write are committed with it as metadata (``notes``).

    ``by`` is the partition expression. It must be non-null and low-cardinality, such as a date.
    ``runs`` is an expression by which the input tends to be clustered, such as the load date. When it is set, writes
    inspect the row distribution and shuffle only rows that are not already colocated. This scans the input several
    times, so it is best suited to large writes of materialized data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by: Column | str | None = None,
        runs: Column | None = None,
    ):
        self.spark = spark
        self._files = Files(spark, path)
        self.path = self._files.absolute(path)
        self._by = None if by is None else F.concat_ws("", by)
        self._runs = runs
        self._head = Commit()

    @property
    def head(self) -> Commit:
        """The latest commit, found by exponential search to avoid listing a long commit log."""
        version, step = self._head.version, 1
        while step:
            if self._files.exists(self._commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._head.version:
            self._head = self.version(version)
        return self._head

    @property
    def exists(self) -> bool:
        return self.head.version > 0

    @property
    def notes(self) -> dict:
        return self.head.notes

    def version(self, number: int) -> Commit:
        return Commit(**json.loads(self._files.read(self._commit_path(number))))

    def read(
        self, partitions: Collection[str] | None = None, at: Commit | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions as of commit ``at``, which defaults to the latest."""
        commit = at or self.head
        if not commit.version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        schema = StructType.fromJson(commit.schema)
        folders = commit.folders(partitions)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_table(self.spark, schema)
        )

    def as_sql(self) -> str:
        """Return a SQL query that reads the latest commit, which must have at least one data folder."""
        return f"SELECT * FROM {parquet_relation(self.head.folders())}"

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition names for ``rows``."""
        return (
            [UNPARTITIONED]
            if self._by is None
            else [name for (name,) in rows.select(self._by).distinct().collect()]
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._commit(Commit(1, schema.jsonValue()))

    def replace(self, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with ``rows``, discarding previous notes, and return the stored rows."""
        self._commit(
            Commit(
                self.head.version + 1, rows.schema.jsonValue(), self._write(rows), notes
            )
        )
        return self.read(at=self._head)

    def adopt(self, path: str, schema: StructType, **notes) -> None:
        """Register existing Parquet data as the table's contents. It is referenced in place and must not be moved.

        Partitioned data is copied instead, because its files do not contain the partition columns.
        """
        source_fs = Files(self.spark, path)
        if source_fs.has_subfolders(path):
            self.replace(
                self.spark.read.schema(schema).parquet(path).select(*schema.names),
                **notes,
            )
        else:
            self._commit(
                Commit(
                    self.head.version + 1,
                    schema.jsonValue(),
                    {UNPARTITIONED: [source_fs.absolute(path)]},
                    notes,
                )
            )

    def annotate(self, **notes) -> None:
        """Update the notes in a metadata-only commit."""
        self._extend(self.head.schema, {}, (), notes)

    def append(self, rows: DataFrame, replacing: Collection[str] = (), **notes) -> None:
        """Append ``rows``, dropping the previous contents of the partitions listed in ``replacing``."""
        schema = self.head.schema or rows.schema.jsonValue()
        self._extend(
            schema,
            self._write(rows.to(StructType.fromJson(schema).toNullable())),
            replacing,
            notes,
        )

    def replace_partition(self, name: str, rows: DataFrame, **notes) -> DataFrame:
        """Overwrite one partition with ``rows`` and return the stored rows."""
        folder = self.new_folder()
        rows.write.parquet(folder)
        self._extend(rows.schema.jsonValue(), {name: [folder]}, [name], notes)
        return self.read([name], self._head)

    def merge(self, rows: DataFrame, stale: DataFrame, **notes) -> None:
        """Delete the rows matching ``stale``, rewriting only the affected partitions, and insert ``rows``."""
        self.create(rows.schema)
        affected_partitions = self.partitions_of(stale)
        retained_df = (not_matching if self._runs is None else without_keys)(
            self.read(affected_partitions), stale
        )
        self.append(
            retained_df.unionByName(rows.select(*retained_df.columns)),
            affected_partitions,
            **notes,
        )

    def new_folder(self) -> str:
        return self._files.new_folder(f"{self.path}/data")

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data folders not referenced by the latest versions. They are safe to delete while no job is writing."""
        latest_version = self.head.version
        retained_commits = map(
            self.version,
            range(latest_version, max(latest_version - max(keep_versions, 1), 0), -1),
        )
        return self._files.other_folders(
            f"{self.path}/data", set().union(*map(self._needed, retained_commits))
        )

    def forget_earlier_versions(self) -> list[str]:
        """Delete unreferenced folders created by this run, and return those left by earlier runs."""
        self._files.discard_own(f"{self.path}/data", self._needed(self.head))
        return self.unused_folders()

    def _needed(self, commit: Commit) -> set[str]:
        return {folder.partition("/partition=")[0] for folder in commit.folders()}

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        folder = self.new_folder()
        if self._by is None:
            compressed_writer(rows).parquet(folder)
            return {UNPARTITIONED: [folder]}
        output_df = rows.withColumn("partition", self._by)
        with bounded_tasks(self.spark):
            compressed_writer(
                _repartition_for_write(output_df, self._runs)
            ).partitionBy("partition").parquet(folder)
        return {
            entry.name.removeprefix("partition="): [entry.path]
            for entry in self._files.entries(folder)
        }

    def _extend(
        self,
        schema: dict,
        added: dict[str, list[str]],
        dropped: Collection[str],
        notes: dict,
    ) -> None:
        head = self.head
        retained_partitions = {
            name: folders
            for name, folders in head.partitions.items()
            if name not in dropped
        }
        updated_partitions = {
            name: retained_partitions.get(name, []) + folders
            for name, folders in added.items()
        }
        self._commit(
            Commit(
                head.version + 1,
                schema,
                retained_partitions | updated_partitions,
                head.notes | notes,
            )
        )

    def _commit(self, commit: Commit) -> None:
        self._files.create(
            self._commit_path(commit.version), json.dumps(asdict(commit)).encode()
        )
        self._head = commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"


def _repartition_for_write(rows: DataFrame, runs: Column | None) -> DataFrame:
    """Rebalance by ``partition``. Each partition's largest ``runs`` group skips the shuffle if already colocated."""
    if runs is None:
        return rows.hint("rebalance", "partition")
    run_hash = F.xxhash64("partition", runs)
    tasks_df = rows.select(
        "partition", run_hash.alias("run"), F.spark_partition_id().alias("task")
    )
    stats_df = tasks_df.groupBy("partition", "run").agg(
        F.count("*").alias("rows"), F.count_distinct("task").alias("files")
    )
    largest_groups = (
        stats_df.groupBy("partition")
        .agg(F.max(F.struct("rows", "files", "run")))
        .collect()
    )
    colocated_hashes = [
        group.run
        for _, group in largest_groups
        if group.rows >= ROWS_PER_FILE
        and group.files <= max(FEW_FILES, group.rows // ROWS_PER_FILE)
    ]
    is_colocated = run_hash.isin(colocated_hashes)
    return rows.filter(is_colocated).unionByName(
        rows.filter(~is_colocated).hint("rebalance", "partition")
    )


def parquet_relation(folders: list[str]) -> str:
    """Return a single Spark SQL relation that reads all of the given Parquet folders."""
    parent = commonprefix(folders).rpartition("/")[0] + "/"
    relative_paths = ",".join(folder.removeprefix(parent) for folder in folders)
    pattern = f"{parent}{{{relative_paths}}}" if len(folders) > 1 else folders[0]
    return f"parquet.`{pattern.replace('`', '``')}`"
