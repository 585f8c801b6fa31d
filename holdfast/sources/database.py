"""Publish tables to a SQL database over JDBC and read them back in parallel."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

URL_SETTING = "spark.holdfast.database.url"
SHARD_COLUMN = "shard_no"
NUM_SHARDS = 1024
MAX_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from every executor. ``connections`` limits concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 500

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database at ``spark.holdfast.database.url``, or an embedded database if that is unset."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(spark, url) if url else cls.in_process(spark)

    @classmethod
    def in_process(cls, spark: SparkSession, name: str = "holdfast") -> Database:
        """Return an in-memory Derby database embedded in the driver JVM. Requires local mode."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "executors cannot see an in-process database; give the URL of a shared one"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{name};create=true")

    def replace(self, table: str, rows: DataFrame, key: str) -> None:
        """Overwrite the table with ``rows``, creating it if needed. ``rows`` is evaluated more than once.

        Executors load a staging table in batches, then a single transaction replaces the target's contents.
        Each row gets a shard number hashed from ``key`` so that reads are evenly partitioned.
        """
        sharded_df = rows.withColumn(
            SHARD_COLUMN, F.pmod(F.hash(key), F.lit(NUM_SHARDS))
        )
        staging_table = f"{table}_{uuid4().hex[:12]}"
        self._write(sharded_df.limit(0), table, "ignore")
        self._write(sharded_df.limit(0), staging_table, "error")
        try:
            self._fill(staging_table, sharded_df)
            self._transact(
                f"DELETE FROM {table}",
                f"INSERT INTO {table} SELECT * FROM {staging_table}",
            )
        finally:
            self._transact(f"DROP TABLE {staging_table}")

    def read(self, table: str) -> DataFrame:
        """Read a table written by ``replace`` in parallel, with predicate pushdown and column pruning."""
        sharded_df = self.spark.read.jdbc(
            self.url,
            table,
            column=SHARD_COLUMN,
            lowerBound=0,
            upperBound=NUM_SHARDS,
            numPartitions=self.connections,
            properties=self._options(),
        )
        return sharded_df.drop(SHARD_COLUMN)

    def _fill(self, staging_table: str, rows: DataFrame) -> None:
        """Load the staging table, clearing it and retrying on a row count mismatch.

        A task that fails just after committing is rerun by Spark and inserts duplicate rows.
        """
        expected_count = rows.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            self._write(rows, staging_table, "append")
            count_query = f"(SELECT COUNT(*) AS n FROM {staging_table}) counted"
            count_df = self.spark.read.jdbc(
                self.url, count_query, properties=self._options()
            )
            if count_df.first()[0] == expected_count:
                return
            self._transact(f"DELETE FROM {staging_table}")
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows in {staging_table}"
        )

    def _options(self) -> dict[str, str]:
        return dict(self.properties)

    def _write(self, rows: DataFrame, table: str, mode: str) -> None:
        writer = rows.write.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, mode, self._options())

    def _transact(self, *statements: str) -> None:
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        finally:
            connection.rollback()
            connection.close()
