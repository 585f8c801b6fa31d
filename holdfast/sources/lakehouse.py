"""Lakehouse storage layout: all persisted tables under one root, organized by layer and name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdfast.schemas import SOURCE_TABLES, Layer, TableSpec
from holdfast.sources.files import Files
from holdfast.sources.scratch import new_folder
from holdfast.sources.table import VersionedTable
from holdfast.sources.upserted import UpsertedTable

GOLD_TABLE = "churn_score"
LAYER_TABLES = {
    "bronze": tuple(spec.name for spec in SOURCE_TABLES),
    "silver": tuple(spec.name for spec in SOURCE_TABLES),
    "gold": (GOLD_TABLE,),
}


class Lakehouse:
    """Tables under ``root/<layer>/<name>``: bronze (raw), silver (cleaned), gold (scored) and ops (logs)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Files(spark, root).absolute(root)

    @classmethod
    def fresh(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the cluster's shared folder for a one-off run."""
        return cls(spark, new_folder(spark, "lakehouse"))

    def table(self, layer: str, name: str) -> VersionedTable:
        return (UpsertedTable if layer == "bronze" else VersionedTable)(
            self.spark, f"{self.root}/{layer}/{name}"
        )

    def tables(self) -> list[VersionedTable]:
        """List the existing tables across all layers."""
        fs = Files(self.spark, self.root)
        layers = (entry for entry in fs.entries(self.root) if entry.is_folder)
        tables = (
            self.table(layer.name, entry.name)
            for layer in layers
            for entry in fs.entries(layer.path)
        )
        return [table for table in tables if table.exists]

    def bronze(self, spec: TableSpec) -> UpsertedTable:
        return self.table("bronze", spec.name)

    def silver(self, spec: TableSpec) -> VersionedTable:
        return self.table("silver", spec.name)

    @property
    def gold(self) -> VersionedTable:
        return self.table("gold", GOLD_TABLE)

    def read_layer(self, layer: str) -> Layer:
        return Layer(*(self.table(layer, spec.name).read() for spec in SOURCE_TABLES))

    def publish(self, specs: Sequence[TableSpec] = SOURCE_TABLES) -> None:
        """Register each table's current version in the catalog as ``<layer>.<name>``, creating databases as needed.

        Tables are published as views, so SQL users can read them but cannot overwrite committed files.
        """
        for layer in LAYER_TABLES:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {{folder}}",
                folder=f"{self.root}/{layer}",
            )
            for name in (
                [GOLD_TABLE] if layer == "gold" else [spec.name for spec in specs]
            ):
                table = self.table(layer, name)
                if table.head.folders():
                    self.spark.sql(
                        f"CREATE OR REPLACE VIEW {layer}.`{name}` AS {table.as_sql()}"
                    )

    def published(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(f"{layer}.{name}")
