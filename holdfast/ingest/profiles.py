"""Data profiling for export files, covering raw values and type conversion results."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.cells import missing_to_null, typed_cells
from holdfast.functions.numbers import zero_if_null
from holdfast.operators.joins import union_all
from holdfast.schemas import LONG, SOURCE_TABLES, TEXT, TableSpec
from holdfast.sources.deliveries import Export, read_records
from holdfast.sources.literal import literal_table


def _empty_profile_rows(
    spark: SparkSession, columns: dict[Export, list[str]]
) -> DataFrame:
    """Build a placeholder row per file and column so that empty files still appear in the profile."""
    rows = (
        {"file_id": export.file_id, "column_name": name}
        for export, names in columns.items()
        for name in names
    )
    return literal_table(spark, rows, {"file_id": LONG, "column_name": TEXT})


def read_raw_cells(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Return one row per export cell with its raw text. Empty cells are returned as empty strings."""
    records = union_all(
        read_records(spark, spec, exports).select("file_id", "cells")
        for spec in SOURCE_TABLES
    )
    return records.select(
        "file_id", F.explode("cells").alias("column_name", "cell")
    ).fillna({"cell": ""})


def profile_raw_cells(spark: SparkSession, exports: Sequence[Export]) -> DataFrame:
    """Count rows, missing cells and characters in non-missing cells, per file and header column."""
    placeholders = _empty_profile_rows(
        spark, {export: export.columns for export in exports}
    )
    cell_length = F.length(missing_to_null(F.col("cell")))
    return (
        union_all([read_raw_cells(spark, exports), placeholders], fill=True)
        .groupBy("file_id", "column_name")
        .agg(
            F.count("cell").alias("row_count"),
            (F.count("cell") - F.count(cell_length)).alias("missing_cells"),
            zero_if_null(F.sum(cell_length)).alias("total_chars"),
        )
    )


def converted_cells(
    records: DataFrame, spec: TableSpec, columns: Collection[str]
) -> DataFrame:
    """Unpivot the given typed columns to one row per non-missing cell, with raw text, cast values and invalid flag."""
    conversions = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("cell"),
            cell.value.cast("string").alias("value"),
            (cell.value if name in spec.number_columns else F.lit(None))
            .cast("decimal(38,2)")
            .alias("number"),
            cell.invalid.alias("invalid"),
        )
        for name, cell in typed_cells(spec).items()
        if name in columns
    ]
    return records.select("file_id", F.inline(F.array(*conversions))).filter(
        F.isnotnull("cell")
    )


def profile_type_conversion(
    spark: SparkSession, exports: Sequence[Export]
) -> DataFrame:
    """Count parsed, unparseable and invalid cells, and sum numeric values, per file and typed header column."""
    typed_cols = {spec: typed_cells(spec).keys() for spec in SOURCE_TABLES}
    placeholders = _empty_profile_rows(
        spark,
        {
            export: sorted(typed_cols[export.spec] & export.columns)
            for export in exports
        },
    )
    cells = [
        converted_cells(read_records(spark, spec, exports), spec, typed_cols[spec])
        for spec in SOURCE_TABLES
    ]
    return (
        union_all([*cells, placeholders], fill=True)
        .groupBy("file_id", "column_name")
        .agg(
            F.count("value").alias("typed_cells"),
            F.count_if(F.isnull("value") & ~F.col("invalid")).alias("unparsed_cells"),
            F.count_if("invalid").alias("invalid_cells"),
            F.try_sum("number").alias("value_sum"),
        )
    )
