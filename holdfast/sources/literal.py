"""Build small DataFrames from Python values on the driver, such as one row per delivered file."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.schemas import build_schema


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], column_types: Mapping[str, DataType]
) -> DataFrame:
    """Create a DataFrame from the given columns of ``rows``, using Arrow so downstream plans avoid Python workers."""
    schema = build_schema(column_types)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )
