"""Joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.session import task_count


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per join key, using null-safe equality.

    Spark broadcasts ``lookup_df`` if its measured size allows. Otherwise adaptive query execution (AQE) splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle, which is not the case
    when ``lookup_df`` was just grouped by the key. A null-safe join always gets its own shuffles.
    """
    keys = [on] if isinstance(on, str) else on
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of ``keys`` on all of its columns (null-safe left semi join)."""
    return lookup(rows, keys, keys.columns, "left_semi")


def not_matching(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys`` (null-safe left anti join)."""
    return lookup(rows, keys, keys.columns, "left_anti")


def repartition_across_cores(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, since AQE sizes partitions by bytes only."""
    return rows.repartition(task_count(rows.sparkSession), *key)


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union the DataFrames by column name. If ``fill`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)
