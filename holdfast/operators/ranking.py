"""Ranks, row numbers and running totals that avoid moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from holdfast.functions.numbers import zero_if_null
from holdfast.operators.joins import lookup
from holdfast.sources.scratch import checkpointed


def rows_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def rows_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so even a huge group shuffles few rows.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Key comparison is null-safe."""
    rank_col = "place".rjust(
        max(map(len, df.columns)) + 1, "_"
    )  # Longer than any column name, to avoid collisions.
    return top_n_per_group(df, key, order_by, 1, rank_col).drop(rank_col)


def rank_by_score(
    df: DataFrame, score_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a SQL ``rank()`` by descending score, computed from a histogram to avoid a global sort.

    The histogram is broadcast, so the score and ``within`` columns must have low, bounded cardinality, such as 0 to
    100 and the dates of one backfill pass. ``df`` is read twice, so it should be materialized or checkpointed.
    """
    histogram = df.groupBy(*within, score_col).count()
    higher_scores = rows_before_current(
        Window.partitionBy(*within).orderBy(F.desc(score_col))
    )
    ranks = histogram.select(
        *within,
        score_col,
        (zero_if_null(F.sum("count").over(higher_scores)) + 1).alias(rank_col),
    )
    return lookup(df, F.broadcast(ranks), [*within, score_col])


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum per group for each of ``totals``, ordered by ``order_by``. Use ``lit(1)`` for row numbers.

    Rows are range-partitioned into slices of similar size. Each slice is summed independently, then offset by the
    totals of the preceding slices. Checkpointing fixes the range boundaries, which are sampled and would change
    on recomputation. ``order_by`` must have no ties. Partition *n* of the result is slice *n*.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    key = [*group_by, "_slice"]
    offset_window = rows_before_current(Window.partitionBy(*group_by).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*key)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *key,
            *(
                zero_if_null(F.sum(name).over(offset_window)).alias(name)
                for name in totals
            ),
        )
    )
    slice_window = rows_through_current(Window.partitionBy(*key).orderBy(*order_by))
    return (
        lookup(partitioned, offsets, key)
        .repartitionById(max(partitioned.rdd.getNumPartitions(), 1), "_slice")
        .withColumns(
            {
                name: F.col(name) + zero_if_null(F.sum(value).over(slice_window))
                for name, value in totals.items()
            }
        )
        .drop("_slice")
    )
