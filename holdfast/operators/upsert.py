"""Single-pass computation of the row changes from a sequence of upserts into a keyed table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.ranking import rows_through_current
from holdfast.operators.sifting import prefilter_by_keys


def compute_upsert_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    update_cols: Sequence[Collection[str]],
) -> DataFrame:
    """Return a change record for each incoming row that inserts a key or changes an existing value.

    ``incoming`` has the columns of ``existing`` plus ``step``, its 1-based batch number. Keys must be unique within
    a step. New keys are inserted with all columns. For existing keys, step *n* overwrites the columns in
    ``update_cols[n - 1]``, even with nulls, and leaves the rest unchanged.

    The result has the key, ``step``, the row structs ``before`` (null for inserts) and ``after``, and ``is_final``,
    which marks each key's last change. Existing rows with an incoming key are shuffled once, for the window. Almost
    all other existing rows are filtered out before the shuffle.
    """
    window = Window.partitionBy(key).orderBy("step")
    is_first = F.row_number().over(window) == 1

    def resolve_value(name: str) -> Column:
        update_steps = [
            step for step, columns in enumerate(update_cols, 1) if name in columns
        ]
        if len(update_steps) == len(update_cols):
            return F.col(name)
        # Wrap the value in a struct to distinguish an explicit null from a column that was not updated.
        written_value = F.when(
            F.col("_is_first") | F.col("step").isin(update_steps), F.struct(name)
        )
        return (
            F.last(written_value, ignorenulls=True)
            .over(rows_through_current(window))[name]
            .alias(name)
        )

    # False positives are harmless: an existing row with no incoming match stays at step 0 and produces no change.
    candidates = prefilter_by_keys(
        existing.filter(F.isnotnull(key)), incoming.select(key)
    ).withColumn("step", F.lit(0))
    return (
        candidates.unionByName(incoming)
        .withColumn("_is_first", is_first)
        .select(
            key, "step", F.struct(*map(resolve_value, existing.columns)).alias("after")
        )
        .withColumn("before", F.lag("after").over(window))
        .filter((F.col("step") > 0) & ~F.col("after").eqNullSafe(F.col("before")))
        .withColumn("is_final", F.lead("step").over(window).isNull())
    )
