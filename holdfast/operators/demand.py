"""Hot/cold key splitting for lookup tables too large to broadcast, so most rows can be joined without a shuffle."""

from __future__ import annotations

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.sifting import hash_keys
from holdfast.session import bounded_tasks
from holdfast.sources.scratch import checkpointed

# With two short string columns, this many rows take roughly 130 MB as a hash table.
BROADCAST_ROWS = 750_000


class HotKeySplit(NamedTuple):
    """A table's hot-key rows with a broadcast hint (``busy``) and its other referenced rows, if any (``quiet``)."""

    busy: DataFrame
    quiet: DataFrame | None = None


def split_by_key_frequency(lookup_df: DataFrame, probe_keys: DataFrame) -> HotKeySplit:
    """Split ``lookup_df`` by key frequency in ``probe_keys``, which must have only the key columns, with equal types.

    At most ``BROADCAST_ROWS`` rows are broadcast. Every row with a referenced key is in exactly one of the two parts.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return HotKeySplit(F.broadcast(lookup_df))
    key_counts = (
        hash_keys(probe_keys, probe_keys.columns)
        .groupBy("_key_hash")
        .agg(F.count("*").alias("_uses"))
    )
    with bounded_tasks(probe_keys.sparkSession, probe_keys.count()):
        referenced = checkpointed(
            key_counts.join(
                lookup_df.withColumn("_key_hash", F.xxhash64(*probe_keys.columns)),
                "_key_hash",
            )
        )
    # Safe to collect: n rows produce fewer than sqrt(2n) distinct key frequencies.
    histogram = sorted(referenced.groupBy("_uses").count().collect(), reverse=True)
    cumulative_rows = accumulate(row_count for _, row_count in histogram)
    cutoff = next(
        (
            frequency
            for (frequency, _), total in zip(histogram, cumulative_rows)
            if total > BROADCAST_ROWS
        ),
        0,
    )
    is_hot = F.col("_uses") > cutoff
    hot_df, cold_df = (
        referenced.filter(condition).select(*lookup_df.columns)
        for condition in (is_hot, ~is_hot)
    )
    return HotKeySplit(F.broadcast(hot_df), cold_df if cutoff else None)
