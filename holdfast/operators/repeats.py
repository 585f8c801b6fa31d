"""Duplicate key detection using only key hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import union_all
from holdfast.operators.sifting import KeyBloomFilter, hash_keys
from holdfast.session import bounded_tasks
from holdfast.sources.scratch import checkpointed


def build_duplicate_key_filter(
    tables: Sequence[DataFrame], key: Sequence[str]
) -> KeyBloomFilter:
    """Build a Bloom filter of the keys that occur more than once across all tables. Key comparison is null-safe."""
    hashes = union_all(hash_keys(df, key) for df in tables)
    with bounded_tasks(hashes.sparkSession, hashes.count()):
        return KeyBloomFilter(
            checkpointed(
                hashes.groupBy(*hashes.columns)
                .count()
                .filter(F.col("count") > 1)
                .drop("count")
            )
        )
