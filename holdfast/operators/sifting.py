"""Bloom filtering to select a small subset of a large table by key without shuffling the rest.

A key set too large to broadcast still fits in a Bloom filter of bounded size. The filter only selects candidates for
an exact join or window, so a saturated filter affects performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import semi_join, not_matching

# Each key sets one bit in each word of its block. The filter reaches capacity at 21 million keys (32 MB).
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 40
MAX_BLOCKS = 1 << 19

_BIT_MASK_EXPRS = {
    f"_word_{word}": f"shiftleft(1L, int(shiftright(xxhash64(_key_hash), {6 * word}) & 63))"
    for word in range(WORDS_PER_BLOCK)
}
_ALL_BITS_SET_EXPR = " AND ".join(
    f"({word} & {mask}) != 0" for word, mask in _BIT_MASK_EXPRS.items()
)


class BloomFilterSplit(NamedTuple):
    """A table split into rows that may match a key (``candidates``) and rows that definitely do not (``others``)."""

    candidates: DataFrame
    others: DataFrame


def hash_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.select(F.xxhash64(*key).alias("_key_hash"))


class KeyBloomFilter:
    """A Bloom filter built from ``hash_keys`` output, which is read more than once and should be materialized."""

    def __init__(self, hashes: DataFrame):
        self._block = F.pmod(
            "_key_hash", F.lit(min(hashes.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
        )
        words = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in _BIT_MASK_EXPRS.items()
        )
        # Each task has few keys per block, so shuffling hashes is cheaper than shuffling partially aggregated blocks.
        partitioned = hashes.withColumn("_block", self._block).repartition("_block")
        self._blocks = F.broadcast(partitioned.groupBy("_block").agg(*words))

    def sift(self, rows: DataFrame, key: Sequence[str]) -> BloomFilterSplit:
        """Split the rows by filter membership. ``key`` types must match those hashed. Each part rescans ``rows``."""
        hashed = rows.withColumn("_key_hash", F.xxhash64(*key))
        in_block = self._block == F.col("_block")
        temp_cols = ("_key_hash", "_block", *_BIT_MASK_EXPRS)
        # Words are never 0. Making the key depend on one stops Spark pushing a later semi/anti join below the filter.
        guarded_keys = {
            name: F.when(F.col("_word_0") != 0, F.col(name)) for name in key
        }
        return BloomFilterSplit(
            hashed.join(self._blocks, in_block & F.expr(_ALL_BITS_SET_EXPR))
            .withColumns(guarded_keys)
            .drop(*temp_cols),
            hashed.join(self._blocks, in_block, "left")
            .filter(f"({_ALL_BITS_SET_EXPR}) IS NOT TRUE")
            .drop(*temp_cols),
        )


def sift(rows: DataFrame, keys: DataFrame) -> BloomFilterSplit:
    """Split ``rows`` into possible matches for ``keys`` and definite non-matches. Both inputs are read more than once.

    All rows are candidates if Spark would broadcast the keys anyway, or if key types differ and so hash differently.
    """
    if not _should_use_bloom_filter(rows, keys):
        return BloomFilterSplit(rows, rows.limit(0))
    return KeyBloomFilter(hash_keys(keys, keys.columns)).sift(rows, keys.columns)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``rows``. Callers must tolerate false positives."""
    if not _should_use_bloom_filter(rows, keys):
        return semi_join(rows, keys)
    return (
        KeyBloomFilter(hash_keys(keys, keys.columns))
        .sift(rows, keys.columns)
        .candidates
    )


def without_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join like ``not_matching``, optimised for materialized input where most rows are retained."""
    candidates, non_matches = sift(rows, keys)
    return not_matching(candidates, keys).unionByName(non_matches)


def _should_use_bloom_filter(rows: DataFrame, keys: DataFrame) -> bool:
    return (
        not _is_broadcastable(keys) and rows.select(*keys.columns).dtypes == keys.dtypes
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
