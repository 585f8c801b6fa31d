"""Stable sharding with a Maglev consistent hashing lookup table (Eisenbud et al., NSDI 2016).

Each shard's name determines its preference order over the slots of a prime-sized table. Filling the table
round-robin balances slot counts to within one, and adding or removing a shard reassigns few other slots.
Assigning a row takes one hash and one lookup in the broadcast table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SLOTS_PER_SHARD = 256
# Maximum size of the broadcast lookup table.
MAX_SLOTS = 1 << 23


def next_prime(minimum: int) -> int:
    return next(
        n
        for n in count(max(minimum, 2))
        if all(n % divisor for divisor in range(2, isqrt(n) + 1))
    )


def shard_names(num_shards: int) -> list[str]:
    return [f"shard-{index:05d}" for index in range(num_shards)]


def lookup_table_size(max_shards: int) -> int:
    """Return a table size that balances up to ``max_shards`` shards. Changing the size reassigns rows."""
    return next_prime(max_shards * SLOTS_PER_SHARD)


def build_lookup_table(shards: Sequence[str], table_size: int) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of ``shards``."""
    names = sorted(set(shards))
    if (
        not 0 < len(shards) == len(names) <= table_size <= MAX_SLOTS
        or next_prime(table_size) != table_size
    ):
        raise ValueError(
            f"need distinct shards, and a prime size from their number up to {MAX_SLOTS}"
        )
    preferred_slots = {
        name: xxh3_64_intdigest(name.encode(), seed=0) % table_size for name in names
    }
    # The table size is prime, so every stride visits all slots.
    strides = {
        name: xxh3_64_intdigest(name.encode(), seed=1) % (table_size - 1) + 1
        for name in names
    }
    table = [None] * table_size
    for name in islice(cycle(names), table_size):
        slot = preferred_slots[name]
        while table[slot] is not None:
            slot = (slot + strides[name]) % table_size
        table[slot], preferred_slots[name] = name, slot
    return table


def assign_shards(
    df: DataFrame, shards: Sequence[str], table_size: int = 65537, key: str = "doc_id"
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on ``key``. Rows with equal keys share a shard, as do all rows with a null key.
    """
    table = pa.table(
        {
            "shard": build_lookup_table(shards, table_size),
            "slot": pa.array(range(table_size), pa.int64()),
        }
    )
    hashed_df = df.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(table_size))).drop(
        "shard"
    )
    return hashed_df.join(F.broadcast(df.sparkSession.createDataFrame(table)), "slot")


def write_shards(
    df: DataFrame,
    folder: str,
    shards: Sequence[str],
    table_size: int = 65537,
    key: str = "doc_id",
) -> DataFrame:
    """Write rows as Parquet to ``<folder>/shard=<name>/`` and read them back. ``folder`` must not exist yet.

    Large shards, including those skewed by a hot key, are written by multiple tasks. Empty shards get no folder.
    """
    sharded_df = assign_shards(df, shards, table_size, key)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
