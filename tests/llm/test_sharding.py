from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    lookup_table_size,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, final_plan, make_df, collect_tuples


@pytest.mark.parametrize("shards", [1, 7, 100])
def test_lookup_table_is_balanced_and_independent_of_shard_order(shards):
    names = shard_names(shards)
    size = lookup_table_size(shards)
    slot_counts = Counter(build_lookup_table(names, size))
    assert (
        slot_counts.keys() == set(names)
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )
    assert build_lookup_table(names[::-1], size) == build_lookup_table(names, size)


def test_adding_shard_rebalances_with_few_extra_reassignments():
    before, after = (
        build_lookup_table(shard_names(num_shards), 65537) for num_shards in (32, 33)
    )
    reassignments = Counter(
        new == "shard-00032" for old, new in zip(before, after) if old != new
    )
    assert reassignments[True] == 65537 // 33 and reassignments[False] < 0.01 * 65537


@pytest.mark.parametrize(
    "names, size",
    [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2), (["a"], 1 << 40)],
)
def test_rejects_invalid_lookup_table_arguments(names, size):
    with pytest.raises(ValueError):
        build_lookup_table(names, size)


def test_assigns_shards_by_broadcast_join_without_shuffle(spark):
    names = shard_names(5)
    sharded_df = assign_shards(spark.range(20_000), names, 1009, key="id")
    assert set(collect_tuples(sharded_df, "slot", "shard")) == set(
        enumerate(build_lookup_table(names, 1009))
    )
    assert all(
        3700 < row_count < 4300
        for row_count in Counter(collect_tuples(sharded_df, "shard")).values()
    )
    assert "BroadcastHashJoin" in final_plan(
        sharded_df
    ) and "hashpartitioning" not in final_plan(sharded_df)


def test_write_shards_preserves_rows_and_colocates_equal_keys(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "b"),
        (1, ""),
        (99, "long " * 200_000),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    name_conflict_df = docs.withColumns({"slot": F.lit("x"), "shard": F.lit(0)})
    written_df = write_shards(name_conflict_df, str(tmp_path / "all"), ["01", "b"])
    assert_same_rows(written_df.select("doc_id", "text"), docs)
    assert len(set(collect_tuples(written_df, "doc_id", "shard"))) == len(dict(rows))
    assert {path.name for path in tmp_path.glob("all/shard=*")} == {
        "shard=01",
        "shard=b",
    }
    assert write_shards(docs.limit(0), str(tmp_path / "none"), ["a"]).count() == 0


def test_query_returns_each_document_once(spark, data_dir):
    sf_dir = str(data_dir / "sf0.001")
    expected = queries.read_table(spark, sf_dir, "documents").select(
        "doc_id", F.octet_length("text").alias("n_bytes")
    )
    assert_same_rows(
        queries.document_shards(spark, sf_dir).select("doc_id", "n_bytes"), expected
    )
