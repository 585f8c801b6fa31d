"""Compare the generic operators with brute-force results on data with hot keys, nulls and long chains."""

import random
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from holdfast.operators.graph import connected_components, find_nearest_sources
from holdfast.operators.intervals import merge_intervals
from holdfast.operators.ranking import rank_by_score, with_running_totals
from holdfast.operators.similarity import find_one_edit_pairs, find_similar_sets
from holdfast.operators.upsert import compute_upsert_changes
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            rng.choice(["hot", "hot", None, "a", "b"]),
            rng.choice([None, -5, 1, 1, 7]),
            i % 11,
        )
        for i in range(2000)
    ]
    return make_df(spark, "id int, team string, amount int, score int", rows)


@pytest.mark.parametrize("group", [[], ["team"]])
def test_running_totals_across_partitions_match_window_function(
    skewed, settings, group
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by = [F.desc_nulls_first("amount"), "id"]
    window = Window.partitionBy(*group).orderBy(*order_by)
    expected_df = skewed.withColumns(
        {
            "n": F.row_number().over(window).cast("long"),
            "total": F.coalesce(F.sum("amount").over(window), F.lit(0)),
        }
    )
    assert_same_rows(
        with_running_totals(
            skewed, order_by, {"n": F.lit(1), "total": F.col("amount")}, group
        ),
        expected_df,
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_histogram_rank_matches_sql_rank(skewed, group):
    expected_df = skewed.withColumn(
        "rank",
        F.rank().over(Window.partitionBy(*group).orderBy(F.desc("score"))).cast("long"),
    )
    assert_same_rows(rank_by_score(skewed, "score", "rank", group), expected_df)


@pytest.mark.parametrize("reach", [1, 7])
def test_merge_intervals_matches_sweep_line(spark, reach):
    rng = random.Random(reach)
    starts = [rng.randrange(-900, 900) for _ in range(200)]
    intervals = sorted(
        (start, start + rng.choice([0, 0, 1, 5, 40])) for start in starts
    )
    expected = []
    for start, end in intervals:
        if expected and start <= expected[-1][1] + reach:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))
    df = make_df(
        spark,
        "key string, start int, end int, weight int",
        [("k", *interval, 1) for interval in intervals],
    )
    assert (
        sorted(
            collect_tuples(
                merge_intervals(df, ["key"], reach), "start", "end", "weight"
            )
        )
        == expected
    )


def test_upsert_overwrites_only_provided_columns_including_nulls(spark):
    stored_df = make_df(
        spark,
        "key string, a int, b int",
        [("old", 1, 1), ("same", 2, 2), ("absent", 3, 3)],
    )
    incoming_df = make_df(
        spark,
        "key string, a int, b int, step int",
        [
            ("old", None, None, 1),
            ("same", 2, None, 1),
            ("new", 4, None, 1),
            ("old", None, 9, 2),
            ("new", None, None, 2),
        ],
    )
    changes_df = compute_upsert_changes(
        stored_df, incoming_df, "key", [{"key", "a"}, {"key", "b"}]
    )
    actual_df = changes_df.select(
        "key",
        "step",
        "after.a",
        "after.b",
        F.isnull("before").alias("inserted"),
        "is_final",
    )
    assert sorted(collect_tuples(actual_df)) == [
        ("new", 1, 4, None, True, True),
        ("old", 1, None, 1, False, False),
        ("old", 2, None, 9, False, True),
    ]


def test_connected_components_with_long_chain_large_group_and_isolated_node(spark):
    chain = [
        (f"link{i}", f"c{i + offset:03d}") for i in range(300) for offset in (0, 1)
    ]
    large_group = [("giant", f"g{i}") for i in range(3000)]
    memberships_df = make_df(
        spark, "group string, node string", [*chain, *large_group, ("solo", "s")]
    )
    nodes_by_component = {}
    for node, component in collect_tuples(connected_components(memberships_df)):
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {node for _, node in chain},
        {node for _, node in large_group},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_finds_nearest_source_and_breaks_ties_by_lowest_label(spark):
    groups = ["Sa", "ab", "bc", "cT", "bd", "xy"]
    memberships_df = make_df(
        spark,
        "group string, node string",
        [(group, node) for group in groups for node in group],
    )
    sources_df = make_df(
        spark, "node string, label string", [("S", "2"), ("T", "1"), ("U", "0")]
    )
    assert sorted(collect_tuples(find_nearest_sources(memberships_df, sources_df))) == [
        ("a", "2", 1),
        ("b", "1", 2),
        ("c", "1", 1),
        ("d", "1", 3),
    ]


def test_finds_all_pairs_at_edit_distance_one(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("a😀é", repeat=length)
    ]

    def is_one_edit_apart(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    left_df, right_df = (
        make_df(spark, f"{column} string", [(word,) for word in words])
        for column in ("one", "other")
    )
    expected = [pair for pair in product(words, words) if is_one_edit_apart(*pair)]
    assert sorted(
        collect_tuples(find_one_edit_pairs(left_df, "one", right_df, "other"))
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(9, 10)])
def test_similar_sets_match_brute_force_jaccard_across_set_sizes(spark, threshold):
    rng = random.Random(5)
    token_sets = set()
    for size in [1, 2, 3, 4, 5, 9, 20, 28, 31, 32, 36, 62, 64, 70, 130, 300]:
        tokens = rng.sample(range(600), size + size // 4 + 1)
        for _ in range(10):
            token_sets.add(
                frozenset(
                    tokens[
                        rng.randint(0, size // 5) : size + rng.randint(0, size // 4 + 1)
                    ]
                )
            )
    token_sets = sorted(token_sets, key=sorted)
    expected = {
        (a, b): len(left & right) / len(left | right)
        for (a, left), (b, right) in combinations(enumerate(token_sets), 2)
        if Fraction(len(left & right), len(left | right)) >= threshold
    }
    df = make_df(
        spark,
        "id int, tokens array<string>",
        [(i, list(map(str, tokens))) for i, tokens in enumerate(token_sets)],
    )
    actual = [
        (tuple(sorted((a, b))), similarity)
        for a, b, similarity in collect_tuples(find_similar_sets(df, threshold))
    ]
    assert sorted(actual) == sorted(expected.items())
