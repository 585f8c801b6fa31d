from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import linkage
from holdfast.sources.scratch import ScratchSpace
from tests.support import make_df, collect_tuples

PART_NODES = 8


def compute_components(spark, size, is_linked):
    """Cluster ``range(size)`` as one group; return each linked node's component id and the total cell row count."""
    node = F.unhex(F.md5(F.col("id").cast("string")))
    nodes = spark.range(size).select(
        node.alias("node"), F.col("id").alias("first_id"), F.lit(1).alias("copies")
    )
    members = nodes.select(F.lit(0).alias("group"), "node")
    cell_row_counts = []

    def compare_all_pairs(cells):
        ids, bounds, pairs = cells.rows["first_id"].to_pylist(), cells.part_bounds, []
        for left, right in zip(cells.left, cells.right):
            left_rows = range(bounds[left], bounds[left + 1])
            right_rows = range(bounds[right], bounds[right + 1])
            pairs += (
                combinations(left_rows, 2)
                if left == right
                else product(left_rows, right_rows)
            )
        links = np.array(
            [(a, b) for a, b in pairs if is_linked(*sorted((ids[a], ids[b])))], int
        ).reshape(-1, 2)
        return linkage.findings(cells.rows, [tuple(links.T)])

    def compare(_, cells):
        cell_row_counts.append(cells.count())
        return linkage.map_cells(
            cells, nodes, compare_all_pairs, linkage.LINK_RESULT_SCHEMA
        )

    groups = members.groupBy("group").agg(
        F.ceil(F.count("*") / PART_NODES).alias("parts")
    )
    with ScratchSpace(spark) as scratch:
        link_results = linkage.find_spanning_links(
            members, groups, F.lit(1 / PART_NODES), compare, scratch
        )
        components = linkage.merge_components(link_results, scratch).join(nodes, "node")
        return dict(collect_tuples(components, "first_id", "least_id")), sum(
            cell_row_counts
        )


@pytest.mark.parametrize("size", [12, 2000])
def test_connects_clique_with_few_cells_per_node(spark, size):
    components, cell_row_count = compute_components(spark, size, lambda low, high: True)
    assert components == dict.fromkeys(range(size), 0)
    assert cell_row_count < 5 * size


def test_finds_single_links_to_clique_and_isolated_pairs(spark):
    def is_linked(low, high):
        return (
            high < 300
            or (high < 320 and high - low == 300)
            or (320 <= low < 330 and high - low == 10)
        )

    components, _ = compute_components(spark, 350, is_linked)
    assert components == dict.fromkeys(range(320), 0) | {
        node_id: 320 + node_id % 10 for node_id in range(320, 340)
    }


@pytest.mark.parametrize("pool_bridges", [40, 1000])
def test_merges_components_within_and_across_pools(spark, pool_bridges):
    chain = [
        (f"chain{step}", root, 1)
        for step in range(150)
        for root in (step - 5, step - 4)
    ]
    hub = [("hub", root, 2) for root in range(1000, 1030)]
    link_results = make_df(
        spark,
        "node string, root long, links long",
        [*chain, *hub, *[("apart", 2000, 3)] * 2],
    )
    with ScratchSpace(spark) as scratch:
        components = sorted(
            collect_tuples(
                linkage.merge_components(link_results, scratch, pool_bridges)
            )
        )
    assert components == sorted(
        [
            *((f"chain{step}", 2, -5) for step in range(150)),
            ("hub", 60, 1000),
            ("apart", 6, 2000),
        ]
    )
