"""Shared helpers for the near-duplicate operators: pairwise comparison within groups of any size, and clustering.

A *node* is a 128-bit fingerprint that represents all exact duplicates of an item. The nodes of a *group* are candidate
matches. A large group is hashed into partitions of bounded load, and each pair of partitions is a *cell* for one task.
Tasks emit a link count and a spanning forest root per node, never the pairs, so a near-duplicate clique gives few rows.
Counting links needs all cells (``assign_cells``), while clustering needs only a few of them (``find_spanning_links``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from holdfast.llm.tasks import map_batches
from holdfast.operators.graph import connected_components
from holdfast.operators.joins import lookup, semi_join, repartition_across_cores
from holdfast.sources.scratch import ScratchSpace, checkpointed

CELL_KEY = ("group", "low_part", "high_part")
BATCH_BYTES = 1 << 20
LINK_RESULT_SCHEMA = "node binary, root long, links long"

Pairs = tuple[np.ndarray, np.ndarray]


class CellBatch(NamedTuple):
    """Rows of complete cells, by partition. Cell ``i`` compares partition ``left[i]`` with itself or the next one."""

    rows: pa.RecordBatch
    part_bounds: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> CellBatch:
        key_cols = [rows[name].to_numpy() for name in CELL_KEY]
        partition_offsets = find_run_offsets(*key_cols, rows["part"].to_numpy())
        cell_offsets = find_run_offsets(*key_cols)
        partition_indices = np.searchsorted(partition_offsets, cell_offsets)
        left = partition_indices[:-1]
        right = partition_indices[1:] - 1
        has_pairs = (left < right) | (key_cols[1] == key_cols[2])[cell_offsets[:-1]]
        return cls(rows, partition_offsets, left[has_pairs], right[has_pairs])


def assign_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Explode each ``(group, node)`` member into one row per cell. ``groups`` has the ``(group, parts)`` to compare."""
    return _explode_cells(
        lookup(members, groups, "group"),
        _hash_partition_id("parts"),
        _index_range(F.col("parts")),
    )


def find_spanning_links(
    members: DataFrame,
    groups: DataFrame,
    load: Column,
    compare_cells: Callable[[DataFrame, DataFrame], DataFrame],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return link results with the same connected components as comparing all cells, but incomplete link counts.

    The first pass compares each partition only with itself and partition 0, which connects a dense cluster. No pair
    within a group's largest component, its *core*, can then change the components. The second pass therefore compares
    only the nodes outside the core with all others, so a dense cluster of near-duplicates takes linear time.

    ``load`` is the fraction of a partition a member fills. ``compare_cells(members, cells)`` returns link results.
    """
    groups = scratch.keep(groups)
    partition_id = _hash_partition_id("parts")
    paired_partitions = F.when(
        partition_id == 0, _index_range(F.col("parts"))
    ).otherwise(F.array(F.lit(0), partition_id))
    link_results = compare_cells(
        members,
        _explode_cells(
            lookup(members, groups, "group"), partition_id, paired_partitions
        ),
    )
    pending_groups = groups.filter(F.col("parts") > 2).select("group")
    if pending_groups.isEmpty():
        return link_results

    link_results = scratch.keep(link_results)
    in_core = F.col("in_core")
    flagged_members = scratch.keep(
        _with_core_flag(
            scratch.keep(semi_join(members, pending_groups)), link_results, scratch
        )
    )
    outer_parts, core_parts = (
        F.ceil(F.sum(F.when(condition, load).otherwise(0)))
        for condition in (~in_core, in_core)
    )
    partition_counts = flagged_members.groupBy("group").agg(
        outer_parts.alias("outer_parts"), core_parts.alias("core_parts")
    )
    partition_counts = scratch.keep(partition_counts.filter(F.col("outer_parts") > 0))
    if partition_counts.isEmpty():
        return link_results

    pending_members = lookup(flagged_members, partition_counts, "group")
    partition_id = F.when(
        in_core, F.col("outer_parts") + _hash_partition_id("core_parts")
    ).otherwise(_hash_partition_id("outer_parts"))
    paired_partitions = _index_range(
        F.col("outer_parts") + F.when(in_core, 0).otherwise(F.col("core_parts"))
    )
    return link_results.unionByName(
        compare_cells(
            pending_members,
            _explode_cells(pending_members, partition_id, paired_partitions),
        )
    )


def _with_core_flag(
    members: DataFrame, link_results: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Add ``in_core``: whether ``link_results`` put a member in the largest component of its group."""
    components = merge_components(
        semi_join(link_results, members.select("node")), scratch
    ).select("node", "least_id")
    member_components = lookup(members, components, "node", "left")
    component_sizes = (
        member_components.dropna(subset="least_id").groupBy("group", "least_id").count()
    )
    cores = component_sizes.groupBy("group").agg(
        F.max(F.struct("count", "least_id"))["least_id"].alias("core_id")
    )
    in_core = (F.col("least_id") == F.col("core_id")).eqNullSafe(True)
    return lookup(member_components, cores, "group", "left").select(
        *members.columns, in_core.alias("in_core")
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions_col)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _explode_cells(
    members: DataFrame, partition_id: Column, paired_partitions: Column
) -> DataFrame:
    return (
        members.select(
            "group",
            "node",
            partition_id.alias("part"),
            F.explode(paired_partitions).alias("other"),
        )
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .drop("other")
    )


def map_cells(
    cells: DataFrame,
    payload: DataFrame,
    func: Callable[[CellBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Join ``cells`` to ``payload`` on ``node`` and apply ``func`` to batches of complete cells."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            rows = pa.concat_batches([*buffered, batch])
            cell_starts = find_run_offsets(
                *(rows[name].to_numpy() for name in CELL_KEY)
            )[:-1]
            split_offsets = cell_starts[
                find_run_offsets(cell_starts * rows.nbytes // len(rows) // BATCH_BYTES)[
                    :-1
                ]
            ]
            yield from (
                func(CellBatch.of(rows[start:end]))
                for start, end in pairwise(split_offsets)
            )
            buffered = [rows[split_offsets[-1] :]]
        yield from (func(CellBatch.of(rows)) for rows in buffered)

    return map_batches(
        repartition_across_cores(
            cells.join(payload, "node"), *CELL_KEY
        ).sortWithinPartitions(*CELL_KEY, "part"),
        process_partition,
        schema,
    )


class IntegerSets:
    """Integer sets stored in a flat array, where set ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, items: np.ndarray, offsets: np.ndarray):
        encoded = pa.array(items).dictionary_encode()
        self._codes = encoded.indices.to_numpy().astype(np.intp)
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._bounds = offsets
        self.sizes = np.diff(offsets)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of sets."""
        intersection_sizes = np.zeros(len(left), np.int64)
        order = np.argsort(left)
        for start, end in pairwise(find_run_offsets(left[order])):
            pair_indices = order[start:end]
            left_id = left[pair_indices[0]]
            right_ids = right[pair_indices]
            left_codes = self._codes[self._bounds[left_id] : self._bounds[left_id + 1]]
            right_sizes = self.sizes[right_ids]
            self._marks[left_codes] = True
            misses = np.flatnonzero(
                ~self._marks[
                    self._codes[concat_ranges(self._bounds[right_ids], right_sizes)]
                ]
            )
            self._marks[left_codes] = False
            intersection_sizes[pair_indices] = right_sizes - np.diff(
                np.searchsorted(misses, lengths_to_offsets(right_sizes))
            )
        return intersection_sizes


class UnionFind:
    """Disjoint sets over ``range(size)``, with vectorised find and union operations."""

    def __init__(self, size: int):
        self._parents = np.arange(size)

    def roots(self, members: np.ndarray) -> np.ndarray:
        parents = self._parents
        while ((grandparents := parents[parents[members]]) != parents[members]).any():
            parents[members] = grandparents
        return grandparents

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that are not yet connected."""
        return self.roots(left) != self.roots(right)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )


def findings(rows: pa.RecordBatch, links: Iterable[Pairs]) -> pa.RecordBatch:
    """Return each linked node with the minimum id in its spanning tree and the total ``copies`` of its neighbours."""
    encoded = rows["node"].dictionary_encode()
    nodes = encoded.indices.to_numpy().astype(np.intp)
    copies = rows["copies"].to_numpy()
    union_find = UnionFind(len(encoded.dictionary))
    link_counts = np.zeros(len(encoded.dictionary), np.int64)
    for left, right in links:
        np.add.at(link_counts, nodes[left], copies[right])
        np.add.at(link_counts, nodes[right], copies[left])
        union_find.join(nodes[left], nodes[right])

    linked_nodes = np.flatnonzero(link_counts)
    min_ids = np.full(len(link_counts), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, union_find.roots(nodes), rows["first_id"].to_numpy())
    columns = [
        encoded.dictionary.take(linked_nodes),
        min_ids[union_find.roots(linked_nodes)],
        link_counts[linked_nodes],
    ]
    return pa.record_batch(columns, ["node", "root", "links"])


def merge_components(
    link_results: DataFrame, scratch: ScratchSpace, bridges_per_pool: int = 1 << 20
) -> DataFrame:
    """Merge all tasks' results into one row per linked ``node``, with its ``links`` and its component's ``least_id``.

    A node is in at most one tree per cell, and is a *bridge* between the roots of its trees. Bridges are repartitioned
    into pools of about ``bridges_per_pool`` and merged locally, which keeps the global connected components step small.
    """
    per_node = link_results.groupBy("node").agg(
        F.sum("links").alias("links"), F.collect_set("root").alias("roots")
    )
    per_node = scratch.keep(per_node).withColumn("root", F.array_min("roots"))
    bridges = per_node.select("root", F.explode("roots").alias("other")).filter(
        F.col("root") != F.col("other")
    )
    pools = bridges.repartition(bridges.count() // bridges_per_pool + 1)
    memberships = scratch.keep(
        map_batches(pools, _merge_bridge_pool, "group long, node long")
    )
    components = connected_components(memberships).toDF("root", "component")
    labelled_roots = lookup(
        components,
        components.groupBy("component").agg(F.min("root").alias("least_id")),
        "component",
    )
    least_id = F.coalesce("least_id", "root").alias("least_id")
    return lookup(per_node, labelled_roots, "root", "left").select(
        "node", "links", least_id
    )


def _merge_bridge_pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find on one pool, emitting each root as ``node`` and its component's minimum root as ``group``."""
    edges = [
        np.stack([batch["root"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        roots, codes = np.unique(np.hstack(edges), return_inverse=True)
        union_find = UnionFind(len(roots))
        union_find.join(*codes.reshape(2, -1))
        yield pa.record_batch(
            {"group": roots[union_find.roots(np.arange(len(roots)))], "node": roots}
        )


def with_components(
    items: DataFrame,
    id_col: str,
    nodes: DataFrame,
    link_results: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Replace each item's ``node`` with ``n_links`` and ``component_id``. An item with a null node is a singleton."""
    clusters = nodes.select("node", "first_id", "copies").join(
        merge_components(link_results, scratch), "node", "left"
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))
    return checkpointed(
        lookup(items, clusters, "node", "left").select(
            *(name for name in items.columns if name != "node"),
            n_links.alias("n_links"),
            F.coalesce("least_id", "first_id", id_col).alias("component_id"),
        )
    )
