"""Near-duplicate detection by cosine similarity, using a forest of random-projection spill trees.

Every tree node splits its vectors by a random hyperplane, and those close to the plane go to both sides (Liu et al.,
NIPS 2004; Dasgupta and Sinha, COLT 2013). Vectors are compared exactly within each leaf, and the links from all trees
are unioned. The planes pass through the origin and are generated from a seed, so no tree is fitted, stored or
broadcast. The probability of finding a pair depends only on its angle, which determines the number of trees needed
for the target recall.

Exact duplicates are collapsed into one node. Oversized leaves are split into cells for comparison, and each link is
counted only in the first leaf its vectors share. Vectors concentrated in a narrow cone skew the leaf sizes, so centre
them first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log, sqrt
from statistics import NormalDist, fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import linkage
from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    hash_integers,
)
from holdfast.llm.tasks import map_batches
from holdfast.sources.scratch import ScratchSpace

# The nodes of a tree level share a pool of this many planes, so one matrix product computes all their projections.
PLANES_PER_LEVEL = 8
ROUTING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ForestConfig:
    """Settings for the spill tree forest.

    A pair at the ``threshold`` is found with probability ``recall``, and more similar pairs with higher probability.
    ``spill`` is the width of the overlap on each side of a plane, as a fraction of the distance at the threshold.
    Leaves hold about ``leaf_size`` vectors; those with more than ``part_size`` are compared in parts.
    """

    threshold: float = 0.9
    recall: float = 0.99
    spill: float = 0.25
    leaf_size: int = 768
    part_size: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.recall < 1
            and 0 <= self.spill <= 1
            and self.leaf_size > 0
        ):
            raise ValueError(
                "threshold, recall and spill must lie between 0 and 1, and leaf_size be positive"
            )

    @property
    def margin(self) -> float:
        return self.spill * sqrt(2 - 2 * self.threshold)

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of trees and their depth for ``n_vectors`` distinct vectors."""
        depth = max(
            0,
            ceil(
                log(max(n_vectors, 1) / self.leaf_size)
                / -log(NormalDist().cdf(self.margin))
            ),
        )
        # A pair projects to m + h and m - h with independent normal m and h, and is split if |m| < |h| - margin.
        midpoint_dist, half_gap_dist = (
            NormalDist(0, sqrt((1 + sign * self.threshold) / 2)) for sign in (1, -1)
        )
        split_limits = (
            abs(half_gap_dist.inv_cdf((step + 0.5) / 2000)) - self.margin
            for step in range(2000)
        )
        split_prob = fmean(
            max(0.0, 2 * midpoint_dist.cdf(limit) - 1) for limit in split_limits
        )
        miss_prob = 1 - (1 - split_prob) ** depth
        return (ceil(log(1 - self.recall) / log(miss_prob)) if miss_prob else 1), depth

    def leaves(
        self, unit_vectors: np.ndarray, n_trees: int, depth: int
    ) -> pa.ListArray:
        """Return the leaf ids for each unit vector. Vectors of different dimensions use separate trees."""
        n_vectors, dimension = unit_vectors.shape
        assignments = []
        for tree_id in range(n_trees):
            rng = np.random.default_rng([self.seed, tree_id])
            rows = np.arange(n_vectors)
            nodes = np.full(n_vectors, dimension * n_trees + tree_id)
            for planes in rng.standard_normal((depth, dimension, PLANES_PER_LEVEL)):
                projections = (unit_vectors @ planes)[
                    rows, hash_integers(nodes) % PLANES_PER_LEVEL
                ]
                left = projections < self.margin
                right = projections >= -self.margin
                rows = np.append(rows[left], rows[right])
                nodes = np.append(2 * nodes[left], 2 * nodes[right] + 1)
            assignments.append((rows, nodes))
        rows, nodes = map(np.concatenate, zip(*assignments))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), nodes[np.lexsort((nodes, rows))]
        )


def cluster_embeddings(
    embeddings: DataFrame, config: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``n_links`` counts the other rows found with a double-precision cosine similarity of at least the threshold.
    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags rows with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Vectors of
    different dimensions are never linked. Repeated rows count as exact duplicates and are all returned. Rows with a
    null id are dropped, and other columns are ignored.
    """
    vector = F.col("embedding")
    is_valid = F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )
    hash_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), vector)), 16, "0") for salt in range(2)
    )
    items = embeddings.dropna(subset="vec_id").select(
        F.col("vec_id").cast("long"),
        vector,
        F.when(is_valid, F.unhex(F.concat(*hash_parts))).alias("node"),
    )
    with ScratchSpace(items.sparkSession) as scratch:
        nodes = scratch.keep(
            items.dropna(subset="node")
            .groupBy("node")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                F.first(vector).alias("embedding"),
            )
        )
        nodes_with_leaves = scratch.keep(
            _assign_leaves(nodes, config, *config.shape(nodes.count()))
        )
        members = nodes_with_leaves.select("node", F.explode("leaves").alias("group"))
        leaves = members.groupBy("group").agg(
            F.ceil(F.count("*") / config.part_size).alias("parts")
        )
        link_results = linkage.map_cells(
            linkage.assign_cells(members, leaves),
            nodes_with_leaves,
            lambda cells: linkage.findings(
                cells.rows, _find_similar_pairs(cells, config.threshold)
            ),
            linkage.LINK_RESULT_SCHEMA,
        )
        components = linkage.with_components(
            items.drop("embedding"), "vec_id", nodes, link_results, scratch
        )
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _normalize_rows(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Rescale to avoid overflow and underflow in the norm.
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_leaves(
    nodes: DataFrame, config: ForestConfig, n_trees: int, depth: int
) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions):
                group = batch.filter(dimensions == dimension)
                for start in range(0, len(group), ROUTING_BATCH_SIZE):
                    rows = group[start : start + ROUTING_BATCH_SIZE]
                    yield rows.append_column(
                        "leaves",
                        config.leaves(
                            _normalize_rows(rows["embedding"]), n_trees, depth
                        ),
                    )

    return map_batches(
        nodes, route_batches, f"{nodes.schema.toDDL()}, leaves array<long>"
    )


def _find_similar_pairs(
    cells: linkage.CellBatch, threshold: float
) -> Iterator[linkage.Pairs]:
    """Yield each cell's row pairs that meet the similarity threshold, skipping pairs that share an earlier leaf."""
    rows, offsets = cells.rows, cells.part_bounds
    leaves = rows["leaves"].flatten().to_numpy()
    leaf_offsets = lengths_to_offsets(rows["leaves"].value_lengths().to_numpy())
    is_earlier = leaves < rows["group"].to_numpy()[offsets_to_segment_ids(leaf_offsets)]
    earlier_leaves = linkage.IntegerSets(
        leaves[is_earlier], lengths_to_offsets(is_earlier)[leaf_offsets]
    )
    for left_part, right_part in zip(cells.left, cells.right):
        left_vectors, right_vectors = (
            _normalize_rows(rows["embedding"][offsets[part] : offsets[part + 1]])
            for part in (left_part, right_part)
        )
        is_similar = left_vectors @ right_vectors.T >= threshold
        left, right = np.nonzero(
            np.triu(is_similar, 1) if left_part == right_part else is_similar
        )
        left = left + offsets[left_part]
        right = right + offsets[right_part]
        is_new = earlier_leaves.overlaps(left, right) == 0
        yield left[is_new], right[is_new]
