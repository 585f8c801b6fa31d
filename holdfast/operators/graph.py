"""Graph algorithms over memberships: distinct ``(group, node)`` rows, where all nodes in a group are neighbours.

Values propagate from nodes to groups and back through aggregations, so pairwise edges are never materialized.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup
from holdfast.sources.scratch import ScratchSpace, checkpointed, materialize


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour. A component's ID is one of its nodes.

    Each iteration merges every node into the neighbour with the lowest random priority. This shrinks the graph
    by a constant factor regardless of topology, so even long chains take O(log n) iterations (randomised
    contraction; Bögeholz, Brand and Todor, ICDE 2020). ``memberships`` is read several times.
    """
    with ScratchSpace(memberships.sparkSession) as scratch:
        mappings = []
        for seed in count():
            priority = F.xxhash64("node", F.lit(seed))
            leaders = (
                memberships.groupBy("group")
                .agg(
                    F.min(F.struct(priority, "node")).alias("leader"),
                    F.count("*").alias("size"),
                )
                .filter(F.col("size") > 1)
            )
            mapping = scratch.keep(
                lookup(memberships, leaders, "group")
                .groupBy("node")
                .agg(F.min("leader")["node"].alias("component"))
            )
            if mapping.isEmpty():
                break
            mappings.append(mapping)
            contracted = lookup(memberships, mapping, "node").select(
                "group", F.col("component").alias("node")
            )
            memberships = scratch.keep(contracted.distinct())

        components = mappings.pop() if mappings else mapping
        for mapping in reversed(mappings):
            resolved = lookup(
                mapping, components.toDF("component", "final"), "component", "left"
            )
            components = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return checkpointed(components)


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, label, hops)`` for every non-source node reachable from the ``(node, label)`` sources.

    ``hops`` is the distance to the nearest sources and ``label`` is their minimum label. Runs a multi-source
    breadth-first search, one hop per iteration, until no new nodes are found. Visited groups are pruned.
    """
    with ScratchSpace(memberships.sparkSession) as scratch:
        frontiers_path, frontier = scratch.new_path(), sources.select("node", "label")
        for hops in count(1):
            labelled = lookup(
                memberships, frontier.select("node", "label"), "node", "left"
            )
            group_labels = (
                labelled.dropna(subset="label")
                .groupBy("group")
                .agg(F.min("label").alias("label"))
            )
            propagated = scratch.keep(
                lookup(
                    labelled.filter(F.isnull("label")).drop("label"),
                    group_labels,
                    "group",
                    "left",
                )
            )
            reached = (
                propagated.dropna(subset="label")
                .groupBy("node")
                .agg(F.min("label").alias("label"))
            )
            frontier = materialize(
                reached.withColumn("hops", F.lit(hops)), f"{frontiers_path}/{hops}"
            )
            if frontier.isEmpty():
                break
            memberships = propagated.filter(F.isnull("label")).drop("label")
        return checkpointed(
            frontier.sparkSession.read.schema(frontier.schema).parquet(
                frontiers_path, recursiveFileLookup=True
            )
        )
