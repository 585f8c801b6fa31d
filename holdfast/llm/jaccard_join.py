"""Exact Jaccard self-join of documents on word shingles, using R-trees of count vectors.

A single tree over the whole corpus would not fit in a task, so trees are built per block. Blocking loses no matches:

1. Documents with identical shingle sets are collapsed into one node.
2. Shingles are ordered from rare to frequent. Two similar sets must share one of their first few shingles (the prefix
   filter; Chaudhuri et al., ICDE 2006), so the nodes that share a prefix shingle form a block.
3. Each block's count vectors are joined in an R-tree. The resulting candidate pairs connect nodes into groups.
4. Only then are texts fetched, once per node. Each candidate group's tree regenerates its candidate pairs, this time
   without duplicates, and they are verified on their shingles, which are compared by 64-bit hashes.

Counting links is quadratic in the number of *distinct* near-duplicates of a text; that work is distributed over cells.
When only the clusters are needed, already connected pairs are skipped, and such a cluster takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from holdfast.llm import linkage
from holdfast.llm.arrays import lengths_to_offsets, concat_ranges, unique_per_segment
from holdfast.llm.count_tree import (
    CountForest,
    PairPredicate,
    count_vectors,
    meets_jaccard_threshold,
)
from holdfast.llm.tasks import map_batches, aggregate_counters, text_chunks
from holdfast.llm.text import (
    between_spaces,
    iter_chunks,
    shingle_hashes,
    shingles,
    split_words,
)
from holdfast.operators.joins import lookup
from holdfast.operators.ranking import first_per_key
from holdfast.sources.scratch import ScratchSpace

# Bit layout of a shingle's rank, from high to low: its frequency, its words' frequency, and most of its hash.
COMMON_SHIFT, WORDS_SHIFT = 57, 49
BITMAP_WORDS = 1 << 22
PROFILE_SCHEMA = "doc_id long, checksum long, n_shingles long, node binary, point binary, prefix array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria for document pairs, plus sizing parameters that affect only performance.

    ``groups`` is the dimension of the count vectors, and ``counters`` the size of the frequency sketches, which
    should grow with the corpus. Each partition of a cell has about ``part_nodes`` nodes or ``part_shingles`` shingles.
    """

    width: int = 5
    threshold: float = 0.8
    groups: int = 512
    counters: int = 1 << 20
    part_nodes: int = 512
    part_shingles: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.ratio <= 1
            or min(self.width, self.groups, self.counters, self.part_nodes) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


class ShingleOrder(NamedTuple):
    """Global shingle order from corpus frequency sketches. Any order is correct; this one keeps blocks small."""

    word_levels: np.ndarray
    shingle_levels: np.ndarray

    def ranks(
        self,
        word_hashes: np.ndarray,
        offsets: np.ndarray,
        hashes: np.ndarray,
        width: int,
    ) -> np.ndarray:
        word_level_sums, _ = shingles(
            self.word_levels[_counter_index(word_hashes, len(self.word_levels))],
            offsets,
            width,
            base=1,
        )
        shingle_levels = self.shingle_levels[
            _counter_index(hashes, len(self.shingle_levels))
        ].astype(np.uint64)
        return (
            shingle_levels << COMMON_SHIFT
            | np.minimum(word_level_sums, 255) << WORDS_SHIFT
            | hashes >> (64 - WORDS_SHIFT)
        )


def jaccard_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for every ``(doc_id, text)`` row.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingles are its distinct runs of ``width``
    words, or its whole word sequence if that is shorter. ``n_links`` counts the other rows whose Jaccard similarity
    with it is at least the threshold, and ``component_id`` is the smallest id in its connected component.

    A text that is null or has no words matches nothing. Repeated rows are treated like any other duplicates and are
    all returned. Rows with a null id are dropped, and other columns are ignored.
    """
    return _cluster_documents(docs, config, every_link=True)


def jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Like ``jaccard_clusters`` but without ``n_links``, which is far cheaper if a text has many near-duplicates."""
    return _cluster_documents(docs, config, every_link=False).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_clusters`` cluster, preserving all columns.

    If rows share an id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    canonical_ids = (
        jaccard_components(docs, config)
        .filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
    )
    return first_per_key(docs, ["doc_id"], ["text"]).join(
        canonical_ids.distinct(), "doc_id", "left_semi"
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, every_link: bool
) -> DataFrame:
    docs = docs.dropna(subset="doc_id").select(F.col("doc_id").cast("long"), "text")
    docs = docs.withColumn("checksum", F.xxhash64("text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        profiles = scratch.keep(
            _build_profiles(docs, _estimate_shingle_order(docs, config), config)
        )
        nodes = scratch.keep(
            profiles.dropna(subset="node")
            .groupBy("node", "n_shingles", "point")
            .agg(
                F.min("doc_id").alias("first_id"),
                F.min_by("checksum", "doc_id").alias("checksum"),
                F.count("*"),
            )
            .toDF("node", "n_shingles", "point", "first_id", "checksum", "copies")
        )
        candidate_links = _join_blocks(
            scratch.keep(_blocks(profiles, nodes)), nodes, config, every_link, scratch
        )
        candidates = linkage.merge_components(candidate_links, scratch).select(
            "node", F.col("least_id").alias("group")
        )
        candidates = scratch.keep(candidates.join(nodes.drop("point"), "node"))
        links = _verify_candidates(candidates, docs, config, every_link, scratch)
        return linkage.with_components(
            profiles.select("doc_id", "n_shingles", "node"),
            "doc_id",
            nodes,
            links,
            scratch,
        )


def _counter_index(hashes: np.ndarray, num_counters: int) -> np.ndarray:
    return ((hashes >> 32) * num_counters >> 32).view(np.int64)


def _estimate_shingle_order(docs: DataFrame, config: SimilarityConfig) -> ShingleOrder:
    sketch_size = config.counters

    def get_counter_indices(texts: pa.Array) -> np.ndarray:
        words = split_words(texts, between_spaces())
        word_hashes = words.hashes()
        hashes, _ = shingle_hashes(word_hashes, words.bounds, config.width)
        return np.concatenate(
            [
                _counter_index(word_hashes, sketch_size),
                _counter_index(hashes, sketch_size) + sketch_size,
            ]
        )

    word_counts, shingle_counts = aggregate_counters(
        docs, get_counter_indices, 2 * sketch_size
    ).reshape(2, sketch_size)
    # Hash collisions inflate the counters, so a shingle is frequent only if its count is well above the median.
    median_count = np.median(shingle_counts)
    excess = np.maximum(
        shingle_counts - median_count - 6 * np.sqrt(median_count + 1), 0
    )
    return ShingleOrder(
        np.log2(1 + word_counts).astype(np.uint8),
        np.ceil(np.log2(1 + excess)).astype(np.uint8),
    )


def _build_profiles(
    docs: DataFrame, shingle_order: ShingleOrder, config: SimilarityConfig
) -> DataFrame:
    broadcast_order = docs.sparkSession.sparkContext.broadcast(shingle_order)
    threshold = config.ratio

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_chunks(batches):
            words = split_words(texts, between_spaces())
            word_hashes = words.hashes()
            hashes, raw_offsets = shingle_hashes(
                word_hashes, words.bounds, config.width
            )
            ranks = broadcast_order.value.ranks(
                word_hashes, words.bounds, hashes, config.width
            )
            (hashes, offsets), (ranks, rank_offsets) = unique_per_segment(
                hashes, raw_offsets
            ), unique_per_segment(ranks, raw_offsets)
            sizes = np.diff(offsets)
            max_missing = (
                sizes
                * (threshold.denominator - threshold.numerator)
                // threshold.denominator
            )
            prefix_lengths = np.minimum(max_missing + 1, np.diff(rank_offsets))
            prefixes = ranks[concat_ranges(rank_offsets[:-1], prefix_lengths)].view(
                np.int64
            )
            nodes = [
                xxh3_128_digest(hashes[start:end]) if start < end else None
                for start, end in pairwise(offsets)
            ]
            vectors = count_vectors(hashes, offsets, config.groups)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "checksum": rows["checksum"],
                    "n_shingles": sizes,
                    "node": pa.array(nodes, pa.binary()),
                    "point": [
                        vector.astype(np.min_scalar_type(vector.max())).tobytes()
                        for vector in vectors
                    ],
                    "prefix": pa.ListArray.from_arrays(
                        lengths_to_offsets(prefix_lengths), prefixes
                    ),
                }
            )

    return map_batches(docs, profile_batches, PROFILE_SCHEMA)


def _blocks(profiles: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return ``(group, node)`` for each prefix shingle, excluding rare ones found in only one document's prefix.

    The sketch bounds a rare shingle's frequency, so its rows fit one window partition; frequent ones are not counted.
    """
    is_frequent = F.col("group") >= 1 << COMMON_SHIFT
    doc_count = F.count("*").over(
        Window.partitionBy("group", F.when(is_frequent, F.col("first_id")))
    )
    entries = profiles.select(
        F.col("doc_id").alias("first_id"), F.explode("prefix").alias("group")
    )
    shared_entries = entries.withColumn("holders", doc_count).filter(
        is_frequent | (F.col("holders") > 1)
    )
    return (
        lookup(shared_entries, nodes.select("first_id", "node"), "first_id")
        .select("group", "node")
        .distinct()
    )


def _find_tree_pairs(
    vectors: np.ndarray,
    cells: linkage.CellBatch,
    threshold: Fraction,
    every_link: bool,
    predicate: PairPredicate | None = None,
) -> Iterator[linkage.Pairs]:
    """Yield pairs that pass the R-tree bound and ``predicate``. Skip already connected pairs unless ``every_link``."""
    union_find = linkage.UnionFind(len(vectors))
    forest = CountForest(
        vectors, cells.part_bounds, None if every_link else union_find.apart
    )
    for left, right in forest.join(cells.left, cells.right, threshold):
        if predicate:
            mask = predicate(left, right)
            left, right = left[mask], right[mask]
        if not every_link:
            union_find.join(left, right)
        yield left, right


def _join_blocks(
    blocks: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return spanning forests of the pairs that count vectors cannot prune. Identical blocks are joined only once."""

    def join_cells(cells: linkage.CellBatch) -> pa.RecordBatch:
        packed_vectors = cells.rows["point"].to_numpy(zero_copy_only=False)
        vectors = np.stack(
            [
                np.frombuffer(buffer, f"u{len(buffer) // config.groups}")
                for buffer in packed_vectors
            ]
        )
        return linkage.findings(
            cells.rows, _find_tree_pairs(vectors, cells, config.ratio, every_link)
        )

    def compare_cells(_: DataFrame, cells: DataFrame) -> DataFrame:
        return linkage.map_cells(
            cells,
            nodes.select("node", "first_id", "copies", "point"),
            join_cells,
            linkage.LINK_RESULT_SCHEMA,
        )

    distinct_blocks = (
        blocks.groupBy("group")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
        .select("group", F.ceil(F.col("size") / config.part_nodes).alias("parts"))
    )
    if every_link:
        return compare_cells(blocks, linkage.assign_cells(blocks, distinct_blocks))
    return linkage.find_spanning_links(
        blocks, distinct_blocks, F.lit(1 / config.part_nodes), compare_cells, scratch
    )


def _verify_candidates(
    candidates: DataFrame,
    docs: DataFrame,
    config: SimilarityConfig,
    every_link: bool,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the verified links in each candidate group: all if ``every_link``, else enough for the same components."""

    def build_shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, between_spaces())
        hashes, offsets = unique_per_segment(
            *shingle_hashes(words.hashes(), words.bounds, config.width)
        )
        return hashes, np.diff(offsets)

    def find_links(cells: linkage.CellBatch) -> Iterator[linkage.Pairs]:
        hashes, sizes = map(
            np.concatenate,
            zip(*map(build_shingle_sets, iter_chunks(cells.rows["text"]))),
        )
        offsets = lengths_to_offsets(sizes)
        shingle_sets = linkage.IntegerSets(hashes, offsets)
        vectors = count_vectors(hashes, offsets, config.groups)

        def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return meets_jaccard_threshold(
                shingle_sets.overlaps(left, right),
                sizes[left] + sizes[right],
                config.ratio,
            )

        return _find_tree_pairs(vectors, cells, config.ratio, every_link, is_similar)

    def verify_cells(cells: linkage.CellBatch) -> pa.RecordBatch:
        return linkage.findings(cells.rows, find_links(cells))

    def compare_cells(members: DataFrame, cells: DataFrame) -> DataFrame:
        prefiltered_docs = _filter_by_bitmap(
            docs.withColumnRenamed("doc_id", "first_id"), members
        )
        texts = lookup(prefiltered_docs, members, ["first_id", "checksum"])
        payload = first_per_key(
            texts.select("node", "first_id", "copies", "text"), ["node"], ["first_id"]
        )
        return linkage.map_cells(
            cells, payload, verify_cells, linkage.LINK_RESULT_SCHEMA
        )

    shingle_load = F.least(F.col("n_shingles") / config.part_shingles, F.lit(1.0))
    load = F.greatest(shingle_load, F.lit(1 / config.part_nodes))
    groups = candidates.groupBy("group").agg(F.ceil(F.sum(load)).alias("parts"))
    if every_link:
        return compare_cells(candidates, linkage.assign_cells(candidates, groups))
    return linkage.find_spanning_links(candidates, groups, load, compare_cells, scratch)


def _filter_by_bitmap(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Prefilter documents on ``first_id`` with a bitmap of ``target_ids``, to avoid shuffling unneeded texts.

    Ids wrap around the bitmap to bound the broadcast size. This allows false positives but no false negatives.
    """
    word_index = F.pmod(F.shiftright("first_id", 6), F.lit(BITMAP_WORDS))
    bit_index = F.pmod("first_id", F.lit(64)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index))
    bitmap = F.broadcast(
        target_ids.groupBy(word_index.alias("word")).agg(bits.alias("bits"))
    )
    return docs.join(
        bitmap,
        [word_index == F.col("word"), F.bit_get("bits", bit_index) == 1],
        "left_semi",
    )
