"""Set similarity join using R-trees over count vectors.

Each set is represented by a point that counts its tokens per hash bucket. The overlap of two sets is at most the sum
of their per-bucket minimums. Applied to the upper corners of two bounding boxes, that sum bounds every pair of sets in
them (Zhang et al., "An efficient framework for exact set similarity search using tree structure indexes", ICDE 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

FAN_OUT = 8
PAIRS_PER_STEP = 1 << 13

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def count_vectors(
    tokens: np.ndarray, offsets: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return one count vector per set of hashed tokens, using the smallest dtype that fits the counts."""
    flat_indices = offsets_to_segment_ids(offsets) * n_buckets + (
        tokens % n_buckets
    ).astype(np.intp)
    counts = np.bincount(
        flat_indices, minlength=(len(offsets) - 1) * n_buckets
    ).reshape(-1, n_buckets)
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair's Jaccard similarity is at least ``threshold``, given its overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


class TreeLevel(NamedTuple):
    """The bounding boxes of one level: upper corners, minimum and maximum set sizes, and child offsets."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    children: np.ndarray | None


class CountForest:
    """One packed R-tree per segment of points, with boxes grouped by set size. Segments must not be empty.

    ``pair_filter`` is called on point pairs just before their bound is computed, so it may depend on earlier results.
    """

    def __init__(
        self,
        points: np.ndarray,
        offsets: np.ndarray,
        pair_filter: PairPredicate | None = None,
    ):
        self._wanted = pair_filter
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = np.lexsort((sizes, offsets_to_segment_ids(offsets)))
        self._levels = [
            TreeLevel(points[self._order], sizes[self._order], sizes[self._order], None)
        ]
        while offsets[-1] > len(offsets) - 1:
            box_counts = -(-np.diff(offsets) // FAN_OUT)
            starts = (
                np.repeat(offsets[:-1], box_counts)
                + concat_ranges(np.zeros_like(box_counts), box_counts) * FAN_OUT
            )
            corners, min_sizes, max_sizes, _ = self._levels[-1]
            size_range = np.minimum.reduceat(min_sizes, starts), np.maximum.reduceat(
                max_sizes, starts
            )
            self._levels.append(
                TreeLevel(
                    np.maximum.reduceat(corners, starts),
                    *size_range,
                    np.append(starts, offsets[-1]),
                )
            )
            offsets = lengths_to_offsets(box_counts)

    def join(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate point pairs from the tree pairs with ``left[i] <= right[i]``."""
        return self._descend(len(self._levels) - 1, left, right, threshold)

    def _descend(
        self, height: int, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator:
        corners, min_sizes, max_sizes, offsets = self._levels[height]
        size_sums = min_sizes[left] + min_sizes[right]
        is_ordered = left <= right if height else left < right
        candidates = np.flatnonzero(
            is_ordered
            & meets_jaccard_threshold(
                np.minimum(max_sizes[left], max_sizes[right]), size_sums, threshold
            )
        )
        for start in range(0, len(candidates), PAIRS_PER_STEP):
            pairs = candidates[start : start + PAIRS_PER_STEP]
            if self._wanted and offsets is None:
                pairs = pairs[
                    self._wanted(self._order[left[pairs]], self._order[right[pairs]])
                ]
            max_overlap = np.minimum(corners[left[pairs]], corners[right[pairs]]).sum(
                axis=1, dtype=np.uint32
            )
            pairs = pairs[
                meets_jaccard_threshold(
                    max_overlap.astype(np.int64), size_sums[pairs], threshold
                )
            ]
            left_ids, right_ids = left[pairs], right[pairs]
            if offsets is None:
                yield self._order[left_ids], self._order[right_ids]
                continue
            n_left = offsets[left_ids + 1] - offsets[left_ids]
            n_right = offsets[right_ids + 1] - offsets[right_ids]
            left_ids = concat_ranges(offsets[left_ids], n_left)
            right_ids = np.repeat(right_ids, n_left)
            n_right = np.repeat(n_right, n_left)
            yield from self._descend(
                height - 1,
                np.repeat(left_ids, n_right),
                concat_ranges(offsets[right_ids], n_right),
                threshold,
            )
