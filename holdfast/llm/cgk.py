"""Locality-sensitive hashing of word sequences under edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a sequence. Each step emits
the current word and advances by a random bit that depends on the step and the word. Two walks misaligned by an
insertion soon realign, so a small edit distance maps to a small Hamming distance. Each hash key samples a few
coordinates of the embedding (Zhang and Zhang, KDD 2017). Words are 64-bit hashes, and 0 is padding.
"""

from __future__ import annotations

from functools import cache
from itertools import count

import numpy as np

from holdfast.llm.arrays import hash_integers

KEYS_PER_WALK = 8
COORDINATES_PER_KEY = 3
STEPS_PER_WORD = 2
# Calibration runs enough trials to expect this many misses at the target recall, and accepts at most half as many.
EXPECTED_MISSES = 4


class WalkHasher:
    """Hashes fixed-length sequences with independent random walks, producing ``KEYS_PER_WALK`` keys per walk."""

    def __init__(self, length: int, n_walks: int):
        rng = np.random.default_rng([length, n_walks])
        self.steps = STEPS_PER_WORD * length
        self.walks = n_walks
        shape = (COORDINATES_PER_KEY, KEYS_PER_WALK, n_walks)
        self._coins = (
            rng.integers(1 << 64, size=(self.steps, n_walks, 1), dtype=np.uint64) | 1
        )
        self._coordinates = rng.integers(self.steps, size=shape)
        self._factors = rng.integers(1 << 64, size=(*shape, 1), dtype=np.uint64) | 1

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the CGK embedding as an array of emitted words, indexed by step, walk and row."""
        n_rows, length = sequences.shape
        padded = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        positions = np.tile(np.arange(n_rows) * (length + 1), (self.walks, 1))
        embedding = np.empty((self.steps, self.walks, n_rows), np.uint64)
        for words, multipliers in zip(embedding, self._coins):
            padded.take(positions, out=words, mode="clip")
            positions += (words * multipliers).view(
                np.int64
            ) < 0  # Padding always gives a 0 bit, so walks stop there.
        return embedding

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one row of hash keys per sequence. A key that samples only padding is 0 and should be ignored."""
        sampled = self.embed(sequences)[self._coordinates, np.arange(self.walks)]
        return (sampled * self._factors).sum(axis=0).reshape(-1, len(sequences)).T


@cache
def hasher_for(length: int, n_edits: int, recall: float) -> WalkHasher:
    """Return a hasher with roughly the fewest walks needed to reach ``recall`` after ``n_edits`` random edits.

    The theoretical distortion bound is loose, so the number of walks is doubled until simulated recall is high enough.
    """
    rng = np.random.default_rng([length, n_edits])
    n_trials = round(EXPECTED_MISSES / (1 - recall))
    originals = hash_integers(np.arange(1, n_trials * length + 1)).reshape(
        n_trials, length
    )
    edited = apply_random_edits(originals, n_edits, rng)
    for exponent in count():
        hasher = WalkHasher(length, 1 << exponent)
        original_keys = hasher.keys(originals)
        is_match = ((original_keys == hasher.keys(edited)) & (original_keys != 0)).any(
            axis=1
        )
        if n_trials - is_match.sum() <= EXPECTED_MISSES // 2:
            return hasher


def apply_random_edits(
    sequences: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, deletions and substitutions, and return windows of the original length."""
    n_rows, length = sequences.shape
    columns = np.arange(length)
    for _ in range(n_edits):
        position = rng.integers(length, size=(n_rows, 1))
        shift = rng.integers(-1, 2, size=(n_rows, 1))
        new_words = rng.integers(1, 1 << 64, size=(n_rows, 1), dtype=np.uint64)
        source_indices = np.where(
            (columns == position) & (shift < 1),
            length,
            columns + shift * (columns >= position),
        )
        sequences = np.take_along_axis(
            np.hstack([sequences, new_words]), source_indices, axis=1
        )
    return sequences
