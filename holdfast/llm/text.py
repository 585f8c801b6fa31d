"""Convert texts to arrays of character codes and word hashes in size-bounded chunks.

An *alphabet* is a lookup table that maps each code point to a positive code, or to 0 for word separators.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    hash_integers,
)

CHUNK_BYTES = 1 << 17
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64
# The 64-bit golden ratio constant.
SHINGLE_BASE = 0x9E3779B97F4A7C15


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of one full text plus at most ``chunk_bytes`` bytes. Nulls become empty strings."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES)
    for start, end in pairwise(find_run_offsets(end_offsets // chunk_bytes)):
        yield texts[start:end].fill_null("")


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode a null-free array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


@cache
def between_spaces() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and lowercases only A-Z."""
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(b" \t\n\v\f\r")] = 0
    return alphabet


@cache
def lower_cased(categories: str) -> np.ndarray:
    """Return a lowercasing alphabet for major Unicode categories, e.g. ``LMN`` for letters, marks and numbers."""
    all_chars = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (
            unicodedata.category(c)[0] in categories and ord(c.lower()[0])
            for c in all_chars
        ),
        np.uint32,
    )


def encode_characters(
    texts: pa.Array, alphabet: np.ndarray, gap: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated character codes and per-text offsets.

    ``gap`` separators are inserted before each text and after the last one.
    """
    strings = decode_strings(texts)
    joined = (" " * gap).join(["", *strings, ""])
    codes = alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    return codes, lengths_to_offsets([len(text) + gap for text in strings])


class Words(NamedTuple):
    """The words in a batch of texts, in order. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    sums: np.ndarray

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        offsets = lengths_to_offsets(self.lengths)
        ends = (
            offsets[1:]
            if prefix_length is None
            else offsets[:-1] + np.minimum(self.lengths, prefix_length)
        )
        return self.sums[ends] - self.sums[offsets[:-1]]


def split_words(texts: pa.Array, alphabet: np.ndarray) -> Words:
    """Split texts into words. ``starts`` holds each word's character offset within its own text."""
    codes, text_offsets = encode_characters(texts, alphabet)
    is_word_char = codes != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1])
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.searchsorted(starts, text_offsets)
    # A word's hash is the sum of the hashes of its (position, character) pairs.
    positional_codes = (
        concat_ranges(np.zeros_like(lengths), lengths) << 21 | codes[is_word_char]
    )
    prefix_sums = np.zeros(len(positional_codes) + 1, np.uint64)
    np.cumsum(hash_integers(positional_codes), out=prefix_sums[1:])
    return Words(
        word_offsets,
        starts - np.repeat(text_offsets[:-1], np.diff(word_offsets)),
        lengths,
        prefix_sums,
    )


def shingles(
    values: np.ndarray, offsets: np.ndarray, width: int, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each window of ``width`` per-word values as a polynomial in ``base``, modulo 2**64.

    Return the shingles and per-text offsets. A text with fewer than ``width`` words produces one shingle of all its
    words, and a text with no words produces none.
    """
    word_counts = np.diff(offsets)
    starts = offsets + np.arange(len(offsets)) * (width - 1)
    padded = np.zeros(starts[-1] + width - 1, np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = values
    encoded = padded[: starts[-1]].copy()
    for shift in range(1, width):
        encoded *= base
        encoded += padded[shift : shift + len(encoded)]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return encoded[concat_ranges(starts[:-1], shingle_counts)], lengths_to_offsets(
        shingle_counts
    )


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into 64-bit shingle hashes and return them with per-text offsets."""
    encoded, shingle_offsets = shingles(word_hashes, offsets, width, SHINGLE_BASE)
    return hash_integers(encoded), shingle_offsets
