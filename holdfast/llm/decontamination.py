"""Detect benchmark contamination in documents, allowing for word substitutions, insertions and deletions.

Every item-length window of a document is hashed with CGK walks and bit sampling (see ``cgk``), using enough
repetitions to reach the target recall. Windows that share a key with an item are verified by exact edit distance.
Windows that share too few bigrams with the items are skipped before hashing, with no loss of recall (the q-gram
lemma; Ukkonen, TCS 1992).

The benchmark is broadcast in blocks of bounded size. Each block takes one scan of the texts, which are not shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import concat_ranges, find_run_offsets
from holdfast.llm.cgk import hasher_for
from holdfast.llm.tasks import map_texts
from holdfast.llm.text import SHINGLE_BASE, Words, lower_cased, split_words
from holdfast.operators.joins import union_all
from holdfast.sources.scratch import checkpointed

# Capped at 64 because each passage length uses one bit of a 64-bit mask.
PASSAGE_WORDS = 64
CHUNK_BYTES = 1 << 19
EMBEDDING_BATCH_SIZE = 1 << 20
MATCHES_SCHEMA = "array<struct<item_id:long,start:long,end:long,edits:int>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the contamination search.

    A match may differ in up to ``edit_share`` of a passage's words and is found with probability ``recall``. Exact
    matches are always found. ``block_passages`` limits the number of passages per broadcast.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    block_passages: int = 1 << 14

    def __post_init__(self):
        if not (
            0 <= self.edit_share < 0.5
            and 0 < self.recall < 1
            and self.block_passages > 0
        ):
            raise ValueError(
                "edit_share must be from 0 to under 0.5, recall between 0 and 1, and blocks not empty"
            )


class Passage(NamedTuple):
    item_id: int | None
    words: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row per occurrence of an ``(item_id, text)`` benchmark item in a ``(doc_id, text)`` document.

    Rows have ``doc_id``, ``item_id``, the ``start`` and ``end`` character offsets, and the number of word ``edits``.
    Words are case-insensitive runs of letters and digits. Items over 64 words are split evenly into passages, any of
    which counts as a match; a match of the whole item always contains a passage match. Among adjacent matches of a
    passage, the one with the fewest edits is reported, with ties going to the earliest.

    Texts that are null or have no words match nothing. Duplicate rows in either table count once, and null ids are
    passed through. Other columns are ignored, and either table may be empty.
    """
    hits = union_all(
        docs.select("doc_id", F.inline(matches))
        for matches in _match_columns(benchmark, config)
    )
    return hits.distinct()


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the ``contaminated`` flag, matched item count and minimum ``edits`` for each distinct ``doc_id``."""
    hits = union_all(
        docs.select("doc_id", F.inline_outer(matches))
        for matches in _match_columns(benchmark, config)
    )
    edits_per_item = hits.groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits")
    )
    n_items = F.count("edits")
    return edits_per_item.groupBy("doc_id").agg(
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        F.min("edits").alias("edits"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop rows whose ``text`` matches a benchmark item, leaving the other rows unchanged."""
    for block_id, matches in enumerate(_match_columns(benchmark, config)):
        # Checkpoint between blocks so that a task never holds two in memory at once.
        docs = (checkpointed(docs) if block_id else docs).filter(F.size(matches) == 0)
    return docs


def find_closest_span(
    pattern: Sequence[int], words: Sequence[int]
) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the span of ``words`` that best matches ``pattern``."""
    distance, end = _find_closest_end(pattern, words)
    _, length = _find_closest_end(pattern[::-1], words[:end][::-1])
    return distance, end - length, end


def _find_closest_end(pattern: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match.

    Uses bit-parallel dynamic programming (Myers, JACM 1999), storing each column as bitmasks of its +1 and -1 deltas.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_or_neg = word_masks.get(word, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, end))
    return best


class LengthIndex:
    """LSH tables for passages of a single length, stored as one sorted array of keys."""

    def __init__(self, passages: list[Passage], config: SearchConfig):
        self.passages = passages
        self.length = len(passages[0].words)
        self.edits = int(config.edit_share * self.length + 1e-9)
        self._hasher = hasher_for(self.length, self.edits, config.recall)
        self._portion = (
            EMBEDDING_BATCH_SIZE // (self._hasher.steps * self._hasher.walks) + 1
        )
        sequences = np.stack([passage.words for passage in passages])
        keys = np.concatenate(list(map(self._hasher.keys, self._portions(sequences))))
        order = np.argsort(keys, axis=None)[np.count_nonzero(keys == 0) :]
        self._keys = keys.ravel()[order]
        self._owners = (order // keys.shape[1]).astype(np.int32)

    def windows(self, bigram_positions: np.ndarray, n_words: int) -> np.ndarray:
        """Return the starts of windows with enough shared bigrams to match. Each edit breaks at most two bigrams."""
        min_bigrams = self.length - 1 - 2 * self.edits
        if min_bigrams <= 0:
            return np.arange(n_words)
        min_starts = np.maximum(
            bigram_positions[min_bigrams - 1 :] - self.length + 2, 0
        )
        max_starts = bigram_positions[: len(min_starts)]
        min_starts, max_starts = (
            min_starts[min_starts <= max_starts],
            max_starts[min_starts <= max_starts],
        )
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        return concat_ranges(min_starts, max_starts - min_starts + 1)

    def matches(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[int, tuple]]:
        """Yield ``(text index, match)`` for each verified match around the candidate windows."""
        collisions = [
            self._collisions(words, hashes, batch) for batch in self._portions(starts)
        ]
        passage_ids, starts = np.divmod(
            np.sort(np.concatenate(collisions)), len(hashes)
        )
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        region_ids = np.cumsum(np.diff(starts, prepend=0) > self.length)
        for run_start, run_end in pairwise(
            find_run_offsets(passage_ids, text_ids, region_ids)
        ):
            passage = self.passages[passage_ids[run_start]]
            text_id = text_ids[run_start]
            low = max(starts[run_start] - self.length, words.bounds[text_id])
            high = min(
                starts[run_end - 1] + self.length + self.edits,
                words.bounds[text_id + 1],
            )
            distance, start, end = find_closest_span(
                passage.words.tolist(), hashes[low:high].tolist()
            )
            if distance <= self.edits:
                span = (
                    words.starts[low + start],
                    words.starts[low + end - 1] + words.lengths[low + end - 1],
                )
                yield text_id, (passage.item_id, *map(int, span), distance)

    def _collisions(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return each passage and window pair that shares a key, encoded as ``passage_id * len(hashes) + start``."""
        positions = starts[:, None] + np.arange(self.length)
        text_ends = words.bounds[np.searchsorted(words.bounds, starts, "right")]
        keys = self._hasher.keys(
            hashes.take(positions, mode="clip") * (positions < text_ends[:, None])
        )
        key_starts = np.searchsorted(self._keys, keys)
        is_match = self._keys.take(key_starts, mode="clip") == keys
        counts = (
            np.searchsorted(self._keys, keys[is_match], "right") - key_starts[is_match]
        )
        passage_ids = self._owners[concat_ranges(key_starts[is_match], counts)].astype(
            np.int64
        )
        return np.unique(
            passage_ids * len(hashes) + np.repeat(starts[is_match.nonzero()[0]], counts)
        )

    def _portions(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        return (
            rows[start : start + self._portion]
            for start in range(0, len(rows), self._portion)
        )


class BlockIndex:
    """Indexes a block of passages by length, and maps each bigram hash to the lengths of passages containing it."""

    def __init__(self, passages: list[Passage], config: SearchConfig):
        self._pair_bits = min(len(passages).bit_length() + 10, 22)
        self._lengths_of_pair = np.zeros(1 << self._pair_bits, np.uint64)
        by_length = defaultdict(list)
        for passage in passages:
            by_length[len(passage.words)].append(passage)
            self._lengths_of_pair[self._pairs(passage.words)] |= 1 << (
                len(passage.words) - 1
            )
        self._indexes = [LengthIndex(group, config) for group in by_length.values()]

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        words = _tokenize(texts)
        hashes = words.hashes()
        length_masks = self._lengths_of_pair[self._pairs(hashes)]
        bigram_positions = np.flatnonzero(length_masks != 0)
        length_masks = length_masks[bigram_positions]
        matches_by_text = [{} for _ in range(len(texts))]
        for index in self._indexes:
            starts = index.windows(
                bigram_positions[length_masks & 1 << (index.length - 1) != 0],
                len(hashes),
            )
            for text_id, match in (
                index.matches(words, hashes, starts) if len(starts) else ()
            ):
                matches_by_text[text_id][match] = None
        return list(map(list, matches_by_text))

    def _pairs(self, hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes[:-1] * SHINGLE_BASE + hashes[1:]) >> (64 - self._pair_bits)
        ).view(np.int64)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, lower_cased("LMN"))


def _iter_passages(benchmark: DataFrame) -> Iterator[Passage]:
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna(
        subset="text"
    )
    for item_id, text in items.toLocalIterator():
        hashes = _tokenize(pa.array([text])).hashes()
        if len(hashes):
            yield from (
                Passage(item_id, part)
                for part in np.array_split(hashes, -(-len(hashes) // PASSAGE_WORDS))
            )


def _match_columns(benchmark: DataFrame, config: SearchConfig) -> Iterator[Column]:
    """Yield an array column of the matches in ``text`` for each benchmark block. Always yields at least one."""

    def build_match_column(block: list[Passage]) -> Column:
        broadcast_index = benchmark.sparkSession.sparkContext.broadcast(
            BlockIndex(block, config)
        )
        return map_texts(
            "text",
            lambda texts: broadcast_index.value.matches(texts),
            MATCHES_SCHEMA,
            CHUNK_BYTES,
        )

    passages = _iter_passages(benchmark)
    yield build_match_column(list(islice(passages, config.block_passages)))
    while block := list(islice(passages, config.block_passages)):
        yield build_match_column(block)
