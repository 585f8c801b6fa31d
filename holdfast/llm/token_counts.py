"""Count tokens under a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece in a text, and a Viterbi pass stores only the best path's
score and token count at each position. Texts are first split at boundaries that no piece can span, so each distinct
fragment is processed once. Counting is a projection and needs no shuffle.

The semantics match the ``tokenizers`` library's unigram model: scores are summed in double precision, ties go to
the path with the longest final piece, and an out-of-vocabulary character scores 10 below the lowest-scoring piece.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.fragments import CHUNK_BYTES, FragmentCache
from holdfast.llm.tasks import map_texts
from holdfast.llm.text import decode_strings

UNKNOWN_PENALTY = 10.0
SPACE_MARK = "▁"


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Otherwise, consecutive unknown
    characters count as one token. ``normalizer`` is a serialized SentencePiece model used to normalize text first.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> UnigramVocabulary:
        """Load a model's normal pieces and stored scores. Control symbols in the input are treated as plain text."""
        proto = Path(model_file).read_bytes()
        model = SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = (i for i in ids if not any(check(i) for check in reserved_checks))
        scores = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): model.get_score(i)
            for i in normal_ids
        }
        return cls(scores, any(map(model.is_byte, ids)), proto)

    @cached_property
    def counter(self) -> TokenCounter:
        return TokenCounter(self)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``.

    Null or empty text has zero tokens. Each row is counted independently, regardless of its other columns.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    counts = map_texts(
        "text",
        lambda texts: vocab_bc.value.counter.count(decode_strings(texts)),
        "long",
        CHUNK_BYTES,
    )
    return docs.withColumn("n_tokens", counts)


class TokenCounter:
    """Token counter that holds one Python worker's automaton and fragment cache."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._scores = vocabulary.scores
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._normalize = _build_normalizer(vocabulary.normalizer)
        self._memo = FragmentCache(
            _find_safe_splits(vocabulary), partial(map, self.viterbi), pa.int32()
        )
        self._automaton = ahocorasick.Automaton()
        for piece, score in self._scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()

    def count(self, texts: list[str]) -> np.ndarray:
        counts, offsets = self._memo.results(list(map(self._normalize, texts)))
        return np.diff(lengths_to_offsets(counts.to_numpy())[offsets])

    def viterbi(self, text: str) -> int:
        """Return the token count of the best path. Matches are ordered by end position, longest first."""
        best_scores, token_counts = [0.0], [0]
        matches = self._automaton.iter(text)
        sentinel = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, sentinel)
        prev_unknown = False
        for position, character in enumerate(text):
            max_score, count = float("-inf"), 0
            while match_end == position:
                if best_scores[-length] + score > max_score:
                    max_score = best_scores[-length] + score
                    count = token_counts[-length] + 1
                match_end, (length, score) = next(matches, sentinel)
            is_unknown = (
                character not in self._scores
                and best_scores[-1] + self._unknown_score > max_score
            )
            if is_unknown:
                max_score = best_scores[-1] + self._unknown_score
                count = token_counts[-1] + (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
            best_scores.append(max_score)
            token_counts.append(count)
            prev_unknown = is_unknown
        return token_counts[-1]


def _build_normalizer(proto: bytes | None) -> Callable[[str], str]:
    if proto is None:
        return str
    model = SentencePieceProcessor(model_proto=proto)
    return lambda text: model.normalize(text).replace(SPACE_MARK, " ")


def _find_safe_splits(vocabulary: UnigramVocabulary) -> np.ndarray:
    """Return a mask of the byte pairs that are separated by a token boundary in every tokenization."""
    is_safe = np.ones((256, 256), bool)
    if not vocabulary.byte_fallback:
        is_known = np.array(
            [byte < 128 and chr(byte) in vocabulary.scores for byte in range(256)]
        )
        is_safe = is_known[:, None] | is_known[None, :]
    is_safe[:, 0x80:0xC0] = False  # Never split before a UTF-8 continuation byte.
    for piece in map(str.encode, vocabulary.scores):
        is_safe[list(piece[:-1]), list(piece[1:])] = False
    return is_safe
