"""Cost-balanced packing of documents into training sequences.

When attention is masked at document boundaries, a piece of ``n`` tokens costs ``a * n + b * n * n``. Sequences of equal
length can therefore vary widely in cost, and a training step waits for the most expensive one. Pieces are assigned
greedily, longest first, each to the lowest-cost sequence with enough remaining capacity.

Pieces are hash-partitioned into pools of bounded size, which mixes the sources, and each pool is packed on lengths
alone. The token ids are excluded from that step and matched to their placements afterwards in a single join.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm.arrays import lengths_to_offsets
from holdfast.llm.fragments import CHUNK_BYTES, FragmentCache
from holdfast.llm.tasks import map_batches, prepare_workers, text_chunks
from holdfast.llm.text import decode_strings
from holdfast.sources.scratch import new_folder, materialize

ID_TYPE = np.dtype("<u4")
WORDS_PER_CALL = 128
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_cost")


@dataclass(frozen=True)
class AttentionCost:
    """Cost model for a piece. The default is for a causal transformer of width 4096: 24 d^2 n + 2 d n^2 per layer."""

    linear: float = 1.0
    quadratic: float = 1 / (12 * 4096)

    def of(self, length: int) -> float:
        return self.linear * length + self.quadratic * length * length


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise the ``(doc_id, text)`` documents, append ``eos_id`` to each, and split those that exceed ``capacity``.

    A piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and ``ids``, packed
    as little-endian unsigned 32-bit integers. ``by_word`` encodes each distinct word once. That is far faster, and
    gives the same ids for tokenizers that drop whitespace and split punctuation from letters.

    A null or empty text yields only ``eos_id``. Every row is a document, including duplicates and rows with a null id.
    Other columns are ignored.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
    bytes_per_id = ID_TYPE.itemsize
    schema = pa.schema(
        {
            **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
            "ids": pa.binary(),
        }
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _get_encoder(broadcast_tokenizer.value, by_word)
        for rows, texts in text_chunks(batches, CHUNK_BYTES):
            pieces = []
            for encoded_text, doc_id in zip(
                encode(decode_strings(texts)), rows["doc_id"].to_pylist()
            ):
                ids = encoded_text + eos_bytes
                num_tokens = len(ids) // bytes_per_id
                for start in range(0, num_tokens, capacity):
                    piece = ids[
                        start * bytes_per_id : (start + capacity) * bytes_per_id
                    ]
                    pieces.append(
                        (doc_id, start, len(piece) // bytes_per_id, num_tokens, piece)
                    )
            yield pa.record_batch(list(map(list, zip(*pieces))), schema)

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenize_batches,
        PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 4096,
    cost_model: AttentionCost = AttentionCost(),
    pool_pieces: int = 1 << 15,
) -> DataFrame:
    """Add ``sequence_id`` (unique, not consecutive), ``offset`` (contiguous from 0) and ``sequence_cost`` to pieces.

    Existing columns with these names are replaced, and all others are preserved. Equal-length pieces are ordered by
    ``doc_id`` and ``start``, and cost ties go to the first sequence. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive")
    prepare_workers()
    piece_struct = F.struct("*").alias("piece")
    indexed_pieces = pieces.drop(*PLACEMENT_COLUMNS).select(
        F.monotonically_increasing_id().alias("number"), piece_struct
    )
    # Materialize the pieces to keep the generated ids stable and to avoid re-tokenising after an executor is lost.
    materialized_pieces = materialize(
        indexed_pieces, new_folder(pieces.sparkSession, "pieces")
    )
    num_pools = materialized_pieces.count() // pool_pieces + 1

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "start", "number")]
        pool = pool.sort_by([("length", "descending"), *tie_breakers])
        sequence_ids, offsets, costs = balance_sequences(
            pool["length"].to_pylist(), capacity, cost_model
        )
        return pa.table(
            [pool["number"], sequence_ids * num_pools + key[0].as_py(), offsets, costs],
            ["number", *PLACEMENT_COLUMNS],
        )

    placements = (
        materialized_pieces.select(
            "number", "piece.doc_id", "piece.start", "piece.length"
        )
        .withColumn("pool", F.pmod(F.xxhash64("number"), F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            "number long, sequence_id long, offset long, sequence_cost double",
        )
    )
    return materialized_pieces.join(placements, "number").select(
        "piece.*", *PLACEMENT_COLUMNS
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: its ``ids``, padded to ``capacity``, and the ``lengths`` for attention masking."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids, capacity * ID_TYPE.itemsize, F.lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.length").alias("lengths")
    )


def balance_sequences(
    lengths: list[int], capacity: int, cost_model: AttentionCost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's sequence id, offset and final sequence cost. ``lengths`` must be in descending order.

    Starts with the fewest sequences that could hold all tokens and adds another only when a piece fits in none of them.
    A sequence with too little remaining capacity is deferred until the pieces are small enough to fit.
    """
    if lengths and lengths[0] > capacity:
        raise ValueError(
            f"a piece of {lengths[0]} tokens fits no sequence of {capacity}"
        )
    min_sequences = -(-sum(lengths) // capacity)
    token_counts = [0] * min_sequences
    costs = [0.0] * min_sequences
    cost_heap = [(0.0, sequence_id) for sequence_id in range(min_sequences)]
    deferred_heap = []
    sequence_ids, offsets = [], []
    for length in lengths:
        while deferred_heap and deferred_heap[0][0] + length <= capacity:
            _, sequence_id = heapq.heappop(deferred_heap)
            heapq.heappush(cost_heap, (costs[sequence_id], sequence_id))
        while cost_heap and token_counts[cost_heap[0][1]] + length > capacity:
            _, sequence_id = heapq.heappop(cost_heap)
            heapq.heappush(deferred_heap, (token_counts[sequence_id], sequence_id))
        if not cost_heap:
            cost_heap.append((0.0, len(token_counts)))
            token_counts.append(0)
            costs.append(0.0)
        _, sequence_id = cost_heap[0]
        sequence_ids.append(sequence_id)
        offsets.append(token_counts[sequence_id])
        token_counts[sequence_id] += length
        costs[sequence_id] += cost_model.of(length)
        heapq.heapreplace(cost_heap, (costs[sequence_id], sequence_id))
    return (
        np.array(sequence_ids, np.int64),
        np.array(offsets, np.int64),
        np.array(costs)[sequence_ids],
    )


@cache
def _get_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[list[str]], list[bytes]]:
    """Return an encoder from texts to packed token ids. It and its word cache live as long as the Python worker."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[bytes]:
        return [
            np.array(
                tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
            ).tobytes()
            for text in texts
        ]

    def encode_words(words: list[str]) -> Iterator[bytes]:
        for batch_start in range(0, len(words), WORDS_PER_CALL):
            batch = words[batch_start : batch_start + WORDS_PER_CALL]
            encoded = tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = [start for start, _ in encoded.offsets]
            byte_offsets = (
                np.searchsorted(
                    token_starts, lengths_to_offsets([len(word) + 1 for word in batch])
                )
                * ID_TYPE.itemsize
            )
            packed_ids = np.array(encoded.ids, ID_TYPE).tobytes()
            yield from (
                packed_ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            )

    word_boundaries = np.zeros((256, 256), bool)
    word_boundaries[:, list(whitespace.encode())] = True
    word_boundaries[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
    word_cache = FragmentCache(word_boundaries, encode_words, pa.binary())

    def encode_by_word(texts: list[str]) -> list[bytes]:
        ids, text_offsets = word_cache.results(texts)
        byte_offsets = lengths_to_offsets(pc.binary_length(ids).to_numpy())[
            text_offsets
        ]
        packed_ids = ids.buffers()[2]
        return [
            packed_ids[start:end].to_pybytes()
            for start, end in pairwise(byte_offsets.tolist())
        ]

    return encode_by_word if by_word else encode
