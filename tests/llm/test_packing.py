import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from holdfast.llm import queries
from holdfast.llm.packing import (
    AttentionCost,
    assemble_sequences,
    balance_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts, tokenizer_path
from tests.support import assert_same_rows, make_df, collect_tuples

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_texts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def assert_no_gaps(pieces, capacity):
    token_counts = defaultdict(int)
    for seq_id, offset, length in sorted(
        collect_tuples(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == token_counts[seq_id]
        token_counts[seq_id] += length
    assert max(token_counts.values()) <= capacity
    return token_counts


@given(st.lists(st.integers(1, 20), max_size=60))
def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity(lengths):
    lengths, cost = sorted(lengths, reverse=True), AttentionCost(1, 0.25)
    sequences = [[] for _ in range(-(-sum(lengths) // 20))]
    for length, seq_id, offset in zip(
        lengths, *balance_sequences(lengths, 20, cost)[:2]
    ):
        candidates = [
            i
            for i, piece_lengths in enumerate(sequences)
            if sum(piece_lengths) + length <= 20
        ]
        assert seq_id == min(
            candidates,
            key=lambda i: sum(map(cost.of, sequences[i])),
            default=len(sequences),
        )
        sequences += [[]] * (not candidates)
        assert offset == sum(sequences[seq_id])
        sequences[seq_id].append(length)


def test_balances_costs_better_than_sequential_packing():
    rng, cost = random.Random(0), AttentionCost(0, 1)
    lengths = sorted(
        (min(2000, 1 + int(rng.expovariate(1 / 400))) for _ in range(3000)),
        reverse=True,
    )
    sequential_costs = np.bincount(
        np.cumsum(lengths) // 4096, list(map(cost.of, lengths))
    )
    assert balance_sequences(lengths, 4096, cost)[2].std() < sequential_costs.std() / 2


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_round_trip_through_packed_sequences(spark, name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_texts(60, 30),
        *generate_texts(1, 30_000, seed=1),
    ]
    docs = documents(spark, texts).withColumns({"start": F.lit("x"), "ids": F.lit(1)})
    split_df = tokenize_and_split(docs, tokenizer_path(name), 2, 128, by_word)
    name_conflict_df = split_df.withColumns(
        dict.fromkeys(["number", "pool", "piece", "offset"], F.lit("x"))
    )
    pieces = pack_pieces(name_conflict_df, 128, pool_pieces=500).toArrow()
    token_counts = assert_no_gaps(pieces, 128)
    sequences = {}
    for seq_id, ids, lengths in collect_tuples(
        assemble_sequences(spark.createDataFrame(pieces), 128, pad_id=7)
    ):
        sequences[seq_id] = np.frombuffer(ids, "<u4").tolist()
        assert sequences[seq_id][sum(lengths) :] == [7] * (128 - token_counts[seq_id])
    rebuilt = [[] for _ in texts]
    for doc_id, start, length, piece_seq_id, offset in sorted(
        collect_tuples(pieces, "doc_id", "start", "length", "sequence_id", "offset")
    ):
        assert start == len(rebuilt[doc_id])
        rebuilt[doc_id] += sequences[piece_seq_id][offset : offset + length]
    assert rebuilt == encode_texts(name, texts)


def test_packs_duplicate_and_null_id_rows_regardless_of_partitioning(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "d e")],
    )
    split_df = tokenize_and_split(docs, tokenizer_path(WORD_TOKENIZER), 2, 4)
    packed = [
        pack_pieces(split_df.repartition(num_partitions), 4)
        for num_partitions in (1, 3)
    ]
    assert_same_rows(*packed)
    assert sum(assert_no_gaps(packed[0], 4).values()) == 12
    assert (
        pack_pieces(
            tokenize_and_split(docs.limit(0), tokenizer_path(WORD_TOKENIZER), 2)
        ).count()
        == 0
    )


def test_query_packs_efficiently_and_checksums_match_token_ids(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet")
    token_ids = dict(
        zip(
            docs["doc_id"].to_pylist(),
            encode_texts(WORD_TOKENIZER, docs["text"].to_pylist()),
        )
    )
    pieces = queries.packed_pieces(spark, str(data_dir / "sf0.001")).toArrow()
    for doc_id, start, length, checksum, doc_tokens in collect_tuples(
        pieces, "doc_id", "start", "length", "ids_crc32", "doc_tokens"
    ):
        assert (checksum, doc_tokens) == (
            zlib.crc32(np.array(token_ids[doc_id][start : start + length], "<u4")),
            len(token_ids[doc_id]),
        )
    token_counts = assert_no_gaps(pieces, 4096)
    assert (
        sum(map(len, token_ids.values()))
        == sum(token_counts.values())
        >= 0.95 * 4096 * len(token_counts)
    )
