"""Tests for benchmark decontamination. The benchmark items and their edits are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import decontamination, queries
from holdfast.llm.arrays import hash_integers
from holdfast.llm.cgk import WalkHasher
from holdfast.llm.decontamination import (
    SearchConfig,
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_texts
from tests.support import make_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_word in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_word != target_word),
                )
            )
    return row[-1]


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[position : position + removed] = [rng.choice(words)] * added
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=8),
    st.lists(st.integers(0, 3), max_size=12),
)
def test_closest_span_minimizes_edit_distance(pattern, words):
    edits, start, end = decontamination.find_closest_span(pattern, words)
    min_distance = min(
        edit_distance(pattern, words[a:b])
        for b in range(len(words) + 1)
        for a in range(b + 1)
    )
    assert edits == min_distance == edit_distance(pattern, words[start:end])


def test_cgk_walks_realign_after_insertion():
    words = hash_integers(np.arange(1, 62))
    original, shifted = np.moveaxis(
        WalkHasher(60, 200).embed(np.stack([words[1:], words[:-1]])), 2, 0
    )
    assert np.median((original != shifted).sum(axis=0)) <= 6


def test_recalls_items_at_max_edit_distance_without_false_positives(spark):
    rng = random.Random(0)
    word_iter = iter(generate_words(20_000, seed=1))
    items = [
        [next(word_iter) for _ in range(size)]
        for size in (10, 15, 24, 39, 50, 64)
        for _ in range(5)
    ]
    texts = []
    for i, filler in enumerate(generate_texts(900, 60, seed=2)):
        words, item = filler.split(), items[i % 30]
        position = rng.choice([0, len(words), rng.randrange(len(words))])
        words[position:position] = (
            apply_random_edits(item, len(item) // 5, rng)
            if i < 600
            else item[: len(item) // 2]
        )
        texts.append(" ".join(words))
    benchmark = make_df(spark, ITEMS_SCHEMA, enumerate(map(" ".join, items)))
    matches = collect_tuples(
        find_contamination(
            documents(spark, texts), benchmark, SearchConfig(block_passages=16)
        )
    )
    for doc_id, item, start, end, edits in matches:
        assert doc_id < 600 and item == doc_id % 30
        assert (
            edits
            == edit_distance(items[item], texts[doc_id][start:end].split())
            <= len(items[item]) // 5
        )
    assert len({doc_id for doc_id, *_ in matches}) >= 0.99 * 600


def test_handles_edge_case_rows_long_texts_and_any_item_length(spark):
    question = " ".join(generate_words(20, seed=3))
    essay = " ".join(generate_words(500, seed=4))
    items = [
        (1, question),
        (1, question),
        (2, essay),
        (None, "Lonely"),
        (3, None),
        (4, " ?! "),
    ]
    (long_text,) = generate_texts(1, 150_000, seed=5)
    halves = [" ".join(question.split()[:10]), " ".join(question.split()[10:])]
    contaminated = [
        f"{long_text} {question.upper().replace(' ', ', ')}",
        f"{essay} {question}",
        "so lonely.",
    ]
    docs = (
        documents(spark, [*contaminated, *halves, *EDGE_CASE_TEXTS])
        .coalesce(1)
        .withColumn("edits", F.lit("kept"))
    )
    docs = docs.union(docs.filter("doc_id = 2"))
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    clean_ids = range(3, 5 + len(EDGE_CASE_TEXTS))
    assert sorted(collect_tuples(contamination_report(docs, benchmark))) == [
        (0, True, 1, 0),
        (1, True, 2, 0),
        (2, True, 1, 0),
        *((doc_id, False, 0, None) for doc_id in clean_ids),
    ]
    clean_df = drop_contaminated(docs, benchmark, SearchConfig(block_passages=6))
    assert sorted(collect_tuples(clean_df, "doc_id", "edits")) == [
        (doc_id, "kept") for doc_id in clean_ids
    ]


@pytest.mark.parametrize("texts, items", [([], [(1, "an item")]), (["a text"], [])])
def test_handles_empty_documents_or_benchmark(spark, texts, items):
    assert drop_contaminated(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    ).count() == len(texts)


def test_query_flags_documents_containing_benchmark_items(spark, data_dir):
    items = pq.read_table(data_dir / "sf0.01/benchmark.parquet")["text"].to_pylist()
    docs = collect_tuples(
        pq.read_table(data_dir / "sf0.01/documents.parquet"), "doc_id", "text"
    )
    report = queries.contaminated_documents(spark, str(data_dir / "sf0.01"))
    flags = dict(collect_tuples(report, "doc_id", "contaminated"))
    exact_match_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    assert flags.keys() == dict(docs).keys() and all(
        flags[doc_id] for doc_id in exact_match_ids
    )
    assert 0 < sum(flags.values()) <= 1.5 * len(exact_match_ids)
