"""Tests for toxicity scoring. The "insults" are synthetic nonsense words."""

import math
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holdfast.llm import queries, toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts
from tests.support import make_df, collect_tuples

INSULTS = ["zzorquix", "yyxtrav", "wwuzzyt"]
LABELS_SCHEMA = "doc_id long, toxic int"


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring positive segment (shortest on ties), then recurse to its left and right."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for b in range(len(scores) + 1)
        for a in range(b)
    ]
    total, _, start, end = max(segments, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = brute_force_segments(scores[:start], offset)
    right = brute_force_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@pytest.fixture(scope="module")
def model(spark):
    rng, texts = random.Random(0), generate_texts(400, 80)
    for doc_id in range(0, 400, 8):
        words = texts[doc_id].split() + rng.choices(INSULTS, k=4)
        rng.shuffle(words)
        texts[doc_id] = " ".join(words)
    texts += [texts[0] + " harmlessly"] * 200 + [None, ""]
    labels = [
        (doc_id, int(doc_id % 8 == 0 or doc_id >= 400)) for doc_id in range(len(texts))
    ]
    labels += [(None, 1), (1, None), (1, 7), (8, 0), (9999, 1)]
    docs = documents(spark, texts).withColumns({"toxic": F.lit(1), "fold": F.lit("x")})
    return toxicity.train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 5]), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert toxicity.maximal_segments(positive_scores, -2) == brute_force_segments(
        scores
    )


def test_fit_tail_recovers_simulated_rate_and_decay():
    scores = np.random.default_rng(0).exponential(1 / 0.6, 20_000)
    log_rate, decay = toxicity.fit_tail(scores, 2_000_000)
    assert (math.exp(log_rate), decay) == pytest.approx((0.01, 0.6), rel=0.05)


def test_locates_all_toxic_passages_in_long_text(spark, model):
    first = "ZZorquix, yyxtrav wwuzzyt"
    second = "wwuzzyts zzorquixed yyxtrav yyxtrav"
    a, b, c = generate_texts(3, 20_000, seed=5)
    text = f"😀 {a} {first} {b} {second}. {c}"
    scored_df = toxicity.score_toxicity(
        documents(spark, [text, f"{a} {b} {c}"]), model
    ).orderBy("doc_id")
    (score, passages), (clean_score, clean_passages) = collect_tuples(
        scored_df, "score", "passages"
    )
    assert [text[passage["start"] : passage["end"]] for passage in passages] == [
        first,
        second,
    ]
    assert score > 0.5 > clean_score and clean_passages == []


def test_edge_case_rows_and_benign_words_from_duplicated_toxic_text_are_not_flagged(
    spark, model
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "harmlessly " * 9, " ".join(INSULTS)]
    docs = documents(spark, texts).withColumn("score", F.lit("stale"))
    *clean_scores, toxic_score = (
        score
        for _, score in sorted(
            collect_tuples(toxicity.score_toxicity(docs, model), "doc_id", "score")
        )
    )
    assert (
        len(set(clean_scores)) == 1
        and 0 <= clean_scores[0] < 0.1
        and 0.9 < toxic_score <= 1
    )
    clean_rows = sorted(
        collect_tuples(toxicity.drop_toxic(docs, model), "doc_id", "score")
    )
    assert clean_rows == [(doc_id, "stale") for doc_id in range(len(clean_scores))]


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)]])
def test_flags_nothing_when_training_labels_lack_a_class(spark, labels):
    docs = documents(spark, ["one text", "another"])
    model = toxicity.train_toxicity_model(docs, make_df(spark, LABELS_SCHEMA, labels))
    assert toxicity.drop_toxic(docs, model).count() == 2
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    rows = queries.document_toxicity(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    rows = rows.toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out]
    true_positives = (held_out.toxic & held_out.predicted).sum()
    assert (
        true_positives >= 0.95 * held_out.predicted.sum()
        and true_positives >= 0.9 * held_out.toxic.sum()
    )
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
