import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.llm import language, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts
from tests.support import make_df, collect_tuples

ALPHABETS = {"aa": "aeioukls", "bb": "aeiobdgr", "ru": "абвгдеио"}


@pytest.fixture(scope="module")
def labelled():
    return [
        (lang, text)
        for lang, letters in ALPHABETS.items()
        for text in generate_texts(150, 40, letters=letters)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    rows = [*labelled, (None, "unlabelled"), ("xx", None), ("xx", "123")]
    docs = make_df(spark, "lang string, text string", rows).withColumn(
        "draw", F.lit("x")
    )
    return language.train_language_model(docs, language.TrainingConfig(sample_size=300))


def test_ngram_counts_are_independent_of_adjacent_texts():
    texts = ["Abab, ab!", "", "ÉÉé"]
    bounds, _, counts = language.ngram_counts(pa.array(texts))
    for row, padded in enumerate(["  abab  ab ", "  ", "  ééé"]):
        ngrams = Counter(
            f"{padded}  "[start : start + size]
            for start in range(len(padded))
            for size in (1, 2, 3)
        )
        assert sorted(counts[bounds[row] : bounds[row + 1]]) == sorted(ngrams.values())


def test_idf_uses_all_labelled_rows_and_weights_are_sparse(model, labelled):
    features = language.ngram_counts(pa.array([text for _, text in labelled])).features
    frequencies = np.bincount(features, minlength=language.FEATURES)
    np.testing.assert_allclose(
        model.idf, np.log((1 + len(labelled)) / (1 + frequencies)) + 1, rtol=1e-6
    )
    assert model.languages == list(ALPHABETS)
    assert (
        0
        < np.count_nonzero(model.weights)
        < 0.8 * len(ALPHABETS) * np.count_nonzero(frequencies)
    )


@pytest.mark.parametrize("temperature", [0.5, 3])
def test_fit_temperature_recovers_simulated_temperature(temperature):
    rng = np.random.default_rng(0)
    logits = 3 * rng.standard_normal((5000, 4))
    labels = (logits / temperature + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert language.fit_temperature(logits, labels) == pytest.approx(
        temperature, rel=0.1
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    prefix = generate_texts(1, 2000, letters=ALPHABETS["aa"][:3])
    body = generate_texts(1, 60_000, letters=ALPHABETS["ru"])
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, " ".join(prefix + body)]
    docs = documents(spark, texts).withColumn("score", F.lit("stale"))
    rows = sorted(
        collect_tuples(
            language.identify_languages(docs, model), "doc_id", "lang_pred", "score"
        )
    )
    for text, (_, predicted, score) in zip(texts, rows, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predicted in ALPHABETS and 0 < score <= 1
            if has_letter
            else (predicted, score) == ("und", 0)
        )
    assert rows[-1][1] == "ru"
    filtered_df = language.filter_by_language_score(docs, model, 0.9)
    assert sorted(collect_tuples(filtered_df, "doc_id", "score")) == [
        (doc_id, "stale") for doc_id, _, score in rows if score >= 0.9
    ]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0)), ([("aa", "one")], ("aa", 1))]
)
def test_trains_on_empty_or_single_row_input(spark, rows, expected):
    model = language.train_language_model(
        make_df(spark, "lang string, text string", rows)
    )
    assert collect_tuples(
        language.identify_languages(documents(spark, ["word"]), model),
        "lang_pred",
        "score",
    ) == [expected]
    assert language.identify_languages(documents(spark, []), model).count() == 0


def test_learns_rare_language_despite_heavily_duplicated_text(spark):
    rows = [("aa", "kalos sulia")] * 5000 + [("ru", "вода беги")]
    docs = make_df(spark, "lang string, text string", rows)
    model = language.train_language_model(docs, language.TrainingConfig(sample_size=2))
    assert set(
        collect_tuples(language.identify_languages(docs, model), "lang", "lang_pred")
    ) == {("aa", "aa"), ("ru", "ru")}


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    rows = queries.document_languages(spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "documents"), "doc_id"
    )
    rows = rows.drop("text").toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out]
    accuracy = (held_out.lang == held_out.lang_pred).mean()
    assert accuracy >= 0.99 and held_out.score.mean() == pytest.approx(
        accuracy, abs=0.01
    )
