"""Compare token counts with those of the ``tokenizers`` library's unigram model."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from holdfast.llm import fragments, queries
from holdfast.llm.token_counts import TokenCounter, UnigramVocabulary, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_texts, tokenizer_path
from tests.support import collect_tuples


def reference_token_counts(vocabulary, texts):
    min_score = min(vocabulary.scores.values())
    reserved = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        Unigram([*reserved, *vocabulary.scores.items()], 0, vocabulary.byte_fallback)
    )
    return [len(tokenizer.encode(text).ids) for text in texts]


def normalized(text):
    return " " + text.replace("▁", " ") if text else ""


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab é", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.booleans(),
    st.lists(st.text("ab é😀", max_size=16), max_size=6),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, byte_fallback, texts
):
    small_vocab = UnigramVocabulary(scores, byte_fallback)
    counter = TokenCounter(small_vocab)
    assert (
        counter.count(texts).tolist()
        == list(map(counter.viterbi, texts))
        == reference_token_counts(small_vocab, texts)
    )


def test_tie_break_prefers_longest_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert TokenCounter(UnigramVocabulary(scores)).viterbi("abcd") == 3


def test_full_cache_still_returns_all_results(monkeypatch):
    monkeypatch.setattr(fragments, "MEMORY_BYTES", 40)
    cache = fragments.FragmentCache(
        np.ones((256, 256), bool), lambda misses: map(ord, misses), pa.int32()
    )
    for text in ("aba", "the quick brown fox", "", "bead"):
        assert cache.results([text])[0].to_pylist() == list(text.encode())


def test_counts_tokens_in_edge_case_long_and_duplicate_texts(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *generate_texts(1, 50_000)]
    docs = documents(spark, texts).withColumn("n_tokens", F.lit("stale"))
    expected = reference_token_counts(vocabulary, map(normalized, texts))
    assert sorted(
        collect_tuples(count_tokens(docs, vocabulary), "doc_id", "n_tokens")
    ) == list(enumerate(expected))
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_query_counts_tokens_for_every_document(spark, data_dir, vocabulary):
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet")
    expected = zip(
        docs["doc_id"].to_pylist(),
        reference_token_counts(vocabulary, map(normalized, docs["text"].to_pylist())),
    )
    assert sorted(
        collect_tuples(queries.document_token_counts(spark, str(data_dir / "sf0.001")))
    ) == sorted(expected)
