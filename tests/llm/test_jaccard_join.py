import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.count_tree import CountForest
from holdfast.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_clusters,
    jaccard_components,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    brute_force_components,
    documents,
    generate_words,
    generate_texts,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(shingle_sets, threshold):
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap) >= threshold
    ]


def make_edge_case_rows():
    """Build rows with many near-duplicates, a long chain, shared boilerplate, threshold pairs and edge-case texts."""
    rng = random.Random(0)
    original = generate_words(150, seed=1)
    chain = [f"c{i}" for i in range(260)]
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 160, 4)]
    for _ in range(120):
        edited = list(original)
        for _ in range(rng.randint(0, 4)):
            edited[rng.randrange(150)] = rng.choice(original)
        texts.append(" ".join(edited))
    texts += [
        " ".join(generate_words(60, seed=2)) + " " + text
        for text in generate_texts(80, 8, seed=3)
    ]
    texts += [
        " ".join(f"t{i}" for i in range(size)) for size in (10, 11, 12, 14, 20, 22, 24)
    ]
    (long_text,) = generate_texts(1, 40_000, seed=4)
    texts += [
        long_text,
        long_text[500:],
        "A b",
        "a\t\nB ",
        "É",
        "é",
        "a b c a b c a b",
        "b c a b c a b c a",
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, -5), (7, texts[12]), (1 << 62, texts[12])]


def test_tree_join_returns_exactly_the_pairs_meeting_threshold():
    rng = np.random.default_rng(0)
    points = rng.poisson(3, (6, 16))[rng.integers(6, size=300)] + rng.poisson(
        0.3, (300, 16)
    )
    bounds = np.array([0, 1, 150, 230, 300])
    left = np.array([0, 1, 2])
    right = np.array([0, 1, 3])
    expected = [
        (a, b)
        for a, b in (
            *combinations(range(1, 150), 2),
            *product(range(150, 230), range(230, 300)),
        )
        if 10 * np.minimum(points[a], points[b]).sum()
        >= 9 * np.maximum(points[a], points[b]).sum()
    ]
    pair_batches = CountForest(points.astype(np.uint8), bounds).join(
        left, right, Fraction(9, 10)
    )
    assert (
        sorted(tuple(sorted(pair)) for pairs in pair_batches for pair in zip(*pairs))
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 0.9, part_nodes=16),
        SimilarityConfig(groups=32, counters=4096),
    ],
)
def test_clusters_and_links_match_brute_force(spark, settings, similarity):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = make_edge_case_rows()
    shingle_sets = [shingle_set(text, similarity.width) for _, text in rows]
    links = brute_force_links(shingle_sets, similarity.ratio)
    docs = make_df(spark, "doc_id long, text string", [*rows, (None, "a b")])
    clusters = jaccard_clusters(
        docs.withColumns(dict.fromkeys(["node", "checksum"], F.lit(1))), similarity
    ).toArrow()
    expected = brute_force_components([doc_id for doc_id, _ in rows], links)
    assert (
        sorted(collect_tuples(clusters, "doc_id", "n_links", "component_id"))
        == expected
    )
    assert dict(collect_tuples(clusters, "doc_id", "n_shingles")) == {
        doc_id: len(shingles) for (doc_id, _), shingles in zip(rows, shingle_sets)
    }


def test_components_match_brute_force_when_skipping_connected_pairs(spark):
    rows = make_edge_case_rows()
    similarity = SimilarityConfig(3, 0.9, part_nodes=4)
    links = brute_force_links(
        [shingle_set(text, similarity.width) for _, text in rows], similarity.ratio
    )
    expected = [
        (doc_id, component_id)
        for doc_id, _, component_id in brute_force_components(
            [doc_id for doc_id, _ in rows], links
        )
    ]
    components = jaccard_components(
        make_df(spark, "doc_id long, text string", rows), similarity
    )
    assert sorted(collect_tuples(components, "doc_id", "component_id")) == expected


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    (text,) = generate_texts(1, 200)
    rows = [
        (3, text, "x"),
        (2, f"{text} more", "y"),
        (2, f"{text} more", "y"),
        (4, None, "z"),
        (5, None, None),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, component_id string",
        [*rows, (None, "nameless", "")],
    )
    assert Counter(collect_tuples(drop_near_duplicates(docs))) == Counter(rows[2:])


def test_empty_table_has_no_clusters(spark):
    assert jaccard_clusters(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    assert_same_rows(
        queries.similar_documents(spark, sf_dir),
        run_reference_sql("similar_documents", sf_dir),
    )
