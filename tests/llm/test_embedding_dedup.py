import math

import numpy as np
from pyspark.sql import functions as F

from holdfast.llm import queries
from holdfast.llm.embedding_dedup import ForestConfig, cluster_embeddings
from tests.llm.corpus import brute_force_components
from tests.support import make_df, collect_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Rotate each unit vector in a random direction to exactly the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_recalls_pairs_at_threshold_and_rejects_pairs_below_it(spark):
    rng = np.random.default_rng(0)
    originals = l2_normalize(rng.standard_normal((2000, 48)))
    vectors = np.vstack(
        [
            originals,
            rotate_to_cosine(originals[:1500], 0.9001, rng),
            rotate_to_cosine(originals[1500:], 0.8999, rng),
        ]
    )
    embeddings = make_df(
        spark,
        VECTORS_SCHEMA,
        enumerate((vectors * rng.uniform(0.1, 9, (4000, 1))).tolist()),
    )
    rotated_rows = sorted(
        collect_tuples(cluster_embeddings(embeddings, ForestConfig(leaf_size=32)))
    )[2000:]
    assert all(
        row[1:] in ((1, row[0] - 2000, False), (0, row[0], True))
        for row in rotated_rows
    )
    assert sum(row[1] for row in rotated_rows[:1500]) >= 0.98 * 1500 and not any(
        row[1] for row in rotated_rows[1500:]
    )


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((300, 24)))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 22))])
    vectors = rng.permutation(
        np.vstack(
            [
                originals,
                originals[[0] * 200],
                rotate_to_cosine(originals[[0] * 200], 0.99, rng),
                chain,
            ]
        )
    )
    links = np.argwhere(np.triu(vectors @ vectors.T >= 0.9, 1)).tolist()
    config = ForestConfig(recall=0.9999, leaf_size=40, part_size=50)
    clusters = cluster_embeddings(
        make_df(spark, VECTORS_SCHEMA, enumerate(vectors.tolist())), config
    )
    expected = brute_force_components(range(len(vectors)), links)
    assert (
        sorted(collect_tuples(clusters, "vec_id", "n_links", "component_id"))
        == expected
    )


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
    ]
    embeddings = make_df(
        spark,
        VECTORS_SCHEMA,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 1.0])],
    )
    clusters = cluster_embeddings(
        embeddings.withColumns(dict.fromkeys(["node", "kept", "leaves"], F.lit("x")))
    )
    assert sorted(collect_tuples(clusters)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        (20, 2, 20, True),
        *[(21, 2, 20, False)] * 2,
        (22, 0, 22, True),
    ]
    assert cluster_embeddings(embeddings.limit(0)).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    ids, vectors = zip(
        *collect_tuples(
            queries.read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    links = np.argwhere(
        np.triu(
            l2_normalize(np.array(vectors)) @ l2_normalize(np.array(vectors)).T >= 0.9,
            1,
        )
    ).tolist()
    clusters = queries.similar_embeddings(spark, sf_dir)
    assert sorted(
        collect_tuples(clusters, "vec_id", "n_links", "component_id")
    ) == brute_force_components(ids, links)
