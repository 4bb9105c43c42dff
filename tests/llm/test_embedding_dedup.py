"""Test embedding near-duplicate detection against a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from faremill.llm import embedding_dedup, links, queries
from faremill.llm.arrays import RaggedArray
from faremill.session import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import made_up
from tests.llm.brute_force import cluster_all_pairs

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_corpus_duplicates_match_sql(spark, corpus):
    result_df = queries.embedding_duplicates(spark, corpus)
    assert_matches_sql(result_df, corpus, queries.EMBEDDING_DUPLICATES_SQL)


def test_pairs_clusters_and_chains_match_brute_force(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_NODES", 40)
    rng = np.random.default_rng(0)
    center, *seeds = rng.standard_normal((61, 32))
    chain = [rng.standard_normal(32)]
    for _ in range(25):
        chain.append(make_vector_at_cosine(rng, chain[-1], 0.985))
    near_threshold = [
        make_vector_at_cosine(rng, seed, (0.9801, 0.9799)[n % 2]) * 7
        for n, seed in enumerate(seeds)
    ]
    cluster = [make_vector_at_cosine(rng, center, 0.99) for _ in range(120)] + [
        center
    ] * 80
    items = [(vector, 1) for vector in seeds + near_threshold + chain + cluster] + [
        (center, 2),
        (near_threshold[0], 2),
    ]
    items_by_id = dict(zip(rng.permutation(len(items)).tolist(), items, strict=True))

    def is_similar(a: tuple, b: tuple) -> bool:
        return a[1] == b[1] and a[0] @ b[0] >= 0.98 * np.linalg.norm(
            a[0]
        ) * np.linalg.norm(b[0])

    df = create_small_df(
        spark, [(n, v.tolist(), label) for n, (v, label) in items_by_id.items()], SCHEMA
    )
    result_df = embedding_dedup.find_near_duplicates(df, within="label")
    assert_same_rows(result_df, cluster_all_pairs(items_by_id, is_similar))


@pytest.mark.parametrize("schema", [SCHEMA, SCHEMA.replace("double", "float")])
def test_dense_clusters_skip_pairwise_comparison(spark, tile_counts, schema):
    rng = np.random.default_rng(2)
    center = rng.standard_normal(32)
    rows = [
        (n, make_vector_at_cosine(rng, center, 0.997).tolist(), n % 2)
        for n in range(2000)
    ]
    result_df = embedding_dedup.find_near_duplicates(
        create_small_df(spark, rows, schema), within="label"
    )
    assert_same_rows(result_df, [(n, 999, n % 2, n < 2) for n in range(2000)])
    assert tile_counts == [0]


def test_variable_density_cluster_matches_brute_force(spark, tile_counts):
    rng = np.random.default_rng(3)
    center = rng.standard_normal(3)
    vectors = [
        make_vector_at_cosine(rng, center, math.cos(angle))
        for angle in rng.uniform(0, 0.25, 300)
    ]
    vectors_by_id = dict(enumerate(vectors + vectors[:50]))
    df = create_small_df(
        spark, [(n, vector.tolist(), 1) for n, vector in vectors_by_id.items()], SCHEMA
    )
    expected = cluster_all_pairs(vectors_by_id, lambda a, b: a @ b >= 0.98)
    assert_same_rows(embedding_dedup.find_near_duplicates(df), expected)


def test_lsh_collision_rate_matches_target_recall():
    rng = np.random.default_rng(1)
    lsh_tables = embedding_dedup.LSHTables.tuned(10_000, threshold=0.98, recall=0.9)
    pairs = np.array(
        [
            (v, make_vector_at_cosine(rng, v, 0.98))
            for v in rng.standard_normal((2000, 64))
        ]
    )
    packed = RaggedArray.of_lengths(pairs.ravel(), [64] * 4000).to_binary()
    keys = np.array(lsh_tables.keys(packed).to_pylist()).reshape(2000, 2, -1)
    assert (keys[:, 0] == keys[:, 1]).any(axis=1).mean() == pytest.approx(0.9, abs=0.03)
    assert len(np.unique(keys[:, 0])) > 0.98 * keys[:, 0].size
    assert (
        embedding_dedup.LSHTables.tuned(10**10, 0.98, 0.9).projections
        > lsh_tables.projections
    )


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unmatched_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched_rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    df = create_small_df(
        spark,
        [*unmatched_rows, *matched_rows, matched_rows[0], (None, [1.0, 2.0], 1)],
        SCHEMA,
    )
    assert_same_rows(
        embedding_dedup.find_near_duplicates(
            made_up.with_clashing_columns(df), within="label"
        ),
        [(n, 0, n, True) for n, *_ in unmatched_rows]
        + [(n, 2, 30, n == 30) for n, *_ in matched_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_dedup.find_near_duplicates(
            create_small_df(spark, [], SCHEMA)
        ).collect()
        == []
    )
