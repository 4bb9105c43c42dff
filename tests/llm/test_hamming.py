"""Test multi-index hashing against a brute-force Hamming nearest-neighbor search."""

from __future__ import annotations

import math
import random

import numpy as np

from faremill.llm import hamming, queries
from faremill.session import create_small_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import made_up


def assert_exact_neighbors(
    spark, rows: list[tuple], query_rows: list[tuple], k: int
) -> None:
    def get_valid_pairs(pairs: list[tuple]) -> set[tuple]:
        return {(vec_id, code) for vec_id, code in pairs if vec_id is not None and code}

    expected = []
    for query_id, query in get_valid_pairs(query_rows):
        distances = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), vec_id)
            for vec_id, code in get_valid_pairs(rows)
            if len(code) == len(query)
        )
        expected += [
            (query_id, rank, vec_id, d)
            for rank, (d, vec_id) in enumerate(distances[:k], 1)
        ]
    dfs = (
        create_small_df(spark, pairs, "vec_id long, code binary")
        for pairs in (rows, query_rows)
    )
    assert_same_rows(
        hamming.nearest(*map(made_up.with_clashing_columns, dfs), k), expected
    )


def test_corpus_neighbors_match_sql(spark, corpus):
    result_df = queries.hamming_neighbours(spark, corpus)
    assert_matches_sql(result_df, corpus, queries.HAMMING_NEIGHBOURS_SQL)


def test_handles_clusters_ties_and_duplicates_across_shards(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(hamming, "SHARD_CODES", 200)
    monkeypatch.setattr(hamming, "BLOCK_QUERIES", 30)
    rng = random.Random(0)
    center = rng.getrandbits(48)
    neighbors = [
        center ^ sum(1 << bit for bit in rng.sample(range(48), n % 9))
        for n in range(300)
    ]
    values = neighbors + [center] * 400 + [rng.getrandbits(48) for _ in range(500)]
    rows = [
        (n, value.to_bytes(6))
        for n, value in enumerate(rng.sample(values, len(values)))
    ]
    assert_exact_neighbors(spark, rows, rows[::10], k=7)


def test_handles_few_rows_mixed_lengths_nulls_and_duplicates(spark):
    rows = [
        (1, b"\0\0"),
        (1, b"\0\0"),
        (2, b"\xff\xff"),
        (3, b"abc"),
        (3, b"abd"),
        (4, b"a"),
    ]
    invalid_rows = [(5, None), (6, b""), (None, b"\0\0")]
    assert_exact_neighbors(
        spark, rows + invalid_rows, rows + invalid_rows + [(9, b"no such length")], k=3
    )


def test_empty_input_returns_no_rows(spark):
    assert_exact_neighbors(spark, [(1, b"ab")], [], k=1)
    assert_exact_neighbors(spark, [], [(1, b"ab")], k=1)


def test_increasing_search_radius_finds_each_code_exactly_once():
    codes = np.random.default_rng(0).integers(0, 2**16, (300, 3), np.uint16)
    min_substring_distances = np.bitwise_count(codes ^ codes[0]).min(axis=1)
    for radius in range(17):
        _, hits, _ = hamming.multi_probe_search(
            codes, codes[:1], np.array([48]), range(radius, radius + 1), 300
        )
        assert (
            sorted(hits) == np.flatnonzero(min_substring_distances == radius).tolist()
        )


def test_sign_code_packs_bits_and_returns_null_for_invalid_vectors(spark):
    cases = [([1.0, -1.0, 0.0, math.inf], b"\x90"), ([0.5] * 9, b"\xff\x80")]
    cases += [(vector, None) for vector in (None, [], [1.0, None], [math.nan])]
    df = create_small_df(spark, cases, "embedding array<float>, expected binary")
    rows = df.withColumn("code", hamming.sign_code("embedding")).collect()
    assert [row.code for row in rows] == [row.expected for row in rows]
