"""Test the shared array, word, batch and skew helpers against pure-Python equivalents."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from faremill.llm import batches, components, skew, words
from faremill.llm.arrays import count_pairs, chunk_slices
from faremill.session import create_small_df
from faremill.sources.scratch import Workspace, materialize
from tests.compare import assert_same_rows
from tests.llm.brute_force import connected_components
from tests.llm.made_up import TEXTS_STRATEGY

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(texts=TEXTS_STRATEGY, size=st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, size):
    shingles, hashes = [], []
    # Hashes must not depend on a text's position or on the other texts in the batch.
    for batch in (texts, texts[::-1] + ["more words"]):
        ngram_hashes = words.hash_ngrams(
            words.hash_words(pa.array(batch), words.SPLIT_ON_WHITESPACE), size
        )
        for i, text in enumerate(batch):
            tokens = text.lower().split()
            starts = range(max(len(tokens) - size + 1, bool(tokens)))
            shingles += [tuple(tokens[start : start + size]) for start in starts]
            hashes += ngram_hashes[i].tolist()
    assert (
        len(set(shingles))
        == len(set(hashes))
        == len(set(zip(shingles, hashes, strict=True)))
    )


def test_lowercasing_matches_python_for_all_characters():
    texts = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x110000))
    ]
    for batch in (
        texts,
        ["ΟΔΟΣ ΣΟΦΙΑΣ.", "A.Σ", "İSTANBUL É"],
        ["ÀB", "Ÿ"],
        ["Ⱥ"],
        ["Plain", ""],
    ):
        lowercased = words.to_code_points(pa.array(batch), lower=True)
        assert (
            "".join(map(chr, lowercased.values.tolist()))
            == f" {'  '.join(batch).lower()} "
        )
        assert lowercased.lengths.tolist() == [len(text.lower()) + 2 for text in batch]


def test_hash_words_reuses_cached_lookup_tables(monkeypatch):
    texts = pa.array(["Größe 🙂 matters"])
    expected = words.hash_words(texts, words.WORDS_ONLY)
    monkeypatch.setattr(words, "_powers", None)
    monkeypatch.setattr(np.strings, "isalpha", None)
    assert (
        words.hash_words(texts, words.WORDS_ONLY).values.tolist()
        == expected.values.tolist()
    )


@HYPOTHESIS_SETTINGS
@given(pairs=st.lists(st.tuples(st.integers(0, 5), st.sampled_from([0, 7, 2**30 - 1]))))
def test_count_pairs_matches_counter_within_and_beyond_32_bits(pairs):
    row_indices, values, counts = count_pairs(
        *np.array(pairs, np.int64).reshape(-1, 2).T, 30
    )
    actual = zip(zip(row_indices, values, strict=True), counts, strict=True)
    assert list(actual) == sorted(Counter(pairs).items())


@HYPOTHESIS_SETTINGS
@given(sizes=st.lists(st.integers(0, 30)))
def test_chunk_slices_cover_input_within_size_limit(sizes):
    chunks = [sizes[chunk_slice] for chunk_slice in chunk_slices(np.array(sizes), 20)]
    assert sum(chunks, []) == sizes
    assert all(sum(chunk) <= 20 or len(chunk) == 1 for chunk in chunks)


@HYPOTHESIS_SETTINGS
@given(keys=st.lists(st.integers(0, 5)).map(sorted), step=st.integers(1, 4))
def test_sorted_groups_are_not_split_at_batch_boundaries(keys, step):
    record_batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(step)
    groups = [
        group["key"].to_pylist()
        for group in batches.iter_sorted_groups(record_batches, "key")
    ]
    assert groups == [list(group) for _, group in groupby(keys)]


def test_sparse_block_sum_matches_dense_sum(spark):
    vectors = np.random.default_rng(0).integers(-1, 2, (3, 40_000))
    blocks = pa.Table.from_batches(
        [batches.to_sparse_blocks(vector) for vector in vectors]
    )
    total = batches.sum_sparse_blocks(spark.createDataFrame(blocks), 40_000)
    assert (total == vectors.sum(axis=0)).all()


def test_non_broadcast_lookup_join_spreads_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(4000).selectExpr(
        "id", "IF(id % 4 > 0, 0, nullif(id, 8)) AS key"
    )
    lookup_df = materialize(
        spark.range(0, 4000, 8).selectExpr("id AS key", "-id AS value")
    )
    for how in ("inner", "left"):
        joined_df = skew.lookup_join(skewed_df, lookup_df, "key", "id", how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("value")).collect()
    )
    assert max(count for _, count in partition_counts) < 3000 / 2


def test_row_numbering_spreads_hot_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(8000).selectExpr("IF(id < 6000, 0, id DIV 2) AS key")
    numbered_df = skew.join_with_row_number(
        skewed_df, materialize(skewed_df.groupBy("key").count()), ["key"], 6000
    )
    expected = [(0, n) if n < 6000 else divmod(n, 2) for n in range(8000)]
    actual = numbered_df.select("key", "repeat", spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], expected)
    assert (
        max(
            Counter(partition_id for key, _, partition_id in actual if not key).values()
        )
        < 6000 * 0.6
    )


def test_prefix_sum_accumulates_across_range_partitions(spark, as_if_huge):
    df = spark.range(500).selectExpr("id % 2 AS major", "id", "id % 7 AS amount")
    ordered_rows = sorted(df.collect())
    prefix_sums = accumulate((row.amount for row in ordered_rows), initial=0)
    with Workspace() as workspace:
        result_df = skew.with_prefix_sum(workspace, df, ["major", "id"], "amount")
        assert_same_rows(
            result_df, [(*row, total) for row, total in zip(ordered_rows, prefix_sums)]
        )


def test_connected_components_handle_long_paths_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 160), 60)
    star_edges = [(300, leaf) for leaf in range(200, 260)]
    edges = [
        *pairwise(range(40)),
        *pairwise(shuffled_nodes),
        *star_edges,
        *pairwise([70, 71, 72, 70]),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    edges_df = create_small_df(
        spark, [(max(e), min(e)) for e in edges * 2], "node long, parent long"
    )
    with Workspace() as workspace:
        roots_df = components.find_connected_components(workspace, edges_df)
        assert_same_rows(
            roots_df, [pair for pair in expected.items() if pair[0] != pair[1]]
        )
    local_roots = components.find_local_components(301, *np.array(edges).T)
    assert all(local_roots[node] == root for node, root in expected.items())
