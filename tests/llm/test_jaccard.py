"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from faremill.llm import jaccard, links, queries
from faremill.llm.arrays import RaggedArray
from faremill.session import create_small_df
from faremill.sources.scratch import Workspace
from tests.compare import assert_same_rows
from tests.llm import made_up
from tests.llm.brute_force import cluster_by_jaccard

COLUMNS = ("doc_id", "n_links", "class_id", "kept")


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def assert_matches_all_pairs(spark, texts: list[str]) -> None:
    clusters_df = jaccard.find_duplicate_clusters(made_up.documents(spark, texts))
    assert_same_rows(
        clusters_df.select(*COLUMNS), cluster_by_jaccard(dict(enumerate(texts)))
    )


def test_corpus_clusters_match_brute_force(spark, corpus, corpus_texts):
    clusters_df = queries.jaccard_classes(spark, corpus)
    assert_same_rows(clusters_df.select(*COLUMNS), cluster_by_jaccard(corpus_texts))


def test_matches_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        words = [f"{pair_id}x{n}" for n in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair_id % 2]).upper()]
    assert_matches_all_pairs(spark, texts)


def test_handles_clusters_and_chains_across_blocks(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(links, "BLOCK_NODES", 40)
    rng = random.Random(0)
    base = made_up.words(rng, 150)
    chain = [made_up.words(rng, 150)]
    for _ in range(30):
        chain.append(replace_random_words(rng, chain[-1], 2))
    cluster = [replace_random_words(rng, base, rng.randint(1, 3)) for _ in range(150)]
    texts = [" ".join(words) for words in cluster + chain + [base] * 100 + cluster[:20]]
    assert_matches_all_pairs(spark, rng.sample(texts, len(texts)))


def test_texts_sharing_only_a_passage_are_not_compared(spark, monkeypatch):
    rng = random.Random(1)
    compared_nodes = []
    original_plan_tiles = links.plan_tiles
    passage = made_up.generate_text(rng, 100)
    texts = [f"{passage} {made_up.generate_text(rng, 40)}" for _ in range(200)]

    def plan_tiles_spy(*args):
        assignments_df, tiles_df = original_plan_tiles(*args)
        compared_nodes.extend(row.node for row in assignments_df.collect())
        return assignments_df, tiles_df

    monkeypatch.setattr(links, "plan_tiles", plan_tiles_spy)
    assert_matches_all_pairs(spark, [*texts, texts[7] + " more"])
    assert sorted(compared_nodes) == [7, 200]


def test_minhash_match_rate_approximates_jaccard_similarity():
    word_lists = [[f"{pair_id}x{n}" for n in range(104)] for pair_id in range(400)]
    texts = [" ".join(words[:count]) for words in word_lists for count in (104, 84)]
    signatures = jaccard.sketches(pa.array(texts), 5, 144).field("signature")
    minhashes = RaggedArray.of_binary(signatures, "u2").values.reshape(400, 2, 24, 6)
    matches = minhashes[:, 0] == minhashes[:, 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.all(axis=2).mean() == pytest.approx(0.8**6, abs=0.02)


def test_prefixes_shorten_until_target_recall_or_bucket_size_limit(spark):
    forest = jaccard.LSHForest(trees=1, target_recall=0.6, crowded_recall=0.4, crowd=3)
    assert forest.depths() == [4, 3, 2]
    signatures = [
        "aabb",
        "aacc",
        "ddee",
        "ddef",
        "ddgg",
        "ddhh",
        "iiii",
        "iiii",
        "iiij",
        "iiik",
    ]
    rows = [
        (node, signature.encode("utf-16-le"))
        for node, signature in enumerate(signatures)
    ]
    nodes_df = create_small_df(spark, rows, "node long, signature binary")
    with Workspace() as workspace:
        buckets = (
            jaccard.assign_prefix_buckets(workspace, nodes_df, forest)
            .toPandas()
            .groupby("bucket")
            .node
        )
    assert sorted(sorted(b) for _, b in buckets if len(b) > 1) == [
        [0, 1],
        [2, 3],
        [6, 7],
    ]


def test_unreachable_recall_raises_value_error():
    with pytest.raises(ValueError, match="more trees"):
        jaccard.LSHForest(threshold=0.1, trees=2).depths()


def test_drop_near_duplicates_handles_edge_case_rows(spark, odd_docs):
    originals = dict(made_up.make_edge_case_rows())
    duplicates = [
        (200, originals[100]),
        (201, originals[50] + " more"),
        (202, ""),
        (203, "X"),
    ]
    docs_df = odd_docs.union(
        made_up.with_clashing_columns(made_up.create_documents_df(spark, duplicates))
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_ids = [doc_id for doc_id in originals if doc_id is not None] + [
        None,
        None,
        202,
    ]
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in expected_ids],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert jaccard.find_duplicate_clusters(no_docs).collect() == []


def test_dense_cluster_skips_pairwise_comparison(spark, tile_counts):
    base = [f"word{n}" for n in range(120)]
    texts = [
        " ".join([*base[: n % 120], f"own{n}", *base[n % 120 + 1 :]])
        for n in range(1000)
    ]
    clusters_df = jaccard.find_duplicate_clusters(
        made_up.documents(spark, texts + texts[:100])
    )
    assert_same_rows(clusters_df, [(n, 0, 1099, n == 0) for n in range(1100)])
    assert tile_counts == [0]
