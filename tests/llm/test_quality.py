"""Tests for the quality classifier's held-out accuracy and its FTRL-Proximal updates."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from faremill.llm import quality, queries
from faremill.session import create_small_df
from tests.llm import made_up

FAST_TRAINING = quality.TrainingConfig(share=200, rounds=1)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id long, label int")


def test_classifies_held_out_documents_accurately(spark, corpus):
    scores = queries.quality_scores(spark, corpus)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    rows = scores.join(
        queries.read_quality_labels(spark, corpus), "doc_id", "left"
    ).toPandas()
    assert rows.score.between(0, 1).all()
    assert (rows.predicted == (rows.score >= 0.3)).all()
    positive_rate = rows[rows.held_out].groupby("label").predicted.mean()
    assert positive_rate[1] >= 0.99
    assert positive_rate[0] <= 0.2


def test_single_learner_matches_reference_ftrl_updates(spark):
    rng = random.Random(0)
    texts = [
        made_up.generate_text(rng, 30).replace(" ", " ### " if n % 2 else " ")
        for n in range(10)
    ]
    docs = made_up.documents(spark, texts)
    labels = [(n, 1 - n % 2) for n in range(10)]
    config = quality.TrainingConfig(share=10, rounds=1)
    training_order = [row.doc_id for row in docs.orderBy(xxhash64("doc_id")).collect()]

    z, n = defaultdict(float), defaultdict(float)

    def weight(i: int) -> float:
        denominator = (config.smoothing + math.sqrt(n[i])) / config.rate + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else (math.copysign(config.l1, z[i]) - z[i]) / denominator
        )

    for doc_id in training_order:
        indices, values = quality.features(pa.array([texts[doc_id]]))
        vector = dict(zip(indices[0], values[0], strict=True))
        probability = 1 / (1 + math.exp(-sum(weight(i) * x for i, x in vector.items())))
        for i, x in vector.items():
            gradient = (probability - labels[doc_id][1]) * x
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.rate
            z[i], n[i] = z[i] + gradient - sigma * weight(i), n[i] + gradient**2

    weights = quality.train(docs, create_labels_df(spark, labels), config)
    assert np.count_nonzero(weights) == sum(weight(i) != 0 for i in z) > 0
    assert [weights[i] for i in z] == pytest.approx([weight(i) for i in z], rel=1e-5)


def test_distributed_training_is_independent_of_partitioning(spark, corpus):
    docs = queries.read_table(spark, corpus, "documents")
    labels = queries.read_quality_labels(spark, corpus)
    config = quality.TrainingConfig(max_examples=300, share=100, rounds=2)
    weights = quality.train(docs, labels, config)
    repartitioned_weights = quality.train(
        docs.repartition(5), labels.repartition(3), config
    )
    assert weights.any()
    assert np.allclose(weights, repartitioned_weights, atol=1e-6)


def test_rejects_long_document_with_low_quality_tail(spark):
    rng = random.Random(1)
    texts = [
        made_up.generate_text(rng, 50).replace(" ", " $$$ " if n % 2 else " ")
        for n in range(40)
    ]
    labels = create_labels_df(spark, [(n, 1 - n % 2) for n in range(40)])
    weights = quality.train(made_up.documents(spark, texts), labels, FAST_TRAINING)
    clean_prefix = made_up.generate_text(rng, 2000)
    noisy_text = clean_prefix + made_up.generate_text(rng, 60_000).replace(" ", " $$$ ")
    filtered_df = quality.filter_by_quality(
        made_up.documents(spark, [texts[0], noisy_text]), weights
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (0, 0),
        (1, 0),
        (50, 1),
        (100, 1),
        (100, 0),
        (101, 1),
        (4, None),
        (None, 1),
        (77, 1),
    ]
    weights = quality.train(odd_docs, create_labels_df(spark, labels), FAST_TRAINING)
    rows = quality.score(odd_docs, weights).collect()
    assert len(rows) == len(made_up.make_edge_case_rows())
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in rows)
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    filtered_rows = quality.filter_by_quality(odd_docs, weights).collect()
    assert len(filtered_rows) == sum(row.predicted for row in rows)
    assert all(row.score == "mine" for row in filtered_rows)


def test_empty_training_set_rejects_no_documents(spark, odd_docs, no_docs):
    weights = quality.train(no_docs, create_labels_df(spark, [(1, 0)]), FAST_TRAINING)
    assert quality.score(no_docs, weights).collect() == []
    assert {row.score for row in quality.score(odd_docs, weights).collect()} == {0.5}
