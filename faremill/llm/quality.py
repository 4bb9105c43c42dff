"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, lit, pmod, xxhash64

from faremill.llm import words
from faremill.llm.arrays import RaggedArray, count_pairs, concat_ranges, top_bits
from faremill.llm.batches import (
    VECTOR_BLOCKS_SCHEMA,
    to_sparse_blocks,
    iter_chunks,
    make_chunked_udf,
    iter_sorted_groups,
    sum_sparse_blocks,
)
from faremill.sources.scratch import Workspace

FEATURE_BITS = 20
NGRAM_SIZES = (1, 2)
# Feature layout: these two indices, one repetition feature per n-gram size, then hashed n-grams.
INTERCEPT, DOUBLED_WORDS = 0, 1
RESERVED_SLOTS = 2 + max(NGRAM_SIZES)
THRESHOLD = 0.3
# Learners drop deltas below this fraction of the L1 penalty, which would cancel them anyway.
MIN_GRADIENT = 0.02


class TrainingConfig(NamedTuple):
    """Training hyperparameters. ``max_examples`` caps the number of labelled documents sampled.

    The sample is partitioned across learners, with about ``share`` examples each. In each of
    ``rounds`` rounds, every learner runs full epochs until it has made at least ``share`` updates,
    and the state deltas are then averaged. ``rate`` (alpha) and ``smoothing`` (beta) control the
    per-coordinate learning rate, and ``l1`` and ``l2`` are the regularization strengths.
    """

    max_examples: int = 20_000
    share: int = 2_000
    rounds: int = 3
    rate: float = 4.0
    smoothing: float = 0.3
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)


def train(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Train on ``docs`` and ``labels`` (``doc_id`` and a 0/1 ``label``) and return the weights.

    Samples the labelled documents with the smallest id hashes and uses their full text. Null ids
    and labels are ignored, conflicting labels for an id are averaged, and duplicate ids keep the
    lexicographically greatest text. With no examples, all weights are 0. The result does not
    depend on partitioning.
    """
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("turn", xxhash64("doc_id"))
        .orderBy("turn")
        .limit(training.max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("turn", "label")
        .agg(F.max("text").alias("text"))
    )
    state = np.zeros((2, 2**FEATURE_BITS))
    with Workspace() as workspace:
        examples, num_examples = workspace.store_measured(examples, count("*"))
        num_learners = max(1, math.ceil(num_examples / training.share))
        partitioned = (
            examples.withColumn("learner", pmod("turn", lit(num_learners)).cast("int"))
            .repartitionById(num_learners, "learner")
            .sortWithinPartitions("learner", "turn")
        )
        for _ in range(training.rounds):
            train_fn = partial(
                _train_round, start=state.astype(np.float32), training=training
            )
            delta_sum = sum_sparse_blocks(
                partitioned.mapInArrow(train_fn, VECTOR_BLOCKS_SCHEMA), state.size
            )
            state += delta_sum.reshape(state.shape) / num_learners
    return training.weights(*state).astype(np.float32)


def score(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently on its full text alone, without a shuffle. A null or empty
    text is scored using only the intercept.
    """
    scored = docs.withColumn("score", _make_score_udf(weights)("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score` predicts as 1, unchanged. An untrained model keeps all."""
    return docs.filter(_make_score_udf(weights)("text") >= threshold)


def features(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the indices and values of each text's sparse feature vector.

    Tokenization is case-sensitive and treats a run of punctuation as a word. Repeated n-grams and
    consecutive duplicate words also count towards reserved features, so repetitive text is
    detected even if its words were not seen in training. Values are square roots of frequencies
    relative to the total n-gram count, which normalizes for text length.
    """
    word_hashes = words.hash_words(texts, words.WORDS_AND_PUNCTUATION, lower=False)
    num_rows = len(texts)
    reserved_counts = np.zeros((num_rows, RESERVED_SLOTS))
    totals = np.zeros(num_rows)
    reserved_offsets = np.arange(num_rows + 1) * RESERVED_SLOTS
    index_parts = [
        RaggedArray(np.tile(range(RESERVED_SLOTS), num_rows), reserved_offsets)
    ]
    counts = [reserved_counts.reshape(-1)]
    for size in NGRAM_SIZES:
        ngrams = words.hash_ngrams(word_hashes, size)
        buckets = np.maximum(top_bits(ngrams.values, FEATURE_BITS), RESERVED_SLOTS)
        row_ids, distinct_buckets, bucket_counts = count_pairs(
            ngrams.owners, buckets, FEATURE_BITS
        )
        index_parts.append(RaggedArray.of_owners(distinct_buckets, row_ids, num_rows))
        counts.append(bucket_counts)
        reserved_counts[:, DOUBLED_WORDS + size] = (
            ngrams.lengths - index_parts[-1].lengths
        )
        totals += ngrams.lengths
    row_ids = word_hashes.owners
    is_doubled = (word_hashes.values[1:] == word_hashes.values[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    reserved_counts[:, DOUBLED_WORDS] = np.bincount(
        row_ids[1:][is_doubled], minlength=num_rows
    )
    reserved_counts[:, INTERCEPT] = totals = np.maximum(totals, 1)

    stacked = RaggedArray.stacked(index_parts)
    by_text = np.arange(len(stacked)).reshape(-1, num_rows).T.ravel()
    order = concat_ranges(stacked.offsets[by_text], stacked.lengths[by_text])
    indices = RaggedArray(
        stacked.values[order], sum(part.offsets for part in index_parts)
    )
    values = np.sqrt(np.concatenate(counts)[order] / totals.repeat(indices.lengths))
    return indices, RaggedArray(values, indices.offsets)


def _make_score_udf(weights: np.ndarray) -> Callable[[str], Column]:
    def predict_proba(texts: pa.Array) -> pa.Array:
        indices, values = features(texts)
        margins = np.add.reduceat(
            weights.take(indices.values) * values.values, indices.offsets[:-1]
        )
        return pa.array(0.5 + 0.5 * np.tanh(margins / 2))

    return make_chunked_udf(predict_proba, "double")


def _train_round(
    batches: Iterator[pa.RecordBatch], start: np.ndarray, training: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Train each learner for one round from the shared ``start`` state and yield its delta."""
    for examples in iter_sorted_groups(batches, "learner"):
        indices, values = map(
            RaggedArray.stacked, zip(*map(features, iter_chunks(examples["text"])))
        )
        labels = examples["label"].to_pylist()
        state = start.astype(np.float64)
        for step in range(math.ceil(training.share / len(labels)) * len(labels)):
            row = step % len(labels)
            idx, x = indices[row], values[row]
            z, n = state[0].take(idx), state[1].take(idx)
            weights = training.weights(z, n)
            gradient = (0.5 + 0.5 * math.tanh(weights @ x / 2) - labels[row]) * x
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / training.rate
            state[0][idx], state[1][idx] = z + gradient - sigma * weights, new_n
        state -= start
        state[:, np.abs(state[0]) < MIN_GRADIENT * training.l1] = 0
        yield to_sparse_blocks(state.ravel())
