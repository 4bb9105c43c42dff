"""Jaccard similarity self-join of documents over word shingles, using an LSH forest.

The index is that of Bawa, Condie and Ganesan, "LSH Forest" (2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    md5,
    row_number,
    substring,
    unhex,
    when,
    xxhash64,
)

from faremill.llm import links, words
from faremill.llm.arrays import RaggedArray, mix64, chunk_slices, find_runs
from faremill.llm.batches import CHUNK_BYTES, make_chunked_udf, make_struct_array
from faremill.llm.skew import (
    left_join_results,
    lookup_join,
    broadcast_if_small,
    temp_column_name,
)
from faremill.sources.scratch import Workspace

# Each MinHash is truncated to a digit of this many bytes. A label is a tree index plus its digits.
DIGIT_BYTES = 2
MAX_DEPTH = 12
# Shingles shared by at least this fraction of a tile's pairs are counted by dense matrix product.
DENSE_FRACTION = 1 / 256
MAX_CELLS_PER_BATCH = 2**21


class LSHForest(NamedTuple):
    """Similarity and recall settings for the LSH forest.

    Texts are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``threshold``. In each of the ``trees``, a text's prefix is shortened until a pair
    exactly at the threshold would be found with probability ``target_recall``. If that would put
    it in a subtree of more than ``crowd`` texts, shortening stops early, but never before reaching
    ``crowded_recall``. Recall is higher for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 24
    target_recall: float = 0.99999
    crowded_recall: float = 0.999
    crowd: int = 16

    def recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold collides at ``depth`` in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def measure(self) -> links.SimilarityMeasure:
        """Build the Jaccard similarity measure; Jaccard distance (1 - similarity) is the metric."""
        half_distance_threshold = (1 + self.threshold) / 2
        return links.SimilarityMeasure(
            similar_sets, majority_shingles, self.threshold, half_distance_threshold
        )

    def depths(self) -> list[int]:
        """Return the prefix lengths allowed for bucketing, longest first."""
        if not (
            0 < self.threshold <= 1 and 0 < self.trees <= 256 and self.shingle_words > 0
        ):
            raise ValueError(
                "need a threshold in (0, 1], 1 to 256 trees and a word per shingle"
            )
        depths = []
        for depth in range(MAX_DEPTH, 0, -1):
            if self.recall(depth) >= min(self.crowded_recall, self.target_recall):
                depths.append(depth)
            if self.recall(depth) >= self.target_recall:
                return depths
        raise ValueError("the target recall needs more trees at this threshold")


def find_duplicate_clusters(
    docs: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``class_id``, ``n_links`` and ``kept``.

    ``n_links`` counts the other documents linked to it, ``class_id`` is the smallest id in its
    connected component, and ``kept`` marks the document with that id. Every link is verified on
    the 64-bit hashes of all shingles, the threshold is inclusive, and candidates per document are
    not capped. Exact duplicates are indexed once; see :mod:`faremill.llm.links` for how large
    buckets are handled.

    Text is lowercased and split on whitespace. A text with fewer words than the shingle size forms
    one shingle, and a null or blank text is never linked. Rows with a null id are dropped. Rows
    are deduplicated by id, keeping the text with the largest MD5.
    """
    depths = forest.depths()
    sketch_udf = make_chunked_udf(
        partial(sketches, size=forest.shingle_words, digits=forest.trees * depths[0]),
        "signature binary, bytes long",
    )
    shingles_udf = make_chunked_udf(
        lambda t: hash_shingles(t, forest.shingle_words).to_binary(), "binary"
    )
    texts = docs.select(
        col("doc_id").alias("id"), _text_digest().alias("digest"), "text"
    )
    signatures = texts.select(
        "id", "digest", sketch_udf("text").alias("sketch")
    ).select(
        "id", when(col("sketch.bytes") > 0, col("digest")).alias("digest"), "sketch.*"
    )
    with Workspace() as workspace:
        members, nodes = links.group_exact_duplicates(workspace, signatures)
        buckets = assign_prefix_buckets(workspace, nodes, forest)
        candidates = workspace.store(
            nodes.select("node", "digest").join(buckets, "node", "semi")
        )
        shingle_sets = workspace.store(
            texts.withColumnRenamed("id", "node")
            .join(broadcast_if_small(candidates), ["node", "digest"])
            .dropDuplicates(["node"])
            .select(
                "node", shingles_udf("text").alias("payload"), lit("").alias("scope")
            )
        )
        prunable_nodes = broadcast_if_small(
            workspace.store(find_prunable_nodes(shingle_sets, forest.threshold))
        )
        buckets = buckets.join(prunable_nodes, "node", "anti")
        clusters = links.verify_and_cluster(
            workspace, members, nodes, buckets, shingle_sets, forest.measure()
        )
    return clusters.selectExpr(
        "id AS doc_id", "root AS class_id", "n_links", "id = root AS kept"
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return one unmodified input row for each id that :func:`find_duplicate_clusters` keeps.

    Rows with a null id are not compared and are always retained.
    """
    keep_col = temp_column_name()
    row_num_col = temp_column_name()
    duplicates = broadcast_if_small(
        find_duplicate_clusters(docs, forest).filter("NOT kept").select("doc_id")
    )
    flagged = left_join_results(
        docs,
        duplicates,
        {"doc_id": col("doc_id")},
        lambda duplicate: {keep_col: duplicate.isNull()},
    )
    row_num = row_number().over(
        Window.partitionBy("doc_id").orderBy(_text_digest().desc())
    )
    return (
        flagged.filter(col(keep_col) & col("doc_id").isNotNull())
        .withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .drop(keep_col, row_num_col)
        .union(docs.filter(col("doc_id").isNull()))
    )


def assign_prefix_buckets(
    workspace: Workspace, nodes: DataFrame, forest: LSHForest
) -> DataFrame:
    """Assign each ``node`` a prefix ``bucket`` in every tree where it collides with another node.

    Sorted by label, a tree is a trie whose subtrees are contiguous rows, and a row's longest prefix
    match is with an adjacent row. Rows with no match at the shortest prefix are dropped up front.
    The remaining prefixes are shortened as far as the sizes of their parent subtrees allow.
    """
    depths = forest.depths()
    bytes_per_tree = DIGIT_BYTES * depths[0]
    labels = (
        concat(
            lit(bytes([tree])),
            substring("signature", 1 + tree * bytes_per_tree, bytes_per_tree),
        )
        for tree in range(forest.trees)
    )
    entries = nodes.select(explode(array(*labels)).alias("label"), "node")
    matched = workspace.store(
        links.drop_singleton_keys(entries, "label", 1 + DIGIT_BYTES * depths[-1])
    )

    def hash_prefix(depth: int) -> Column:
        return xxhash64(substring("label", 1, 1 + DIGIT_BYTES * depth))

    bucketed = matched.withColumn("bucket", hash_prefix(depths[0]))
    if parent_depths := depths[1:]:
        oversized_subtrees = workspace.store(
            matched.select(
                explode(array(*map(hash_prefix, parent_depths))).alias("subtree")
            )
            .groupBy("subtree")
            .count()
            .filter(col("count") > forest.crowd)
        )
    for depth in parent_depths:
        with_parent = bucketed.withColumn("subtree", hash_prefix(depth))
        with_parent = lookup_join(
            with_parent, oversized_subtrees, "subtree", "node", "left"
        )
        bucketed = with_parent.selectExpr(
            "label", "node", "IF(count IS NULL, subtree, bucket) AS bucket"
        )
    return workspace.store(bucketed.drop("label"))


def find_prunable_nodes(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Find nodes that cannot reach the threshold because too many of their shingles are unshared.

    This prunes large buckets of texts that share only a single passage, in linear time and before
    any pairwise comparison.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(
                pc.binary_length(batch["payload"]).to_numpy(), CHUNK_BYTES
            ):
                shingles = RaggedArray.of_binary(batch["payload"][chunk], np.int64)
                nodes = batch["node"][chunk].take(shingles.owners)
                yield pa.record_batch({"shingle": shingles.values, "node": nodes})

    unshared_counts = (
        shingle_sets.mapInArrow(explode_shingles, "shingle long, node long")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    sizes = shingle_sets.selectExpr("node", "length(payload) DIV 8 AS size")
    return (
        unshared_counts.join(sizes, "node")
        .filter(expr("(size - count) / size") < threshold)
        .select("node")
    )


def hash_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text."""
    ngrams = words.hash_ngrams(words.hash_words(texts, words.SPLIT_ON_WHITESPACE), size)
    sorted_hashes = (np.sort(ngrams[row]) for row in range(len(ngrams)))
    distinct = [hashes[find_runs(hashes)[0]] for hashes in sorted_hashes]
    return RaggedArray.of_lengths(
        np.concatenate(distinct), [len(hashes) for hashes in distinct]
    )


def similar_sets(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    """Return a pairwise mask of Jaccard similarity >= ``threshold`` for two shingle set columns."""
    left_sets = RaggedArray.of_binary(left, np.uint64)
    right_sets = RaggedArray.of_binary(right, np.uint64)
    overlap = _count_intersections(left_sets, right_sets)
    return (
        overlap / (left_sets.lengths[:, None] + right_sets.lengths - overlap)
        >= threshold
    )


def majority_shingles(shingle_sets: pa.Array) -> bytes:
    """Return the serialized set of shingles that appear in more than half of the input sets."""
    shingles, counts = np.unique(
        RaggedArray.of_binary(shingle_sets, np.uint64).values, return_counts=True
    )
    return shingles[2 * counts > len(shingle_sets)].tobytes()


def _text_digest() -> Column:
    return unhex(md5("text"))


def sketches(texts: pa.Array, size: int, digits: int) -> pa.StructArray:
    """Compute each text's MinHash signature and the size of its shingle hashes in bytes."""
    ngrams = words.hash_ngrams(words.hash_words(texts, words.SPLIT_ON_WHITESPACE), size)
    nonempty_rows = np.flatnonzero(ngrams.lengths)
    starts = ngrams.offsets[nonempty_rows]
    # Multiplying by an odd number permutes the odd 32-bit numbers.
    values = ngrams.values.astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, digits + 1)).astype(np.uint32) | 1
    minhashes = np.empty((digits, len(nonempty_rows)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers, minhashes, strict=True):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts, out=row
        )
    signatures = mix64(minhashes.T.ravel()).astype(f"u{DIGIT_BYTES}")
    return make_struct_array(
        signature=RaggedArray.of_lengths(
            signatures, (ngrams.lengths > 0) * digits
        ).to_binary(),
        bytes=ngrams.lengths * ngrams.values.itemsize,
    )


def _count_intersections(left_sets: RaggedArray, right_sets: RaggedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between ``left_sets`` and ``right_sets``."""
    (left_values, left_postings), (right_values, right_postings) = (
        _build_inverted_index(left_sets),
        _build_inverted_index(right_sets),
    )
    _, left_idx, right_idx = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    left = left_postings.take(left_idx)
    right = right_postings.take(right_idx)
    pair_counts = left.lengths * right.lengths
    overlap = np.zeros((len(left_sets), len(right_sets)))
    is_dense = pair_counts >= DENSE_FRACTION * overlap.size

    dense_idx = np.flatnonzero(is_dense)
    for chunk in chunk_slices(
        np.full(len(dense_idx), sum(overlap.shape)), MAX_CELLS_PER_BATCH
    ):
        sides = zip(
            (left.take(dense_idx[chunk]), right.take(dense_idx[chunk])),
            overlap.shape,
            strict=True,
        )
        left_matrix, right_matrix = (_build_incidence_matrix(*side) for side in sides)
        overlap += left_matrix.T @ right_matrix

    sparse_idx = np.flatnonzero(~is_dense)
    for chunk in chunk_slices(pair_counts[sparse_idx], MAX_CELLS_PER_BATCH):
        left_ids = left.take(sparse_idx[chunk])
        right_ids = right.take(sparse_idx[chunk].repeat(left_ids.lengths))
        flat_idx = (
            left_ids.values.repeat(right_ids.lengths) * len(right_sets)
            + right_ids.values
        )
        overlap += np.bincount(flat_idx, minlength=overlap.size).reshape(overlap.shape)
    return overlap


def _build_inverted_index(sets: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct values and, for each, a posting list of the sets that contain it."""
    order = np.argsort(sets.values)
    starts, counts = find_runs(sets.values[order])
    return sets.values[order[starts]], RaggedArray.of_lengths(
        sets.owners[order], counts
    )


def _build_incidence_matrix(postings: RaggedArray, num_sets: int) -> np.ndarray:
    matrix = np.zeros((len(postings), num_sets), np.float32)
    matrix[postings.owners, postings.values] = 1
    return matrix
