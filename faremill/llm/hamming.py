"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

The method is that of Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Two codes of ``m`` segments that differ in fewer than ``m * (r + 1)`` bits differ
in at most ``r`` bits of some segment, so probing each segment's table to radius ``r`` finds them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from faremill.llm.arrays import RaggedArray, chunk_slices, concat_ranges, find_runs
from faremill.llm.batches import iter_sorted_groups
from faremill.llm.skew import lookup_join, get_shuffle_partitions, broadcast_if_small
from faremill.session import create_small_df
from faremill.sources.scratch import Workspace, materialize

SEGMENT_BITS = 16
SHARD_CODES = 2**17
BLOCK_QUERIES = 2**14
# Minimum number of index shards and of query blocks, even for small inputs.
MIN_SPLITS = 2
CANDIDATE_BATCH_SIZE = 2**18
HITS_SCHEMA = "query binary, code binary, vec_id long, distance long"


def sign_code(embedding: Column | str) -> Column:
    """Quantize an embedding to a binary code with one bit per element, set where it is positive.

    Returns null for a vector that is null or empty, or contains a null or NaN.
    """
    vectors = col(embedding) if isinstance(embedding, str) else embedding
    return arrow_udf(_compute_sign_codes, "binary")(vectors.cast("array<double>"))


def nearest(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest rows per query: ``query_id``, ``rank``, ``vec_id``, ``distance``.

    Both inputs have ``vec_id`` and a binary ``code``. Codes are hash-partitioned into shards and
    queries into blocks, all of bounded size, and a task probes one shard for one block. After each
    round the top results from all shards are merged. A query is finished once the search radius
    covers its k-th distance; otherwise it continues with that distance as an upper bound.
    Duplicate codes are indexed once and queried once.

    Ties are broken by the smaller id, and a query that is also in ``codes`` matches itself. Only
    codes of equal length are compared, so a query may return fewer than ``k`` rows. Rows and
    queries with a null id, or a null or empty code, are ignored. Duplicate rows count once; an id
    with several codes counts once per code.
    """
    if k < 1:
        raise ValueError("k must be positive")
    with Workspace() as workspace:
        # Only the k smallest ids per code can appear in any query's top k.
        id_rank = row_number().over(Window.partitionBy("code").orderBy("vec_id"))
        code_ids, num_codes = workspace.store_measured(
            _select_valid_codes(codes)
            .withColumn("place", id_rank)
            .filter(col("place") <= k),
            count_if(col("place") == 1),
        )
        valid_queries = workspace.store(
            _select_valid_codes(queries).selectExpr(
                "vec_id AS query_id", "code AS query"
            )
        )
        top_codes = _find_nearest_codes(
            workspace,
            code_ids.filter("place = 1").drop("place"),
            num_codes,
            valid_queries,
            k,
        )
        hits = lookup_join(
            top_codes.drop("vec_id"), code_ids.drop("place"), "code", "query"
        )
        top_hits = workspace.store(_select_top_k(hits, k).drop("code"))
        return materialize(
            lookup_join(valid_queries, top_hits, "query", "query_id").select(
                "query_id", "rank", "vec_id", "distance"
            )
        )


def multi_probe_search(
    codes: np.ndarray, queries: np.ndarray, bounds: np.ndarray, radii: range, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each query's ``k`` nearest codes among those with minimum segment distance in ``radii``.

    Codes and queries are rows of segments, and ties are broken by the lower code index. Codes
    beyond a query's distance bound are excluded. Returns query indices, code indices and distances.
    """
    flip_masks = np.arange(2**SEGMENT_BITS, dtype=np.uint16)
    flip_masks = flip_masks[np.isin(np.bitwise_count(flip_masks), radii)]
    codes, queries = codes.T.copy(), queries.T.copy()
    top_hits = [np.empty((3, 0), np.int64)]
    for segment, (code_keys, query_keys) in enumerate(zip(codes, queries, strict=True)):
        bucket_sizes = np.bincount(code_keys, minlength=2**SEGMENT_BITS)
        table = RaggedArray.of_lengths(
            np.argsort(code_keys, kind="stable"), bucket_sizes
        )
        for query_idx, code_idx in _iter_candidates(table, query_keys, flip_masks):
            segment_distances = np.bitwise_count(
                queries.take(query_idx, axis=1) ^ codes.take(code_idx, axis=1)
            )
            distances = segment_distances.sum(axis=0, dtype=np.int64)
            matches = np.flatnonzero(distances <= bounds.take(query_idx))
            # Emit a code only for its first minimum-distance segment to avoid duplicate hits.
            matches = matches[segment_distances[:, matches].argmin(axis=0) == segment]
            top_hits.append(
                _local_top_k(
                    np.array(
                        [query_idx[matches], code_idx[matches], distances[matches]]
                    ),
                    k,
                )
            )
    return tuple(_local_top_k(np.concatenate(top_hits, axis=1), k))


def _find_nearest_codes(
    workspace: Workspace, index: DataFrame, size: int, queries: DataFrame, k: int
) -> DataFrame:
    """Find the ``k`` nearest distinct codes per distinct ``query`` by expanding the radius."""
    num_shards = max(MIN_SPLITS, -(-size // SHARD_CODES))
    num_segments = ceil(length("query") * 8 / SEGMENT_BITS)
    max_distance = length("query") * 8
    pending = queries.select("query").distinct().withColumn("bound", max_distance)
    num_pending = pending.count()
    results = top_hits = create_small_df(index.sparkSession, [], HITS_SCHEMA)
    for radii in _iter_search_radii():
        if not num_pending:
            break
        num_blocks = max(MIN_SPLITS, -(-num_pending // BLOCK_QUERIES))
        merged = _select_top_k(
            top_hits.unionByName(
                _run_search_round(index, pending, num_shards, num_blocks, radii, k)
            ),
            k,
        )
        merged = workspace.store(merged)
        kth_distances = merged.filter(col("rank") == k).select("query", "distance")
        pending, num_pending = workspace.store_measured(
            pending.join(kth_distances, "query", "left")
            .select("query", coalesce("distance", max_distance).alias("bound"))
            .filter(col("bound") >= num_segments * radii.stop),
            count("*"),
        )
        still_pending = broadcast_if_small(pending)
        results = results.unionByName(
            merged.drop("rank").join(still_pending, "query", "anti")
        )
        top_hits = merged.drop("rank").join(still_pending, "query", "semi")
    return results


def _iter_search_radii() -> Iterator[range]:
    """Iterate over each round's radii. Small radii are cheap; only tiny tables need the largest."""
    bounds = (0, 2, 3, 4, 5, 7, SEGMENT_BITS + 1)
    return map(range, bounds, bounds[1:])


def _run_search_round(
    index: DataFrame,
    pending: DataFrame,
    num_shards: int,
    num_blocks: int,
    radii: range,
    k: int,
) -> DataFrame:
    """Probe every index shard with every block of pending queries at the given radii."""

    def hash_partition_id(num_partitions: int) -> Column:
        return pmod(xxhash64("code"), lit(num_partitions))

    def explode_partition_ids(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1).cast("long")))

    codes = index.withColumn("shard", hash_partition_id(num_shards)).withColumn(
        "block", explode_partition_ids(num_blocks)
    )
    queries = pending.withColumnRenamed("query", "code").withColumn(
        "block", hash_partition_id(num_blocks)
    )
    return (
        codes.unionByName(
            queries.withColumn("shard", explode_partition_ids(num_shards)),
            allowMissingColumns=True,
        )
        .withColumn("tile", concat_ws(" ", "shard", "block", length("code")))
        .drop("shard", "block")
        .repartition(get_shuffle_partitions(index), "tile")
        .sortWithinPartitions("tile", "vec_id")
        .mapInArrow(partial(_search_tiles, radii=radii, k=k), HITS_SCHEMA)
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], radii: range, k: int
) -> Iterator[pa.RecordBatch]:
    for tile in iter_sorted_groups(batches, "tile"):
        # Query rows have a null vec_id, so they sort first.
        queries = tile[: tile["vec_id"].null_count]
        codes = tile[tile["vec_id"].null_count :]
        if len(queries) and len(codes):
            query_idx, code_idx, distances = multi_probe_search(
                _split_into_segments(codes),
                _split_into_segments(queries),
                queries["bound"].to_numpy(),
                radii,
                k,
            )
            yield pa.record_batch(
                {
                    "query": queries["code"].take(query_idx),
                    "code": codes["code"].take(code_idx),
                    "vec_id": codes["vec_id"].take(code_idx),
                    "distance": distances,
                }
            )


def _iter_candidates(
    table: RaggedArray, query_keys: np.ndarray, flip_masks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query and code indices from all probed buckets of one table, in bounded batches."""
    bucket_sizes = table.lengths
    occupied = bucket_sizes > 0
    for query_chunk in chunk_slices(
        np.full(len(query_keys), len(flip_masks)), CANDIDATE_BATCH_SIZE
    ):
        buckets = (query_keys[query_chunk, None] ^ flip_masks).ravel()
        probes = np.flatnonzero(occupied.take(buckets))
        query_idx = query_chunk.start + probes // len(flip_masks)
        buckets = buckets[probes]
        for bucket_chunk in chunk_slices(
            bucket_sizes.take(buckets), CANDIDATE_BATCH_SIZE
        ):
            candidates = table.take(buckets[bucket_chunk])
            yield query_idx[bucket_chunk].repeat(candidates.lengths), candidates.values


def _local_top_k(hits: np.ndarray, k: int) -> np.ndarray:
    """Keep the ``k`` nearest hits per query. Each column of ``hits`` is (query, code, distance)."""
    sort_keys = hits[[0, 2, 1]]
    order = np.argsort(
        np.ravel_multi_index(sort_keys, sort_keys.max(axis=1, initial=0) + 1)
    )
    starts, counts = find_runs(hits[0, order])
    return hits[:, order[concat_ranges(starts, np.minimum(counts, k))]]


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "vec_id"))
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _select_valid_codes(rows: DataFrame) -> DataFrame:
    codes = rows.select(col("vec_id").cast("long").alias("vec_id"), "code")
    return codes.filter(col("vec_id").isNotNull() & (length("code") > 0)).distinct()


def _split_into_segments(rows: pa.RecordBatch) -> np.ndarray:
    code_bytes = RaggedArray.of_binary(rows["code"], np.uint8).values.reshape(
        len(rows), -1
    )
    return np.pad(code_bytes, [(0, 0), (0, code_bytes.shape[1] % 2)]).view(np.uint16)


def _compute_sign_codes(embeddings: pa.Array) -> pa.Array:
    vectors = RaggedArray.of_vectors(embeddings)
    values = vectors.values
    byte_widths = (vectors.lengths + 7) // 8
    bits = np.zeros(8 * byte_widths.sum(), bool)
    bits[concat_ranges(8 * (byte_widths.cumsum() - byte_widths), vectors.lengths)] = (
        values > 0
    )
    is_valid = (byte_widths > 0) & (
        np.bincount(vectors.owners, np.isnan(values), len(vectors)) == 0
    )
    return pc.if_else(
        is_valid,
        RaggedArray.of_lengths(np.packbits(bits), byte_widths).to_binary(),
        None,
    )
