"""Verify hash bucket candidates exactly and cluster the links, without materializing candidate pairs.

Exact duplicates are first collapsed into one *node*. Nodes that share buckets are grouped into
*blocks* of bounded size. Each pair of blocks that share a bucket forms a *tile*, which one task
compares as a matrix. A pair of nodes belongs to at most one tile, however many buckets it shares,
and a tile emits only a link count and one spanning edge per node.

In a large group of near-duplicates, the nodes within half the link distance of the centre form its
*core*. By the triangle inequality they are all linked to each other, so one comparison per node
gives their exact link counts. Only pairs with a node outside the core need tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    first,
    greatest,
    least,
    lit,
    md5,
    nullif,
    pmod,
    struct,
    xxhash64,
)

from faremill.llm.batches import iter_sorted_groups
from faremill.llm.components import find_connected_components, find_local_components
from faremill.llm.skew import lookup_join, get_shuffle_partitions, broadcast_if_small
from faremill.sources.scratch import Workspace, materialize

BLOCK_NODES = 512
BLOCK_BYTES = 2**22
NO_CORE = ""
# Added to the core similarity threshold so that rounding errors cannot cause false positives.
CORE_MARGIN = 1e-9


class SimilarityMeasure(NamedTuple):
    """A payload similarity derived from a distance that satisfies the triangle inequality.

    ``similar`` returns a mask of the pairs from two payload arrays that reach a given similarity.
    ``threshold`` is the minimum similarity for a link, and ``halfway`` is the similarity at half
    that distance. ``centre`` computes a central payload; its quality only affects performance.
    """

    similar: Callable[[pa.Array, pa.Array, float], np.ndarray]
    centre: Callable[[pa.Array], bytes]
    threshold: float
    halfway: float


def group_exact_duplicates(
    workspace: Workspace, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the members (one row per ``id``) and the nodes (one row per content ``digest``).

    ``items`` has ``id``, ``digest`` (null for items that cannot be linked) and columns derived
    from the content. Null ids are dropped, and repeated ids keep the row with the greatest digest.
    Each node is identified by its smallest member id and stores its member count in ``copies``.
    """
    content_columns = [name for name in items.columns if name not in ("id", "digest")]
    members = workspace.store(
        items.filter(col("id").isNotNull())
        .groupBy(col("id").cast("long").alias("id"))
        .agg(F.max(struct("digest", *content_columns)).alias("item"))
        .select("id", "item.*")
    )
    nodes = workspace.store(
        members.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in content_columns),
        )
    )
    return members, nodes


def drop_singleton_keys(
    entries: DataFrame, key: str, prefix_bytes: int | None = None
) -> DataFrame:
    """Sort by ``key`` and drop rows whose key, or key prefix, matches neither adjacent row.

    Most index entries are singletons and cost only this one shuffle. The sort also includes
    ``node``, so a skewed bucket is split across tasks. The first and last rows of each batch are
    always kept, since their matches may be in an adjacent batch.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                pc.binary_slice(batch[key], 0, prefix_bytes)
                if prefix_bytes
                else batch[key]
            )
            adjacent_equal = np.concatenate(
                [[True], pc.equal(keys[1:], keys[:-1]), [True]]
            )
            yield batch.filter(adjacent_equal[:-1] | adjacent_equal[1:])

    return entries.orderBy(key, "node").mapInArrow(filter_batches, entries.schema)


def plan_tiles(
    workspace: Workspace,
    nodes: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> tuple[DataFrame, DataFrame]:
    """Return block assignments for nodes that share a bucket, and the (``block``, ``other``) pairs to compare.

    ``nodes`` has each payload's size in ``bytes``, and ``buckets`` has ``node`` and ``bucket``
    columns. Each node points to the smallest node in its buckets. Following two such pointers gives
    its leader, which groups near-duplicates together. If a group needs more than one block, its
    core gets dedicated blocks, which are compared with other blocks but never with each other.
    """
    bucket_heads = workspace.store(
        buckets.groupBy("bucket")
        .agg(F.min("node").alias("head"), F.max("node").alias("tail"))
        .filter("head < tail")
        .drop("tail")
    )
    shared_buckets = workspace.store(
        lookup_join(buckets, bucket_heads, "bucket", "node")
    )
    node_heads = workspace.store(
        shared_buckets.groupBy("node")
        .agg(F.min("head").alias("head"))
        .join(nodes.select("node", "copies", "bytes"), "node")
    )
    with_leaders = lookup_join(
        node_heads,
        node_heads.selectExpr("node AS head", "head AS leader"),
        "head",
        "node",
    )
    assignments, has_large_groups = _split_into_blocks(
        workspace, with_leaders.withColumn("core", lit(NO_CORE))
    )
    if has_large_groups:
        cores = _find_cores(
            workspace, assignments.filter("parts > 1"), payloads, measure
        )
        with_cores = (
            assignments.drop("core")
            .join(cores, "node", "left")
            .fillna({"core": NO_CORE})
        )
        assignments, _ = _split_into_blocks(workspace, with_cores)

    bucket_blocks = workspace.store(
        shared_buckets.join(
            broadcast_if_small(assignments.select("node", "core", "block")), "node"
        )
        .select("bucket", "core", "block")
        .distinct()
    )
    other_blocks = bucket_blocks.selectExpr(
        "bucket", "core AS other_core", "block AS other"
    )
    tiles = (
        bucket_blocks.join(other_blocks.drop("other").distinct(), "bucket")
        .filter((col("core") == NO_CORE) | (col("core") != col("other_core")))
        .join(other_blocks, ["bucket", "other_core"])
    )
    return assignments, workspace.store(tiles.select("block", "other").distinct())


def verify_and_cluster(
    workspace: Workspace,
    members: DataFrame,
    nodes: DataFrame,
    buckets: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return each member's ``id``, ``n_links`` and ``root``, the smallest id in its connected component.

    For each ``node`` in ``buckets``, ``payloads`` provides the binary ``payload`` used by the
    measure and a ``scope``. Only nodes with the same scope are compared. Exact duplicates count as
    linked to each other.
    """
    assignments, tiles = plan_tiles(workspace, nodes, buckets, payloads, measure)
    row_block = least("block", "other")
    column_block = greatest("block", "other")
    tile_id = md5(concat_ws(" ", row_block, column_block, "scope"))
    tile_links = workspace.store(
        payloads.join(
            broadcast_if_small(assignments.select("node", "copies", "block")), "node"
        )
        .join(broadcast_if_small(tiles), "block")
        .select(
            tile_id.alias("tile"),
            (col("block") == row_block).alias("in_rows"),
            (col("block") == column_block).alias("in_columns"),
            "node",
            "copies",
            "payload",
        )
        .repartition(get_shuffle_partitions(tiles), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_verify_candidates, measure=measure),
            "node long, links long, parent long",
        )
    )
    core_nodes = assignments.filter(col("core") != NO_CORE)
    all_links = tile_links.union(
        core_nodes.selectExpr("node", "party_copies - copies", "first")
    )
    roots = find_connected_components(
        workspace, all_links.filter("node <> parent").select("node", "parent")
    )
    node_results = workspace.store(
        nodes.join(
            all_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(roots, "node", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("parent", "node").alias("root"),
        )
        .filter("n_links > 0")
    )
    return materialize(
        lookup_join(
            members.select("id", "digest"), node_results, "digest", "id", "left"
        ).select(
            "id",
            coalesce("n_links", lit(0)).alias("n_links"),
            coalesce("root", "id").alias("root"),
        )
    )


def _split_into_blocks(
    workspace: Workspace, nodes: DataFrame
) -> tuple[DataFrame, bool]:
    """Hash-partition each group (a core, or a leader's non-core nodes) into blocks based on its size.

    Return each node with its ``block`` and its group's block count (``parts``), total copies
    (``party_copies``) and smallest node (``first``), plus whether any group needs multiple blocks.
    """
    group_key = coalesce(nullif("core", lit(NO_CORE)), col("leader").cast("string"))
    keyed_nodes = nodes.select(
        "node", "copies", "bytes", "leader", "core", group_key.alias("party")
    )
    effective_bytes = F.sum(greatest("bytes", lit(BLOCK_BYTES // BLOCK_NODES)))
    group_stats = workspace.store(
        keyed_nodes.groupBy("party").agg(
            ceil(effective_bytes / BLOCK_BYTES).alias("parts"),
            F.sum("copies").alias("party_copies"),
            F.min("node").alias("first"),
        )
    )
    assignments = lookup_join(keyed_nodes, group_stats, "party", "node").withColumn(
        "block", _get_block_id("node")
    )
    return workspace.store_measured(
        assignments.drop("party"), count_if(col("parts") > 1) > 0
    )


def _get_block_id(node: str) -> Column:
    return xxhash64("first", pmod(xxhash64(node), "parts"))


def _find_cores(
    workspace: Workspace,
    large_groups: DataFrame,
    payloads: DataFrame,
    measure: SimilarityMeasure,
) -> DataFrame:
    """Return ``node`` and ``core`` for each core node. A group's centre is computed from one sampled block."""

    def compute_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_groups(batches, "core"):
            centre = pa.array([measure.centre(block["payload"])], pa.binary())
            yield pa.record_batch({"core": block["core"][:1], "centre": centre})

    def select_core_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_sorted_groups(batches, "piece"):
            min_similarity = measure.halfway + CORE_MARGIN
            in_core = measure.similar(
                block["payload"], block["centre"][:1], min_similarity
            )
            yield block.select(["node", "core"]).filter(in_core[:, 0])

    is_sampled = (col("block") == _get_block_id("first")).alias("sampled")
    candidates = payloads.join(
        broadcast_if_small(large_groups.select("node", "leader", "block", is_sampled)),
        "node",
    )
    candidates = candidates.withColumn("core", concat_ws(" ", "leader", "scope"))
    centres = workspace.store(
        candidates.filter("sampled")
        .select("core", "payload")
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(compute_centres, "core string, centre binary")
    )
    return (
        lookup_join(candidates, centres, "core", "block")
        .selectExpr(
            "node", "core", "payload", "centre", "concat_ws(' ', block, core) AS piece"
        )
        .sortWithinPartitions("piece")
        .mapInArrow(select_core_nodes, "node long, core string")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """For each tile, yield every linked node's copy-weighted link count and the smallest node in its component."""
    for tile in iter_sorted_groups(batches, "tile"):
        rows = np.flatnonzero(tile["in_rows"])
        columns = np.flatnonzero(tile["in_columns"])
        if len(tile) < 2 or not len(rows) or not len(columns):
            continue
        payload_arrays = map(tile["payload"].take, (rows, columns))
        left, right = np.nonzero(measure.similar(*payload_arrays, measure.threshold))
        left, right = rows[left], columns[right]
        if len(rows) == len(tile):
            left, right = left[left < right], right[left < right]
        if not len(left):
            continue
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(tile))
        link_counts += np.bincount(right, copies[left], len(tile))
        parents = nodes[find_local_components(len(tile), left, right)]
        result = {
            "node": nodes,
            "links": link_counts.astype(np.int64),
            "parent": parents,
        }
        yield pa.record_batch(
            {name: values[link_counts > 0] for name, values in result.items()}
        )
