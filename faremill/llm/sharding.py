"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from faremill.llm.arrays import mix64
from faremill.llm.skew import join_with_row_number, lookup_join, with_prefix_sum
from faremill.session import create_small_df
from faremill.sources.scratch import Workspace, materialize_with_metric

# Keys are assigned in this many waves, so a full shard's overflow is spread across all its arcs.
WAVES = 8


class ConsistentHashRing:
    """Hash ring with ``virtual_nodes`` points per shard, placed independently of the shard count."""

    def __init__(self, num_shards: int, virtual_nodes: int) -> None:
        if num_shards < 1 or virtual_nodes < 1:
            raise ValueError("need at least one shard and one virtual node")
        owners = np.arange(num_shards).repeat(virtual_nodes)
        points = mix64(
            owners << 32 | np.tile(np.arange(1, virtual_nodes + 1), num_shards)
        ).view(np.int64)
        order = np.argsort(points)
        self.shards = num_shards
        self.points = points[order]
        self.owners = owners[order].tolist()

    def arcs(self, positions: pa.Array) -> pa.Array:
        """Return the index of the next virtual node clockwise from each position."""
        return pa.array(
            np.searchsorted(self.points, positions.to_numpy()) % len(self.points)
        )

    def capacities(self, num_rows: int, slack: float) -> list[int]:
        """Return each shard's row capacity. Without slack, they sum to exactly ``num_rows``."""
        if slack:
            return [math.ceil(num_rows * (1 + slack) / self.shards)] * self.shards
        return [
            num_rows // self.shards + (i < num_rows % self.shards)
            for i in range(self.shards)
        ]

    def pour(
        self, cell_counts: Mapping[int, int], slack: float
    ) -> Iterator[tuple[int, ...]]:
        """Allocate each cell's rows to shards, in cell order. A cell is a (wave, arc) pair.

        Rows go to the shard that owns their arc until it is full, then overflow clockwise. Yields
        one tuple per contiguous range of rows: the cell, the first row's global offset, the row
        count, the shard and the first row's slot in that shard.
        """
        capacities = self.capacities(sum(cell_counts.values()), slack)
        loads, offset = [0] * self.shards, 0
        for cell, remaining in sorted(cell_counts.items()):
            vnode = cell
            while remaining:
                shard = self.owners[vnode % len(self.owners)]
                if assigned := min(remaining, capacities[shard] - loads[shard]):
                    yield cell, offset, assigned, shard, loads[shard]
                loads[shard] += assigned
                vnode = vnode + 1
                offset = offset + assigned
                remaining = remaining - assigned


def assign_shards(
    docs: DataFrame, num_shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous, zero-based index within its shard.

    The shard key is the text. A row goes to the next virtual node clockwise from the key's hash,
    skipping full shards. Without ``slack``, shard sizes differ by at most one row. With it, a shard
    may exceed the mean size by that fraction, and fewer rows move when shards or documents are
    added. Duplicate texts are assigned first, so they stay adjacent and are split only when they
    overflow a shard.

    Only per-arc counts are collected to the driver, and any number of duplicates is distributed
    across tasks, even if they share an id. Null text is treated as empty. Every row gets a unique
    slot, including duplicate rows and rows with null ids, and identical texts are ordered by id.
    Rows with the same id and text are ordered arbitrarily; nothing else depends on partitioning.
    """
    if slack < 0:
        raise ValueError("slack must not be negative")
    ring = ConsistentHashRing(num_shards, virtual_nodes)
    keys = {
        "position": xxhash64(coalesce("text", lit(""))),
        "id": coalesce(col("doc_id").cast("long"), lit(-(2**63))),
    }
    with Workspace() as workspace:
        key_counts = workspace.store(
            docs.groupBy(*(key.alias(n) for n, key in keys.items())).count()
        )
        duplicates = workspace.store(
            key_counts.groupBy("position")
            .agg(F.sum("count").alias("copies"))
            .filter("copies > 1")
        )
        wave = when(col("copies").isNull(), 1 + pmod("position", lit(WAVES))).otherwise(
            0
        )
        cell = wave * len(ring.points) + arrow_udf(ring.arcs, "long")("position")
        cells = workspace.store(
            lookup_join(key_counts, duplicates, "position", "id", "left").withColumn(
                "cell", cell
            )
        )
        cell_counts = dict(cells.groupBy("cell").sum("count").collect())
        # One allocation per ring cell, plus one for each shard that reaches capacity.
        allocations = create_small_df(
            docs.sparkSession,
            ring.pour(cell_counts, slack),
            "cell long, turn long, taken long, shard int, slot long",
        )
        key_offsets, max_count = materialize_with_metric(
            with_prefix_sum(workspace, cells, ["cell", *keys], "count").drop("copies"),
            F.max("count"),
        )
    keyed = docs.select(
        struct("*").alias("row"), *(key.alias(n) for n, key in keys.items())
    )
    # Row numbers distinguish duplicate rows. They reuse the join's shuffle, so texts shuffle only once.
    sharded = (
        join_with_row_number(keyed, key_offsets, list(keys), max_count or 0)
        .withColumn("before", col("before") + col("repeat"))
        .join(broadcast(allocations), "cell")
        .filter("before >= turn AND before < turn + taken")
    )
    data_cols = (name for name in docs.columns if name.lower() not in ("shard", "slot"))
    slot = col("slot") + col("before") - col("turn")
    return sharded.select(
        *(col("row")[n].alias(n) for n in data_cols), "shard", slot.alias("slot")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new ``output_dir``, partitioned by shard and sorted by slot.

    Rows are range-partitioned evenly, so each large shard is written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
