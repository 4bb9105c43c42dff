"""Tests for consistent hashing with bounded loads, checked against a row-by-row reference."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, xxhash64

from faremill.llm import queries, sharding
from tests.compare import assert_same_rows
from tests.llm import made_up


def assert_balanced(rows, num_shards: int) -> None:
    loads = Counter(row.shard for row in rows)
    assert max(loads.values()) - min(loads[shard] for shard in range(num_shards)) <= 1
    assignments = sorted((row.shard, row.slot) for row in rows)
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(loads[shard])
    ]


def test_corpus_shards_are_balanced_and_colocate_duplicates(
    spark, corpus, corpus_texts
):
    rows = queries.ring_shards(spark, corpus).collect()
    assert_balanced(rows, 24)
    digests = {
        n: (len(t.encode()) + 8, zlib.crc32(t.encode()))
        for n, t in corpus_texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == digests
    text_shard_pairs = {(corpus_texts[row.doc_id], row.shard) for row in rows}
    assert len(text_shard_pairs) == len(set(corpus_texts.values()))


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_clockwise_overflow_matches_sequential_reference(spark, as_if_huge, slack):
    texts = [f"text {n % 700}" if n % 3 else "a third of all rows" for n in range(1000)]
    docs = made_up.documents(spark, texts)
    ring = sharding.ConsistentHashRing(7, 4)
    text_counts = Counter(texts)
    positions = [
        row[0] for row in docs.orderBy("doc_id").select(xxhash64("text")).collect()
    ]
    arcs = ring.arcs(pa.array(positions)).to_pylist()
    waves = [
        (text_counts[t] == 1) * (1 + p % sharding.WAVES)
        for t, p in zip(texts, positions)
    ]

    capacities = ring.capacities(1000, slack)
    loads = Counter()
    expected = []
    for _, arc, _, doc_id in sorted(zip(waves, arcs, positions, count())):
        candidate_shards = (ring.owners[vnode % 28] for vnode in count(arc))
        shard = next(
            shard for shard in candidate_shards if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, texts[doc_id], shard, loads[shard]))
        loads[shard] += 1
    assert_same_rows(sharding.assign_shards(docs.repartition(3), 7, 4, slack), expected)


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    before, after = (
        sharding.assign_shards(docs, n).select("doc_id", "shard") for n in (24, 25)
    )
    assert before.exceptAll(after).count() < 20_000 * 2 / 25


def test_edge_case_rows_are_sharded_and_written_in_slot_order(odd_docs, tmp_path):
    sharded_df = sharding.assign_shards(odd_docs, 4)
    rows = sharded_df.collect()
    assert_balanced(rows, 4)
    assert_same_rows(
        [(row.doc_id, row.text) for row in rows], made_up.make_edge_case_rows()
    )
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, size in Counter(row.shard for row in rows).items():
        shard_table = pq.read_table(tmp_path / "shards" / f"shard={shard}")
        assert shard_table["slot"].to_pylist() == list(range(size))


def test_preserves_other_columns_for_duplicate_id_and_text(spark):
    docs = spark.range(4000).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id", "id AS serial"
    )
    docs = made_up.with_clashing_columns(
        docs.withColumn("text", col("doc_id").cast("string"))
    )
    rows = sharding.assign_shards(docs, 24).collect()
    assert_balanced(rows, 24)
    assert sorted(row.serial for row in rows) == list(range(4000))


def test_fewer_rows_than_shards_and_empty_input(spark, no_docs):
    assert_balanced(
        sharding.assign_shards(made_up.documents(spark, "aab"), 24).collect(), 24
    )
    assert sharding.assign_shards(no_docs, 24).collect() == []
