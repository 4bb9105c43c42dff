"""End-to-end tests that run each pipeline stage on the previous stage's output."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

import corpus_pipeline
from faremill.session import create_small_df
from faremill.sources.scratch import materialize
from tests.llm import made_up

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, docs, labels) -> str:
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = create_small_df(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_its_injected_defects(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    languages = ["north", "south"] * 30
    clean = [
        "\n".join(made_up.generate_text(rng, 60, lang) for _ in range(3))
        for lang in languages
    ]
    low_quality = [
        made_up.generate_text(rng, 100).replace(" ", "### ") for _ in range(20)
    ]
    numeric_text = " ".join(str(rng.randrange(10**6)) for _ in range(100))
    unique_text = made_up.generate_text(rng, 100)
    partial_duplicate = clean[2].split("\n")[1] + "\n" + unique_text
    near_duplicate = " ".join(clean[4].split())
    injected = [numeric_text, clean[0], partial_duplicate, near_duplicate]
    texts = dict(enumerate(clean + low_quality + injected))
    rows = [
        (n, t, languages[n] if n < 60 else None, "made up", len(t))
        for n, t in texts.items()
    ]
    docs = create_small_df(spark, rows, DOCUMENTS)
    labels = [(n, int(n < 60)) for n in range(10, 75)] + [(80, 1)]
    corpus_dir = write_corpus(spark, tmp_path, docs, labels)

    expected_changes = {
        "quality_classifier": dict.fromkeys(range(60, 80)),
        "language_id": {80: None},
        "line_dedup": {81: None, 82: unique_text},
        "jaccard_join": {83: None},
    }
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        assert filtered_df.dtypes == docs.dtypes
        texts = {
            n: text for n, text in (texts | expected_changes[name]).items() if text
        }
        actual = {row.doc_id: (row.text, row.n_chars) for row in filtered_df.collect()}
        assert actual == {n: (text, len(text)) for n, text in texts.items()}
        docs = filtered_df
    packed_counts = (
        pack(spark, docs, corpus_dir).groupBy("doc_id").agg(F.sum("length")).collect()
    )
    assert dict(packed_counts) == {
        n: len(tokenizer.encode(text).ids) + 1 for n, text in texts.items()
    }


@pytest.mark.parametrize("table", ["odd_docs", "no_docs"])
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, request, table
):
    docs = request.getfixturevalue(table).withColumn(
        "lang", expr("IF(doc_id > 9, 'a', NULL)")
    )
    output_path = str(tmp_path / "sequences")
    corpus_pipeline.main([write_corpus(spark, tmp_path, docs, []), output_path])
    sequences = spark.read.parquet(output_path).orderBy("sequence_id").collect()
    packed_ids = [
        doc_id
        for doc_id, _ in groupby(doc_id for row in sequences for doc_id in row.doc_ids)
    ]
    assert len(packed_ids) == len(set(packed_ids))
    assert (
        set(packed_ids) >= {50, 100, 101, None}
        if table == "odd_docs"
        else not packed_ids
    )
    assert not set(packed_ids) & {0, 1, 2, 3, 5}
