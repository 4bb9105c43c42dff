"""Tests that packing round-trips token ids exactly and retrieval matches a reference BM25."""

from __future__ import annotations

import copy
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from faremill.llm import packing, queries
from faremill.llm.arrays import RaggedArray
from faremill.llm.byte_pairs import BytePairEncoder
from tests.compare import assert_same_rows
from tests.llm import made_up


def sequence_lengths(pieces, window: int) -> list[int]:
    """Return each sequence's length, asserting its pieces are contiguous and fit the window."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= window
    return list(lengths.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(texts=made_up.TEXTS_STRATEGY)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, tokenizer, texts):
    ids = RaggedArray.stacked(encoder.encode(pa.array(texts)))
    for row, text in enumerate(texts):
        assert ids[row].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_matches_tokenizer_on_non_ascii_before_punctuation(encoder, tokenizer):
    texts = [f"a{c}, {c}'s {c}1 {c}..." for c in map(chr, range(0x80, 0x300))]
    ids = RaggedArray.stacked(encoder.encode(pa.array(texts)))
    for row, text in enumerate(texts):
        assert ids[row].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_encoder_reuses_cached_words_from_previous_batch(encoder, tokenizer):
    encoder = copy.deepcopy(encoder)
    cached_text = " the cab waited beside the river"
    list(encoder.encode(pa.array([cached_text])))

    merged_word_counts = []
    original_apply = encoder.merges.apply
    encoder.merges.apply = lambda words: merged_word_counts.append(
        len(words)
    ) or original_apply(words)
    text = f"Unseen{cached_text} bank, 42"
    (ids,) = encoder.encode(pa.array([text]))
    assert ids[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert merged_word_counts == [2]


def test_encoder_matches_tokenizer_across_word_lengths(encoder, tokenizer):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(letters, k=n))
        for n in range(1, 530)
        for letters in ("a", "the")
    ]
    ids = RaggedArray.stacked(encoder.encode(pa.array(texts)))
    for row, text in enumerate(texts):
        assert ids[row].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder(queries.tokenizer_file("word_bpe_49k.json"))


def test_packs_every_corpus_token_exactly_once(spark, corpus, corpus_texts, tokenizer):
    pieces = queries.retrieval_packing(spark, corpus).orderBy("start").collect()
    ids = {
        doc_id: [*tokenizer.encode(text).ids, 0]
        for doc_id, text in corpus_texts.items()
    }
    packed_counts = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], "<u4")
        )
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert np.mean(sequence_lengths(pieces, 1024)) > 0.995 * 1024


def test_index_scores_unused_documents_by_bm25():
    rng = random.Random(0)
    texts = [made_up.generate_text(rng, rng.randint(5, 80)) for _ in range(40)]
    # Words that hash to the same bucket count as one term.
    docs = [
        packing.count_terms(pa.array(text.split()))[0].values.tolist() for text in texts
    ]
    doc_freq = Counter(term for doc in docs for term in set(doc))
    avg_doc_length = sum(map(len, docs)) / 40

    def bm25(query: list[int], doc: list[int]) -> float:
        length_norm = 1.2 * (0.25 + 0.75 * len(doc) / avg_doc_length)
        return sum(
            math.log(1 + (40 - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5))
            * (doc.count(term) * 2.2 / (doc.count(term) + length_norm))
            for term in set(query)
        )

    terms, counts = packing.count_terms(pa.array(texts))
    idf = packing.compute_idf(np.bincount(terms.values), 40)
    index = packing.InvertedIndex(terms, counts.values, idf, avg_doc_length)
    for seed in range(40):
        scores = index.scores(index.take(seed))
        assert (scores[: seed + 1] < 0).all()
        assert scores[seed + 1 :] == pytest.approx(
            [bm25(docs[seed], d) for d in docs[seed + 1 :]]
        )


def test_ranking_exceeds_float32_precision_and_breaks_ties_by_index():
    terms = RaggedArray.of_lists(
        [[0, 1, 2], [0], [0, 1], [0, 2], [0, 1], [0, 2]], np.int32
    )
    idf = np.array([1, 1e-9, 2e-9], np.float32)
    index = packing.InvertedIndex(
        terms, np.ones(12, np.int32), idf, mean_words=math.inf
    )
    assert list(index.take_neighbours(index.take(0))) == [3, 5, 2, 4, 1]


def test_query_does_not_scan_posting_lists_for_common_terms():
    terms, counts = packing.count_terms(
        pa.array([f"the cab pair{n // 2}" for n in range(200)])
    )
    idf = packing.compute_idf(np.bincount(terms.values), 200)
    index = packing.InvertedIndex(terms, counts.values, idf, 3)
    assert index.postings.lengths.max() == 2
    assert list(index.take_neighbours(index.take(50))) == [
        51,
        *range(50),
        *range(52, 200),
    ]


def test_packing_groups_documents_by_topic(spark, encoder):
    rng = random.Random(1)
    topics = [[f"topic{topic}word{n}" for n in range(300)] for topic in range(20)]
    texts = [" ".join(rng.sample(topics[n % 20], 40)) for n in range(200)]
    pieces = packing.pack_documents(
        made_up.documents(spark, texts), encoder, window=400
    )
    sequences = packing.assemble_sequences(pieces).collect()
    assert sorted(len(sequence.token_ids) for sequence in sequences)[1] == 4 * 400
    assert (
        sum(
            len({doc_id % 20 for doc_id in sequence.doc_ids}) - 1
            for sequence in sequences
        )
        <= 20
    )


def test_duplicates_spread_across_shards_regardless_of_partitioning(
    spark, encoder, as_if_huge
):
    rng = random.Random(2)
    texts = [made_up.generate_text(rng, 50) for _ in range(100)] + [
        made_up.generate_text(rng, 50)
    ] * 200
    docs = made_up.create_documents_df(
        spark, [*enumerate(texts), *[(None, texts[0])] * 100]
    )
    pieces, repartitioned_pieces = (
        packing.pack_documents(
            docs.repartition(num_partitions), encoder, window=128, shard_bytes=20_000
        ).collect()
        for num_partitions in (1, 3)
    )
    assert_same_rows(pieces, repartitioned_pieces)
    docs_per_shard = Counter(
        p.sequence_id >> packing.SEQUENCE_BITS for p in pieces if not p.start
    )
    assert docs_per_shard.total() == 400
    assert max(docs_per_shard.values()) < 30
    assert sum(length < 128 for length in sequence_lengths(pieces, 128)) <= len(
        docs_per_shard
    )


def test_packing_is_independent_of_shuffle_partition_count(spark, encoder, configure):
    rng = random.Random(3)
    rows = [
        (n, made_up.generate_text(rng, rng.choice([0, 5, 50, 3000]))) for n in range(60)
    ]
    docs = made_up.create_documents_df(
        spark, [row for row in rows for _ in range(rng.choice([1, 1, 2, 9]))]
    )
    results = []
    for num_partitions in (1, 23):
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        results.append(
            packing.pack_documents(docs, encoder, shard_bytes=8_000).collect()
        )
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert_same_rows(*results)


def test_plan_has_single_shuffle_with_broadcast_disabled(
    spark, corpus, as_if_huge, capsys
):
    queries.retrieval_packing(spark, corpus).explain()
    assert re.findall(r"\w*(?:Exchange|Join)\b", capsys.readouterr().out) == [
        "Exchange"
    ]


def test_heavily_duplicated_row_spreads_across_shards(spark, encoder):
    docs = made_up.create_documents_df(
        spark, [(1, "once"), *[(2, "twice")] * 2, *[(3, "again")] * 3000]
    )
    pieces = packing.pack_documents(
        docs, encoder, window=64, shard_bytes=50_000
    ).collect()
    sequence_lengths(pieces, 64)
    first_pieces = [piece for piece in pieces if not piece.start]
    assert Counter(piece.doc_id for piece in first_pieces) == {1: 1, 2: 2, 3: 3000}
    assert (
        max(
            Counter(
                p.sequence_id >> packing.SEQUENCE_BITS for p in first_pieces
            ).values()
        )
        < 100
    )


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, encoder, tokenizer):
    pieces = (
        packing.pack_documents(odd_docs, encoder)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    sequence_lengths(pieces, 1024)
    reassembled = []
    for piece in pieces:
        if not piece.start:
            reassembled.append((piece.doc_id, []))
        reassembled[-1][1].extend(np.frombuffer(piece.token_ids, "<u4").tolist())
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 0])
        for doc_id, text in made_up.make_edge_case_rows()
    ]
    assert_same_rows(reassembled, expected)
    assert packing.pack_documents(no_docs, encoder).collect() == []
