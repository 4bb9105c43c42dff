"""Queries that run each operator on a corpus, all with the signature ``(spark, corpus_dir)``.

A corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality) and ``embeddings`` (vec_id, embedding, label). Vocabulary files are
read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit, octet_length, sha2

from faremill.llm import (
    embedding_dedup,
    hamming,
    jaccard,
    language,
    line_dedup,
    packing,
    quality,
    sentence_pieces,
    sharding,
    token_counts,
)
from faremill.llm.byte_pairs import BytePairEncoder
from faremill.sources import files

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
FOLDS = 5
SHARDS = 24
QUERY_STRIDE = 20

# Brute-force DuckDB reference implementations of two queries, used for expected results in tests.
HAMMING_NEIGHBOURS_SQL = f"""
WITH codes AS (
    SELECT vec_id, list_transform(embedding, lambda x: IF(x > 0, 1.0, -1.0)::DOUBLE) AS signs
    FROM embeddings
    WHERE len(embedding) > 0 AND list_filter(embedding, lambda x: x IS NULL OR isnan(x)) = []
),
distances AS (
    SELECT asked.vec_id AS query_id, codes.vec_id,
        ((len(codes.signs) - list_dot_product(asked.signs, codes.signs)) / 2)::BIGINT AS distance
    FROM codes AS asked JOIN codes ON len(asked.signs) = len(codes.signs)
    WHERE asked.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
    vec_id, distance
FROM distances
QUALIFY rank <= 10
"""
EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x)) = []
        AND list_filter(embedding, lambda x: x <> 0) <> []
),
links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM usable AS a JOIN usable AS b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE IF(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, reached.other FROM links JOIN reached ON reached.vec_id = links.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(
        files.literal(files.join_path(corpus_dir, f"{name}.parquet"))
    )


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def read_quality_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the quality labels in the schema the classifier expects."""
    return read_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return crc32(col("doc_id").cast("string")) % FOLDS == 0


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    docs = read_table(spark, corpus_dir, "documents")
    weights = quality.train(
        docs, read_quality_labels(spark, corpus_dir).filter(~held_out())
    )
    scored = quality.score(docs, weights)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def retrieval_packing(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with a token id checksum."""
    encoder = BytePairEncoder(tokenizer_file(BYTE_PAIR_FILE))
    pieces = packing.pack_documents(read_table(spark, corpus_dir, "documents"), encoder)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def aligned_line_dedup(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove line blocks seen in earlier documents; return the cleaned text and removed blocks."""
    cleaned = line_dedup.remove_duplicate_blocks(
        read_table(spark, corpus_dir, "documents")
    )
    return cleaned.select("doc_id", "text", "removed")


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with profiles fitted without the held-out documents."""
    docs = read_table(spark, corpus_dir, "documents")
    predictions = language.detect_language(
        docs, language.fit_profiles(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def jaccard_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, using five-word shingles."""
    return jaccard.find_duplicate_clusters(read_table(spark, corpus_dir, "documents"))


def hamming_neighbours(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 20th vector by Hamming distance on sign bits."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    codes = vectors.select("vec_id", hamming.sign_code("embedding").alias("code"))
    return hamming.nearest(codes, codes.filter(col("vec_id") % QUERY_STRIDE == 0))


def ring_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign documents to 24 shards whose row counts differ by at most one.

    ``size`` is the text's stored size, including an 8-byte length prefix. ``grown_shard`` is null:
    with bounded loads, a row's shard on a larger hash ring cannot be derived from its key alone.
    """
    text = coalesce("text", lit(""))
    return sharding.assign_shards(
        read_table(spark, corpus_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def word_piece_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count words and greedy WordPiece tokens per document, using the SentencePiece vocabulary."""
    pieces = sentence_pieces.load_text_pieces(tokenizer_file(SENTENCE_PIECE_FILE))
    docs = read_table(spark, corpus_dir, "documents")
    counts = token_counts.count_tokens(
        docs, token_counts.build_word_piece_vocabulary(pieces)
    )
    return counts.select("doc_id", *token_counts.COUNT_COLUMNS)


def sentence_piece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    model = sentence_pieces.load_model(tokenizer_file(SENTENCE_PIECE_FILE))
    return sentence_pieces.round_trip(
        read_table(spark, corpus_dir, "documents"), model
    ).select(
        "doc_id",
        expr("length(token_ids) DIV 4").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each vector to a connected component of near-duplicates with the same label."""
    vectors = read_table(spark, corpus_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(vectors, within="label")
