"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, corpus_dir)``. All but the last preserve the input
columns. See :mod:`faremill.llm.queries` for the corpus directory layout, and each operator for
how it handles nulls, duplicate rows and other edge cases.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from faremill.llm import jaccard, language, line_dedup, packing, quality, queries
from faremill.llm.byte_pairs import BytePairEncoder
from faremill.session import start_session
from faremill.sources.scratch import Workspace

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the corpus labels; no-op without labels."""
    return quality.filter_by_quality(
        docs, quality.train(docs, queries.read_quality_labels(spark, corpus_dir))
    )


def filter_language(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labeled in the corpus."""
    return language.filter_by_language(docs, language.fit_profiles(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Remove line blocks that appear in an earlier document, and drop documents left empty."""
    return line_dedup.deduplicate_lines(docs, length_column="n_chars")


def drop_near_copies(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return jaccard.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Tokenize and pack related documents together; return one row per piece with its token IDs."""
    return packing.pack_documents(
        docs, BytePairEncoder(queries.tokenizer_file(queries.BYTE_PAIR_FILE))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("line_dedup", dedup_lines),
    ("jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is checkpointed as Parquet in the shared scratch directory, so losing an
    executor only recomputes part of one stage. A checkpoint is deleted once the next is written.
    """
    workspace, checkpoints = Workspace(), []
    docs = queries.read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs, row_count = workspace.store_measured(
            stage(spark, docs, corpus_dir), count("*")
        )
        log.info("%s leaves %d rows", name, row_count)
        workspace.release(*checkpoints)
        checkpoints = [docs]
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new Parquet folder for the sequences")
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    pieces_df = run(start_session("corpus-pipeline"), options.corpus)
    packing.assemble_sequences(pieces_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
