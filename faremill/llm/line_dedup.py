"""Line-level deduplication: remove blocks of lines that also appear in an earlier document."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from faremill.llm import patience
from faremill.llm.arrays import RaggedArray
from faremill.llm.batches import make_chunked_udf, make_struct_array
from faremill.llm.skew import left_join_results, lookup_join, temp_column_name
from faremill.sources.scratch import Workspace, materialize

# A document's "outline" is an array of these signatures, one per non-blank line.
LINE_SIGNATURE_DTYPE = np.dtype([("hash", "<u8"), ("words", "<i4"), ("number", "<i4")])
FINGERPRINT_SCHEMA = "outline binary, runs array<long>, fragments array<long>"
BLOCKS_SCHEMA = (
    "doc_id long, version long, first_line int, last_line int, source_id long"
)


class OverlapConfig(NamedTuple):
    """Settings for duplicate block detection.

    A block is a run of consecutive lines that has at least ``block_words`` words or spans the whole
    text. It is a duplicate if any earlier document contains the same run, regardless of frequency.
    Shorter runs are fragments, which are only removed as part of a block.
    """

    block_words: int = 10


def find_duplicate_blocks(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Find blocks of lines that also appear in an earlier document (one with a smaller id).

    Each minimal block pairs a document with the first document containing that block. This yields
    one candidate pair per document, however common the block is, without skipping any. Only line
    hashes are shuffled. Each pair is aligned with patience diff. Moved or repeated blocks that
    fall outside the alignment are also detected.

    Each output row has ``doc_id``, ``version`` (``xxhash64`` of id and text), ``first_line`` and
    ``last_line`` (zero-based, inclusive) and the earlier document's ``source_id``.
    """
    fingerprint_udf = make_chunked_udf(
        partial(_compute_fingerprints, overlap=overlap), FINGERPRINT_SCHEMA
    )
    with Workspace() as workspace:
        fingerprints = workspace.store(
            docs.filter(col("doc_id").isNotNull())
            .select(
                *(column.alias(name) for name, column in _doc_key_columns().items()),
                "text",
            )
            .select("doc_id", "version", fingerprint_udf("text").alias("profile"))
            .dropDuplicates(["doc_id", "version"])
            .select("doc_id", "version", "profile.*")
        )
        anchors = fingerprints.select(
            "doc_id",
            "version",
            size("runs").alias("n_runs"),
            posexplode(concat("runs", "fragments")).alias("place", "anchor"),
        ).selectExpr("doc_id", "version", "anchor", "place < n_runs AS deletable")
        first_occurrences = workspace.store(
            anchors.groupBy("anchor")
            .agg(
                F.min(struct("doc_id", "version")).alias("first"),
                count("*").alias("holders"),
                # A fragment in one document may be the entire text of another.
                bool_or("deletable").alias("deletable"),
            )
            .filter((col("holders") > 1) & col("deletable"))
            .selectExpr(
                "anchor", "first.doc_id AS source_id", "first.version AS source"
            )
        )
        candidate_pairs = workspace.store(
            lookup_join(
                anchors.filter("deletable"), first_occurrences, "anchor", "version"
            )
            .filter(col("source_id") < col("doc_id"))
            .drop("anchor", "deletable")
            .distinct()
        )
        source_signatures = fingerprints.selectExpr(
            "version AS source", "outline AS earlier"
        )
        return materialize(
            lookup_join(candidate_pairs, source_signatures, "source", "version")
            .join(
                fingerprints.select("doc_id", "version", "outline"),
                ["doc_id", "version"],
            )
            .mapInArrow(partial(_align_document_pairs, overlap=overlap), BLOCKS_SCHEMA)
        )


def remove_duplicate_blocks(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Remove blocks found by :func:`find_duplicate_blocks` from ``text`` and list them in ``removed``.

    Lines are split on line feeds and compared after whitespace normalization. Blank lines never
    match and are only removed inside a block. No rows are dropped. Texts without duplicate blocks,
    null texts and rows with a null id are preserved byte for byte. The first document containing a
    line always keeps it. Rows with the same id are not deduplicated against each other, so
    repeated rows all get the same result.
    """
    return _with_duplicate_blocks(docs, overlap, "removed").withColumn(
        "text", _text_without_blocks(col("removed"))
    )


def deduplicate_lines(
    docs: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Like :func:`remove_duplicate_blocks`, but keep only the input columns and drop emptied documents.

    If ``length_column`` is present, it is updated for each text that was shortened.
    """
    blocks_column = temp_column_name()
    is_unchanged = size(blocks_column) == 0
    cleaned = _with_duplicate_blocks(docs, overlap, blocks_column).withColumn(
        "text", _text_without_blocks(col(blocks_column))
    )
    if length_column in docs.columns:
        length = F.length("text").cast(docs.schema[length_column].dataType)
        length = when(is_unchanged, col(length_column)).otherwise(length)
        cleaned = cleaned.withColumn(length_column, length)
    return cleaned.filter(is_unchanged | col("text").rlike(r"(?U)\S")).drop(
        blocks_column
    )


def match_duplicate_blocks(
    target: np.ndarray, source: np.ndarray, overlap: OverlapConfig
) -> list[range]:
    """Return the index ranges of line signatures in ``target`` to remove as duplicates of ``source``."""
    target_hashes = target["hash"].tolist()
    source_hashes = source["hash"].tolist()
    word_counts = target["words"].tolist()
    aligned = _group_matches_into_blocks(
        patience.align(target_hashes, source_hashes),
        word_counts,
        min(overlap.block_words, sum(word_counts)),
    )
    covered = {i for block in aligned for i in block}
    source_hash_set = set(source_hashes)
    if all(
        i in covered or line_hash not in source_hash_set
        for i, line_hash in enumerate(target_hashes)
    ):
        return aligned
    uncovered = [
        run
        for run in _find_minimal_blocks(word_counts, overlap)
        if not covered.issuperset(run)
    ]
    return aligned + _find_moved_blocks(target_hashes, uncovered, source, overlap)


def _find_moved_blocks(
    target_hashes: list[int],
    runs: list[range],
    source: np.ndarray,
    overlap: OverlapConfig,
) -> list[range]:
    """Return the runs found anywhere in ``source``, merging those contiguous in both documents."""
    source_hashes = source["hash"].tolist()
    word_counts = source["words"].tolist()
    source_runs = _find_minimal_blocks(word_counts, overlap) + _find_fragments(
        word_counts, overlap
    )
    first_positions = {
        tuple(source_hashes[run.start : run.stop]): run.start
        for run in reversed(source_runs)
    }
    moved, offset = [], 0
    for run in runs:
        run_hashes = target_hashes[run.start : run.stop]
        is_contiguous = moved and run.start <= moved[-1].stop
        if (
            is_contiguous
            and source_hashes[run.start + offset : run.stop + offset] == run_hashes
        ):
            moved[-1] = range(moved[-1].start, max(moved[-1].stop, run.stop))
        elif tuple(run_hashes) in first_positions:
            moved.append(run)
            offset = first_positions[tuple(run_hashes)] - run.start
    return moved


def _find_minimal_blocks(word_counts: list[int], overlap: OverlapConfig) -> list[range]:
    """Return the minimal blocks in sorted order, given the word count of each line.

    Both the shortest block starting at each line and the shortest ending there are included, so
    every line of a longer block is covered by a minimal block within it.
    """
    prefix_sums = [0, *accumulate(word_counts)]
    min_words = min(overlap.block_words, prefix_sums[-1])
    spans = set()
    for i in range(len(word_counts)):
        spans.add((i, bisect_left(prefix_sums, prefix_sums[i] + min_words, i + 1)))
        spans.add(
            (
                bisect_right(prefix_sums, prefix_sums[i + 1] - min_words, hi=i + 1) - 1,
                i + 1,
            )
        )
    return [
        range(start, stop)
        for start, stop in sorted(spans)
        if 0 <= start < stop < len(prefix_sums)
    ]


def _find_fragments(word_counts: list[int], overlap: OverlapConfig) -> list[range]:
    """Return all runs too short to form a block. Fewer than ``block_words`` start at each line."""
    prefix_sums = [0, *accumulate(word_counts)]
    min_words = min(overlap.block_words, prefix_sums[-1])
    return [
        range(start, stop)
        for start in range(len(word_counts))
        for stop in range(
            start + 1, bisect_left(prefix_sums, prefix_sums[start] + min_words)
        )
    ]


def _group_matches_into_blocks(
    matches: Mapping[int, int], word_counts: Sequence[int], min_words: int
) -> list[range]:
    """Return runs of matches that are consecutive in both documents and have at least ``min_words`` words."""
    indexed_matches = enumerate(sorted(matches))
    by_run = groupby(
        indexed_matches, lambda pair: (pair[1] - pair[0], pair[1] - matches[pair[1]])
    )
    runs = ([i for _, i in run] for _, run in by_run)
    return [
        range(run[0], run[-1] + 1)
        for run in runs
        if sum(word_counts[i] for i in run) >= min_words
    ]


def _doc_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "version": xxhash64("doc_id", "text")}


def _compute_fingerprints(texts: pa.Array, overlap: OverlapConfig) -> pa.StructArray:
    """Compute each text's line signatures and the distinct hashes of its minimal blocks and fragments."""
    all_signatures = []
    all_block_hashes = []
    all_fragment_hashes = []
    for text in texts.to_pylist():
        entries = [
            (xxh3_64_intdigest(" ".join(words).encode()), len(words), line_number)
            for line_number, words in enumerate(map(str.split, text.split("\n")))
            if words
        ]
        signatures = np.array(entries, LINE_SIGNATURE_DTYPE)
        line_hashes = signatures["hash"].copy()
        word_counts = signatures["words"].tolist()
        block_hashes = _hash_runs(
            line_hashes, _find_minimal_blocks(word_counts, overlap)
        )
        all_signatures.append(signatures.tobytes())
        all_block_hashes.append(list(block_hashes))
        all_fragment_hashes.append(
            list(
                _hash_runs(line_hashes, _find_fragments(word_counts, overlap))
                - block_hashes
            )
        )
    return make_struct_array(
        outline=pa.array(all_signatures, pa.binary()),
        runs=pa.array(all_block_hashes, pa.list_(pa.int64())),
        fragments=pa.array(all_fragment_hashes, pa.list_(pa.int64())),
    )


def _hash_runs(line_hashes: np.ndarray, runs: list[range]) -> set[int]:
    return {xxh3_64_intdigest(line_hashes[run.start : run.stop]) >> 1 for run in runs}


def _align_document_pairs(
    batches: Iterator[pa.RecordBatch], overlap: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = RaggedArray.of_binary(batch["outline"], LINE_SIGNATURE_DTYPE)
        sources = RaggedArray.of_binary(batch["earlier"], LINE_SIGNATURE_DTYPE)
        duplicate_spans = [
            (row, *targets[row]["number"][[block[0], block[-1]]])
            for row in range(len(batch))
            for block in match_duplicate_blocks(targets[row], sources[row], overlap)
        ]
        row_indices, first_lines, last_lines = (
            np.array(duplicate_spans, np.int32).reshape(-1, 3).T
        )
        pairs = batch.select(["doc_id", "version", "source_id"]).take(row_indices)
        yield pairs.add_column(2, "first_line", first_lines).add_column(
            3, "last_line", last_lines
        )


def _with_duplicate_blocks(
    docs: DataFrame, overlap: OverlapConfig, output_column: str
) -> DataFrame:
    """Add each document's array of duplicate blocks as ``output_column``."""
    blocks = array_sort(collect_set(struct("first_line", "last_line", "source_id")))
    grouped = find_duplicate_blocks(docs, overlap).groupBy("doc_id", "version")
    # The block arrays grow with the corpus and file sizes underestimate them, so Spark must not
    # auto-broadcast them. A shuffle hash join also avoids sorting the texts.
    blocks_by_doc = grouped.agg(blocks.alias("blocks")).hint("shuffle_hash")
    return left_join_results(
        docs,
        blocks_by_doc,
        _doc_key_columns(),
        lambda result: {output_column: coalesce(result.blocks, array())},
    )


def _text_without_blocks(blocks: Column) -> Column:
    """Return ``text`` with the lines covered by ``blocks`` removed."""
    removed_indices = flatten(
        transform(blocks, lambda b: sequence(b.first_line, b.last_line))
    )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # The single-element array binds the lines to a lambda variable, so the text is split only once.
    cleaned_text = transform(array(split("text", "\n")), join_remaining_lines)[0]
    return when(size(blocks) == 0, col("text")).otherwise(cleaned_text)
