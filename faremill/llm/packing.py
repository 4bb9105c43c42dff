"""Sequence packing that groups lexically similar documents using BM25 retrieval."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from faremill.llm import words
from faremill.llm.arrays import (
    RaggedArray,
    count_pairs,
    mix64,
    concat_ranges,
    find_runs,
    top_bits,
)
from faremill.llm.batches import (
    DICTIONARY_BYTES,
    VECTOR_BLOCKS_SCHEMA,
    to_sparse_blocks,
    iter_chunks,
    iter_sorted_groups,
    make_struct_array,
    sum_sparse_blocks,
)
from faremill.llm.byte_pairs import BytePairEncoder
from faremill.llm.skew import (
    join_with_row_number,
    get_shuffle_partitions,
    with_prefix_sum,
)
from faremill.sources.scratch import Workspace

# Terms are hashed into a fixed number of buckets to bound the size of the corpus statistics.
TERM_BITS = 21
# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# For terms in more than this fraction of a shard, a dense row is faster than a posting list.
COMMON_TERM_FRACTION = 1 / 16
ROUTING_MINHASHES = 3
# This chunk size keeps intermediate arrays small enough for the allocator to reuse their memory.
SCAN_BYTES = 2**16
# Added to each document's size to cap the row count of a shard of very short documents.
DOCUMENT_OVERHEAD_BYTES = 512
SEQUENCE_BITS = 32
CORPUS_STATS_SCHEMA = (
    f"key long, route long, size long, words long, {VECTOR_BLOCKS_SCHEMA}"
)
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    window: int = 1024,
    eos_id: int = 0,
    shard_bytes: int = 2**22,
) -> DataFrame:
    """Pack documents into sequences of ``window`` tokens, returning one row per document piece.

    A first pass computes corpus-wide BM25 statistics. Documents are then sorted by MinHashes of
    their terms to colocate similar ones, and split into shards of ``shard_bytes`` regardless of
    skew. Each shard has its own inverted index. A window starts with a seed document, whose terms
    form the query, and is filled with the shard's unused documents in descending score order. The
    document that overflows is split and its remainder seeds the next window, so only a shard's
    last sequence is short. Texts are shuffled once, regardless of the number of shards, and the
    result is independent of input partitioning.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``
    tokens (which end with ``eos_id``), an ``offset`` within ``sequence_id``, and ``token_ids`` as
    little-endian 32-bit integers. A null or empty text encodes to just ``eos_id``, and a long text
    spans as many sequences as needed. All rows are packed, including duplicates and null ids.
    Score ties go to the first document in sort order. Empty input produces empty output.
    """
    if window < 1 or shard_bytes < 1:
        raise ValueError("window and shard_bytes must be positive")
    keyed_docs = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        xxhash64("doc_id", "text").alias("key"),
    )
    with Workspace() as workspace:
        stats, totals = workspace.store_measured(
            keyed_docs.mapInArrow(_compute_corpus_stats, CORPUS_STATS_SCHEMA),
            expr(
                "struct(count(key) AS documents, sum(words) AS words, sum(size) AS size)"
            ),
        )
        doc_freqs = sum_sparse_blocks(stats.filter("key IS NULL"), 2**TERM_BITS)
        num_shards = (totals.size or 0) // shard_bytes + 1
        num_partitions = min(num_shards, get_shuffle_partitions(docs))

        # Adjacent shards share a partition, which balances tasks and increases word reuse in each.
        def get_partition_id(offset: str) -> Column:
            return expr(
                f"int(({offset}) DIV {shard_bytes} * {num_partitions} DIV {num_shards})"
            )

        routed_docs = _with_routing_offsets(
            workspace, keyed_docs, stats.filter("key IS NOT NULL"), get_partition_id
        )
    idf = compute_idf(doc_freqs, totals.documents)
    mean_words = max(totals.words or 0, 1) / max(totals.documents, 1)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize_batches(
            _add_shard_ids(batches, shard_bytes), encoder, eos_id
        )
        for shard in iter_sorted_groups(tokenized, "shard"):
            terms, counts = (
                RaggedArray.of_binary(shard[n], np.int32) for n in ("terms", "counts")
            )
            yield _pack_shard(
                shard, InvertedIndex(terms, counts.values, idf, mean_words), window
            )

    return (
        routed_docs.repartitionById(num_partitions, get_partition_id("milestone"))
        .sortWithinPartitions("route", "key", "milestone")
        .select("milestone", "doc_id", "text")
        .mapInArrow(pack_shards, PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``token_ids`` and its ``doc_ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
        )
    )


class InvertedIndex:
    """BM25-weighted inverted index over the unused documents of one shard.

    Rare terms are stored as posting lists. Common terms are stored as dense float32 weight rows,
    with one column per document.
    """

    def __init__(
        self, terms: RaggedArray, counts: np.ndarray, idf: np.ndarray, mean_words: float
    ) -> None:
        docs = terms.owners
        relative_length = np.bincount(docs, counts, len(terms)) / mean_words
        length_norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative_length)
        saturated_tf = counts * (SATURATION + 1) / (counts + length_norm.take(docs))
        self.terms = terms
        self.term_weights = idf.take(terms.values) * saturated_tf
        shifted_terms = terms.values.astype(np.int64) << 32
        by_term = np.sort(shifted_terms | np.arange(len(docs)))
        starts, doc_freqs = find_runs(by_term >> 32)

        def build_postings(
            term_mask: np.ndarray,
        ) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
            """Return the postings, weights and per-document queries for the selected terms."""
            order = (
                by_term.take(concat_ranges(starts[term_mask], doc_freqs[term_mask]))
                & 2**32 - 1
            )
            postings = RaggedArray.of_lengths(docs.take(order), doc_freqs[term_mask])
            term_ids = np.full(len(docs), -1, np.int32)
            term_ids[order] = postings.owners
            selected = np.flatnonzero(term_ids >= 0)
            queries = RaggedArray(
                term_ids.take(selected), np.searchsorted(selected, terms.offsets)
            )
            return postings, self.term_weights.take(order), queries

        # Skip terms that occur in only one document, since they cannot match any other.
        is_common = doc_freqs > max(1, len(terms) * COMMON_TERM_FRACTION)
        self.postings, self.weights, self.queries = build_postings(
            (doc_freqs > 1) & ~is_common
        )
        common_postings, common_weights, self.common_queries = build_postings(is_common)
        self.rows = np.zeros((len(common_postings), len(terms)), np.float32)
        self.rows[common_postings.owners, common_postings.values] = common_weights
        self.columns = np.arange(len(terms))

        term_vectors = RaggedArray(shifted_terms | counts, terms.offsets).to_binary()
        self.first_copies = pc.index_in(term_vectors, term_vectors).to_numpy()
        self.asked = np.zeros(len(idf), bool)
        self.used = np.zeros(len(terms), bool)
        self.unused = self.indexed = len(terms)

    def scores(self, seed: int) -> np.ndarray:
        """Return each unused document's BM25 score for the seed's terms, to single precision."""
        if self.unused < self.indexed * 0.7:
            self._drop_used()
        terms = self.queries[seed]
        offsets = self.postings.offsets
        starts = offsets.take(terms)
        hits = concat_ranges(starts, offsets[1:].take(terms) - starts)
        scores = np.zeros(len(self.used))
        scores[self.columns] = self.rows.take(self.common_queries[seed], axis=0).sum(
            axis=0
        )
        np.add.at(scores, self.postings.values.take(hits), self.weights.take(hits))
        return np.where(self.used, -1.0, scores)

    def take_neighbours(self, seed: int) -> Iterator[int]:
        """Yield unused documents that share a term with the seed, best first, then a new seed.

        Each yielded document is marked as used. Scores within single-precision rounding error of
        the best are recomputed in double precision.
        """
        scores = self.scores(seed)
        precise_scores = np.zeros(len(self.used))
        has_match = True
        rtol = (len(self.common_queries[seed]) + 1) * 2**-22
        while self.unused and has_match:
            best = scores.argmax()
            has_match = scores[best] > 0
            if (
                has_match
                and len(near_ties := (scores >= scores[best] * (1 - rtol)).nonzero()[0])
                > 1
            ):
                candidates = self.first_copies.take(near_ties)
                if len(
                    unscored := np.bincount(
                        candidates[precise_scores.take(candidates) == 0]
                    ).nonzero()[0]
                ):
                    precise_scores[unscored] = self._precise_scores(seed, unscored)
                best = near_ties[precise_scores.take(candidates).argmax()]
            scores[best] = -1
            yield self.take(int(best))

    def take(self, doc: int) -> int:
        self.used[doc] = True
        self.unused -= 1
        return doc

    def _precise_scores(self, seed: int, docs: np.ndarray) -> np.ndarray:
        starts = self.terms.offsets.take(docs)
        lengths = self.terms.offsets[1:].take(docs) - starts
        indices = concat_ranges(starts, lengths)
        self.asked[self.terms[seed]] = True
        weights = self.term_weights.take(indices) * self.asked.take(
            self.terms.values.take(indices)
        )
        self.asked[self.terms[seed]] = False
        return np.bincount(np.arange(len(docs)).repeat(lengths), weights, len(docs))

    def _drop_used(self) -> None:
        keep = ~self.used[self.postings.values]
        offsets = np.concatenate([[0], keep.cumsum()])[self.postings.offsets]
        keep = np.flatnonzero(keep)
        self.postings = RaggedArray(self.postings.values.take(keep), offsets)
        self.weights, self.indexed = self.weights.take(keep), self.unused
        keep = np.flatnonzero(~self.used[self.columns])
        self.rows, self.columns = self.rows.take(keep, axis=1), self.columns.take(keep)


def compute_packing_order(
    index: InvertedIndex, lengths: list[int], window: int
) -> list[int]:
    """Return the order in which a shard's documents are packed into windows."""
    order, num_tokens = [index.take(0)], lengths[0]
    while index.unused:
        window_end = num_tokens - num_tokens % window + window
        for neighbour in index.take_neighbours(order[-1]):
            order.append(neighbour)
            num_tokens += lengths[neighbour]
            if num_tokens >= window_end:
                break
    return order


def compute_idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    """Compute the BM25 inverse document frequency of each term."""
    return np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)).astype(np.float32)


def count_terms(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return each text's distinct terms (hashed lowercase words) and their frequencies."""
    term_hashes = _hash_terms(texts)
    docs, terms, counts = count_pairs(term_hashes.owners, term_hashes.values, TERM_BITS)
    distinct_terms = RaggedArray.of_owners(terms.astype(np.int32), docs, len(texts))
    return distinct_terms, RaggedArray(counts.astype(np.int32), distinct_terms.offsets)


def _hash_terms(texts: pa.Array) -> RaggedArray:
    word_hashes = words.hash_words(texts, words.WORDS_ONLY)
    return RaggedArray(top_bits(word_hashes.values, TERM_BITS), word_hashes.offsets)


def _estimate_doc_sizes(texts: pa.Array) -> np.ndarray:
    return RaggedArray.of_binary(texts, np.uint8).lengths + DOCUMENT_OVERHEAD_BYTES


def _with_routing_offsets(
    workspace: Workspace,
    docs: DataFrame,
    doc_stats: DataFrame,
    get_partition_id: Callable[[str], Column],
) -> DataFrame:
    """Add ``route`` (the routing key) and ``milestone`` (an offset in the target partition's range).

    A document's global offset is the total size of all documents before it, ordered by route and
    key. Joining texts to their offsets would shuffle them, so each row instead uses its route to
    look up its partition's first offset, and the task accumulates sizes from there. Only duplicate
    rows that span a partition boundary (at most one group per partition) are given row numbers to
    compute their exact offsets.
    """
    offsets = doc_stats.groupBy("route", "key").agg(
        F.sum("size").alias("size"), count("*").alias("count")
    )
    offsets = workspace.store(
        with_prefix_sum(workspace, offsets, ["route", "key"], "size")
    )
    first_row = F.min(struct("route", "key", "before")).alias("first")
    first_rows = sorted(
        row.first
        for row in offsets.groupBy(get_partition_id("before")).agg(first_row).collect()
    )
    first_routes, first_keys, first_offsets = (
        np.array(first_rows, np.int64).reshape(-1, 3).T
    )
    lower_bounds = np.rec.fromarrays([first_routes, first_keys])

    def lookup_offsets(texts: pa.Array, keys: pa.Array) -> pa.Array:
        routes = np.concatenate(
            [
                _compute_routing_keys(_hash_terms(chunk))
                for chunk in iter_chunks(texts, SCAN_BYTES)
            ]
        )
        positions = np.searchsorted(
            lower_bounds, np.rec.fromarrays([routes, keys.to_numpy()]), "right"
        )
        return make_struct_array(route=routes, milestone=first_offsets[positions - 1])

    def with_routing_columns(df: DataFrame) -> DataFrame:
        routing = arrow_udf(lookup_offsets, "route long, milestone long")("text", "key")
        return df.withColumn("found", routing).select(*docs.columns, "found.*")

    boundary_groups, max_count = workspace.store_measured(
        offsets.filter(
            get_partition_id("before")
            < get_partition_id("before + size - size DIV count")
        ),
        F.max("count"),
    )
    if max_count is None:
        return with_routing_columns(docs)
    boundary_groups = broadcast(workspace.keep(boundary_groups))
    boundary_docs = join_with_row_number(
        docs, boundary_groups, ["key"], max_count
    ).selectExpr(
        *docs.columns, "route", "before + repeat * (size DIV count) AS milestone"
    )
    return with_routing_columns(docs.join(boundary_groups, "key", "anti")).unionByName(
        boundary_docs
    )


def _add_shard_ids(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Add ``shard`` to a sorted partition whose first ``milestone`` is an exact global offset."""
    offset = None
    for batch in batches:
        sizes = _estimate_doc_sizes(batch["text"])
        ends = sizes.cumsum() + (
            batch["milestone"][0].as_py() if offset is None else offset
        )
        offset = ends[-1]
        yield batch.append_column("shard", pa.array((ends - sizes) // shard_bytes))


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per document, then the partition's document frequencies in null-key rows."""
    doc_freqs = np.zeros(2**TERM_BITS, np.int64)
    empty_stats = pa.table(
        {name: pa.array([], pa.int64()) for name in ("key", "route", "size", "words")}
    )
    empty_blocks = pa.table(to_sparse_blocks(doc_freqs[:0]))

    def union_by_name(doc_stats: pa.Table, blocks: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [doc_stats, blocks], promote_options="default"
        ).to_batches()

    for batch in batches:
        routes, sizes, lengths = [], [], []
        for texts in iter_chunks(batch["text"], SCAN_BYTES):
            terms, counts = count_terms(texts)
            np.add.at(doc_freqs, terms.values, 1)
            routes.append(_compute_routing_keys(terms))
            sizes.append(_estimate_doc_sizes(texts))
            lengths.append(
                np.bincount(counts.owners, counts.values, len(texts)).astype(np.int64)
            )
        columns = [batch["key"], *map(np.concatenate, (routes, sizes, lengths))]
        yield from union_by_name(
            pa.table(columns, schema=empty_stats.schema), empty_blocks
        )
    yield from union_by_name(empty_stats, pa.table(to_sparse_blocks(doc_freqs)))


def _compute_routing_keys(terms: RaggedArray) -> np.ndarray:
    """Bit-pack several MinHashes of each text's terms into one integer routing key."""
    routes = np.zeros(len(terms), np.int64)
    non_empty = np.flatnonzero(terms.lengths)
    hashes = terms.values
    bits = 63 // ROUTING_MINHASHES
    for _ in range(ROUTING_MINHASHES):
        hashes = mix64(hashes + 1)
        minhashes = np.minimum.reduceat(hashes, terms.offsets[non_empty])
        routes[non_empty] = routes[non_empty] << bits | top_bits(mix64(minhashes), bits)
    return routes


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: BytePairEncoder, eos_id: int
) -> Iterator[pa.RecordBatch]:
    """Replace each row's text with ``terms``, ``counts`` and ``token_ids``."""
    for batch in batches:
        row_offset = 0
        for texts in iter_chunks(batch["text"], DICTIONARY_BYTES):
            for ids in encoder.encode(texts):
                rows = batch.slice(row_offset, len(ids))
                row_offset = row_offset + len(ids)
                terms, counts = count_terms(rows["text"])
                ids_with_eos = np.insert(
                    ids.values.view(np.uint32), ids.offsets[1:], eos_id
                )
                yield pa.record_batch(
                    {
                        "shard": rows["shard"],
                        "doc_id": rows["doc_id"],
                        "terms": terms.to_binary(),
                        "counts": counts.to_binary(),
                        "token_ids": RaggedArray.of_lengths(
                            ids_with_eos, ids.lengths + 1
                        ).to_binary(),
                    }
                )


def _pack_shard(
    shard: pa.RecordBatch, index: InvertedIndex, window: int
) -> pa.RecordBatch:
    """Concatenate a shard's tokens in packing order and split at document and window boundaries."""
    tokens = RaggedArray.of_binary(shard["token_ids"], np.uint32)
    order = np.array(compute_packing_order(index, tokens.lengths.tolist(), window))
    stream = RaggedArray.of_binary(shard["token_ids"].take(order), np.uint32)
    boundaries = np.union1d(stream.offsets, np.arange(0, len(stream.values), window))
    starts = boundaries[:-1]
    doc_indices = np.searchsorted(stream.offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": shard["doc_id"].take(order[doc_indices]),
            "start": starts - stream.offsets[doc_indices],
            "length": np.diff(boundaries),
            "doc_tokens": stream.lengths[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << SEQUENCE_BITS)
            + starts // window,
            "offset": starts % window,
            "token_ids": RaggedArray(stream.values, boundaries).to_binary(),
        }
    )
