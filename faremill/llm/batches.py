"""Helpers for running NumPy code over Spark's Arrow batches in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from faremill.llm.arrays import RaggedArray, chunk_slices, find_runs

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 2**18
ROW_OVERHEAD_BYTES = 64
# Each distinct word is processed only once within this many bytes of text.
DICTIONARY_BYTES = 2**23
VECTOR_BLOCK_BITS = 14
VECTOR_BLOCKS_SCHEMA = "stripe long, places binary, amounts binary"


def iter_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Split a string or binary column into chunks of about ``chunk_bytes``, treating nulls as empty.

    Values are never split: an oversized value gets its own chunk.
    """
    column = column.fill_null("")
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    return (column[chunk_slice] for chunk_slice in chunk_slices(sizes, chunk_bytes))


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to each chunk from :func:`iter_chunks`."""

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield from map(func, iter_chunks(column, chunk_bytes))

    return arrow_udf(apply, return_type)


def dictionary_encode_words(
    texts: pa.Array, find_word_starts: Callable[[RaggedArray], np.ndarray]
) -> tuple[pa.Array, list[RaggedArray]]:
    """Return a dictionary of distinct words and each chunk of texts as indices into it.

    ``find_word_starts`` returns a boolean mask of the UTF-8 bytes that start a word.
    """
    word_chunks, row_offsets = [], []
    for chunk in iter_chunks(texts):
        text_bytes = RaggedArray.of_binary(chunk, np.uint8)
        is_boundary = np.append(find_word_starts(text_bytes), True)
        is_boundary[text_bytes.offsets] = True
        starts = np.flatnonzero(is_boundary)
        word_chunks.append(
            RaggedArray(text_bytes.values, starts).to_binary().view(pa.string())
        )
        row_offsets.append(np.searchsorted(starts, text_bytes.offsets))
    encoded = pa.concat_arrays(word_chunks).dictionary_encode()
    # Otherwise Arrow's pool retains the hash table's memory for the lifetime of the reused worker.
    pa.default_memory_pool().release_unused()
    word_ids = np.split(
        encoded.indices.to_numpy(),
        np.cumsum([len(words) for words in word_chunks[:-1]]),
    )
    return encoded.dictionary, list(map(RaggedArray, word_ids, row_offsets))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per group from batches already sorted by ``key``.

    For many small groups, this is much cheaper than ``applyInArrow``, which opens a new Arrow
    stream per group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start, length in zip(
            *find_runs(batch[key].to_numpy(zero_copy_only=False)), strict=True
        ):
            if pending and (start or pending[0][key][0] != batch[key][0]):
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, length))
    if pending:
        yield pa.concat_batches(pending)


def to_sparse_blocks(vector: np.ndarray) -> pa.RecordBatch:
    """Encode a task's partial sum vector as :data:`VECTOR_BLOCKS_SCHEMA` rows, omitting zeros."""
    indices = np.flatnonzero(vector)
    starts, lengths = find_runs(indices >> VECTOR_BLOCK_BITS)
    return pa.record_batch(
        {
            "stripe": indices[starts] >> VECTOR_BLOCK_BITS,
            "places": RaggedArray.of_lengths(
                indices.astype(np.int32), lengths
            ).to_binary(),
            "amounts": RaggedArray.of_lengths(
                vector[indices].astype(np.float64), lengths
            ).to_binary(),
        }
    )


def sum_sparse_blocks(blocks_df: DataFrame, size: int) -> np.ndarray:
    """Sum vectors of length ``size`` on the executors and collect only the result to the driver."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        vector = np.zeros(size)
        for batch in batches:
            indices = RaggedArray.of_binary(batch["places"], np.int32).values
            np.add.at(
                vector,
                indices,
                RaggedArray.of_binary(batch["amounts"], np.float64).values,
            )
        return vector

    sums_df = blocks_df.repartition("stripe").mapInArrow(
        lambda batches: iter([to_sparse_blocks(sum_batches(batches))]),
        VECTOR_BLOCKS_SCHEMA,
    )
    return sum_batches(sums_df.toArrow().to_batches())
