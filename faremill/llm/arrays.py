"""Ragged arrays backed by flat NumPy arrays, for vectorized processing within tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

# Preallocated range, long enough for most concat_ranges calls to reuse.
CACHED_ARANGE = np.arange(2**17)


class RaggedArray:
    """Variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values, self.offsets = values, offsets

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_owners(
        cls, values: np.ndarray, row_ids: np.ndarray, num_rows: int
    ) -> RaggedArray:
        """Build from values and their row indices, which must be in ascending order."""
        return cls(
            values,
            np.searchsorted(row_ids, np.arange(num_rows + 1, dtype=row_ids.dtype)),
        )

    @classmethod
    def of_lists(cls, rows: Sequence[Sequence[int]], dtype: type) -> RaggedArray:
        return cls.of_lengths(
            np.fromiter(chain(*rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type | str
    ) -> RaggedArray:
        """Reinterpret a string or binary column's bytes as ``dtype``; nulls become empty rows."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_vectors(cls, column: pa.Array) -> RaggedArray:
        """Build from a ``list<double>`` column; null lists become empty rows and null elements NaN."""
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    @classmethod
    def stacked(cls, arrays: Iterable[RaggedArray]) -> RaggedArray:
        values, lengths = zip(
            *((array.values, array.lengths) for array in arrays), strict=True
        )
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row_id: int) -> np.ndarray:
        return self.values[self.offsets[row_id] : self.offsets[row_id + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_ids: np.ndarray) -> RaggedArray:
        starts = self.offsets.take(row_ids)
        lengths = self.offsets[1:].take(row_ids) - starts
        return RaggedArray.of_lengths(
            self.values.take(concat_ranges(starts, lengths)), lengths
        )

    def spell(self, indices: RaggedArray) -> RaggedArray:
        """For each row of ``indices``, gather and concatenate the rows it references."""
        gathered = self.take(indices.values)
        return RaggedArray(gathered.values, gathered.offsets[indices.offsets])

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column with each row's bytes as one value."""
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    indices = (starts - lengths.cumsum() + lengths).repeat(lengths)
    indices += (
        CACHED_ARANGE[: len(indices)]
        if len(indices) <= len(CACHED_ARANGE)
        else np.arange(len(indices))
    )
    return indices


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], np.diff(boundaries)


def count_pairs(
    row_ids: np.ndarray, values: np.ndarray, value_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct (row ID, value) pairs and counts. Values must fit in ``value_bits`` bits."""
    keys = row_ids << value_bits
    keys |= values
    # 32-bit keys sort about twice as fast as 64-bit keys.
    sorted_keys = keys.astype(np.uint32) if keys.max(initial=0) < 2**32 else keys
    sorted_keys.sort()
    starts, counts = find_runs(sorted_keys)
    keys = sorted_keys.take(starts).astype(keys.dtype, copy=False)
    return keys >> value_bits, keys & (1 << value_bits) - 1, counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def top_bits(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Return the high bits of unsigned 64-bit hashes as indices below ``2 ** num_bits``."""
    return (hashes >> 64 - num_bits).view(np.int64)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(cumulative_sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(start + 1, int(np.searchsorted(cumulative_sizes, limit, "right")))
        yield slice(start, stop)
        start = stop
