"""Vectorized byte-pair encoding (BPE) merges, applied to batches of words in rounds over flat arrays."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from faremill.llm.arrays import RaggedArray, chunk_slices, find_runs, top_bits
from faremill.llm.batches import dictionary_encode_words
from faremill.llm.words import HASH_BASE

NO_MERGE = 2**31 - 1
NO_SYMBOL = -1
SYMBOLS_PER_CHUNK = 2**16
# Merging in rounds is quadratic in word length, so longer words use a heap instead.
LONGEST_ROUND_WORD = 512


class MergeTable:
    """Hash table of BPE merge rules (left, right, rank, merged) with vectorized lookups.

    The pair with the lowest rank is merged first. Ties go to the leftmost pair.
    """

    def __init__(self, rules: Iterable[tuple[int, int, int, int]]) -> None:
        left, right, rank, merged = np.array(list(rules), np.int64).reshape(-1, 4).T
        self.bits = len(rank).bit_length() + 2
        self.keys = np.full(2**self.bits, -1)
        self.ranks = np.full(2**self.bits, NO_MERGE, np.int32)
        self.merged = np.zeros(2**self.bits, np.int32)
        keys = left << 32 | right
        pending = np.argsort(rank, kind="stable")
        while len(pending):
            slots, first_indices = np.unique(
                self.find(left[pending], right[pending]), return_index=True
            )
            inserted = pending[first_indices]
            self.keys[slots], self.ranks[slots] = keys[inserted], rank[inserted]
            self.merged[slots] = merged[inserted]
            pending = np.delete(pending, first_indices)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Find each pair's slot by linear probing. Pairs without a rule map to an empty slot."""
        keys = left.astype(np.int64) << 32 | right
        slots = top_bits(keys.view(np.uint64) * np.uint64(HASH_BASE), self.bits)
        stored_keys = self.keys.take(slots)
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] = next_slots = (slots[collisions] + 1) & len(
                self.keys
            ) - 1
            stored_keys = self.keys.take(next_slots)
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return slots

    def find_one(self, left: int, right: int) -> int:
        """Find the slot for a single pair. Scalar version of :meth:`find`."""
        key = left << 32 | right
        slot = key * HASH_BASE % 2**64 >> 64 - self.bits
        while self.keys.item(slot) not in (key, -1):
            slot = (slot + 1) % len(self.keys)
        return slot

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no rule applies. Words must be non-empty."""
        lengths = words.lengths
        order = (
            np.minimum(lengths, LONGEST_ROUND_WORD + 1)
            .astype(np.uint16)
            .argsort(kind="stable")
        )
        short_indices, long_indices = np.split(
            order, [np.count_nonzero(lengths <= LONGEST_ROUND_WORD)]
        )
        # Bucket words by length to limit padding: no word in a grid is twice as long as another.
        bucket_starts, _ = find_runs(np.frexp(lengths[short_indices])[1])
        results = [
            self._in_rounds(words.take(bucket[chunk]))
            for bucket in np.split(short_indices, bucket_starts[1:])
            for chunk in chunk_slices(lengths[bucket], SYMBOLS_PER_CHUNK)
        ]
        results.append(
            RaggedArray.of_lists(
                [self._from_heap(words[i]) for i in long_indices], np.int32
            )
        )
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[order] = np.arange(len(words))
        return RaggedArray.stacked(results).take(inverse_order)

    def _in_rounds(self, words: RaggedArray) -> RaggedArray:
        """Merge in rounds, applying each word's lowest-ranked available merge per round.

        Each word is a linked list in one grid column, with an empty sentinel cell at both ends.
        Symbols never move, and a single column-wise minimum finds the best pair for every word.
        """
        stride, lengths = len(words), words.lengths
        grid = np.full((lengths.max() + 2, stride), NO_SYMBOL, np.int32)
        grid[1:-1].T[np.arange(lengths.max()) < lengths[:, None]] = words.values
        symbols = grid.ravel()
        cells = np.arange(grid.size)
        predecessors = cells - stride
        successors = cells + stride
        slots = np.empty_like(cells)
        priorities = np.full(grid.size, NO_MERGE << 32)

        def update_candidates(
            pos: np.ndarray, left: np.ndarray, right: np.ndarray
        ) -> None:
            slots[pos] = pair_slots = self.find(left, right)
            priorities[pos] = self.ranks.take(pair_slots).astype(np.int64) << 32 | pos

        update_candidates(
            cells[stride : -2 * stride], grid[1:-2].ravel(), grid[2:-1].ravel()
        )
        while True:
            best = priorities.reshape(grid.shape)[1:-1].min(axis=0)
            pos = best[best < NO_MERGE << 32] & 2**32 - 1
            if not len(pos):
                occupied = grid != NO_SYMBOL
                return RaggedArray.of_lengths(
                    grid.T.compress(occupied.T.ravel()), occupied.sum(axis=0)
                )
            prev_pos = predecessors.take(pos)
            removed_pos = successors.take(pos)
            successors[pos] = next_pos = successors.take(removed_pos)
            predecessors[next_pos] = pos
            symbols[pos] = merged = self.merged.take(slots.take(pos))
            symbols[removed_pos], priorities[removed_pos] = NO_SYMBOL, NO_MERGE << 32
            context = np.concatenate(
                [symbols.take(prev_pos), merged, symbols.take(next_pos)]
            )
            update_candidates(
                np.concatenate([prev_pos, pos]),
                context[: -len(pos)],
                context[len(pos) :],
            )

    def _from_heap(self, word: np.ndarray) -> list[int]:
        """Apply the merge rules to a single long word using a heap and a linked list."""
        symbols, length = word.tolist(), len(word)
        successors = list(range(1, length + 1))
        predecessors = list(range(-1, length))
        heap: list[tuple[int, int, int]] = []
        slots: list[int | None] = [None] * length

        def update_candidate(pos: int) -> None:
            slots[pos] = None
            if successors[pos] < length:
                slots[pos] = slot = self.find_one(
                    symbols[pos], symbols[successors[pos]]
                )
                if (rank := self.ranks.item(slot)) != NO_MERGE:
                    heapq.heappush(heap, (rank, pos, slot))

        for pos in range(length):
            update_candidate(pos)
        while heap:
            _, pos, slot = heapq.heappop(heap)
            if slots[pos] == slot:
                removed_pos = successors[pos]
                symbols[pos], symbols[removed_pos], slots[removed_pos] = (
                    self.merged.item(slot),
                    None,
                    None,
                )
                successors[pos], predecessors[successors[removed_pos]] = (
                    successors[removed_pos],
                    pos,
                )
                update_candidate(pos)
                if pos:
                    update_candidate(predecessors[pos])
        return [symbol for symbol in symbols if symbol is not None]


def encode_by_words(
    texts: pa.Array,
    find_word_starts: Callable[[RaggedArray], np.ndarray],
    encode_words: Callable[[pa.Array], RaggedArray],
) -> Iterator[RaggedArray]:
    """Return the token ids for each chunk of texts, encoding each distinct word only once."""
    unique_words, word_index_chunks = dictionary_encode_words(texts, find_word_starts)
    return map(encode_words(unique_words).spell, word_index_chunks)
