"""Vectorized character classification and word and n-gram hashing for batches of texts."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Hashable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faremill.llm.arrays import RaggedArray, mix64
from faremill.llm.batches import CHUNK_BYTES

SPACE, LETTER, DIGIT, MARK = range(4)
# A split rule maps each of the four character classes to a group. A word is a run of characters in
# the same group, and group 0 marks separators.
SPLIT_ON_WHITESPACE = (0, 1, 1, 1)
WORDS_AND_PUNCTUATION = (0, 1, 1, 2)
WORDS_ONLY = (0, 1, 1, 0)
# The base of the polynomial hashes; any large odd number would do.
HASH_BASE = 0x9E3779B97F4A7C15


def to_code_points(texts: pa.Array, lower: bool) -> RaggedArray:
    """Convert texts to code points, padding both ends with a space so no word spans two texts."""
    strings = (pc.ascii_lower(texts) if lower else texts).to_pylist()
    if lower:
        # A lookup table cannot lowercase U+0130 (expands to two characters) or U+03A3 (contextual).
        strings = [
            text.lower() if "İ" in text or "Σ" in text else text for text in strings
        ]
    utf32 = np.frombuffer(f" {'  '.join(strings)} ".encode("utf-32-le"), np.uint32)
    code_points = utf32.astype(np.int64)
    if lower and len(non_ascii_idx := np.flatnonzero(utf32 > 0x7F)):
        non_ascii = code_points.take(non_ascii_idx)
        code_points[non_ascii_idx] = _lowercase_table(
            int(non_ascii.max()).bit_length()
        ).take(non_ascii)
    return RaggedArray.of_lengths(code_points, [len(text) + 2 for text in strings])


def get_char_classes(max_code_point: int) -> np.ndarray:
    """Return a character class lookup table up to and including ``max_code_point``."""
    return _char_class_table(int(max_code_point).bit_length())[
        : int(max_code_point) + 1
    ]


def hash_words(
    texts: pa.Array, rule: tuple[int, ...], lower: bool = True
) -> RaggedArray:
    """Compute a 64-bit hash of each word in each text. ``texts`` must not contain nulls."""
    encoded = to_code_points(texts, lower)
    code_points = encoded.values
    groups = _char_group_table(rule, int(code_points.max()).bit_length()).take(
        code_points
    )
    boundaries = np.flatnonzero(groups[1:] != groups[:-1])
    # With a single non-separator group, every other boundary starts a word.
    starts = (
        np.flatnonzero(groups[1:].take(boundaries) > 0)
        if max(rule) > 1
        else slice(0, None, 2)
    )
    before_idx = boundaries[starts]
    last_idx = boundaries[1:][starts]

    # A difference of prefix sums gives a word's polynomial hash times a position-dependent power.
    powers = (
        _powers(len(code_points))
        if len(code_points) > CHUNK_BYTES
        else _chunk_hash_powers()
    )
    sums = code_points.view(np.uint64)
    sums *= powers[: len(code_points)]
    np.cumsum(sums, out=sums)
    hashes = (sums.take(last_idx) - sums.take(before_idx)) * powers.take(
        len(code_points) - 1 - before_idx
    )
    hashes *= np.uint64(pow(HASH_BASE, -len(code_points), 2**64))
    return RaggedArray(mix64(hashes), np.searchsorted(before_idx, encoded.offsets))


def hash_ngrams(words: RaggedArray, size: int) -> RaggedArray:
    """Hash every n-gram of ``size`` words. A shorter text with at least one word gets one hash."""
    counts = words.lengths
    words_remaining = (
        np.repeat(words.offsets[1:], counts) - np.arange(len(words.values)) - 1
    )
    hashes = words.values.copy()
    for step in range(1, size):
        hashes *= np.uint64(HASH_BASE)
        hashes[:-step] += words.values[step:] * (words_remaining[:-step] >= step)
    is_valid = words_remaining >= size - 1
    is_valid[words.offsets[:-1][counts > 0]] = True
    return RaggedArray.of_lengths(
        mix64(hashes[is_valid]), np.maximum(counts - size + 1, counts > 0)
    )


def _picklable_cache(build: Callable[..., np.ndarray]) -> Callable[..., np.ndarray]:
    """Memoize ``build``. Unlike ``functools.cache``, the wrapper can be serialized with a task."""
    cache: dict[tuple, np.ndarray] = {}

    def wrapper(*args: Hashable) -> np.ndarray:
        if args not in cache:
            cache[args] = build(*args)
        return cache[args]

    return wrapper


def _char_table(bits: int) -> np.ndarray:
    return np.arange(min(2**bits, sys.maxunicode + 1), dtype=np.uint32).view("U1")


@_picklable_cache
def _char_class_table(bits: int) -> np.ndarray:
    predicates = [np.strings.isspace, np.strings.isalpha, np.strings.isalnum]
    classes = np.select(
        [pred(_char_table(bits)) for pred in predicates], [SPACE, LETTER, DIGIT], MARK
    )
    return classes.astype(np.uint8)


@_picklable_cache
def _char_group_table(rule: tuple[int, ...], bits: int) -> np.ndarray:
    return np.array(rule, np.uint8)[_char_class_table(bits)]


@_picklable_cache
def _lowercase_table(bits: int) -> np.ndarray:
    characters = _char_table(bits)
    is_capital = np.strings.istitle(characters)
    characters[is_capital] = np.strings.lower(characters[is_capital])
    return characters.view(np.uint32)


def _powers(count: int) -> np.ndarray:
    """Compute the first ``count`` powers of :data:`HASH_BASE` as an outer product of short arrays."""
    block_size = math.isqrt(count) + 1
    low = np.full(block_size, HASH_BASE, np.uint64).cumprod()
    high = low[-1] ** np.arange(block_size, dtype=np.uint64)
    return np.outer(high, low).ravel()[:count]


@_picklable_cache
def _chunk_hash_powers() -> np.ndarray:
    return _powers(CHUNK_BYTES)
