"""Greedy WordPiece token counting in linear time, without constructing the tokens.

The automaton is LinMaxMatch from Song et al., "Fast WordPiece Tokenization" (2021), with each list
of failure pops reduced to its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faremill.llm import words
from faremill.llm.arrays import RaggedArray
from faremill.llm.batches import (
    DICTIONARY_BYTES,
    dictionary_encode_words,
    make_chunked_udf,
    make_struct_array,
)

CONTINUATION_PREFIX = "##"
WORD_START, WORD_REST, DEAD_END = 0, 1, -1
CHARACTER_BITS = 21
COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")


class WordPieceTrie:
    """WordPiece vocabulary trie with separate roots for word-initial and continuation pieces.

    When a node has no edge for the next character, greedy matching emits ``popped[node]`` tokens
    and follows the failure link ``fallback[node]``, which represents the remaining characters.
    Both are precomputed, so matching never backtracks.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for piece in vocabulary:
            stripped = piece.removeprefix(CONTINUATION_PREFIX) or piece
            node = WORD_START if stripped == piece else WORD_REST
            for code_point in map(ord, stripped):
                if (
                    node := children[node].setdefault(code_point, len(children))
                ) == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self.edges: dict[int, int] = {}
        self.fallback = [DEAD_END] * len(children)
        self.popped = [0] * len(children)
        queue = deque([WORD_START, WORD_REST])
        while queue:
            parent = queue.popleft()
            for code_point, node in children[parent].items():
                self.edges[parent << CHARACTER_BITS | code_point] = node
                queue.append(node)
                if node in terminal_nodes:
                    self.fallback[node], self.popped[node] = WORD_REST, 1
                    continue
                link = self.fallback[parent]
                popped = self.popped[parent]
                while link != DEAD_END and code_point not in children[link]:
                    link, popped = self.fallback[link], popped + self.popped[link]
                if link != DEAD_END:
                    self.fallback[node], self.popped[node] = (
                        children[link][code_point],
                        popped,
                    )

    def pieces(self, word: str) -> int:
        """Count the pieces in a word's greedy tokenization, or return 0 if tokenization fails."""
        edges = self.edges
        fallback = self.fallback
        popped = self.popped
        node, count = WORD_START, 0
        for code_point in map(ord, word):
            while (next_node := edges.get(node << CHARACTER_BITS | code_point)) is None:
                node, count = fallback[node], count + popped[node]
                if node == DEAD_END:
                    return 0
            node = next_node
        while node > WORD_REST:
            node, count = fallback[node], count + popped[node]
        return count if node == WORD_REST else 0

    def count(self, texts: pa.Array) -> pa.StructArray:
        """Compute :data:`COUNT_COLUMNS` for each text, tokenizing each distinct word only once."""
        distinct_words, chunks = dictionary_encode_words(texts, _word_starts)
        stripped = (word.rstrip() for word in distinct_words.to_pylist())
        n_pieces = np.fromiter(
            (self.pieces(word) if word else -1 for word in stripped), np.int64
        )
        per_word = np.array(
            [n_pieces >= 0, np.maximum(n_pieces, n_pieces >= 0), n_pieces == 0]
        )
        totals = [
            [
                np.diff(np.append(0, n.take(chunk.values).cumsum())[chunk.offsets])
                for n in per_word
            ]
            for chunk in chunks
        ]
        return make_struct_array(
            **dict(zip(COUNT_COLUMNS, np.concatenate(totals, axis=1), strict=True))
        )


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown``, counted over the whole text.

    Continuation pieces in ``vocabulary`` start with ``##``. A word is a run of letters and digits,
    or any other single non-whitespace character. Matching is case-sensitive, with no maximum word
    length. A word that cannot be tokenized is unknown and counts as one token. Rows are processed
    independently without a shuffle, and null or blank text gets zero counts.
    """
    return_type = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = make_chunked_udf(
        WordPieceTrie(vocabulary).count, return_type, DICTIONARY_BYTES
    )("text")
    return docs.withColumns({name: counts[name] for name in COUNT_COLUMNS})


def build_word_piece_vocabulary(pieces: Iterable[str]) -> list[str]:
    """Build a WordPiece vocabulary from pieces that mark a word's start with a leading space.

    By WordPiece convention, a single character can both start and continue a word.
    """
    vocabulary = set()
    for piece in pieces:
        stripped = piece.lstrip(" ")
        if len(stripped) == 1:
            vocabulary |= {stripped, CONTINUATION_PREFIX + stripped}
        elif stripped.isalnum():
            vocabulary.add(
                CONTINUATION_PREFIX + stripped if stripped == piece else stripped
            )
    return sorted(vocabulary)


def _word_starts(text: RaggedArray) -> np.ndarray:
    """Return a mask of each word's first byte. Whitespace stays with the preceding word."""
    code_points = np.frombuffer(
        text.values.tobytes().decode().encode("utf-32-le"), np.int32
    )
    char_classes = words.get_char_classes(code_points.max(initial=0)).take(code_points)
    is_alnum = (char_classes == words.LETTER) | (char_classes == words.DIGIT)
    is_word_start = char_classes != words.SPACE
    is_word_start[1:] &= ~(is_alnum[1:] & is_alnum[:-1])
    byte_mask = text.values & 0xC0 != 0x80
    byte_mask[byte_mask] = is_word_start
    return byte_mask
