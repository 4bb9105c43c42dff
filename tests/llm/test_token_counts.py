"""Tests that the longest-match WordPiece trie agrees with a naive greedy reference."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from faremill.llm import queries, sentence_pieces, token_counts
from tests.compare import assert_same_rows
from tests.llm import made_up

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)
WORD_STRATEGY = st.text("abc", min_size=1, max_size=5)
SMALL_VOCABULARY = {
    "a",
    "e",
    "the",
    "##e",
    "##n",
    "##in",
    "##t",
    ".",
    "'",
    "#",
    "灯",
    "##灯",
    "1",
}


def count_greedy_wordpieces(word: str, vocabulary: set[str]) -> int:
    num_pieces = 0
    while word:
        prefix = "##" if num_pieces else ""
        match_lengths = [
            n
            for n in range(1, min(len(word), 20) + 1)
            if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, num_pieces = word[max(match_lengths) :], num_pieces + 1
    return num_pieces


def reference_token_counts(
    text: str | None, vocabulary: set[str]
) -> tuple[int, int, int]:
    piece_counts = [
        count_greedy_wordpieces(word, vocabulary)
        for word in re.findall(r"[^\W_]+|\S", text or "")
    ]
    return (
        len(piece_counts),
        sum(max(count, 1) for count in piece_counts),
        piece_counts.count(0),
    )


@pytest.fixture(scope="module")
def vocabulary() -> set[str]:
    pieces = sentence_pieces.load_text_pieces(
        queries.tokenizer_file(queries.SENTENCE_PIECE_FILE)
    )
    return set(token_counts.build_word_piece_vocabulary(pieces))


@HYPOTHESIS_SETTINGS
@given(
    initial_pieces=st.sets(WORD_STRATEGY),
    continuations=st.sets(WORD_STRATEGY),
    parts=st.lists(WORD_STRATEGY, min_size=1),
)
def test_trie_matches_greedy_count_on_arbitrary_vocabulary(
    initial_pieces, continuations, parts
):
    word = "".join(parts)
    for extra in ([], parts):
        pieces = {*initial_pieces, *extra[:1]} | {
            "##" + piece for piece in [*continuations, *extra]
        }
        assert token_counts.WordPieceTrie(pieces).pieces(
            word
        ) == count_greedy_wordpieces(word, pieces)


@HYPOTHESIS_SETTINGS
@given(texts=made_up.TEXTS_STRATEGY)
def test_splits_arbitrary_text_into_words_and_punctuation(texts):
    counts = (
        token_counts.WordPieceTrie(SMALL_VOCABULARY).count(pa.array(texts)).to_pylist()
    )
    assert [tuple(row.values()) for row in counts] == [
        reference_token_counts(text, SMALL_VOCABULARY) for text in texts
    ]


def test_corpus_counts_match_wordpiece_library(spark, corpus, corpus_texts, vocabulary):
    ids = {piece: token_id for token_id, piece in enumerate([*vocabulary, "[UNK]"])}
    reference = WordPiece(ids, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = [
        (
            doc_id,
            sum(
                len(reference.tokenize(word))
                for word in re.findall(r"[^\W_]+|\S", text)
            ),
        )
        for doc_id, text in corpus_texts.items()
    ]
    counts_df = queries.word_piece_counts(spark, corpus)
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)


def test_edge_case_rows_and_empty_input(odd_docs, no_docs, vocabulary):
    counts_df = token_counts.count_tokens(odd_docs, vocabulary)
    expected = [
        (doc_id, *reference_token_counts(text, vocabulary))
        for doc_id, text in made_up.make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", *token_counts.COUNT_COLUMNS), expected)
    assert token_counts.count_tokens(no_docs, []).collect() == []
