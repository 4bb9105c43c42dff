"""Tests that BPE encoding and decoding match the sentencepiece library."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from faremill.llm import merges, queries, sentence_pieces
from faremill.llm.arrays import RaggedArray
from faremill.session import create_small_df
from tests.compare import assert_same_rows
from tests.llm import made_up

HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
# UNK, BOS, EOS, two whitespace pieces, and the byte-fallback ids of a space and the space marker.
EDGE_CASE_TOKEN_IDS = (0, 1, 2, 259, 28705, *(3 + byte for byte in " ▁".encode()))


@pytest.fixture(scope="module")
def path() -> str:
    return queries.tokenizer_file(queries.SENTENCE_PIECE_FILE)


@pytest.fixture(scope="module")
def model(path) -> sentence_pieces.PieceModel:
    return sentence_pieces.load_model(path)


@pytest.fixture(scope="module")
def library(path) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=path, add_bos=True, add_eos=True, num_threads=1
    )


def encode_texts(
    model: sentence_pieces.PieceModel, texts: list[str]
) -> list[list[int]]:
    ids = model.encode(pa.array(texts))
    return [ids[row].tolist() for row in range(len(texts))]


@HYPOTHESIS_SETTINGS
@given(texts=made_up.TEXTS_STRATEGY)
def test_encode_matches_library_on_arbitrary_text(model, library, texts):
    assert encode_texts(model, texts) == library.encode(texts)


@HYPOTHESIS_SETTINGS
@given(
    rows=st.lists(
        st.lists(st.integers(0, 31_999) | st.sampled_from(EDGE_CASE_TOKEN_IDS)),
        min_size=1,
    )
)
def test_decode_matches_library_on_arbitrary_ids(model, library, rows):
    assert model.decode(RaggedArray.of_lists(rows, np.uint32)) == [
        library.decode(ids) for ids in rows
    ]


@pytest.mark.parametrize("longest_round_word", [0, 10**6], ids=["heap", "rounds"])
def test_encode_matches_library_on_long_words_and_tied_merges(
    model, library, monkeypatch, longest_round_word
):
    monkeypatch.setattr(merges, "LONGEST_ROUND_WORD", longest_round_word)
    runs = [
        unit * n + "x"
        for unit in (" ", "a", "ab", "-", "= ")
        for n in (*range(1, 40), 700)
    ]
    texts = [*runs, "".join(made_up.words(random.Random(0), 300))]
    assert encode_texts(model, texts) == library.encode(texts)


def test_corpus_round_trip_matches_library(spark, corpus, corpus_texts, library):
    expected = []
    for doc_id, text in corpus_texts.items():
        ids = library.encode(text)
        digests = (
            sha256(data)
            for data in (np.array(ids, "<u4"), library.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_same_rows(queries.sentence_piece_round_trip(spark, corpus), expected)


def test_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model, library):
    rows = sentence_pieces.decode(
        sentence_pieces.encode(odd_docs, model), model
    ).collect()
    assert len(rows) == len(made_up.make_edge_case_rows())
    for row in rows:
        ids = library.encode(row.text or "")
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids)
    assert sentence_pieces.encode(no_docs, model).collect() == []
    empty_ids_df = create_small_df(spark, [(None,), (b"",)], "token_ids binary")
    assert [
        row.decoded for row in sentence_pieces.decode(empty_ids_df, model).collect()
    ] == ["", ""]


def test_rejects_unsupported_model(path, tmp_path):
    proto = ModelProto.FromString(Path(path).read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="keep all white space"):
        sentence_pieces.load_model(str(tmp_path / "other.model"))
