"""Vectorized SentencePiece BPE encoding and decoding that match the reference library's output."""

from __future__ import annotations

import re
from functools import partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from faremill.llm.arrays import RaggedArray
from faremill.llm.batches import (
    DICTIONARY_BYTES,
    iter_chunks,
    make_chunked_udf,
    make_struct_array,
)
from faremill.llm.merges import MergeTable, encode_by_words

SPACE_MARK = "▁"
# Token ids take about twice the bytes of their text, and a chunk's ids are all in memory at once.
ENCODING_CHUNK_BYTES = DICTIONARY_BYTES // 2


class PieceModel(NamedTuple):
    """SentencePiece lookup tables, built by :func:`load_model` and serialized with each task."""

    begin: int
    end: int
    # Dummy prefix prepended to each text so that its first word is tokenized like any other.
    prefix: str
    merges: MergeTable
    # (code point, token id) rows for the single-character pieces.
    characters: np.ndarray
    # Indexed by token id: each piece's decoded bytes and its type flags.
    surfaces: RaggedArray
    is_byte: np.ndarray
    is_control: np.ndarray
    opens_word: np.ndarray

    def encode(self, texts: pa.Array, add_bos_eos: bool = True) -> RaggedArray:
        """Encode each text as token ids. ``texts`` must not contain nulls."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixed = pc.binary_replace_slice(normalized, 0, 0, self.prefix)
        normalized = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        ids = RaggedArray.stacked(
            encode_by_words(normalized, _find_word_starts, self._encode_words)
        )
        if not add_bos_eos:
            return ids
        positions = ids.offsets.repeat(2)[1:-1]
        special_ids = np.tile([self.begin, self.end], len(ids))
        return RaggedArray.of_lengths(
            np.insert(ids.values, positions, special_ids), ids.lengths + 2
        )

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode each row of token ids to text. An out-of-vocabulary id raises ``IndexError``."""
        row_bytes = self.surfaces.spell(ids).to_binary().to_pylist()
        return [self._text(ids[row], data) for row, data in enumerate(row_bytes)]

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        joined = RaggedArray.of_binary(words, np.uint8).values.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        # Unknown characters get temporary ids beyond the vocabulary, so no merge rule matches them.
        known_code_points, char_ids = self.characters.T
        max_code_point = code_points.max(initial=known_code_points.max())
        symbols = len(self.surfaces) + np.arange(max_code_point + 1, dtype=np.int32)
        symbols[known_code_points] = char_ids
        lengths = pc.utf8_length(words).to_numpy()
        return self._with_bytes(
            self.merges.apply(RaggedArray.of_lengths(symbols[code_points], lengths))
        )

    def _with_bytes(self, words: RaggedArray) -> RaggedArray:
        """Apply byte fallback: replace out-of-vocabulary characters with their UTF-8 byte pieces."""
        vocab_size = len(self.surfaces)
        byte_ids = np.flatnonzero(self.is_byte)
        is_oov = words.values >= vocab_size
        code_points, inverse = np.unique(
            words.values[is_oov] - vocab_size, return_inverse=True
        )
        words.values[is_oov] = vocab_size + inverse
        identity = RaggedArray(
            np.arange(vocab_size, dtype=np.uint32), np.arange(vocab_size + 1)
        )
        fallback_ids = [
            byte_ids[list(chr(code_point).encode())] for code_point in code_points
        ]
        return RaggedArray.stacked(
            [identity, RaggedArray.of_lists(fallback_ids, np.uint32)]
        ).spell(words)

    def _text(self, ids: np.ndarray, data: bytes) -> str:
        """Decode a row. Bytes that are invalid UTF-8 within their byte-piece run become U+FFFD."""
        is_byte = self.is_byte[ids]
        is_control = self.is_control[ids]
        text = data.decode(errors="replace")
        if "\ufffd" in text or (is_control[:-1] & is_byte[1:]).any():
            runs = (np.array(list(run)) for _, run in groupby(ids, self.is_byte.item))
            parts = (self.surfaces.take(run).values.tobytes() for run in runs)
            escaped = "".join(part.decode(errors="surrogateescape") for part in parts)
            text = re.sub(r"[\udc80-\udcff]", "\ufffd", escaped)
        has_prefix = bool(text) and self.opens_word[ids[is_control.argmin()]]
        return text[len(self.prefix) :] if has_prefix else text


def load_model(path: str) -> PieceModel:
    """Load a BPE model with byte fallback and no normalization; others raise ``ValueError``."""
    model = ModelProto.FromString(Path(path).read_bytes())
    _validate_model(model)
    vocab = load_text_pieces(path)
    trainer = model.trainer_spec
    ranks = np.unique([-entry.score for entry in model.pieces], return_inverse=True)[
        1
    ].tolist()
    is_byte = np.array([entry.type == entry.BYTE for entry in model.pieces])
    surfaces = {token_id: piece.encode() for piece, token_id in vocab.items()}
    surfaces |= {
        token_id: bytes([byte]) for byte, token_id in enumerate(np.flatnonzero(is_byte))
    }
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    return PieceModel(
        begin=trainer.bos_id,
        end=trainer.eos_id,
        prefix=" " if model.normalizer_spec.add_dummy_prefix else "",
        merges=MergeTable(
            (vocab[piece[:split]], vocab[piece[split:]], ranks[token_id], token_id)
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ),
        characters=np.array(
            [(ord(piece), i) for piece, i in vocab.items() if len(piece) == 1]
        ),
        surfaces=RaggedArray.of_lists(
            [surfaces.get(i, b"") for i in range(len(ranks))], np.uint8
        ),
        is_byte=is_byte,
        is_control=np.array([entry.type == entry.CONTROL for entry in model.pieces]),
        opens_word=np.array([entry.piece[0] == SPACE_MARK for entry in model.pieces]),
    )


def encode(docs: DataFrame, model: PieceModel, add_bos_eos: bool = True) -> DataFrame:
    """Add ``token_ids``: the ids of the full text, packed as little-endian 32-bit integers.

    Rows are encoded independently without a shuffle, so document ids and duplicates have no effect.
    Null text is treated as empty and yields only the BOS and EOS ids. When pairs tie on rank, the
    leftmost is merged first.
    """
    encode_udf = make_chunked_udf(
        lambda texts: model.encode(texts, add_bos_eos).to_binary(),
        "binary",
        ENCODING_CHUNK_BYTES,
    )
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    return docs.withColumn("token_ids", encode_udf.asNondeterministic()("text"))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null or empty ids give an empty string."""
    decode_udf = make_chunked_udf(partial(_decode_packed_ids, model), "string")
    return encoded.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass, using half as many Python workers."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        packed_ids = model.encode(texts).to_binary()
        decoded = pa.concat_arrays(
            [_decode_packed_ids(model, chunk) for chunk in iter_chunks(packed_ids)]
        )
        return make_struct_array(token_ids=packed_ids, decoded=decoded)

    result = make_chunked_udf(
        encode_and_decode, "token_ids binary, decoded string", ENCODING_CHUNK_BYTES
    )("text")
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def load_text_pieces(path: str) -> dict[str, int]:
    """Map a model's normal (text) pieces to token ids, replacing space markers with spaces."""
    pieces = ModelProto.FromString(Path(path).read_bytes()).pieces
    return {
        entry.piece.replace(SPACE_MARK, " "): token_id
        for token_id, entry in enumerate(pieces)
        if entry.type == entry.NORMAL
    }


def _decode_packed_ids(model: PieceModel, packed_ids: pa.Array) -> pa.Array:
    return pa.array(model.decode(RaggedArray.of_binary(packed_ids, "<u4")), pa.string())


def _find_word_starts(text: RaggedArray) -> np.ndarray:
    """Mark the first space of each run as a word start, since pieces only have leading spaces."""
    spaces = text.values == ord(" ")
    spaces[1:] &= ~spaces[:-1]
    return spaces


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    pieces = {entry.piece for entry in model.pieces if entry.type == entry.NORMAL}
    requirements = {
        "be a BPE model": trainer.model_type == TrainerSpec.BPE,
        "fall back to bytes": trainer.byte_fallback,
        "leave characters as they are": not normalizer.precompiled_charsmap,
        "keep all white space": not normalizer.remove_extra_whitespaces,
        "have spaces only at the start of pieces": not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        ),
        "have a piece for each character of its pieces": set("".join(pieces)) <= pieces,
        "have no user-defined or unused pieces": not any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"the model must {' and '.join(unmet)}")
