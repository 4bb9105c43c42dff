"""The ids of a byte-level BPE tokenizer, computed once per distinct word."""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from faremill.llm.arrays import RaggedArray
from faremill.llm.batches import iter_chunks
from faremill.llm.merges import MergeTable, encode_by_words

# An optional space followed by Latin, Greek or Cyrillic letters; the pre-tokenizer never splits these.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-џ]+$"
# Every non-ASCII whitespace character has a UTF-8 lead byte of 0xC2 or 0xE1 to 0xE3.
UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Lead bytes of U+00C0 to U+023F, which are all letters except the multiplication and division signs.
LATIN_LEADS = range(0xC3, 0xC9)
LATIN_SIGNS = "×÷"
# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class BytePairEncoder:
    """Produces the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``, much faster.

    Texts are split only at guaranteed pre-tokenizer boundaries. Plain words use vectorized merges,
    and all other spans fall back to the tokenizer. The tokenizer file is read on the driver and
    serialized with the tasks. Raises ``ValueError`` if it is not a plain byte-level BPE.
    """

    def __init__(self, path: str) -> None:
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(Tokenizer.from_str(self.definition).to_str())
        _validate_tokenizer_config(config)
        vocab = config["model"]["vocab"]
        self.merges = MergeTable(
            (vocab[left], vocab[right], rank, vocab[left + right])
            for rank, (left, right) in enumerate(config["model"]["merges"])
        )
        fallback_code_points = iter(range(0x100, 0x200))
        byte_chars = [
            chr(b if b in PRINTABLE_BYTES else next(fallback_code_points))
            for b in range(256)
        ]
        self.byte_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self.added = [token["content"].encode() for token in config["added_tokens"]]
        self._tokenizer: Tokenizer | None = None
        self._known = pa.array([], pa.string()), RaggedArray.of_lists([], np.int32)

    def encode(self, texts: pa.Array) -> Iterator[RaggedArray]:
        """Yield the token IDs of each text, one chunk of texts at a time, treating nulls as empty."""
        return encode_by_words(texts, self._word_starts, self._encode_words)

    def _word_starts(self, text_bytes: RaggedArray) -> np.ndarray:
        data = text_bytes.values
        is_letter = (data | 0x20) - ord("a") < 26
        is_accented = data[:-1] - LATIN_LEADS.start < len(LATIN_LEADS)
        for sign in LATIN_SIGNS:
            is_accented &= data[1:] != sign.encode()[-1]
        is_letter[1:] |= is_accented
        is_space = data == ord(" ")
        is_newline = data == ord("\n")
        is_non_space = data > ord(" ")
        for lead_byte in UNICODE_SPACE_LEAD_BYTES:
            is_non_space &= data != lead_byte
        is_start = np.zeros(len(data), bool)
        is_start[:-1] = (is_space | is_newline)[:-1] & is_non_space[1:]
        is_start[1:] |= is_newline[:-1] & is_non_space[1:]
        is_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        # The tokenizer matches added tokens first, so texts that contain one are not split.
        for token in self.added:
            if token in data.tobytes():
                has_token = pc.match_substring(text_bytes.to_binary(), token).to_numpy(
                    zero_copy_only=False
                )
                is_start &= ~has_token.repeat(text_bytes.lengths)
        return is_start

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode distinct words, reusing token IDs cached by the previous call."""
        cached_words, cached_ids = self._known
        indices = (
            pc.index_in(words, cached_words).fill_null(-1).to_numpy().astype(np.int64)
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(cached_words) + np.arange(len(misses))
        token_ids = RaggedArray.stacked(
            [cached_ids, self._encode_new_words(words.take(misses))]
        ).take(indices)
        self._known = words, token_ids
        return token_ids

    def _encode_new_words(self, words: pa.Array) -> RaggedArray:
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self.definition)
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_bytes = RaggedArray.of_binary(words.filter(is_plain), np.uint8)
        id_chunks = [
            self.merges.apply(
                RaggedArray(self.byte_ids[word_bytes.values], word_bytes.offsets)
            )
        ]
        for fallback_words in iter_chunks(words.filter(~is_plain)):
            encodings = (
                self._tokenizer.encode(s, add_special_tokens=False)
                for s in fallback_words.tolist()
            )
            id_chunks.append(
                RaggedArray.of_lists([encoding.ids for encoding in encodings], np.int32)
            )
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return RaggedArray.stacked(id_chunks).take(indices)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(model[option] for option in unsupported_options)
    ):
        raise ValueError(
            "the tokenizer must be a byte-level BPE without further steps or options"
        )
