"""Language identification by rank-order profiles of character n-grams.

The method is that of Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994).
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    row_number,
    struct,
)

from faremill.llm import words
from faremill.llm.arrays import RaggedArray, count_pairs, concat_ranges, top_bits
from faremill.llm.batches import iter_chunks, make_chunked_udf, make_struct_array

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
# Width of an n-gram hash. Leaves room to pack the text's row index into the same integer.
NGRAM_HASH_BITS = 48
# A task flushes its partial counts once it has buffered more than this many.
MAX_BUFFERED_COUNTS = 2**20
# Profiles are serialized with every task, so limit the cardinality of the language column.
MAX_LANGUAGES = 2_000
MIN_SCORE = 0.1


class LanguageProfiles:
    """The top n-grams of each language, ranked by descending frequency and indexed by n-gram."""

    def __init__(self, ranked_ngrams: Mapping[str, Sequence[int]], size: int) -> None:
        self.languages = sorted(ranked_ngrams)
        self.size = size
        profiles = RaggedArray.of_lists(
            [ranked_ngrams[language] for language in self.languages], np.int64
        )
        order = np.argsort(profiles.values, kind="stable")
        ngrams, language_counts = np.unique(profiles.values, return_counts=True)
        # The last entry is a sentinel for out-of-vocabulary n-grams.
        self.grams = np.append(ngrams, 2**NGRAM_HASH_BITS)
        self.entries = RaggedArray.of_lengths(order, np.append(language_counts, 0))
        self.entry_language = profiles.owners
        self.entry_rank = np.arange(len(order)) - profiles.offsets[profiles.owners]

    def closest(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's closest language by out-of-place distance, and its score.

        Each n-gram in a text's profile costs the difference between its text and language ranks,
        or the profile size if the language lacks it. Summing the savings relative to that maximum
        penalty means only the languages that contain the n-gram need to be visited.
        """
        text_profiles = build_text_profiles(texts, self.size)
        text_idx = text_profiles.owners
        ranks = np.arange(len(text_idx)) - text_profiles.offsets[text_idx]
        ngram_idx = np.searchsorted(self.grams, text_profiles.values)
        ngram_idx[self.grams[ngram_idx] != text_profiles.values] = len(self.grams) - 1
        matches = self.entries.take(ngram_idx)
        match_scores = self.size - np.abs(
            self.entry_rank[matches.values] - ranks.repeat(matches.lengths)
        )
        labels = self.languages or [UNDETERMINED]
        flat_idx = (
            text_idx.repeat(matches.lengths) * len(labels)
            + self.entry_language[matches.values]
        )
        scores = np.bincount(flat_idx, match_scores, len(texts) * len(labels)).reshape(
            len(texts), -1
        )
        best_idx = np.where(
            text_profiles.lengths > 0, scores.argmax(axis=1), len(labels)
        )
        return make_struct_array(
            lang=pa.array([*labels, UNDETERMINED], pa.string()).take(best_idx),
            score=scores.max(axis=1)
            / (self.size * np.maximum(text_profiles.lengths, 1)),
        )


def fit_profiles(docs: DataFrame, size: int = 400) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from n-gram counts over the full text of all its documents.

    Counts are pre-aggregated before the shuffle, so a dominant language does not become a hot key.
    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Frequency ties are broken by n-gram hash.
    """
    counts = (
        docs.filter(col("lang").isNotNull())
        .select("lang", "text")
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    profiles = (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(array_sort(collect_list(struct("rank", "gram")))["gram"].alias("grams"))
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return LanguageProfiles(dict(profiles), size)


def detect_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, where score is 1 - distance / maximum distance.

    Each row is classified independently from its full text alone, without a shuffle. The result is
    ``und`` with score 0 if the text is null or has no letters, or if no profiles were fitted. Ties
    between languages are broken alphabetically.
    """
    prediction = _predict_language(profiles)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the unmodified rows predicted to be in ``languages`` (default: any fitted language).

    Drops texts with no letters and texts scoring below ``min_score``, such as those in an unseen
    script. If no profiles were fitted, nothing can be classified and all rows are returned.
    """
    if not profiles.languages:
        return docs
    prediction = _predict_language(profiles)
    allowed_langs = list(profiles.languages if languages is None else languages)
    return docs.filter(
        prediction["lang"].isin(allowed_langs) & (prediction["score"] >= min_score)
    )


def hash_char_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every n-gram in each lowercased, space-padded word."""
    chars = words.to_code_points(texts, lower=True)
    is_letter = (words.get_char_classes(chars.values.max()) == words.LETTER).take(
        chars.values
    )
    code_points = np.where(is_letter, chars.values, ord(" ")).view(np.uint64)
    hashes = np.zeros(len(code_points), np.uint64)
    text_idx = []
    ngrams = []
    for offset in range(min(MAX_NGRAM_SIZE, len(code_points))):
        count = len(code_points) - offset
        hashes = (hashes[:count] + code_points[offset:]) * np.uint64(words.HASH_BASE)
        if offset < 2:
            within_word = is_letter[:count] | is_letter[offset:]
        else:
            within_word = np.logical_and.reduce(
                [is_letter[i : count + i] for i in range(1, offset)]
            )
        starts = np.flatnonzero(within_word)
        text_idx.append(
            RaggedArray(starts, np.searchsorted(starts, chars.offsets)).owners
        )
        ngrams.append(top_bits(hashes.take(starts), NGRAM_HASH_BITS))
    return np.concatenate(text_idx), np.concatenate(ngrams)


def build_text_profiles(texts: pa.Array, size: int) -> RaggedArray:
    """Return the top ``size`` n-grams of each text, in descending order of frequency."""
    text_idx, ngrams, counts = count_pairs(*hash_char_ngrams(texts), NGRAM_HASH_BITS)
    distinct = RaggedArray.of_owners(ngrams, text_idx, len(texts))
    max_count = counts.max(initial=0)
    index_bits = len(ngrams).bit_length()
    sorted_keys = np.sort(
        (text_idx * max_count + max_count - counts) << index_bits
        | np.arange(len(ngrams))
    )
    lengths = np.minimum(distinct.lengths, size)
    top_idx = (
        sorted_keys[concat_ranges(distinct.offsets[:-1], lengths)]
        & (1 << index_bits) - 1
    )
    return RaggedArray.of_lengths(ngrams[top_idx], lengths)


def _predict_language(profiles: LanguageProfiles) -> Column:
    return make_chunked_udf(profiles.closest, "lang string, score double")("text")


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .rename_columns(["lang", "gram", "n"])
            .to_batches()
        )

    buffer, buffered_rows = [], 0
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                ngrams, counts = np.unique(
                    hash_char_ngrams(texts)[1], return_counts=True
                )
                labels = pa.repeat(language, len(ngrams))
                buffer.append(pa.table({"lang": labels, "gram": ngrams, "n": counts}))
                buffered_rows += len(ngrams)
                if buffered_rows > MAX_BUFFERED_COUNTS:
                    yield from aggregate_counts(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield from aggregate_counts(buffer)
