"""Test language detection on held-out documents and against a reference distance implementation."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from pyspark.sql.functions import explode, lit

from faremill.llm import language, queries
from faremill.llm.words import HASH_BASE
from faremill.session import create_small_df
from tests.llm import made_up

PROFILE_SIZE = 60


def reference_ngram_profile(texts: list[str], size: int) -> list[int]:
    def hash_ngram(ngram: str) -> int:
        value = 0
        for character in ngram:
            value = (value + ord(character)) * HASH_BASE % 2**64
        return value >> 64 - language.NGRAM_HASH_BITS

    normalized = "".join(
        c if c.isalpha() else " " for text in texts for c in text.lower() + " "
    )
    padded_words = [f" {word} " for word in normalized.split()]
    ngrams = (
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    counts = Counter(hash_ngram(ngram) for ngram in ngrams if ngram != " ")
    return sorted(counts, key=lambda ngram_hash: (-counts[ngram_hash], ngram_hash))[
        :size
    ]


def out_of_place_distance(doc_profile: list[int], lang_profile: list[int]) -> int:
    return sum(
        abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else PROFILE_SIZE
        for rank, ngram in enumerate(doc_profile)
    )


@pytest.fixture(scope="module")
def samples() -> list[tuple[str, str]]:
    rng = random.Random(0)
    return [
        (made_up.generate_text(rng, 80, lang), lang) for lang in ("north", "south") * 6
    ]


@pytest.fixture(scope="module")
def profiles(spark, samples) -> language.LanguageProfiles:
    invalid_rows = [("no language given", None), (None, "empty"), ("123", "empty")]
    docs_df = create_small_df(spark, samples + invalid_rows, "text string, lang string")
    return language.fit_profiles(docs_df.repartition(3), PROFILE_SIZE)


def test_detects_language_of_held_out_documents(spark, corpus):
    predictions_df = queries.language_predictions(spark, corpus)
    assert predictions_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    joined_pdf = predictions_df.join(
        queries.read_table(spark, corpus, "documents"), "doc_id"
    ).toPandas()
    assert joined_pdf.score.between(0, 1).all()
    assert (joined_pdf.lang == joined_pdf.lang_pred)[joined_pdf.held_out].mean() >= 0.99


@settings(deadline=None, database=None, derandomize=True)
@given(texts=made_up.TEXTS_STRATEGY)
def test_text_profile_contains_most_frequent_ngrams(texts):
    actual = language.build_text_profiles(pa.array(texts), 12)
    assert [actual[i].tolist() for i in range(len(texts))] == [
        reference_ngram_profile([text], 12) for text in texts
    ]


def test_scores_match_reference_out_of_place_distance(spark, samples, profiles):
    reference_profiles = {
        name: reference_ngram_profile(
            [text for text, lang in samples if lang == name], PROFILE_SIZE
        )
        for name in ("north", "south")
    }
    rng = random.Random(1)
    texts = [
        made_up.generate_text(rng, n, name)
        for name in made_up.SYLLABLES
        for n in (1, 5, 300)
    ]
    for row in language.detect_language(
        made_up.documents(spark, texts), profiles
    ).collect():
        doc_profile = reference_ngram_profile([row.text], PROFILE_SIZE)
        distance, name = min(
            (out_of_place_distance(doc_profile, lang_profile), name)
            for name, lang_profile in reference_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            name,
            pytest.approx(1 - distance / PROFILE_SIZE / len(doc_profile)),
        )


def test_filter_drops_unknown_scripts_and_excluded_languages(spark, profiles):
    rng = random.Random(2)
    texts = [
        *(made_up.generate_text(rng, 50, lang) for lang in made_up.SYLLABLES),
        "404",
        None,
    ]
    docs_df = made_up.documents(spark, texts)
    for allowed_languages, expected_ids in ((None, [0, 1]), (["south"], [1])):
        filtered_rows = language.filter_by_language(
            docs_df, profiles, allowed_languages
        ).collect()
        assert sorted(row.doc_id for row in filtered_rows) == expected_ids


def test_detect_language_handles_edge_case_rows(odd_docs, profiles):
    rows = language.detect_language(odd_docs, profiles).collect()
    assert len(rows) == len(made_up.make_edge_case_rows())
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert row.lang_pred in (("north", "south") if has_letter else ("und",))
        assert 0 <= row.score <= has_letter


def test_breaks_ties_by_language_name(odd_docs):
    labeled_df = odd_docs.withColumn("lang", explode(lit(["b", "a"])))
    predictions_df = language.detect_language(
        odd_docs, language.fit_profiles(labeled_df)
    )
    assert {row.lang_pred for row in predictions_df.collect()} == {"a", "und"}


def test_empty_profiles_predict_undetermined_and_drop_no_rows(odd_docs, no_docs):
    profiles = language.fit_profiles(no_docs.withColumn("lang", lit("north")))
    assert language.detect_language(no_docs, profiles).collect() == []
    assert {
        row.lang_pred for row in language.detect_language(odd_docs, profiles).collect()
    } == {"und"}
    assert language.filter_by_language(odd_docs, profiles).count() == len(
        made_up.make_edge_case_rows()
    )
