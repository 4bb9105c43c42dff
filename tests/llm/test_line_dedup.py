"""Tests for patience diff and duplicate block removal on synthetic and real overlaps."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faremill.llm import line_dedup, patience, queries
from tests.llm import made_up

HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)
RNG = random.Random(0)


def generate_lines(count: int, words_per_line: int = 12) -> list[str]:
    return [made_up.generate_text(RNG, words_per_line) for _ in range(count)]


def run_line_dedup(spark, texts: list[list[str]]) -> list[list[str]]:
    docs = made_up.documents(spark, map("\n".join, texts))
    rows = line_dedup.remove_duplicate_blocks(docs).orderBy("doc_id").collect()
    return [row.text.split("\n") if row.text else [] for row in rows]


def find_duplicate_lines(texts: list[list[str]]) -> list[set[int]]:
    """Return, for each text, the line numbers of blocks that also occur in an earlier text.

    This is a brute-force reference that extends a match from every pair of equal lines.
    """
    occurrences = defaultdict(list)
    duplicates_per_text = []
    for text in texts:
        line_numbers = [n for n, line in enumerate(text) if line.split()]
        lines = [tuple(text[n].split()) for n in line_numbers]
        duplicates = set()
        min_words = min(10, sum(map(len, lines)))
        for start, line in enumerate(lines):
            for earlier, pos in occurrences[line]:
                stop = start
                while (
                    stop < len(lines)
                    and pos < len(earlier)
                    and lines[stop] == earlier[pos]
                ):
                    stop, pos = stop + 1, pos + 1
                if sum(map(len, lines[start:stop])) >= min_words:
                    duplicates.update(line_numbers[start:stop])
        for pos, line in enumerate(lines):
            occurrences[line].append((lines, pos))
        duplicates_per_text.append(duplicates)
    return duplicates_per_text


@HYPOTHESIS_SETTINGS
@given(left=st.lists(st.integers(0, 8)), right=st.lists(st.integers(0, 8)))
def test_align_matches_equal_lines_in_order(left, right):
    matches = sorted(patience.align(left, right).items())
    assert all(left[i] == right[j] for i, j in matches)
    assert all(a[1] < b[1] for a, b in pairwise(matches))
    assert patience.align(left, left) == {i: i for i in range(len(left))}


@HYPOTHESIS_SETTINGS
@given(order=st.permutations(range(8)))
def test_align_finds_longest_common_subsequence_of_unique_lines(order):
    increasing_lengths = (
        n
        for n in range(9)
        for subseq in combinations(order, n)
        if [*subseq] == sorted(subseq)
    )
    assert len(patience.align(order, range(8))) == max(increasing_lengths)


def test_align_anchors_repeated_lines_on_unique_lines():
    assert patience.align("-a-b-x", "y-b-c-") == {2: 1, 3: 2, 4: 3}


@pytest.mark.parametrize("plan", ["configure", "as_if_huge"])
def test_removes_blocks_from_later_document_only(spark, request, plan):
    request.getfixturevalue(plan)
    (a, b, c, d), unique, (long, other_long) = (
        generate_lines(4),
        generate_lines(6),
        generate_lines(2, 60),
    )
    cases = [
        ([a, "* * *", b, c, d], [a, "* * *", b, c, d]),
        # Short and blank lines inside a block are removed with it; whitespace is normalized.
        (
            [unique[0], a, "", "* * *", f"  {b}\r", "", unique[1]],
            [unique[0], "", unique[1]],
        ),
        # An edit splits the block; an isolated short line does not count as a block.
        ([b, unique[2], d, unique[3], "* * *"], [unique[2], unique[3], "* * *"]),
        ([unique[0], unique[3], unique[4]], [unique[4]]),
        ([long, other_long], [long, other_long]),
        # Duplicate passages are removed even when reordered or repeated.
        ([other_long, unique[5], long, long], [unique[5]]),
        (["tiny"], ["tiny"]),
        (["tiny"], []),
    ]
    assert run_line_dedup(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_keeps_frequent_lines_unless_they_form_a_block(spark):
    (boilerplate,), (phrase,), passage, duplicate_doc = (
        generate_lines(1),
        generate_lines(1, 9),
        generate_lines(6, 9),
        generate_lines(2, 4),
    )
    unique = generate_lines(90)
    body_lines = generate_lines(40)
    # Each passage line first occurs on its own, so no first occurrence matches the full passage.
    texts = [[line, unique.pop()] for line in passage]
    texts += [[phrase, unique.pop()] for _ in range(40)]
    expected = [
        *texts,
        [unique[0], *passage],
        *([line] for line in unique[1:40]),
        duplicate_doc,
        *[[]] * 299,
    ]
    texts += [[line, *passage] for line in unique[:40]] + [duplicate_doc] * 300
    texts += [[boilerplate, line] for line in body_lines]
    expected += [[boilerplate, body_lines[0]], *([line] for line in body_lines[1:])]
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize("plan", ["configure", "as_if_huge"])
@pytest.mark.parametrize("holders", [10, 11, 1000])
def test_removes_blocks_regardless_of_document_frequency(spark, request, plan, holders):
    request.getfixturevalue(plan)
    texts, expected = [], []
    for block in (generate_lines(1, 20), generate_lines(4, 5)):
        unique = [generate_lines(2) for _ in range(holders)]
        texts += [[head, *block, tail] for head, tail in unique]
        expected += [texts[-holders], *unique[1:]]
    assert run_line_dedup(spark, texts) == expected


@pytest.mark.parametrize("copies", [1, 20])
def test_removes_excerpts_regardless_of_source_duplicate_count(spark, copies):
    (line, unique), (head, tail, *short) = generate_lines(2), generate_lines(5, 3)
    source = [head, line, tail, *generate_lines(1), *short]
    cases = [
        ([line], [line]),
        (source, [head, *source[2:]]),
        *[(source, [])] * copies,
        # The first document containing the long line lacks the short lines around it.
        ([head, line, tail, unique], [unique]),
        # Entire documents that are below the minimum block size.
        (short[:1], []),
        (short[1:], []),
    ]
    assert run_line_dedup(spark, [text for text, _ in cases]) == [
        expected for _, expected in cases
    ]


def test_matches_brute_force_reference_on_random_documents(spark):
    rng = random.Random(1)
    pool = [
        f"{n} {made_up.generate_text(rng, rng.choice([1, 2, 4, 8, 11]))}"
        for n in range(15)
    ]
    texts = [rng.choices(pool, k=rng.randint(1, 12)) for _ in range(500)]
    expected = [
        [line for i, line in enumerate(text) if i not in duplicates]
        for text, duplicates in zip(texts, find_duplicate_lines(texts), strict=True)
    ]
    assert run_line_dedup(spark, texts) == expected


def test_corpus_dedup_removes_all_duplicate_blocks_and_keeps_other_lines(
    spark, corpus, corpus_texts
):
    rows = queries.aligned_line_dedup(spark, corpus).orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == sorted(corpus_texts)
    seen = set()
    expected = find_duplicate_lines(
        [corpus_texts[row.doc_id].split("\n") for row in rows]
    )
    for row, duplicates in zip(rows, expected, strict=True):
        original = corpus_texts[row.doc_id].split("\n")
        removed = {
            n
            for block in row.removed
            for n in range(block.first_line, block.last_line + 1)
        }
        assert row.text == "\n".join(
            line for n, line in enumerate(original) if n not in removed
        )
        assert {n for n in removed if original[n].split()} == duplicates
        for first, last, source_id in row.removed:
            block = " ".join(" ".join(original[first : last + 1]).split())
            assert source_id < row.doc_id
            assert block in " ".join(corpus_texts[source_id].split())
        assert not any(
            len(line.split()) >= 10 and line in seen for line in row.text.split("\n")
        )
        seen.update(original)
    assert (
        0.05 * len(rows)
        < sum(bool(row.removed) for row in rows)
        == sum(map(bool, expected))
    )


def test_preserves_edge_case_rows_and_removes_their_duplicates(spark, odd_docs):
    originals = dict(made_up.make_edge_case_rows())
    duplicates = [(200, originals[100])] * 2 + [
        (201, originals[50]),
        (None, originals[100]),
    ]
    docs = odd_docs.union(
        made_up.with_clashing_columns(made_up.create_documents_df(spark, duplicates))
    )
    deduped_df = line_dedup.deduplicate_lines(docs)
    assert deduped_df.schema.toNullable() == docs.schema.toNullable()
    actual = [
        (row.doc_id, row.text) for row in deduped_df.collect() if row.removed == "mine"
    ]
    assert sorted(actual, key=repr) == sorted(
        made_up.make_edge_case_rows() + duplicates[-1:], key=repr
    )


def test_empty_input(no_docs):
    assert line_dedup.remove_duplicate_blocks(no_docs).collect() == []
