"""Patience diff: align two sequences of lines, anchored on lines that are unique in both."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> dict[int, int]:
    """Return a monotonic mapping from matched indices in ``left`` to indices in ``right``.

    Common prefixes and suffixes are matched first. The remainder is anchored on the longest
    increasing subsequence of lines unique to each side, and the process repeats on each gap.
    """
    matches: dict[int, int] = {}
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_lo, left_hi, right_lo, right_hi = gaps.pop()
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_lo] == right[right_lo]
        ):
            matches[left_lo] = right_lo
            left_lo, right_lo = left_lo + 1, right_lo + 1
        while (
            left_lo < left_hi
            and right_lo < right_hi
            and left[left_hi - 1] == right[right_hi - 1]
        ):
            left_hi, right_hi = left_hi - 1, right_hi - 1
            matches[left_hi] = right_hi
        if left_lo == left_hi or right_lo == right_hi:
            continue
        left_unique, right_unique = _find_unique_lines(
            left, left_lo, left_hi
        ), _find_unique_lines(right, right_lo, right_hi)
        anchors = _longest_increasing_subsequence(
            [
                (idx, right_unique[line])
                for line, idx in left_unique.items()
                if line in right_unique
            ]
        )
        matches.update(anchors)
        for left_idx, right_idx in [*anchors, (left_hi, right_hi)] if anchors else []:
            gaps.append((left_lo, left_idx, right_lo, right_idx))
            left_lo, right_lo = left_idx + 1, right_idx + 1
    return matches


def _find_unique_lines(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    """Map each line that occurs exactly once in ``lines[start:stop]`` to its index, in order."""
    indices: dict[Hashable, int | None] = {}
    for idx in range(start, stop):
        indices[lines[idx]] = None if lines[idx] in indices else idx
    return {line: idx for line, idx in indices.items() if idx is not None}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for idx, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [idx]
    subsequence = []
    idx = pile_tops[-1] if pile_tops else -1
    while idx >= 0:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]
