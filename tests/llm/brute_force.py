"""Brute-force reference implementations used to verify operator results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from itertools import combinations


def connected_components(
    nodes: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def cluster_all_pairs(
    items: Mapping[int, object], is_similar: Callable[..., bool]
) -> list[tuple]:
    """Compare all pairs and return (ID, degree, minimum ID in cluster, is representative) rows."""
    edges = [
        (a, b) for a, b in combinations(items, 2) if is_similar(items[a], items[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = connected_components(items, edges)
    return [(node, degrees[node], root, root == node) for node, root in roots.items()]


def shingle_set(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def cluster_by_jaccard(texts: Mapping[int, str | None]) -> list[tuple]:
    def is_similar(a: set, b: set) -> bool:
        passes_length_filter = 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        return passes_length_filter and 9 * len(a & b) >= 4 * (len(a) + len(b))

    return cluster_all_pairs(
        {doc_id: shingle_set(text) for doc_id, text in texts.items()}, is_similar
    )
