"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Mapping

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance between two strings is at most ``max_edits``.

    The early exit relies on each edit introducing at most one new character.
    """
    if (
        abs(len(left) - len(right)) > max_edits
        or len(set(left) - set(right)) > max_edits
    ):
        return False
    return edit_distance(left, right) <= max_edits


def components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, which includes the node itself."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def pairwise_cosine_similarities(
    vectors: Mapping[str, Mapping[int, float]],
) -> dict[str, dict[str, float]]:
    """Compute the cosine similarity of every pair of sparse vectors, excluding self-pairs."""
    indices = sorted({index for vector in vectors.values() for index in vector})
    matrix = np.array(
        [[vector.get(i, 0.0) for i in indices] for vector in vectors.values()]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return {
        name: {other: value for other, value in zip(vectors, row) if other != name}
        for name, row in zip(vectors, (matrix @ matrix.T).tolist())
    }


def top_k_neighbors(
    similarity: Mapping[str, Mapping[str, float]], k: int, min_similarity: float
) -> set[tuple[str, str]]:
    return {
        (name, neighbor)
        for name, scores in similarity.items()
        for neighbor in sorted(
            scores, key=lambda other: (-round(scores[other], 12), other)
        )[:k]
        if scores[neighbor] >= min_similarity
    }
