"""Index- and answer-level skipping for set similarity joins (Wang, Qin, Lin, Zhang and Chang,
2017)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from trovemark.llm.slabs import lengths_to_offsets, segment_ids

_COLUMN_BATCH_SIZE = 2048


class IndexEntry(NamedTuple):
    """A family's entry in a shingle's posting list. Entries sort by size, then by position.

    The later the shingle occurs in a set, the smaller another set must be for the remaining
    shingles to meet the threshold. ``lateness`` is the negated size of the largest such set, so it
    increases with position.
    """

    size: int
    lateness: int
    family: int


def find_candidate_pairs(
    probes: Iterable[IndexEntry], postings: Iterable[IndexEntry]
) -> Iterator[tuple[int, int]]:
    """Yield the pairs of families that pass the position filter. ``postings`` must be sorted.

    Entries are grouped into blocks by set size. The scan of a block stops at the first entry that
    fails the position filter, and the scan of the list stops at the first oversized set.
    """
    blocks = [
        (size, list(block))
        for size, block in groupby(postings, lambda entry: entry.size)
    ]
    for probe in probes:
        for size, block in blocks:
            if size > -probe.lateness:
                break
            for entry in block:
                if probe.size > -entry.lateness:
                    break
                if entry.family != probe.family:
                    yield min(probe.family, entry.family), max(
                        probe.family, entry.family
                    )


def _find_sorted_indices(targets: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(sorted_values.searchsorted(targets), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == targets, indices, -1)


class Family(NamedTuple):
    """A group of highly similar sets, delta-encoded against a shared pivot set."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    changers: (
        np.ndarray
    )  # Parallel arrays, one entry per delta: member, shingle and +1 or -1
    changes: np.ndarray
    signs: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        sets: list[np.ndarray],
    ) -> Family:
        """Build a family, choosing pivot shingles by majority vote to minimise the deltas."""
        tokens = np.concatenate(sets)
        member_idx = segment_ids(lengths_to_offsets(list(map(len, sets))))
        distinct_tokens, counts = np.unique(tokens, return_counts=True)
        pivot = distinct_tokens[2 * counts > len(sets)]
        pivot_idx = _find_sorted_indices(tokens, pivot)
        is_added = pivot_idx < 0
        is_missing = np.ones((len(sets), len(pivot)), bool)
        is_missing[member_idx[~is_added], pivot_idx[~is_added]] = False
        missing_member_idx, missing_pivot_idx = np.nonzero(is_missing)
        delta_members = np.concatenate([member_idx[is_added], missing_member_idx])
        delta_tokens = np.concatenate([tokens[is_added], pivot[missing_pivot_idx]])
        signs = np.repeat([1, -1], [is_added.sum(), len(missing_pivot_idx)])
        return cls(nodes, sizes, copies, pivot, delta_members, delta_tokens, signs)

    def _gains(self, other_pivot: np.ndarray) -> np.ndarray:
        """Return each member's overlap with ``other_pivot``, minus that of this family's pivot."""
        matched = _find_sorted_indices(self.changes, other_pivot) >= 0
        return np.bincount(
            self.changers[matched], self.signs[matched], len(self.nodes)
        ).astype(np.int64)

    def _change_matrices(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the member-by-token delta matrix for ``tokens`` in batches of columns."""
        batch_ids, column = np.divmod(
            _find_sorted_indices(self.changes, tokens), _COLUMN_BATCH_SIZE
        )
        for batch_id, start in enumerate(range(0, len(tokens), _COLUMN_BATCH_SIZE)):
            width = min(len(tokens) - start, _COLUMN_BATCH_SIZE)
            in_batch = batch_ids == batch_id
            matrix = np.zeros((len(self.nodes), width), np.float32)
            matrix[self.changers[in_batch], column[in_batch]] = self.signs[in_batch]
            yield matrix

    def overlaps(self, other: Family) -> np.ndarray:
        """Return the exact intersection size of each member with each member of ``other``.

        Only the two pivots are intersected in full. That gives the overlaps for this family's
        pivot, and each member's overlaps are derived incrementally from its few deltas.
        """
        pivot_overlaps = (
            _find_sorted_indices(self.pivot, other.pivot) >= 0
        ).sum() + other._gains(self.pivot)
        overlap_counts = pivot_overlaps + self._gains(other.pivot)[:, None]
        shared_deltas = np.intersect1d(self.changes, other.changes)
        for left, right in zip(
            self._change_matrices(shared_deltas), other._change_matrices(shared_deltas)
        ):
            overlap_counts += (left @ right.T).astype(np.int64)
        return overlap_counts
