"""Byte pair encoding (BPE) merges using a segment tree over the byte positions of each piece.

Each leaf stores the rank of the pair starting at its position, and each internal node stores the
minimum of its children, so the root is the leftmost lowest-ranked pair. A merge updates three
leaves: those of the two merged tokens and of the preceding live token. A piece of n bytes therefore
takes O(n log n) steps. Trees of equal width are stored contiguously and updated as one batch.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from trovemark.llm.slabs import lengths_to_offsets, concat_ranges

# Nodes pack the rank into the high bits and the position into the low bits, so ties break leftmost.
_POSITION_BITS = 32
_NO_RANK = 2**30
_TOMBSTONE = -1
# Number of leaves per batch of trees, small enough to fit in the CPU cache.
_FOREST_LEAVES = 2**15


class PairRanks:
    """Lookup from a token pair to the rank of the merged token. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.of_byte = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array([*pairs, (2**63 - 1, _NO_RANK)]).T.copy()

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_RANK)


def _merge_forest(rows: np.ndarray, pair_ranks: PairRanks) -> None:
    """Merge each row's tokens in place. Rows must have a power-of-two width and end in a tombstone.

    Positions index the flattened array. The trailing tombstones prevent merges across row
    boundaries.
    """
    width = rows.shape[1]
    tokens = rows.reshape(-1)
    positions = np.arange(rows.size)
    next_pos = np.minimum(positions + 1, rows.size - 1)
    prev_pos = np.roll(positions.reshape(rows.shape), 1, axis=1).reshape(-1)

    def compute_leaves(indices: np.ndarray) -> np.ndarray:
        return (
            pair_ranks(tokens[indices], tokens[next_pos[indices]]) << _POSITION_BITS
            | indices
        )

    levels = [compute_leaves(positions)]
    for _ in range(width.bit_length() - 1):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    roots = levels[-1]

    while len(best_pairs := roots[roots < _NO_RANK << _POSITION_BITS]):
        left = best_pairs & (2**_POSITION_BITS - 1)
        right = next_pos[left]
        tokens[left], tokens[right] = best_pairs >> _POSITION_BITS, _TOMBSTONE
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left

        nodes = np.concatenate([prev_pos[left], left, right])
        levels[0][nodes] = values = compute_leaves(nodes)
        for child_level, parent_level in zip(levels, levels[1:]):
            values = np.minimum(values, child_level[nodes ^ 1])
            nodes >>= 1
            parent_level[nodes] = values


def merge_pieces(
    data: np.ndarray, offsets: np.ndarray, pair_ranks: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the byte strings delimited by ``offsets``; return token ids and per-piece offsets."""
    tokens = pair_ranks.of_byte[data]
    lengths = np.diff(offsets)
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        pieces = np.flatnonzero(heights == height)
        width = 2**height
        batch_size = max(_FOREST_LEAVES // width, 1)
        for start in range(0, len(pieces), batch_size):
            batch = pieces[start : start + batch_size]
            positions = concat_ranges(offsets[batch], lengths[batch])
            token_mask = np.arange(width) < lengths[batch, None]
            rows = np.full(token_mask.shape, _TOMBSTONE)
            rows[token_mask] = tokens[positions]
            _merge_forest(rows, pair_ranks)
            tokens[positions] = rows[token_mask]
    is_live = tokens != _TOMBSTONE
    return tokens[is_live].astype(np.int32), lengths_to_offsets(is_live)[offsets]
