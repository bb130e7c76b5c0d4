"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of item lengths and consists of groups of identically packed
bins. Its size and cost therefore depend on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from trovemark.llm.configurations import solve_configuration_lp

# (length, count) pairs, sorted by descending length.
LengthCounts = deque[tuple[int, int]]


class BinGroup(NamedTuple):
    """A group of ``number`` bins with identical ``contents``, as (length, items per bin) pairs."""

    free: int
    number: int
    contents: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, items_per_bin: int, num_bins: int) -> BinGroup:
        return BinGroup(
            self.free - length * items_per_bin,
            num_bins,
            (*self.contents, (length, items_per_bin)),
        )


def _pop_longest(length_counts: LengthCounts, num_items: int) -> LengthCounts:
    """Remove and return the ``num_items`` longest items, or all items if there are fewer."""
    popped: LengthCounts = deque()
    while num_items and length_counts:
        length, count = length_counts.popleft()
        if count > num_items:
            length_counts.appendleft((length, count - num_items))
        popped.append((length, min(count, num_items)))
        num_items -= popped[-1][1]
    return popped


def _linear_groups(
    length_counts: LengthCounts, num_groups: int
) -> dict[int, LengthCounts]:
    """Split items into groups of equal cardinality, keyed by the length they are rounded up to."""
    cardinality = -(-sum(count for _, count in length_counts) // num_groups)
    rounded_groups: dict[int, LengthCounts] = {}
    while length_counts:
        group = _pop_longest(length_counts, cardinality)
        rounded_groups.setdefault(group[0][0], deque()).extend(group)
    return rounded_groups


def _pack_by_configuration(
    rounded_groups: dict[int, LengthCounts], capacity: int
) -> list[BinGroup]:
    """Solve the configuration LP for the rounded lengths, then assign actual items to the slots.

    Items left over after rounding the LP solution down to whole bins remain in ``rounded_groups``.
    """
    item_groups = list(rounded_groups.values())
    remaining = np.array(
        [sum(count for _, count in length_counts) for length_counts in item_groups]
    )
    packed = []
    for configuration, fractional_bins in zip(
        *solve_configuration_lp(np.array(list(rounded_groups)), remaining, capacity)
    ):
        used_indices = np.flatnonzero(configuration)
        num_bins = int(
            min(
                fractional_bins + 1e-6,
                (remaining[used_indices] // configuration[used_indices]).min(),
            )
        )
        remaining = remaining - num_bins * configuration
        bin_groups = [BinGroup(capacity, num_bins)]
        for group_index in np.repeat(used_indices, configuration[used_indices]):
            bin_groups = [
                bin_group.holding(length, 1, count)
                for bin_group in bin_groups
                for length, count in _pop_longest(
                    item_groups[group_index], bin_group.number
                )
            ]
        packed += bin_groups
    return packed


def _pack_best_fit(
    bin_groups: list[BinGroup], length: int, count: int, capacity: int
) -> None:
    """Place each of ``count`` items in the fullest bin that fits it, keeping ``bin_groups`` sorted."""
    while count:
        index = bisect_left(bin_groups, (length,))
        needs_new_bins = index == len(bin_groups)
        bin_group = (
            BinGroup(capacity, count) if needs_new_bins else bin_groups.pop(index)
        )
        items_per_bin = min(bin_group.free // length, count)
        num_bins = min(bin_group.number, count // items_per_bin)
        insort(bin_groups, bin_group.holding(length, items_per_bin, num_bins))
        if num_bins < bin_group.number and not needs_new_bins:
            insort(bin_groups, bin_group._replace(number=bin_group.number - num_bins))
        count -= items_per_bin * num_bins


def _pack_exact_pairs(large_counts: Counter[int], capacity: int) -> list[BinGroup]:
    """Remove and pack pairs of items that fill a bin exactly. This preserves optimality."""
    pairs = []
    for length in sorted(large_counts):
        complement = capacity - length
        if num_pairs := (
            large_counts[length] // 2
            if complement == length
            else min(large_counts[length], large_counts[complement])
        ):
            large_counts[length] -= num_pairs
            large_counts[complement] -= num_pairs
            pairs.append(BinGroup(0, num_pairs, ((complement, 1), (length, 1))))
    return pairs


def plan_bins(
    counts: Mapping[int, int], capacity: int, num_groups: int, small_threshold: int
) -> list[BinGroup]:
    """Build a packing plan from item counts by length. Lengths must be between 1 and ``capacity``.

    Items longer than ``small_threshold`` are rounded up within ``num_groups`` groups and packed
    using the configuration LP, unless they fill a bin exactly, alone or in pairs. The remaining
    items are then packed with best-fit decreasing.
    """
    large_counts = Counter(
        {
            length: n
            for length, n in counts.items()
            if small_threshold < length < capacity
        }
    )
    remaining_counts = Counter(counts) - large_counts
    bin_groups = _pack_exact_pairs(large_counts, capacity)
    if rounded_groups := _linear_groups(
        deque(sorted((+large_counts).items(), reverse=True)), num_groups
    ):
        bin_groups += _pack_by_configuration(rounded_groups, capacity)
    bin_groups.sort()
    for length_counts in rounded_groups.values():
        for length, count in length_counts:
            remaining_counts[length] += count
    for length in sorted(remaining_counts, reverse=True):
        _pack_best_fit(bin_groups, length, remaining_counts[length], capacity)
    return bin_groups
