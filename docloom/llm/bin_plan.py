"""Bin packing over a histogram of item lengths, using dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, as are bins with equal contents. Each step therefore assigns a run of
items to a range of bins, so both running time and plan size are bounded by the capacity, regardless of the item
count. The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing
problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import islice
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """An assignment of ``items`` equal-length items, from ``first_rank``, to consecutive bins of ``per_bin`` each."""

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinGroup(NamedTuple):
    free: int
    first: int
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[PlacementRun]:
    """Assign items to bins, given the item count for each length from 1 to ``capacity``."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    runs, placed_counts, bins_used = [], Counter(), 0

    def place_items(length: int, per_bin: int, bins: _BinGroup) -> _BinGroup:
        runs.append(
            PlacementRun(
                length,
                placed_counts[length],
                per_bin * bins.count,
                bins.first,
                per_bin,
                capacity - bins.free,
            )
        )
        placed_counts[length] += per_bin * bins.count
        return bins._replace(free=bins.free - per_bin * length)

    for contents, count in fixed_bins:
        bins = _BinGroup(capacity, bins_used, count)
        for length in contents:
            bins = place_items(length, 1, bins)
        bins_used += count

    # Sorted by free space, so empty bins come last. The best-fit bin remains the best fit until it is full.
    open_bins = [_BinGroup(capacity, bins_used, remaining.total())]
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit = open_bins.pop(bisect_left(open_bins, (length,)))
            per_bin = min(best_fit.free // length, count)
            num_filled = min(best_fit.count, count // per_bin)
            insort(
                open_bins,
                place_items(length, per_bin, best_fit._replace(count=num_filled)),
            )
            if num_filled < best_fit.count:
                insort(
                    open_bins,
                    _BinGroup(
                        best_fit.free,
                        best_fit.first + num_filled,
                        best_fit.count - num_filled,
                    ),
                )
            count -= per_bin * num_filled
    return runs


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[tuple[tuple[int, ...], int]], Counter]:
    """Return bins of up to three items that occur in an optimal packing, with counts, and the remaining items."""
    remaining, fixed_bins = +Counter(histogram), []
    for length in sorted(remaining, reverse=True):
        while (
            remaining[length]
            and (
                fill := _find_dominant_fill(
                    remaining - Counter([length]), capacity - length
                )
            )
            is not None
        ):
            # Removing items creates no new alternatives, so this bin stays dominant until its items run out.
            contents = Counter([length, *fill])
            count = min(
                remaining[item_length] // per_bin
                for item_length, per_bin in contents.items()
            )
            fixed_bins.append(((length, *fill), count))
            remaining -= Counter(
                {
                    item_length: per_bin * count
                    for item_length, per_bin in contents.items()
                }
            )
    return fixed_bins, remaining


def _find_dominant_fill(available: Counter, free_space: int) -> tuple[int, ...] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if that can't be proven."""
    if available[free_space]:
        return (free_space,)
    lengths = sorted(length for length in available if length < free_space)
    smallest = list(
        islice((length for length in lengths for _ in range(available[length])), 3)
    )
    if len(smallest) == 3 and sum(smallest) <= free_space:
        return None
    pairs = [
        (length, partner)
        for length in lengths
        if (partner := _find_largest_partner(available, lengths, length, free_space))
    ]
    candidate_pairs = [pair for pair in pairs if sum(pair) > lengths[-1]]
    if not candidate_pairs:
        return tuple(lengths[-1:])
    longer, shorter = candidate_pairs[-1]
    return (
        (longer, shorter)
        if longer == lengths[-1]
        and all(other <= shorter for _, other in candidate_pairs)
        else None
    )


def _find_largest_partner(
    available: Counter, lengths: list[int], length: int, free_space: int
) -> int:
    """Return the longest other item, up to ``length``, that fits with it in ``free_space``, or 0 if there is none."""
    num_fitting = bisect_right(
        lengths,
        min(free_space - length, length if available[length] > 1 else length - 1),
    )
    return lengths[num_fitting - 1] if num_fitting else 0
