"""Bin packing on a histogram of item sizes, so that the cost depends only on the bin capacity.

A pattern is the tuple of item sizes in one bin. A plan maps each pattern to its number of bins.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Mapping

Pattern = tuple[int, ...]


class _RemainingItems:
    """The items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = Counter(
            {size: count for size, count in histogram.items() if count}
        )
        self.sizes = sorted(self.counts)

    def _first(self, n: int, indices: Iterable[int], exclude: Pattern) -> list[int]:
        selected = []
        for index in indices:
            size = self.sizes[index]
            selected += [size] * min(
                n - len(selected), self.counts[size] - exclude.count(size)
            )
            if len(selected) == n:
                break
        return selected

    def largest(self, free_space: int, exclude: Pattern) -> int:
        """Return the size of the largest non-excluded item that fits, or 0 if there is none."""
        return sum(
            self._first(
                1, reversed(range(bisect_right(self.sizes, free_space))), exclude
            )
        )

    def can_fit(
        self, n: int, free_space: int, exclude: Pattern, above: int = 0
    ) -> bool:
        """Check whether `n` non-excluded items larger than `above` fit together."""
        indices = range(bisect_right(self.sizes, above), len(self.sizes))
        smallest = self._first(n, indices, exclude)
        return len(smallest) == n and sum(smallest) <= free_space

    def take(self, pattern: Pattern) -> int:
        """Fill as many bins as possible with `pattern`, remove the items and return the bin count."""
        required = Counter(pattern)
        n_bins = min(self.counts[size] // per_bin for size, per_bin in required.items())
        for size, per_bin in required.items():
            self.counts[size] -= n_bins * per_bin
            if not self.counts[size]:
                del self.counts[size]
                self.sizes.remove(size)
        return n_bins


def _find_dominant_bin(
    items: _RemainingItems, size: int, capacity: int
) -> Pattern | None:
    """Find a bin of up to three items that dominates all others containing an item of this size.

    Bin A dominates bin B if B's items can be grouped so that each group is no larger than a
    distinct item of A. Some optimal packing contains the dominant bin (Martello and Toth, 1990).
    """
    free_space, singleton = capacity - size, (size,)
    first = items.largest(free_space, singleton)
    if not first:
        return singleton
    if first == free_space or not items.can_fit(2, free_space, singleton):
        return size, first
    if items.can_fit(3, free_space, singleton):
        return None
    if second := items.largest(free_space - first, (size, first)):
        return (
            None
            if items.can_fit(2, free_space, singleton, above=second)
            else (size, first, second)
        )
    smaller_sizes = [
        s for s in items.sizes if s < first and items.counts[s] > (s == size)
    ]
    max_pair_size = max(
        s + items.largest(free_space - s, (size, s)) for s in smaller_sizes
    )
    return (size, first) if max_pair_size <= first else None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Pattern], Counter[int]]:
    """Extract dominant bins until none remain; return them and the remaining items' histogram.

    Removing items only eliminates alternatives, so each dominant pattern is used as many times as
    possible.
    """
    items = _RemainingItems(histogram)
    dominant_bins = Counter()
    changed = True
    while changed:
        changed = False
        for size in items.sizes[::-1]:
            while size in items.counts and (
                pattern := _find_dominant_bin(items, size, capacity)
            ):
                dominant_bins[pattern] += items.take(pattern)
                changed = True
    return dominant_bins, items.counts


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Pattern]:
    """Put each item, largest first, into the fullest bin that fits it, batching identical bins."""
    # Groups of identical bins as (free space, pattern, bin count). The last group holds more empty
    # bins than can be used.
    groups = [(capacity, (), sum(histogram.values()) + 1)]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, pattern, n_bins = groups.pop(bisect_left(groups, (size,)))
            per_bin = min(free_space // size, remaining)
            n_filled = min(n_bins, remaining // per_bin)
            insort(
                groups,
                (free_space - per_bin * size, pattern + (size,) * per_bin, n_filled),
            )
            if n_filled < n_bins:
                insort(groups, (free_space, pattern, n_bins - n_filled))
            remaining -= n_filled * per_bin
    plan = Counter()
    for _, pattern, n_bins in groups[:-1]:
        plan[pattern] += n_bins
    return plan
