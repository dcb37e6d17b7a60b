"""Bin packing of one task's items by bin completion (Korf, 2003).

The branch-and-bound search fills one bin at a time, starting with the largest remaining item, and branches over
its undominated completions. A branch is pruned once it wastes too much space to improve on the incumbent. Best fit
decreasing provides the initial incumbent and completes the deepest pruned branches to find better ones.

Items of equal size are interchangeable, so only counts per size are tracked. Sets of sizes are integer bitmasks.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

Bin = tuple[int, ...]

# Completions are buffered in batches of this size and tried in order of increasing waste.
_MAX_COMPLETIONS_COMPARED = 16


class _RemainingItems:
    """Multiset of the item sizes not yet assigned to a bin."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.counts = np.bincount(sizes, minlength=capacity + 1).tolist()
        self.present = sum(1 << size for size, count in enumerate(self.counts) if count)

    def take(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def put_back(self, sizes: Iterable[int]) -> None:
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size


@dataclass
class _OpenBin:
    largest: int
    fillings: Iterator[Bin]
    waste_before: int
    filling: Bin = ()


def best_fit_decreasing(counts: list[int], capacity: int) -> list[Bin]:
    """Assign each item, in decreasing size order, to the fullest bin that can hold it."""
    bins = []
    bins_by_space = defaultdict(list)
    space_mask = 0
    for size in range(capacity, 0, -1):
        for _ in range(counts[size]):
            if fit_mask := space_mask >> size:
                free_space = size + (fit_mask & -fit_mask).bit_length() - 1
                items = bins_by_space[free_space].pop()
                if not bins_by_space[free_space]:
                    space_mask ^= 1 << free_space
            else:
                free_space, items = capacity, []
                bins.append(items)
            items.append(size)
            bins_by_space[free_space - size].append(items)
            space_mask |= 1 << free_space - size
    return [*map(tuple, bins)]


def lower_bound(counts: list[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total size plus the unavoidable waste beside large items."""
    waste = surplus = 0
    for free_space in range(1, (capacity + 1) // 2):
        surplus += free_space * (counts[free_space] - counts[capacity - free_space])
        if surplus < 0:
            waste, surplus = waste - surplus, 0
    return -(
        -(sum(size * count for size, count in enumerate(counts)) + waste) // capacity
    )


class BinCompletion:
    """Single-use solver. Optimal unless the ``steps`` budget runs out, and never worse than best fit decreasing."""

    def __init__(self, sizes: np.ndarray, capacity: int, steps: int):
        self._stock = _RemainingItems(sizes, capacity)
        self._capacity = capacity
        self._steps = steps
        self._total = int(sizes.sum())
        self._items = len(sizes)
        self._path: list[_OpenBin] = []
        self._incumbent = best_fit_decreasing(self._stock.counts, capacity)
        self._deepest = 0

    def solve(self) -> list[Bin]:
        """Return the item sizes in each bin of the best packing found."""
        min_bins = lower_bound(self._stock.counts, self._capacity)
        waste = 0
        while len(self._incumbent) > min_bins and waste is not None:
            if self._stock.present:
                largest = self._stock.present.bit_length() - 1
                self._stock.take([largest])
                completions = self._undominated_fillings(
                    self._capacity - largest, self._allowed_waste() - waste
                )
                self._path.append(_OpenBin(largest, _fullest_first(completions), waste))
            else:
                self._complete_by_best_fit()
            waste = self._next_branch()
        return self._incumbent

    def _allowed_waste(self) -> int:
        return (len(self._incumbent) - 1) * self._capacity - self._total

    def _next_branch(self) -> int | None:
        """Apply the last bin's next completion, backtracking as needed. Return the total waste, or None when done."""
        while self._path:
            last_bin = self._path[-1]
            self._stock.put_back(last_bin.filling)
            for last_bin.filling in last_bin.fillings:
                waste = (
                    last_bin.waste_before
                    + self._capacity
                    - last_bin.largest
                    - sum(last_bin.filling)
                )
                if waste <= self._allowed_waste():
                    self._stock.take(last_bin.filling)
                    return waste
            self._stock.put_back([self._path.pop().largest])
            if len(self._path) > self._deepest:
                self._complete_by_best_fit()
            if self._steps <= 0:
                break
        return None

    def _complete_by_best_fit(self) -> None:
        self._deepest, self._steps = len(self._path), self._steps - self._items
        remaining_bins = best_fit_decreasing(self._stock.counts, self._capacity)
        if len(self._path) + len(remaining_bins) < len(self._incumbent):
            self._incumbent = [
                (open_bin.largest, *open_bin.filling) for open_bin in self._path
            ] + remaining_bins

    def _undominated_fillings(
        self, free_space: int, max_waste: int
    ) -> Iterator[tuple[int, Bin]]:
        """Yield (waste, items) for undominated completions that waste at most ``max_waste``, large items first.

        A completion is dominated if an excluded item could be added, or could replace either one smaller item
        or several items whose total size does not exceed its own.
        """
        counts = self._stock.counts
        available = self._stock.present
        if not _mask_sizes_up_to(available, free_space):
            yield free_space, ()
            return
        # ``subset_sums`` covers all non-empty subsets of ``selected``; ``multi_sums`` those with two or more items.
        stack = [
            ((), free_space, _mask_sizes_up_to(available, free_space), available, 0, 0)
        ]
        while stack and self._steps > 0:
            self._steps -= 1
            selected, free_space, candidates, available, subset_sums, multi_sums = (
                stack.pop()
            )
            size = candidates.bit_length() - 1
            if smaller_sizes := candidates ^ 1 << size:
                stack.append(
                    (
                        selected,
                        free_space,
                        smaller_sizes,
                        available,
                        subset_sums,
                        multi_sums,
                    )
                )
            selected = (*selected, size)
            free_space = free_space - size
            multi_sums = multi_sums | subset_sums << size
            subset_sums |= multi_sums | 1 << size
            if selected.count(size) == counts[size]:
                available ^= 1 << size
            if multi_sums & available:
                continue
            if candidates := _mask_sizes_up_to(available, min(free_space, size)):
                stack.append(
                    (
                        selected,
                        free_space,
                        candidates,
                        available,
                        subset_sums,
                        multi_sums,
                    )
                )
            elif (
                free_space <= max_waste
                and not _expand_sizes(subset_sums | 1, free_space) & available
            ):
                yield free_space, selected


def _fullest_first(completions: Iterator[tuple[int, Bin]]) -> Iterator[Bin]:
    buffer = []
    for waste, completion in completions:
        if not waste:
            yield completion
            continue
        buffer.append((waste, completion))
        if len(buffer) == _MAX_COMPLETIONS_COMPARED:
            yield from (completion for _, completion in sorted(buffer))
            buffer = []
    yield from (completion for _, completion in sorted(buffer))


def _mask_sizes_up_to(size_mask: int, limit: int) -> int:
    return size_mask & (2 << limit) - 1


def _expand_sizes(size_mask: int, max_increase: int) -> int:
    """Return the bitmask of sizes that exceed a size in ``size_mask`` by 1 to ``max_increase``."""
    expanded = size_mask << 1 if max_increase else 0
    covered = 1
    while covered < max_increase:
        step = min(covered, max_increase - covered)
        expanded = expanded | expanded << step
        covered = covered + step
    return expanded
