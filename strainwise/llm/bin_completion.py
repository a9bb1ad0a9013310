"""Bin packing for a single pool of items, using Korf's bin completion (AAAI 2002, IJCAI 2003).

Items are given as a histogram, ``counts[size]``, and a bin is a tuple of item sizes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_bins(counts: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Return the packing with the fewest bins found within ``max_steps`` search steps.

    The result never uses more bins than best-fit decreasing, and is optimal if the search finishes
    before reaching the step limit.
    """
    counts = [*counts, *[0] * (capacity + 1 - len(counts))]
    incumbent = best_fit_decreasing(counts, capacity)
    min_bins = lower_bound(counts, capacity)
    while len(incumbent) > min_bins:
        search = _BinCompletionSearch(counts, capacity, max_steps)
        if (improved := search.pack_into(len(incumbent) - 1)) is None:
            break
        incumbent, max_steps = improved, search.steps_left
    return incumbent


def best_fit_decreasing(counts: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins_by_residual: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    residual_mask = 0
    for size in range(len(counts) - 1, 0, -1):
        for _ in range(counts[size]):
            if feasible_mask := residual_mask >> size:
                residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
                items = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    residual_mask ^= 1 << residual
            else:
                residual, items = capacity, []
            items.append(size)
            bins_by_residual[residual - size].append(items)
            residual_mask |= 1 << residual - size
    return [tuple(items) for bins in bins_by_residual for items in bins]


def lower_bound(counts: Sequence[int], capacity: int) -> int:
    """Return Martello and Toth's lower bound on the number of bins.

    The bound covers the total item size plus the unavoidable waste in bins with large items.
    """
    counts = np.array(counts)
    sizes = np.arange(capacity + 1)
    small_sizes = sizes[: (capacity + 1) // 2]
    waste = np.cumsum(
        small_sizes * (counts[capacity - small_sizes] - counts[small_sizes])
    ).max()
    return int(-(-(counts @ sizes + waste) // capacity))


class _BinCompletionSearch:
    """Depth-first search that fills one bin at a time, starting with the largest remaining item."""

    def __init__(self, counts: Sequence[int], capacity: int, max_steps: int) -> None:
        self.counts = list(counts)
        self.capacity = capacity
        self.steps_left = max_steps

    def pack_into(self, n_bins: int) -> list[Bin] | None:
        """Return a packing into at most ``n_bins`` bins, or None if infeasible or out of steps."""
        slack = n_bins * self.capacity - sum(
            size * n for size, n in enumerate(self.counts)
        )
        bins: list[Bin] = []
        stack = [self._completions(self.capacity, slack)]
        while stack and self.steps_left > 0:
            if len(bins) == len(stack):
                slack += self._move(bins.pop(), +1)
            if (completion := next(stack[-1], None)) is None:
                stack.pop()
                continue
            bins.append(completion)
            slack -= self._move(completion, -1)
            min_remaining_bins = lower_bound(self.counts, self.capacity)
            if min_remaining_bins == 0:
                return bins
            if len(bins) + min_remaining_bins <= n_bins:
                stack.append(self._completions(completion[0], slack))
        return None

    def _move(self, items: Bin, delta: int) -> int:
        """Remove (-1) or restore (+1) a bin's items in the counts, and return the bin's waste."""
        for size in items:
            self.counts[size] += delta
        return self.capacity - sum(items)

    def _completions(self, max_size: int, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins with the largest item, fullest first, up to ``max_waste``."""
        largest = next(size for size in range(max_size, 0, -1) if self.counts[size])
        residual = self.capacity - largest
        self.steps_left -= 1
        if self._free(residual, (largest,)):
            yield largest, residual
            return
        sums = self._reachable_sums(residual, (largest,))
        for waste in range(min(max_waste, residual) + 1):
            if sums >> residual - waste & 1:
                for items in self._fillings((largest,), residual - waste, sums):
                    if not self._is_dominated(items, waste):
                        yield items
            # An item of this size would dominate every completion with more waste.
            if self._free(residual - waste, (largest,)):
                return

    def _free(self, size: int, used: Bin) -> int:
        return self.counts[size] and self.counts[size] - used.count(size)

    def _reachable_sums(self, residual: int, used: Bin) -> int:
        """Return a bitset of the subset sums of the available items, up to ``residual``."""
        sums, mask = 1, (2 << residual) - 1
        for size in range(1, residual + 1):
            if self.counts[size]:
                for _ in range(min(self._free(size, used), residual // size)):
                    sums |= sums << size & mask
        return sums

    def _fillings(self, partial_bin: Bin, target: int, sums: int) -> Iterator[Bin]:
        """Yield every extension of a bin by available items summing to ``target``, largest first."""
        stack = [(partial_bin, target, min(target, partial_bin[-1]))]
        while stack and self.steps_left > 0:
            self.steps_left -= 1
            items, remaining, max_size = stack.pop()
            if remaining == 0:
                yield items
            for size in range(max_size, 0, -1):
                if (
                    self.counts[size]
                    and sums >> remaining - size & 1
                    and self._free(size, items)
                ):
                    stack.append((items, remaining, size - 1))
                    stack.append(
                        ((*items, size), remaining - size, min(size, remaining - size))
                    )
                    break

    def _is_dominated(self, items: Bin, waste: int) -> bool:
        """Check whether one available item can replace a subset of the added items and still fit,
        without increasing the waste."""
        single_sums = multi_sums = 0
        for size in items[1:]:
            multi_sums |= (single_sums | multi_sums) << size
            single_sums |= 1 << size
        dominating = multi_sums
        for extra in range(1, waste + 1):
            dominating |= (1 | single_sums | multi_sums) << extra
        sizes = range(1, dominating.bit_length())
        return any(
            self.counts[n] and dominating >> n & 1 and self._free(n, items)
            for n in sizes
        )
