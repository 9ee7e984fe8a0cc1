"""Bin packing within a single task: best fit decreasing, then a swap-based local search.

The search maximises the sum of squared bin loads (Falkenauer and Delchambre, "A Genetic
Algorithm for Bin Packing and Line Balancing", 1992). That sum grows whenever load moves to a bin
that ends up fuller than the donor was, so free space accumulates in a few bins until they are empty.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from itertools import combinations

Items = tuple[int, ...]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, largest first, in the tightest-fitting bin."""
    bins, open_bins = [], []
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        pos = bisect_left(open_bins, (sizes[item], 0))
        remaining, bin_index = (
            open_bins.pop(pos) if pos < len(open_bins) else (capacity, len(bins))
        )
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(item)
        if remaining > sizes[item]:
            insort(open_bins, (remaining - sizes[item], bin_index))
    return bins


def improve_by_swaps(
    bins: Sequence[Sequence[int]],
    sizes: Sequence[int],
    capacity: int,
    n_donors: int = 128,
) -> list[list[int]]:
    """Apply moves, one-for-one and two-for-one swaps until convergence; return the non-empty bins.

    In each pass every underfull bin, fullest first, tries swaps with the `n_donors` emptiest bins.
    """
    packed = [_Bin(items, sizes) for items in bins]
    improved = True
    while improved:
        improved = False
        underfull = sorted(
            (b for b in packed if 0 < b.fill < capacity), key=lambda b: b.fill
        )
        donors = underfull[:n_donors]
        for receiver in reversed(underfull):
            for donor in donors:
                if donor is not receiver and 0 < receiver.fill < capacity:
                    improved |= receiver.trade_with(donor, capacity)
    return [b.items for b in packed if b.items]


class _Bin:
    """A bin that tracks the loads it can swap out. Bit `n` of a mask represents a load of `n`."""

    def __init__(self, items: Sequence[int], sizes: Sequence[int]):
        self.items, self._sizes = [], sizes
        self._exchange((), tuple(items))

    def trade_with(self, donor: "_Bin", capacity: int) -> bool:
        """Apply the swap that adds the most load here, if it raises the sum of squared loads."""
        capacity_mask = (2 << (capacity - self.fill)) - 1
        best_gain = max(donor.fill - self.fill, 0)
        best_load = None
        for load, subset in self._offers.items():
            donor_loads = donor._single_loads if len(subset) == 2 else donor._all_loads
            gain = ((donor_loads >> load) & capacity_mask).bit_length() - 1
            if gain > best_gain:
                best_gain, best_load = gain, load
        if best_load is None:
            return False
        outgoing = self._offers[best_load]
        incoming = donor._offers[best_load + best_gain]
        self._exchange(outgoing, incoming)
        donor._exchange(incoming, outgoing)
        return True

    def _exchange(self, outgoing: Items, incoming: Items) -> None:
        sizes = self._sizes
        self.items = [*(item for item in self.items if item not in outgoing), *incoming]
        self.fill = sum(sizes[item] for item in self.items)
        # The first and last item of each size are enough to cover every one- or two-item load.
        last = {sizes[item]: item for item in self.items}
        first = {sizes[item]: item for item in reversed(self.items)}
        pairs = combinations({*first.values(), *last.values()}, 2)
        self._offers: dict[int, Items] = {sizes[a] + sizes[b]: (a, b) for a, b in pairs}
        self._offers |= {size: (item,) for size, item in first.items()} | {0: ()}
        self._single_loads = sum(1 << size for size in first)
        self._all_loads = sum(1 << load for load in self._offers)
