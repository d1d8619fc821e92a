"""Best-fit decreasing bin packing over a histogram of piece lengths.

Pieces of equal length are interchangeable, as are bins with equal free space, so they are assigned in batches
with the same result as placing pieces one at a time. Each length splits off at most three bin ranges, so
runtime and plan size are bounded by the bin capacity, regardless of the number of pieces.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """An assignment of pieces of one ``length``, starting at ``first_piece``, to bins starting at ``first_bin``.

    Each bin holds ``per_bin`` pieces, packed contiguously from ``first_offset``.
    """

    length: int
    first_piece: int
    first_bin: int
    per_bin: int
    first_offset: int


class OpenBins:
    """Ranges of consecutive bin ids, indexed by free space.

    Each node of a segment tree stores the maximum free space of any bin in its subtree, so finding,
    removing or reinserting the best-fit bin for a piece takes logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: dict[int, list[range]] = {}

    def put(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._runs.setdefault(free_space, []).append(bins)
            self._refresh(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit bin range for ``length`` and return ``(free_space, bins)``, or None if no bin fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        bins = self._runs[free_space].pop()
        self._refresh(free_space)
        return free_space, bins

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> Iterator[Placement]:
    """Pack ``counts[length]`` pieces of each length, longest first, each into its best-fit bin."""
    open_bins, n_bins = OpenBins(capacity), 0
    for length in sorted(counts, reverse=True):
        n_placed = 0
        while n_remaining := counts[length] - n_placed:
            free_space, bins = open_bins.take_tightest(length) or (
                capacity,
                range(n_bins, n_bins + n_remaining),
            )
            # A bin that receives a piece stays the best fit until no more pieces fit, so fill it first.
            per_bin = min(free_space // length, n_remaining)
            used_bins = bins[: n_remaining // per_bin]
            yield Placement(
                length, n_placed, used_bins.start, per_bin, capacity - free_space
            )
            n_placed += per_bin * len(used_bins)
            n_bins = max(n_bins, used_bins.stop)
            open_bins.put(free_space - per_bin * length, used_bins)
            if free_space < capacity:
                open_bins.put(free_space, bins[len(used_bins) :])
