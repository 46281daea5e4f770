"""Best-fit-decreasing packing of lengths into bins of one capacity."""

from __future__ import annotations

import numpy as np


class CapacityTree:
    """A segment tree over free space that finds the fullest bin with enough room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # open bins below each node
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def put(self, free: int, bin_: int) -> None:
        self.bins[free].append(bin_)
        self._count(free, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns (free space, bin) of the open bin with the least space that holds `length`."""
        node = length + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return free, self.bins[free].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item and the space used in each bin. Items are at most `capacity` long."""
    order = np.argsort(-lengths, kind="stable")
    tree, bins, used = CapacityTree(capacity), np.zeros(len(lengths), np.int64), []
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        found = tree.take(length)
        free, own = found or (capacity, len(used))
        if not found:
            used.append(0)
        used[own] += length
        bins[item] = own
        if free > length:
            tree.put(free - length, own)
    return bins, np.array(used, np.int64)
