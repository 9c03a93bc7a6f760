"""Vantage-point trees over 64-bit fingerprints under the Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Cells of one fingerprint-by-fingerprint comparison.
BLOCK_CELLS = 1 << 21


class VantageTree:
    """Splits fingerprints by their distance from vantage points down to leaves of ``leaf_size``.

    A fingerprint within the median distance of a node's vantage point lies in its inner branch,
    any other in its outer one.
    """

    def __init__(self, points: np.ndarray, leaf_size: int, seed: int = 7):
        self.leaves = 0
        self.root = self._grow(points, leaf_size, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, leaf_size: int, random: np.random.Generator) -> int | tuple:
        if len(points) > leaf_size:
            pivot = points[random.integers(len(points))]
            distance = np.bitwise_count(points ^ pivot)
            median = int(np.median(distance))
            for radius in (median, median - 1):  # equal distances can leave one side empty
                inner = distance <= radius
                if inner.any() and not inner.all():
                    return pivot, radius, self._grow(points[inner], leaf_size, random), self._grow(points[~inner], leaf_size, random)
        self.leaves += 1
        return self.leaves - 1

    def visit(self, points: np.ndarray, reach: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the numbers of the points that may have a neighbour there within ``reach``.

        By the triangle inequality a branch is left out for points further than ``reach`` from
        its side of the boundary. With a reach of 0 each point meets exactly the leaf it lies in.
        """
        waiting = [(self.root, np.arange(len(points)))]
        while waiting:
            node, at = waiting.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at
                continue
            pivot, radius, inner, outer = node
            distance = np.bitwise_count(points[at] ^ pivot).astype(np.int16)
            waiting.append((inner, at[distance <= radius + reach]))
            waiting.append((outer, at[distance > radius - reach]))


class NeighbourGroups:
    """Groups members of one shard that are linked, directly or through queries."""

    def __init__(self, members: np.ndarray, reach: int, leaf_size: int = 128):
        self.members, self.reach = members, reach
        self.tree = VantageTree(members, leaf_size)
        self.held = dict(self.tree.visit(members))
        self.parent = np.arange(len(members))

    def _roots(self, at: np.ndarray) -> np.ndarray:
        root = self.parent[at]
        while len(root) and ((above := self.parent[root]) != root).any():
            root = above
        self.parent[at] = root
        return root

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self._roots(a), self._roots(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            self.parent[np.maximum(a, b)] = np.minimum(a, b)

    def link(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the members that each query links; returns the linked queries, each with one of its members."""
        first = np.full(len(queries), -1)
        for leaf, at in self.tree.visit(queries, self.reach):
            held = self.held.get(leaf)
            if held is None:
                continue
            step = max(1, BLOCK_CELLS // len(held))
            for block in np.split(at, range(step, len(at), step)):
                near = np.bitwise_count(queries[block][:, None] ^ self.members[held][None, :]) <= self.reach
                row, column = np.nonzero(near)
                if len(row):
                    query, member = block[row], held[column]
                    new = first[query] < 0
                    first[query[new]] = member[new]
                    self._join(first[query], member)
        linked = np.flatnonzero(first >= 0)
        return linked, first[linked]

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Each member that is not its group's root, with the root."""
        everyone = np.arange(len(self.members))
        root = self._roots(everyone)
        other = root != everyone
        return self.members[other], self.members[root[other]]
