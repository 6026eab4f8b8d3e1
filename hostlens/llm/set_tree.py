"""A prefix tree of token sets that finds all similar sets of a probe in one traversal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class SetTree:
    """Sets of 64-bit tokens, stored along shared prefixes.

    Tokens follow one order, frequent ones first, so that similar sets share
    the start of their path. A set's own part of the tree is a segment that
    branches off an earlier set's path. A probe counts its tokens along each
    segment once, whatever number of sets lies beyond it.
    """

    def __init__(self, sets: Sequence[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.tokens, uses = np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)]), return_counts=True)
        rank = np.empty(len(uses), np.int64)
        rank[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
        self.rank = rank
        paths = [np.sort(rank[np.searchsorted(self.tokens, s)]) for s in sets]
        self.order = np.array(sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes()), np.int64)

        n = len(sets)
        self.depth, self.parent, self.level = np.zeros(n, np.int64), np.full(n, -1), np.zeros(n, np.int64)
        segments, open_segments = [], []
        for k, path in enumerate(paths[i] for i in self.order):
            shared = 0
            if k:
                both = min(len(path), len(last))
                differ = np.flatnonzero(path[:both] != last[:both])
                shared = int(differ[0]) if len(differ) else both
            while open_segments and self.depth[open_segments[-1]] >= shared:
                open_segments.pop()
            if open_segments:
                self.parent[k] = open_segments[-1]
                self.level[k] = self.level[open_segments[-1]] + 1
            self.depth[k] = shared
            open_segments.append(k)
            segments.append(path[shared:])
            last = path
        self.nodes = np.concatenate([*segments, np.zeros(0, np.int64)])
        self.start = np.append(0, np.cumsum([len(s) for s in segments])).astype(np.int64)
        ordered = self.sizes[self.order]
        self.shortest, self.longest = ordered.copy(), ordered.copy()  # of the sets beyond each segment
        for k in range(n - 1, -1, -1):
            if (p := self.parent[k]) >= 0:
                self.shortest[p] = min(self.shortest[p], self.shortest[k])
                self.longest[p] = max(self.longest[p], self.longest[k])
        self.levels = [np.flatnonzero(self.level == v) for v in range(int(self.level.max(initial=-1)) + 1)]

    def similar(self, probe: np.ndarray) -> np.ndarray:
        """Positions of the sets whose Jaccard similarity with ``probe`` is at least ``percent`` / 100."""
        size, n = len(probe), len(self.sizes)
        if not size or not n:
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.tokens, probe), len(self.tokens) - 1)
        in_probe = np.zeros(len(self.tokens), bool)
        in_probe[self.rank[at[self.tokens[at] == probe]]] = True

        hits = np.zeros(len(self.nodes) + 1, np.int64)  # tokens met from the root up to and including each node
        met, alive = np.zeros(n, np.int64), np.zeros(n, bool)  # met: before the segment begins
        for segments in self.levels:
            parent = self.parent[segments]
            inner = parent >= 0
            segments = segments[~inner | alive[parent]]
            parent = self.parent[segments]
            inner = (parent >= 0) & (self.depth[segments] > 0)
            at = self.start[parent[inner]] + self.depth[segments[inner]] - self.depth[parent[inner]] - 1
            met[segments[inner]] = hits[at]
            # Even if all that is left were shared, the overlap must suffice for the shortest set beyond.
            most = met[segments] + np.minimum(self.longest[segments] - self.depth[segments], size - met[segments])
            segments = segments[self._enough(most, size, self.shortest[segments])]
            alive[segments] = True
            lengths = self.start[segments + 1] - self.start[segments]
            if lengths.sum():
                first = np.cumsum(lengths) - lengths
                nodes = np.arange(lengths.sum()) + np.repeat(self.start[segments] - first, lengths)
                total = np.append(0, np.cumsum(in_probe[self.nodes[nodes]]))
                hits[nodes] = total[1:] + np.repeat(met[segments] - total[first], lengths)
        found = np.flatnonzero(alive)
        own = self.start[found + 1] > self.start[found]
        overlap = np.where(own, hits[self.start[found + 1] - 1], met[found])
        return self.order[found[self._enough(overlap, size, self.sizes[self.order[found]])]]

    def _enough(self, overlap: np.ndarray, size: int, other: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other - overlap)
