"""A robust-pruned directed graph over vectors, for approximate nearest neighbours of one shard.

Each vector is searched for in the graph built so far; the vectors met on the way are its possible
neighbours.  Pruning keeps the nearest one and drops all that are much nearer to it than to the vector
itself, then goes on with the rest, so that edges lead in different directions.
"""

from __future__ import annotations

import numpy as np


def _distances(points: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each row's vector to the points it names."""
    found = points[ids]
    found -= rows[:, None, :]
    return np.einsum("bcd,bcd->bc", found, found)


class GraphIndex:
    """``points`` (float32, all different), with ``degree`` edges from each.

    ``spread`` over 1 keeps more and longer edges.  ``beam`` is how many vectors a search holds.
    """

    def __init__(self, points: np.ndarray, degree: int = 32, beam: int = 64, spread: float = 1.2, batch: int = 1024):
        self.points, self.degree, self.spread = points, degree, spread
        n = len(points)
        self.start = int(((points - points.mean(0)) ** 2).sum(1).argmin())
        # Free places hold the point itself, which a search has seen when it reads them.
        self.edges = np.repeat(np.arange(n, dtype=np.int32)[:, None], degree, 1)
        order = np.random.default_rng(3).permutation(n)
        order = np.append(self.start, order[order != self.start])
        at = 1
        while at < n:  # no batch is larger than the graph that it is searched in
            new = order[at : at + min(at, batch)]
            at += len(new)
            near, _ = self.search(points[new], beam)
            near = np.where(near < 0, new[:, None], near)
            self.edges[new] = self._pruned(new, np.concatenate([near, self.edges[new]], 1))
            self._link_back(new)

    def _pruned(self, rows: np.ndarray, near: np.ndarray) -> np.ndarray:
        """The edges to keep of each row's possible ones; the row itself and repeats count for nothing."""
        near = np.sort(near, 1)
        gap = _distances(self.points, self.points[rows], near)
        gap[near == rows[:, None]] = np.inf
        gap[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
        order = np.argsort(gap, 1, kind="stable")
        near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
        some = self.points[near]
        square = np.einsum("bcd,bcd->bc", some, some)
        between = square[:, :, None] + square[:, None, :] - 2 * (some @ some.transpose(0, 2, 1))
        kept = np.repeat(rows[:, None].astype(np.int32), self.degree, 1)
        each, open_ = np.arange(len(rows)), np.isfinite(gap)
        for k in range(self.degree):
            first = open_.argmax(1)
            left = open_[each, first]
            if not left.any():
                break
            kept[left, k] = near[each, first][left]
            open_ &= self.spread**2 * between[each, first] > gap
            open_[each, first] = False
        return kept

    def _link_back(self, new: np.ndarray) -> None:
        """Add the opposite of each new edge, and prune where a point has too many then."""
        source, target = np.repeat(new, self.degree), self.edges[new].ravel()
        source, target = source[source != target], target[source != target]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        # Hubs get many at once: these are pruned a few columns at a time, so that rows stay narrow.
        for low in range(0, int(count.max(initial=0)), self.degree):
            some = (place >= low) & (place < low + self.degree)
            rows = ends[count > low]
            more = np.repeat(rows[:, None].astype(np.int32), self.degree, 1)
            more[np.searchsorted(rows, target[some]), place[some] - low] = source[some]
            self.edges[rows] = self._pruned(rows, np.concatenate([self.edges[rows], more], 1))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest points found for each query, nearest first, and squared distances; -1 fills up."""
        n, each = len(queries), np.arange(len(queries))
        seen = np.zeros((n, len(self.points)), bool)
        near, gap = np.full((n, beam), -1, np.int32), np.full((n, beam), np.inf, np.float32)
        near[:, 0], seen[:, self.start] = self.start, True
        gap[:, 0] = _distances(self.points, queries, near[:, :1])[:, 0]
        done = near < 0
        while not done.all():
            busy = np.flatnonzero(~done.all(1))
            best = np.where(done[busy], np.inf, gap[busy]).argmin(1)
            done[busy, best] = True
            ids = self.edges[near[busy, best]]
            far = _distances(self.points, queries[busy], ids)
            far[seen[busy[:, None], ids]] = np.inf
            seen[busy[:, None], ids] = True
            all_ids, all_gap = np.concatenate([near[busy], ids], 1), np.concatenate([gap[busy], far], 1)
            all_done = np.concatenate([done[busy], np.isinf(far)], 1)
            keep = np.argpartition(all_gap, beam - 1, 1)[:, :beam]
            near[busy], gap[busy], done[busy] = (np.take_along_axis(x, keep, 1) for x in (all_ids, all_gap, all_done))
        near[np.isinf(gap)] = -1
        order = np.argsort(gap, 1, kind="stable")
        return near[each[:, None], order], gap[each[:, None], order]
