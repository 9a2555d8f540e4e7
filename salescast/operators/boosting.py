"""Squared-error gradient-boosted regression trees for one short series.

This is the per-group kernel that ``forecast`` runs inside
``groupBy(series).applyInPandas``: NumPy only, no Spark.  Boosting follows
Friedman (2001), "Greedy Function Approximation: A Gradient Boosting Machine":

* start from the mean of the training targets;
* each round fits a depth-limited tree to the residuals and adds its leaf
  values (mean residuals) scaled by the learning rate;
* a node tries every feature and every threshold midway between adjacent
  distinct values *of the training rows in that node*, sends ``x <= t`` left,
  and takes the split maximising ``nL*nR/(nL+nR) * (meanL - meanR)^2``;
  gains within a relative 1e-9 of the best count as ties and go to the lower
  feature, then the lower threshold;
* a node splits while it is above the depth limit and has a threshold;
  leaves may hold a single row; no subsampling, no early stopping.

Layout and speed: rows that share a feature vector are indistinguishable to
a tree, so the kernel works on distinct vectors with row counts and residual
sums.  Trees are stored in heap order (children of node ``i`` are ``2i+1``
and ``2i+2``), so a whole level is grown with array operations; the settings
of a series, and a batch of series, are grown in lockstep, and the left-side
counts and residual sums of every candidate threshold in every open node come
from cumulative sums over each feature's sorted order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TIE_TOLERANCE = 1e-9


@dataclass
class BoostedTrees:
    """A fitted model: base value, learning rate and its trees in heap order.

    ``feature[t, i] < 0`` marks node ``i`` of tree ``t`` as a leaf (or
    absent); ``value`` holds leaf values, ``threshold`` split points.
    """

    base: float
    learning_rate: float
    max_depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @property
    def n_trees(self) -> int:
        return int(self.feature.shape[0])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of ``x`` (n x features), all trees at once."""
        x = np.asarray(x, dtype=float)
        out = np.full(x.shape[0], self.base, dtype=float)
        if self.n_trees == 0 or x.shape[0] == 0:
            return out
        trees = np.arange(self.n_trees)[:, None]
        rows = np.arange(x.shape[0])[None, :]
        node = np.zeros((self.n_trees, x.shape[0]), dtype=np.int64)
        for _ in range(self.max_depth):
            f = self.feature[trees, node]
            inner = f >= 0
            if not inner.any():
                break
            xv = x[rows, np.maximum(f, 0)]
            go_left = xv <= self.threshold[trees, node]
            node = np.where(inner, np.where(go_left, 2 * node + 1, 2 * node + 2), node)
        return out + self.learning_rate * self.value[trees, node].sum(axis=0)


def _prepare(x: np.ndarray, y: np.ndarray):
    """Distinct points with row counts and target sums, and the mean target."""
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    if x.ndim != 2 or x.shape[0] == 0:
        raise ValueError("no training rows")
    if not (np.isfinite(x).all() and np.isfinite(y).all()):
        raise ValueError("training rows hold missing or infinite values")
    points, inverse = np.unique(x, axis=0, return_inverse=True)
    inverse = inverse.reshape(-1)
    m = len(points)
    counts = np.bincount(inverse, minlength=m).astype(float)
    return points, counts, np.bincount(inverse, weights=y, minlength=m), float(y.mean())


def fit_batch(
    series: list[tuple[np.ndarray, np.ndarray]], settings: list[tuple[int, float, int]]
) -> list[list[BoostedTrees]]:
    """Fit every (n_estimators, learning_rate, max_depth) setting on every
    series of ``series`` (pairs of rows ``x`` and targets ``y``).

    Each setting of each series is one row of points, padded to a common length
    with points of no weight.  Rows are kept once per distinct feature order, sorted
    by node and then by feature, so a node is the same stretch of each.  A level
    costs a few passes over the points, however many nodes it has.
    """
    prepared = [_prepare(x, y) for x, y in series]
    n_b, n_feat = len(prepared), prepared[0][0].shape[1]
    m_max = max(len(p[0]) for p in prepared)
    points = np.full((n_feat, n_b, m_max), np.inf)  # padding sorts last and goes right
    counts, sums = np.zeros((n_b, m_max)), np.zeros((n_b, m_max))
    base = np.array([p[3] for p in prepared])
    for b, (x, n, total, _) in enumerate(prepared):
        points[:, b, : len(x)], counts[b, : len(x)], sums[b, : len(x)] = x.T, n, total
    # features that sort the points alike share an order
    orders: list[np.ndarray] = []
    members: list[list[int]] = []
    for f in range(n_feat):
        order = np.argsort(points[f], axis=1, kind="stable")
        same = next((g for g, known in enumerate(orders) if np.array_equal(known, order)), None)
        if same is None:
            orders.append(order)
            members.append([f])
        else:
            members[same].append(f)
    orders = orders or [np.tile(np.arange(m_max), (n_b, 1))]
    members = members or [[]]
    flat_x = points.reshape(n_feat, n_b * m_max)

    n_set = len(settings)
    n_est = np.array([int(s[0]) for s in settings])
    rates = np.array([float(s[1]) for s in settings])
    depths = np.array([int(s[2]) for s in settings])
    size, n_max = 2 ** (int(depths.max()) + 1) - 1, int(n_est.max())
    feature = np.full((n_set, n_b, n_max, size), -1, dtype=np.int64)
    threshold = np.zeros((n_set, n_b, n_max, size))
    value = np.zeros((n_set, n_b, n_max, size))
    fitted = np.tile(base[None, :, None], (n_set, 1, m_max))

    for t in range(n_max):
        grown = np.flatnonzero(n_est > t)  # settings that still grow this tree
        resid = sums - counts * fitted[grown]
        at = [np.tile(order + np.arange(n_b)[:, None] * m_max, (len(grown), 1, 1)) for order in orders]
        start = np.arange(len(grown) * n_b) * m_max  # of each node's stretch
        heap = np.zeros(len(start), dtype=np.int64)
        for level in range(int(depths[grown].max()) + 1):
            n_a, row = len(grown), start // m_max
            length = np.diff(start, append=n_a * n_b * m_max)
            node = np.repeat(np.arange(len(start)), length)
            shift = np.arange(n_a)[:, None, None] * (n_b * m_max)
            weight = counts.take(at[0])
            total = np.add.reduceat(weight.ravel(), start)
            mean = np.add.reduceat(resid.take(at[0] + shift).ravel(), start) / total
            done = depths[grown] <= level if n_feat else np.ones(n_a, dtype=bool)
            split = np.zeros(len(start), dtype=bool)
            if not done.all():
                # the distance of a node's residuals from their mean sums to nothing, so
                # sums that run on through a row stay exact in nodes of small residuals
                best, n_node, mean_node = np.full(len(start), -np.inf), np.repeat(total, length), np.repeat(mean, length)
                first = start % m_max == 0
                found = []
                for g, place in enumerate(at):
                    n = counts.take(place)
                    off = resid.take(place + shift) - n * mean_node.reshape(n.shape)
                    left, n_left = np.cumsum(off, axis=2).ravel(), np.cumsum(n, axis=2).ravel()
                    left -= np.repeat(np.where(first, 0.0, left[start - 1]), length)
                    n_left -= np.repeat(np.where(first, 0.0, n_left[start - 1]), length)
                    product = n_left * (n_node - n_left)
                    inner = product > 0.5
                    inner[start[1:] - 1] = inner[-1] = False
                    gain = np.full(len(node), -np.inf)
                    steps = []
                    for f in members[g]:
                        x = flat_x[f].take(place).ravel()
                        steps.append((f, x, np.append(x[1:] > x[:-1], False)))
                    inner &= np.logical_or.reduce([s for _, _, s in steps])
                    np.divide(n_node * left * left, product, out=gain, where=inner)
                    best = np.maximum(best, np.maximum.reduceat(gain, start))
                    found += [(f, x, step, gain) for f, x, step in steps]
                split = np.isfinite(best) & ~done[row // n_b]
                least = np.repeat(np.where(split, best - TIE_TOLERANCE * np.abs(best), np.inf), length)
                cut_f, cut = np.full(len(start), -1), np.zeros(len(start))
                for f, x, step, gain in sorted(found, key=lambda c: -c[0]):
                    # the lowest feature, and of it the lowest threshold, is written last
                    hit = np.flatnonzero(step & (gain >= least))[::-1]
                    cut_f[node[hit]], cut[node[hit]] = f, (x[hit] + x[hit + 1]) / 2.0
                a, b = grown[row[split] // n_b], row[split] % n_b
                feature[a, b, t, heap[split]], threshold[a, b, t, heap[split]] = cut_f[split], cut[split]
            leaf = ~split
            value[grown[row[leaf] // n_b], row[leaf] % n_b, t, heap[leaf]] = mean[leaf]
            # rows without a node to split are finished
            going = np.bincount(row[split] // n_b, minlength=n_a) > 0
            if not going.all():
                step = np.empty(n_a * n_b * m_max)
                step[(at[0] + shift).ravel()] = mean[node]
                over = np.flatnonzero(~going)
                fitted[grown[over]] += rates[grown[over], None, None] * step.reshape(n_a, n_b, m_max)[over]
            if not going.any():
                break
            # the points of each split node: left ones first, each side in its order
            column = np.repeat(np.maximum(cut_f, 0) * (n_b * m_max), length)
            bound, places = np.repeat(np.where(leaf, np.inf, cut), length), np.arange(len(node))
            for g, place in enumerate(at):
                below = flat_x.take(place.ravel() + column) <= bound
                passed = np.cumsum(below)
                before = np.where(start > 0, passed[start - 1], 0)
                n_below = passed[start + length - 1] - before
                to = np.where(below, passed + np.repeat(start - before - 1, length), places - passed + np.repeat(before + n_below, length))
                moved = np.empty(len(node), dtype=np.int64)
                moved[to] = place.ravel()
                at[g] = moved.reshape(place.shape)[going]
            start = np.concatenate([start, start[split] + n_below[split]])
            heap = np.concatenate([np.where(split, 2 * heap + 1, heap), 2 * heap[split] + 2])
            by_place = np.argsort(start)
            start, heap = start[by_place], heap[by_place]
            if not going.all():
                a = start // (n_b * m_max)
                start = (start - (np.cumsum(~going) * (n_b * m_max))[a])[going[a]]
                heap, resid, grown = heap[going[a]], resid[going], grown[going]

    return [
        [
            BoostedTrees(
                float(base[b]),
                float(rates[i]),
                int(depths[i]),
                feature[i, b, : n_est[i]],
                threshold[i, b, : n_est[i]],
                value[i, b, : n_est[i]],
            )
            for i in range(n_set)
        ]
        for b in range(n_b)
    ]


def fit_many(
    x: np.ndarray, y: np.ndarray, settings: list[tuple[int, float, int]]
) -> list[BoostedTrees]:
    """Fit one model per (n_estimators, learning_rate, max_depth) setting on
    the same rows, growing the settings' trees in lockstep."""
    return fit_batch([(x, y)], settings)[0]


def fit(x: np.ndarray, y: np.ndarray, n_estimators: int, learning_rate: float, max_depth: int) -> BoostedTrees:
    """Fit boosted trees to rows ``x`` (n x features) and targets ``y``."""
    return fit_many(x, y, [(n_estimators, learning_rate, max_depth)])[0]
