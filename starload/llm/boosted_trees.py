"""Gradient-boosted trees for yes-or-no questions, with features that may only push one way.

Trees are trained on a table that fits in memory, and kept as flat arrays of nodes, so
that many rows go down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROWS_AT_ONCE = 8192


@dataclass
class Trees:
    """Nodes of all trees, one array per property.  A row goes ``left`` where its feature is at
    most the threshold, else ``right``; a leaf leads to itself.  ``start`` is the score before any tree."""
    start: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of ``x`` is a yes, from 0 to 1."""
        score = np.full(len(x), self.start)
        for i in range(0, len(x), ROWS_AT_ONCE):
            rows = x[i:i + ROWS_AT_ONCE]
            at = np.tile(self.roots, (len(rows), 1))
            for _ in range(self.depth):
                low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
                at = np.where(low, self.left[at], self.right[at])
            score[i:i + ROWS_AT_ONCE] += self.value[at].sum(axis=1)
        return 1 / (1 + np.exp(-score))


def train(x: np.ndarray, yes: np.ndarray, direction: np.ndarray, trees: int = 60, depth: int = 3,
          rate: float = 0.2, bins: int = 64, least_rows: int = 10, shrink: float = 1.0) -> Trees:
    """Trees that tell from ``x`` (rows by features) whether ``yes``.

    ``direction`` has 1 for a feature whose larger values may only make a yes more
    likely, -1 for less likely, and 0 for any other.  Splits against it are never made,
    and what lies below a split stays on its side of the middle between both halves, so
    the rule holds for whole trees.  Thresholds are among ``bins`` quantiles of a feature.
    A leaf holds ``least_rows`` rows at least.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[:-1], method="lower")) for c in x.T]
    width = max(len(e) for e in edges) + 1
    slot = np.stack([np.searchsorted(e, c) + i * width for i, (e, c) in enumerate(zip(edges, x.T))], axis=1)
    share = np.clip(yes.mean(), 1e-6, 1 - 1e-6)
    score = np.full(len(x), np.log(share / (1 - share)))
    start, nodes, roots = float(score[0]), [], []

    def grow(rows: np.ndarray, low: float, high: float, level: int) -> int:
        """Adds the node that holds ``rows`` and those below it; returns its number."""
        me, g, h = len(nodes), slope[rows], bend[rows]
        best = np.clip(-g.sum() / (h.sum() + shrink), low, high)
        nodes.append([0, np.inf, me, me, rate * best])
        if level == depth or rows.size < 2 * least_rows:
            score[rows] += rate * best
            return me
        # Sums of each feature's rows up to each threshold, and of the rows beyond it.
        flat, size = slot[rows].ravel(), width * x.shape[1]
        upto = [np.bincount(flat, np.repeat(v, x.shape[1]), size).reshape(-1, width).cumsum(axis=1)
                for v in (g, h, np.ones(rows.size))]
        beyond = [v[:, -1:] - v for v in upto]
        a, b = (np.clip(-s[0] / (s[1] + shrink), low, high) for s in (upto, beyond))
        loss = lambda s, v: s[0] * v + (s[1] + shrink) * v * v / 2
        gain = loss((g.sum(), h.sum()), best) - loss(upto, a) - loss(beyond, b)
        allowed = (np.minimum(upto[2], beyond[2]) >= least_rows) & ((b - a) * direction[:, None] >= 0)
        gain = np.where(allowed, gain, 0)
        f, at = np.unravel_index(gain.argmax(), gain.shape)
        if gain[f, at] <= 1e-9:
            score[rows] += rate * best
            return me
        middle = (a[f, at] + b[f, at]) / 2
        sides = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
        is_low = slot[rows, f] <= f * width + at
        below = [grow(part, *side, level + 1)
                 for part, side in zip((rows[is_low], rows[~is_low]), sides[int(direction[f])])]
        nodes[me] = [f, edges[f][at], *below, 0.0]
        return me

    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = p - yes, p * (1 - p)
        roots.append(grow(np.arange(len(x)), -np.inf, np.inf, 0))
    feature, threshold, left, right, value = (np.array(c) for c in zip(*nodes)) if nodes else [np.zeros(0)] * 5
    return Trees(start, depth, np.array(roots, int), feature.astype(int), threshold, left.astype(int),
                 right.astype(int), value)
