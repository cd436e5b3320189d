"""Gradient-boosted trees with monotonic constraints, as flat numpy arrays.

Small and self-contained: training takes a bounded sample, scoring is a few
array operations per level of the trees for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees in shared arrays; a leaf is its own child."""

    start: float = 0.0
    roots: list[int] = field(default_factory=list)
    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)

    def leaf(self, value: float) -> int:
        node = len(self.value)
        for column, x in ((self.feature, 0), (self.threshold, 0.0), (self.left, node), (self.right, node), (self.value, value)):
            column.append(x)
        return node


class Scorer:
    def __init__(self, trees: Trees, depth: int):
        self.start, self.depth = trees.start, depth
        self.roots, self.feature, self.left, self.right = (np.array(x, np.int64) for x in (trees.roots, trees.feature, trees.left, trees.right))
        self.threshold, self.value = np.array(trees.threshold), np.array(trees.value)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[at, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
        return 1 / (1 + np.exp(-(self.start + self.value[node].sum(axis=1))))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    monotone: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    bins: int = 64,
    ridge: float = 5.0,
    least: int = 10,
) -> Scorer:
    """Fit to 0/1 ``labels`` under logistic loss.

    ``monotone`` has +1 for a feature that may only raise the score, -1 for
    one that may only lower it, 0 for a free one.  A split that breaks its
    constraint is not taken, and the midpoint between its two values bounds
    all values further down on either side.
    Without any rows every document scores one half.
    """
    model = Trees()
    if not len(rows):
        return Scorer(model, depth)
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(rows.shape[1])]
    binned = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)], axis=1)
    score = np.full(len(rows), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = labels - p, p * (1 - p)

        def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
            g, h = slope[members].sum(), curve[members].sum()
            value = float(np.clip(g / (h + ridge), low, high))
            best = (1e-6, None)
            if level < depth and len(members) >= 2 * least:
                for f, edge in enumerate(edges):
                    if not len(edge):
                        continue
                    b = binned[members, f]
                    n = len(edge) + 1
                    gl, hl = np.bincount(b, slope[members], n).cumsum()[:-1], np.bincount(b, curve[members], n).cumsum()[:-1]
                    count = np.bincount(b, minlength=n).cumsum()[:-1]
                    vl, vr = np.clip(gl / (hl + ridge), low, high), np.clip((g - gl) / (h - hl + ridge), low, high)
                    gain = gl * vl - (hl + ridge) * vl**2 / 2 + (g - gl) * vr - (h - hl + ridge) * vr**2 / 2
                    gain -= g * value - (h + ridge) * value**2 / 2
                    gain[(count < least) | (len(members) - count < least) | (monotone[f] * (vr - vl) < 0)] = -np.inf
                    k = int(gain.argmax())
                    if gain[k] > best[0]:
                        best = (gain[k], f, k, vl[k], vr[k])
            node = model.leaf(rate * value)
            if best[1] is None:
                score[members] += rate * value
                return node
            _, f, k, vl, vr = best
            middle = (vl + vr) / 2
            limits = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[monotone[f]]
            goes_left = binned[members, f] <= k
            model.feature[node], model.threshold[node] = f, float(edges[f][k])
            model.left[node] = grow(members[goes_left], level + 1, *limits[0])
            model.right[node] = grow(members[~goes_left], level + 1, *limits[1])
            return node

        model.roots.append(grow(np.arange(len(rows)), 0, -4.0, 4.0))
    return Scorer(model, depth)
