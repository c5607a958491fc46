"""Decision trees grown on histograms, kept in flat arrays and walked for many rows at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def cut_points(values: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per column, thresholds half way between neighbouring quantiles that differ."""
    cuts = []
    for column in values.T:
        seen = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest")) if len(column) else column
        cuts.append((seen[1:] + seen[:-1]) / 2)
    return cuts


def to_bins(values: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, values.T)], 1)


@dataclass
class Forest:
    """Complete binary trees of one depth: the children of node i are 2i + 1 and 2i + 2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """The sum of all trees' leaves for each row."""
        rows, out = np.arange(len(values)), np.zeros(len(values))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(values), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (values[rows, feature[node]] > threshold[node])
            out += leaf[node - len(feature)]
        return out


def grow(
    binned: np.ndarray, cuts: list[np.ndarray], slope: np.ndarray, weight: np.ndarray, depth: int, features: np.ndarray | None = None,
    least_weight: float = 1.0, shrink: float = 1.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree whose leaves are -sum(slope) / (sum(weight) + shrink), split where that lowers the loss most.

    ``features`` gives the columns each inner node may use, by default all.
    """
    n, columns = binned.shape
    bins, inner = max((len(c) for c in cuts), default=0) + 1, 2**depth - 1
    feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
    node = np.zeros(n, np.int64)
    for level in range(depth):
        first, count = 2**level - 1, 2**level
        best, chosen, at = np.full(count, 1e-6), np.full(count, -1), np.zeros(count, np.int64)
        for f in range(columns):
            key = (node - first) * bins + binned[:, f]
            g, h = (np.bincount(key, x, count * bins).reshape(count, bins) for x in (slope, weight))
            left_g, left_h = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
            all_g, all_h = g.sum(1)[:, None], h.sum(1)[:, None]
            gain = left_g**2 / (left_h + shrink) + (all_g - left_g) ** 2 / (all_h - left_h + shrink) - all_g**2 / (all_h + shrink)
            gain[(left_h < least_weight) | (all_h - left_h < least_weight)] = 0
            if features is not None:
                gain[~(features[first : first + count] == f).any(1)] = 0
            if gain.shape[1]:
                top = gain.argmax(1)
                value = gain[np.arange(count), top]
                better = value > best
                best[better], chosen[better], at[better] = value[better], f, top[better]
        split = chosen >= 0
        feature[first : first + count][split] = chosen[split]
        threshold[first : first + count][split] = [cuts[f][b] for f, b in zip(chosen[split], at[split])]
        mine, k = node - first, np.arange(n)
        right = split[mine] & (binned[k, np.maximum(chosen[mine], 0)] > at[mine])
        node = 2 * node + 1 + right
    g, h = (np.bincount(node - inner, x, 2**depth) for x in (slope, weight))
    return feature, threshold, -g / (h + shrink)


def stacked(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Forest:
    return Forest(*(np.stack(x) for x in zip(*trees)))
