"""Gradient-boosted decision trees for two classes, fitted in numpy and written as SQL expressions."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """``trees`` are nested (feature, threshold, at most, above) with numbers as leaves; their sum plus ``base`` is the log-odds."""

    features: tuple[str, ...]
    base: float = 0.0
    trees: list = field(default_factory=list)

    def sql(self) -> str:
        """The log-odds as an expression over columns named like the features."""

        def text(node) -> str:
            if isinstance(node, float):
                return f"{node!r}D"
            k, cut, low, high = node
            return f"CASE WHEN `{self.features[k]}` <= {cut!r}D THEN {text(low)} ELSE {text(high)} END"

        return " + ".join([f"{self.base!r}D", *map(text, self.trees)])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        for tree in self.trees:
            total += _leaf_values(tree, x)
        return total


def _leaf_values(node, x: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.full(len(x), node)
    k, cut, low, high = node
    return np.where(x[:, k] <= cut, _leaf_values(low, x), _leaf_values(high, x))


def _grow(binned: np.ndarray, cuts: list, slope: np.ndarray, curve: np.ndarray, rows: np.ndarray, depth: int, rate: float, least: int):
    """One tree by Newton steps: split where the summed loss falls most, until no split helps or ``depth`` is reached."""
    total, weight = slope[rows].sum(), curve[rows].sum() + 1.0
    best, choice = 1e-6, None
    for k in range(binned.shape[1]) if depth else ():
        size = len(cuts[k]) + 1
        bins = binned[rows, k]
        count = np.cumsum(np.bincount(bins, minlength=size))[:-1]
        g = np.cumsum(np.bincount(bins, slope[rows], size))[:-1]
        h = np.cumsum(np.bincount(bins, curve[rows], size))[:-1]
        gain = g**2 / (h + 1) + (total - g) ** 2 / (weight - h) - total**2 / weight
        gain[(count < least) | (len(rows) - count < least)] = 0
        if len(gain) and gain.max() > best:
            best, choice = gain.max(), (k, int(gain.argmax()))
    if choice is None:
        return float(-rate * total / weight)
    k, at = choice
    low = binned[rows, k] <= at
    grow = lambda part: _grow(binned, cuts, slope, curve, part, depth - 1, rate, least)
    return k, float(cuts[k][at]), grow(rows[low]), grow(rows[~low])


def fit_trees(
    x: np.ndarray, positive: np.ndarray, features: tuple[str, ...], rounds: int = 24, depth: int = 3, rate: float = 0.3, least: int = 5
) -> BoostedTrees:
    """Fit ``rounds`` trees to the log loss, with thresholds midway between quantiles. Rows of one class give no trees, only a constant."""
    share = (positive.sum() + 0.5) / (len(positive) + 1)
    base = float(np.log(share / (1 - share)))
    trees: list = []
    if 0 < positive.sum() < len(positive):
        seen = [np.unique(np.quantile(column, np.linspace(0, 1, 65), method="lower")) for column in x.T]
        cuts = [(values[1:] + values[:-1]) / 2 for values in seen]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T, strict=True)], axis=1)
        odds = np.full(len(x), base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-odds))
            tree = _grow(binned, cuts, p - positive, p * (1 - p), np.arange(len(x)), depth, rate, least)
            trees.append(tree)
            odds += _leaf_values(tree, x)
    return BoostedTrees(features, base, trees)
