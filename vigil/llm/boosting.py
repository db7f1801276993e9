"""A small gradient-boosted tree classifier for tables of some thousand rows."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of three splits that add up to the log-odds of yes."""

    def __init__(self, features: np.ndarray, answers: np.ndarray, trees: int = 40, rate: float = 0.3):
        self.start = float(np.log((answers.sum() + 1) / (len(answers) - answers.sum() + 1)))
        self.rate, self.trees = rate, []
        odds = np.full(len(answers), self.start)
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-odds))
            miss, spread = answers - chance, chance * (1 - chance)
            column, cut = self._split(features, miss, spread)
            high = features[:, column] > cut
            sides = []
            for side in (~high, high):
                below, at = self._split(features[side], miss[side], spread[side]) if side.any() else (0, 0.0)
                more = features[:, below] > at
                leaves = [float(miss[side & part].sum() / (spread[side & part].sum() + 1)) for part in (~more, more)]
                sides.append((below, at, *leaves))
            self.trees.append((column, cut, *sides))
            odds = odds + rate * self._tree_odds(self.trees[-1], features)

    @staticmethod
    def _split(features: np.ndarray, miss: np.ndarray, spread: np.ndarray) -> tuple[int, float]:
        """The column and value whose two sides differ most."""
        best = -1.0, 0, 0.0
        for column in range(features.shape[1]):
            for cut in np.unique(np.quantile(features[:, column], np.linspace(0, 1, 17)[:-1])):
                high = features[:, column] > cut
                gain = miss[high].sum() ** 2 / (spread[high].sum() + 1) + miss[~high].sum() ** 2 / (spread[~high].sum() + 1)
                if gain > best[0]:
                    best = float(gain), column, float(cut)
        return best[1:]

    @staticmethod
    def _tree_odds(tree: tuple, features: np.ndarray) -> np.ndarray:
        column, cut, *sides = tree
        low, high = (np.where(features[:, c] > at, more, less) for c, at, less, more in sides)
        return np.where(features[:, column] > cut, high, low)

    def chance(self, features: np.ndarray) -> np.ndarray:
        odds = self.start + self.rate * sum(self._tree_odds(tree, features) for tree in self.trees)
        return 1 / (1 + np.exp(-odds))
