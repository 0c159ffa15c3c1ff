"""Gradient-boosted decision trees for small tables, in numpy."""

from __future__ import annotations

import numpy as np

#: Split values tried per feature.
CUTS = 16


class BoostedTrees:
    """Logistic boosting with trees of fixed depth; scores are probabilities."""

    def __init__(self, trees: int = 60, depth: int = 3, rate: float = 0.3):
        self.count, self.depth, self.rate = trees, depth, rate
        self.base = 0.0
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, features: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        columns, cuts = [], []
        for column in range(features.shape[1]):
            values = np.unique(features[:, column])
            if len(values) > CUTS + 1:
                values = np.unique(np.quantile(values, np.linspace(0, 1, CUTS + 1)))
            columns += [column] * (len(values) - 1)
            cuts += list((values[1:] + values[:-1]) / 2)
        columns, cuts = np.array(columns, int), np.array(cuts)
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(share / (1 - share)))
        if not len(cuts):
            return self
        above = (features[:, columns] > cuts).astype(np.float32)
        logits = np.full(len(labels), self.base)
        inner = (1 << self.depth) - 1
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-logits))
            slope, curve = labels - chance, chance * (1 - chance)
            split, node = np.zeros(inner, int), np.zeros(len(labels), int)
            for number in range(inner):
                here = node == number
                right, weight = slope[here] @ above[here], curve[here] @ above[here]
                left, rest = slope[here].sum() - right, curve[here].sum() - weight
                split[number] = np.argmax(right**2 / (weight + 1) + left**2 / (rest + 1))
                node[here] = 2 * number + 1 + above[here, split[number]].astype(int)
            leaf = node - inner
            gain = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
            self.trees.append((columns[split], cuts[split], self.rate * gain))
            logits += self.rate * gain[leaf]
        return self

    def score(self, features: np.ndarray) -> np.ndarray:
        logits = np.full(len(features), self.base)
        rows = np.arange(len(features))
        for columns, cuts, leaves in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, columns[node]] > cuts[node])
            logits += leaves[node - len(columns)]
        return 1 / (1 + np.exp(-logits))
