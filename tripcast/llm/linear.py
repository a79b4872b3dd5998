"""Sparse linear classifiers trained with follow-the-regularised-leader and elastic-net penalties."""

from __future__ import annotations

import numpy as np


class SparseRows:
    """Rows of a sparse matrix: feature numbers and values, row after row."""

    def __init__(self, features: list[np.ndarray], values: list[np.ndarray] | None = None) -> None:
        self.sizes = np.array([len(row) for row in features], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.features = np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)
        self.values = np.concatenate(values) if values else np.ones(len(self.features))

    def __len__(self) -> int:
        return len(self.sizes)

    def take(self, rows: np.ndarray) -> SparseRows:
        parts = [slice(self.starts[i], self.starts[i + 1]) for i in rows]
        return SparseRows([self.features[part] for part in parts], [self.values[part] for part in parts])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """One sum per row and class."""
        owner = np.repeat(np.arange(len(self)), self.sizes)
        return np.stack([np.bincount(owner, self.values * column[self.features], len(self))
                         for column in weights.T], axis=1)

    def spread(self, errors: np.ndarray, features: int) -> np.ndarray:
        """Gradient per feature and class for one error per row and class."""
        return np.stack([np.bincount(self.features, self.values * np.repeat(column, self.sizes), features)
                         for column in errors.T], axis=1)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_softmax(rows: SparseRows, labels: np.ndarray, features: int, classes: int, importance: np.ndarray,
                l1: float, l2: float, rate: float = 0.5, epochs: int = 12, batch: int = 256, seed: int = 5,
                twins: tuple[np.ndarray, SparseRows] | None = None,
                twin_penalty: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Weights ``(features, classes)`` and the bias of a multinomial logistic regression.

    ``twins`` names rows and gives altered versions of them; ``twin_penalty`` times the
    squared difference of the scores of a row and its twin is added to the loss.
    """
    leader, squares = np.zeros((features, classes)), np.zeros((features, classes))
    weights, bias = np.zeros((features, classes)), np.zeros(classes)
    draw = np.random.default_rng(seed)
    truth = np.eye(classes)[labels]

    def follow(gradient: np.ndarray) -> None:
        nonlocal leader, squares, weights
        grown = squares + gradient ** 2
        leader += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * weights
        squares = grown
        step = (1.0 + np.sqrt(squares)) / rate + l2
        weights = np.where(np.abs(leader) > l1, (np.sign(leader) * l1 - leader) / step, 0.0)

    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), batch):
            own = order[at:at + batch]
            part = rows.take(own)
            errors = (softmax(part.times(weights) + bias) - truth[own]) * importance[own][:, None]
            bias = bias - 2.0 * rate * errors.mean(axis=0)
            follow(part.spread(errors, features))
        if twins is not None and len(twins[1]):
            part = rows.take(twins[0])
            change = 2 * twin_penalty * (part.times(weights) - twins[1].times(weights))
            follow(part.spread(change, features) - twins[1].spread(change, features))
    return weights, bias


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes ``softmax(scores / temperature)`` most likely on held-back rows."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
