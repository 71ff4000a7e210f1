"""A linear-chain conditional random field in numpy.

Chains are lists of tokens; each token has a fixed number of hashed features.
Chains of equal length are handled together, so every step of the forward,
backward and Viterbi recursions is one array operation over many chains.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    emit: np.ndarray  # features x labels
    move: np.ndarray  # labels x labels

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each chain (tokens x features), by Viterbi."""
        out: list[np.ndarray] = [None] * len(chains)
        for rows, feats in _by_length(chains):
            scores = self.emit[feats].sum(axis=2)
            best, back = scores[:, 0], []
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + self.move
                back.append(paths.argmax(axis=1))
                best = paths.max(axis=1) + scores[:, t]
            labels = [best.argmax(axis=1)]
            for step in reversed(back):
                labels.append(step[np.arange(len(rows)), labels[-1]])
            for row, path in zip(rows, np.stack(labels[::-1], axis=1), strict=True):
                out[row] = path
        return out


def fit(
    chains: list[np.ndarray], labels: list[np.ndarray], n_features: int, n_labels: int,
    epochs: int = 80, rate: float = 0.5, penalty: float = 1e-4,
) -> ChainModel:
    """Maximum likelihood with an L2 penalty, by full-batch Adagrad."""
    model = ChainModel(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    groups = [(feats, np.stack([labels[r] for r in rows])) for rows, feats in _by_length(chains)]
    total = max(1, sum(gold.size for _, gold in groups))
    seen = [np.full_like(model.emit, 1e-8), np.full_like(model.move, 1e-8)]
    for _ in range(epochs if groups else 0):
        steps = [-penalty * model.emit, -penalty * model.move]
        for feats, gold in groups:
            tokens, moves = _surprise(model, feats, gold)
            for f in range(feats.shape[2]):
                np.add.at(steps[0], feats[:, :, f].ravel(), tokens.reshape(-1, n_labels) / total)
            steps[1] += moves / total
        for weights, step, past in zip((model.emit, model.move), steps, seen, strict=True):
            past += step**2
            weights += rate * step / np.sqrt(past)
    return model


def _by_length(chains: list[np.ndarray]):
    lengths = np.array([len(c) for c in chains], dtype=int)
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        yield rows, np.stack([chains[r] for r in rows])


def _surprise(model: ChainModel, feats: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed minus expected label counts, per token and per pair of labels."""
    scores = model.emit[feats].sum(axis=2)
    n, length, k = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for t in range(1, length):
        ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + model.move, 1)
    for t in range(length - 2, -1, -1):
        behind[:, t] = _log_sum(model.move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
    norm = _log_sum(ahead[:, -1], 1)
    tokens = np.eye(k)[gold] - np.exp(ahead + behind - norm[:, None, None])
    moves = np.zeros((k, k))
    for t in range(1, length):
        pair = ahead[:, t - 1, :, None] + model.move + (scores[:, t] + behind[:, t])[:, None, :]
        np.add.at(moves, (gold[:, t - 1], gold[:, t]), 1.0)
        moves -= np.exp(pair - norm[:, None, None]).sum(axis=0)
    return tokens, moves


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))
