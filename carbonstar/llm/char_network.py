"""A small character convolutional network in numpy, for two classes.

Input: fixed windows of character classes. Layers: character vectors,
convolution, rectifier, maximum over positions, logistic output.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Printable ASCII has a class each; padding is 0, line breaks and tabs 1, all other characters 2.
N_CLASSES = 3 + 95


def encode(windows: list[str], width: int) -> np.ndarray:
    """Windows as rows of character classes, padded at the end."""
    codes = np.frombuffer("".join(w.ljust(width, "\0") for w in windows).encode("utf-32-le", "replace"), np.uint32)
    classes = np.where((codes >= 32) & (codes < 127), codes - 29, np.where(codes == 0, 0, np.where(codes < 32, 1, 2)))
    return classes.reshape(len(windows), width).astype(np.int64)


@dataclass
class CharNetwork:
    chars: np.ndarray  # classes x d
    filters: np.ndarray  # (span * d) x filters
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray
    span: int = 5

    def _forward(self, x: np.ndarray):
        n, width = x.shape
        steps = width - self.span + 1
        seen = np.stack([x[:, i : i + steps] for i in range(self.span)], axis=2)
        patches = self.chars[seen].reshape(n, steps, -1)
        maps = patches @ self.filters + self.bias
        top = maps.argmax(axis=1)
        pooled = np.take_along_axis(maps, top[:, None], 1)[:, 0]
        hidden = np.maximum(pooled, 0)
        return seen, patches, top, hidden, 1 / (1 + np.exp(-np.clip(hidden @ self.out + self.shift, -30, 30)))

    def score(self, x: np.ndarray, rows: int = 512) -> np.ndarray:
        parts = [self._forward(x[i : i + rows])[-1] for i in range(0, len(x), rows)]
        return np.concatenate(parts) if parts else np.zeros(0)


def _shapes(d: int = 8, n_filters: int = 32) -> list[tuple[int, ...]]:
    return [(N_CLASSES, d), (CharNetwork.span * d, n_filters), (n_filters,), (n_filters,), (1,)]


class Training:
    """A network while it learns by Adam on the logistic loss.

    All its numbers are in one array, so that training can go on elsewhere, and
    from the mean of what several tasks have learned: the weights, the running means of
    the gradients and of their squares, and the number of steps.
    """

    def __init__(self, state: np.ndarray | None = None, seed: int = 7):
        shapes = _shapes()
        sizes = [int(np.prod(shape)) for shape in shapes]
        n = sum(sizes)
        self.state = np.zeros(3 * n + 1) if state is None else np.array(state, float)
        self.weights, self.first, self.second = self.state[:-1].reshape(3, n)
        self.network = CharNetwork(*(w.reshape(shape) for w, shape in zip(np.split(self.weights, np.cumsum(sizes)[:-1]), shapes, strict=True)))
        if state is None:
            rng = np.random.default_rng(seed)
            for part, spread in ((self.network.chars, 0.5), (self.network.filters, shapes[1][0] ** -0.5), (self.network.out, 0.1)):
                part[:] = rng.normal(0, spread, part.shape)

    def learn(self, x: np.ndarray, y: np.ndarray, cost: np.ndarray, size: int = 64) -> None:
        """One pass over the rows in their order; `cost` weighs each row's loss."""
        net = self.network
        span, d = net.span, net.chars.shape[1]
        for rows in np.array_split(np.arange(len(x)), max(1, len(x) // size)) if len(x) else []:
            seen, patches, top, hidden, p = net._forward(x[rows])
            loss = cost[rows] * (p - y[rows]) / len(rows)
            back = loss[:, None] * net.out * (hidden > 0)  # rows x filters
            used = np.take_along_axis(patches, top[:, :, None], 1)  # rows x filters x (span * d)
            to_patch = back[:, :, None] * net.filters.T
            chars = np.zeros_like(net.chars)
            np.add.at(chars, np.take_along_axis(seen, top[:, :, None], 1), to_patch.reshape(*top.shape, span, d))
            grads = (chars, np.einsum("nf,nfk->kf", back, used), back.sum(0), loss @ hidden, loss.sum(keepdims=True))
            g = np.concatenate([part.ravel() for part in grads])
            self.state[-1] += 1
            step = self.state[-1]
            self.first += 0.1 * (g - self.first)
            self.second += 0.001 * (g * g - self.second)
            self.weights -= 0.01 * (self.first / (1 - 0.9**step)) / (np.sqrt(self.second / (1 - 0.999**step)) + 1e-8)
