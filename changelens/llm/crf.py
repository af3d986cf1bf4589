"""A linear-chain conditional random field over sparse token features, in numpy batches.

A sequence is a run of tokens of one text. Each token has a few feature ids;
each pair of neighbours has a link kind (for example how far apart they are),
with one transition table per kind. Training maximizes the regularized
likelihood of the labelled sequences; ``marginals`` and ``decode`` run
forward-backward and Viterbi over many sequences at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_CELLS = 1 << 18


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


@dataclass
class ChainModel:
    """weights: features x states, with the last row for padding (zeros); links: kinds x states x states."""

    weights: np.ndarray
    links: np.ndarray

    def _batches(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sequences of like length together: positions of their tokens (padded with -1) and the lengths."""
        if not len(rows):
            return
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        lengths = np.diff(np.r_[starts, len(rows)])
        order = np.argsort(lengths, kind="stable")
        at = 0
        while at < len(order):
            take = 1
            while at + take < len(order) and (take + 1) * lengths[order[at + take]] <= _CELLS and \
                    lengths[order[at + take]] <= 2 * lengths[order[at]] + 8:
                take += 1
            chosen = order[at:at + take]
            width = lengths[chosen].max()
            grid = starts[chosen][:, None] + np.arange(width)
            yield np.where(np.arange(width) < lengths[chosen][:, None], grid, -1), lengths[chosen]
            at += take

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self.weights[features].sum(axis=1)

    def _forward_backward(self, grid, lengths, scores, kinds):
        emit = np.where(grid[..., None] >= 0, scores[grid], 0.0)
        n, width, states = emit.shape
        ahead, back = np.empty_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for t in range(1, width):
            step = _logsum(ahead[:, t - 1][:, :, None] + self.links[kinds[grid[:, t]]], 1) + emit[:, t]
            ahead[:, t] = np.where((t < lengths)[:, None], step, ahead[:, t - 1])
        for t in range(width - 2, -1, -1):
            step = _logsum(self.links[kinds[grid[:, t + 1]]] + (emit[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where((t + 1 < lengths)[:, None], step, 0.0)
        return emit, ahead, back, _logsum(ahead[:, -1], 1)

    def marginals(self, rows: np.ndarray, features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """Probability of each state of each token. ``rows`` numbers the sequences, in runs."""
        out, scores = np.zeros((len(rows), self.weights.shape[1])), self.scores(features)
        for grid, lengths in self._batches(rows):
            _, ahead, back, total = self._forward_backward(grid, lengths, scores, kinds)
            real = grid >= 0
            out[grid[real]] = np.exp(ahead + back - total[:, None, None])[real]
        return out

    def decode(self, rows: np.ndarray, features: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The likeliest state of each token, by Viterbi."""
        out, scores = np.zeros(len(rows), np.int64), self.scores(features)
        for grid, lengths in self._batches(rows):
            best, width = scores[grid[:, 0]], grid.shape[1]
            came = np.zeros((*grid.shape, best.shape[1]), np.int64)
            came[:] = np.arange(best.shape[1])
            for t in range(1, width):
                both = best[:, :, None] + self.links[kinds[grid[:, t]]]
                live = t < lengths
                came[live, t] = both.argmax(1)[live]
                best = np.where(live[:, None], both.max(1) + scores[grid[:, t]], best)
            state, each = best.argmax(1), np.arange(len(grid))
            for t in range(width - 1, -1, -1):
                live = t < lengths
                out[grid[live, t]] = state[live]
                state = came[each, t, state]
        return out


def fit(rows: np.ndarray, features: np.ndarray, kinds: np.ndarray, labels: np.ndarray, n_features: int, n_states: int,
        n_kinds: int, steps: int = 80, rate: float = 0.3, penalty: float = 1e-3) -> ChainModel:
    """Fit by full-batch gradient ascent with adaptive steps. Ids of ``n_features`` stand for no feature."""
    model = ChainModel(np.zeros((n_features + 1, n_states)), np.zeros((n_kinds, n_states, n_states)))
    if not len(rows):
        return model
    batches, truth = list(model._batches(rows)), np.eye(n_states)[labels]
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.links)]
    follows = np.flatnonzero(np.r_[False, rows[1:] == rows[:-1]])
    seen = np.zeros_like(model.links)
    np.add.at(seen, (kinds[follows], labels[follows - 1], labels[follows]), 1.0)
    for step in range(1, steps + 1):
        scores, expected, pairs = model.scores(features), np.zeros_like(truth), np.zeros_like(model.links)
        for grid, lengths in batches:
            emit, ahead, back, total = model._forward_backward(grid, lengths, scores, kinds)
            real = grid >= 0
            expected[grid[real]] = np.exp(ahead + back - total[:, None, None])[real]
            for t in range(1, grid.shape[1]):
                live = t < lengths
                kind = kinds[grid[live, t]]
                joint = ahead[live, t - 1][:, :, None] + model.links[kind] + \
                    (emit[live, t] + back[live, t])[:, None, :] - total[live][:, None, None]
                np.add.at(pairs, kind, np.exp(joint))
        slope = np.zeros_like(model.weights)
        for column in features.T:
            np.add.at(slope, column, truth - expected)
        slope[-1] = 0.0
        for value, gradient, (mean, square) in zip(
                (model.weights, model.links), (slope, seen - pairs), moments, strict=True):
            gradient = gradient / len(rows) - penalty * value
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights[-1] = 0.0
    return model
