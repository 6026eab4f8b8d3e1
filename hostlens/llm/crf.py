"""A linear-chain conditional random field in numpy, trained and decoded on many sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainModel:
    """Weights of features (one row per feature, one column per label), of label pairs and of first labels."""

    features: np.ndarray
    pairs: np.ndarray
    first: np.ndarray

    def decode(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The likeliest labels by Viterbi's algorithm.

        ``features`` has a row of feature numbers per word; sequences begin at
        ``starts`` and end where the next begins. Position t of all sequences is
        worked on in one step; only what depends on the step before is left there.
        """
        if not len(starts):
            return np.zeros(len(features), np.int64)
        lengths = np.diff(np.append(starts, len(features)))
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        going = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # sequences longer than t
        words = np.concatenate([starts[:n] + t for t, n in enumerate(going)])  # first those at position 0, then at 1 ...
        edges = np.append(0, np.cumsum(going)).tolist()
        steps = list(zip(edges, edges[1:], edges[2:], strict=False))  # where a position begins, the next begins, and ends

        best = sum(self.features[column] for column in features[words].T)
        best[: going[0]] += self.first
        for before, first, end in steps:
            best[first:end] += (best[before : before + end - first, :, None] + self.pairs).max(1)
        previous = np.arange(going[0], len(words)) - np.repeat(going[:-1], going[1:])
        back = (best[previous, :, None] + self.pairs).argmax(1)

        found = best.argmax(1)  # holds for the last word of each sequence
        for before, first, end in reversed(steps):
            found[before : before + end - first] = back[np.arange(first, end) - going[0], found[first:end]]
        labels = np.empty_like(found)
        labels[words] = found
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis, keepdims=True)
    return (most + np.log(np.exp(x - most).sum(axis, keepdims=True))).squeeze(axis)


def fit_chain(
    sequences: list[np.ndarray], labels: list[np.ndarray], features: int, kinds: int, rounds: int = 200, decay: float = 0.02
) -> ChainModel:
    """Maximise the penalised likelihood of labelled sequences by gradient steps of adapted size (Adam)."""
    n, most = len(sequences), max(map(len, sequences))
    width = sequences[0].shape[1]
    x, y, real = np.zeros((n, most, width), np.int64), np.zeros((n, most), np.int64), np.zeros((n, most), bool)
    for k, (words, own) in enumerate(zip(sequences, labels, strict=True)):
        x[k, : len(words)], y[k, : len(words)], real[k, : len(words)] = words, own, True
    weights = [np.zeros((features, kinds)), np.zeros((kinds, kinds)), np.zeros(kinds)]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    given = np.eye(kinds)[y] * real[:, :, None]
    for step in range(1, rounds + 1):
        table, pairs, first = weights
        score = table[x].sum(2)
        ahead, behind = np.zeros(score.shape), np.zeros(score.shape)
        ahead[:, 0] = score[:, 0] + first
        for t in range(1, most):
            new = _log_sum(ahead[:, t - 1, :, None] + pairs, 1) + score[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        whole = _log_sum(ahead[:, -1], 1)
        for t in range(most - 2, -1, -1):
            new = _log_sum(pairs + (score[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        expected = np.exp(ahead + behind - whole[:, None, None]) * real[:, :, None]
        gap = given - expected
        slopes = [np.zeros_like(table), np.zeros_like(pairs), gap[:, 0].sum(0)]
        for k in range(width):
            np.add.at(slopes[0], x[:, :, k], gap)
        for t in range(1, most):
            both = ahead[:, t - 1, :, None] + pairs + (score[:, t] + behind[:, t])[:, None, :] - whole[:, None, None]
            slopes[1] += ((given[:, t - 1, :, None] * given[:, t, None, :]) - np.exp(both) * real[:, t, None, None]).sum(0)
        for k, slope in enumerate(slopes):
            slope = slope - decay * weights[k]
            speed[k] = 0.9 * speed[k] + 0.1 * slope
            size[k] = 0.99 * size[k] + 0.01 * slope**2
            weights[k] = weights[k] + 0.1 * (speed[k] / (1 - 0.9**step)) / (np.sqrt(size[k] / (1 - 0.99**step)) + 1e-8)
    return ChainModel(*weights)
