"""Linear-chain conditional random field over batches of padded sequences, in numpy."""

from __future__ import annotations

import numpy as np


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def gradients(scores: np.ndarray, moves: np.ndarray, tags: np.ndarray, mask: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean negative log-likelihood of ``tags`` and its slopes for ``scores`` and ``moves``.

    ``scores`` is (sequences, steps, tags); ``moves`` is (from, to); ``mask`` marks real steps,
    which come first in each sequence.
    """
    n, steps, k = scores.shape
    forward, backward = np.zeros_like(scores), np.zeros_like(scores)
    forward[:, 0] = scores[:, 0]
    for t in range(1, steps):
        step = _logsumexp(forward[:, t - 1, :, None] + moves, 1) + scores[:, t]
        forward[:, t] = np.where(mask[:, t, None], step, forward[:, t - 1])
    for t in range(steps - 2, -1, -1):
        step = _logsumexp(moves + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
        backward[:, t] = np.where(mask[:, t + 1, None], step, 0)
    total = _logsumexp(forward[:, -1], 1)
    real = mask[..., None]
    own = np.eye(k)[tags] * real
    slope = np.exp(np.where(real, forward + backward - total[:, None, None], -np.inf)) - own
    pair = mask[:, 1:]
    joint = forward[:, :-1, :, None] + moves + (scores[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None]
    move_slope = np.exp(joint[pair]).sum(0) - np.einsum("ntk,ntl->kl", own[:, :-1] * pair[..., None], own[:, 1:])
    path = (scores * own).sum() + moves[tags[:, :-1], tags[:, 1:]][pair].sum()
    return float(total.sum() - path) / n, slope / n, move_slope / n


def viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best tags of one sequence of any length."""
    back = np.zeros(scores.shape, np.int32)
    best = scores[0]
    for t in range(1, len(scores)):
        options = best[:, None] + moves
        back[t] = options.argmax(0)
        best = options.max(0) + scores[t]
    tags = np.zeros(len(scores), np.int64)
    tags[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        tags[t - 1] = back[t, tags[t]]
    return tags


class Adam:
    """Adam steps for named arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.n = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.power = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.n += 1
        for k, g in slopes.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.power[k] += 0.01 * (g * g - self.power[k])
            m, v = self.mean[k] / (1 - 0.9**self.n), self.power[k] / (1 - 0.99**self.n)
            self.weights[k] -= self.rate * m / (np.sqrt(v) + 1e-8)
