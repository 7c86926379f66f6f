"""Two-state linear-chain fields over many sequences at once, in numpy."""

from __future__ import annotations

import numpy as np


class Layout:
    """Where each sequence's items lie in one flat array, so that all sequences
    advance together, the longest first."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.order = np.argsort(-lengths, kind="stable")
        # How many sequences have an item at each step.
        self.active = np.searchsorted(-lengths[self.order], -np.arange(lengths.max(initial=0)), "left")

    def sequence_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def marginals(layout: Layout, scores: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 per item, and expected transitions.

    ``scores`` is state 1's log weight of each item against state 0's;
    ``change`` the 2 x 2 log weights of transitions."""
    weight, step = np.exp(np.clip(scores, -30, 30)), np.exp(change)
    first = layout.starts[:-1][layout.order]
    ahead = np.empty((2, len(scores)))
    state = np.ones((2, len(first)))
    for t, n in enumerate(layout.active):
        at = first[:n] + t
        new = state[:, :n] if t == 0 else step.T @ state[:, :n]
        one = new[1] * weight[at]
        total = new[0] + one
        state = np.stack([new[0] / total, one / total])
        ahead[:, at] = state
    share_of_one = np.empty(len(scores))
    expected = np.zeros((2, 2))
    back = np.ones((2, 0))
    for t in range(len(layout.active) - 1, -1, -1):
        n, grown = layout.active[t], back.shape[1]
        at = first[:n] + t
        joint = ahead[:, at]
        follow = np.ones((2, n))
        if grown:
            # back holds the next item's own weight times all that follows it.
            follow[:, :grown] = step @ back
            pair = joint[:, None, :grown] * step[:, :, None] * back[None]
            expected += (pair / pair.sum((0, 1))).sum(2)
            joint = joint * follow
        share_of_one[at] = joint[1] / (joint[0] + joint[1])
        follow[1] *= weight[at]
        back = follow / follow.sum(0)
    return share_of_one, expected


def likeliest(layout: Layout, scores: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The most probable state of every item of each sequence as a whole (Viterbi)."""
    first = layout.starts[:-1][layout.order]
    came = np.zeros((2, len(scores)), np.int8)
    value = np.zeros((2, len(first)))
    for t, n in enumerate(layout.active):
        at = first[:n] + t
        if t:
            paths = value[:, None, :n] + change[:, :, None]
            came[:, at] = paths.argmax(0)
            value[:, :n] = paths.max(0)
        value[1, :n] += scores[at]
    state = value.argmax(0)
    out = np.empty(len(scores), np.int8)
    for t in range(len(layout.active) - 1, -1, -1):
        n = layout.active[t]
        at = first[:n] + t
        out[at] = state[:n]
        state[:n] = came[state[:n], at]
    return out


def seen_transitions(layout: Layout, states: np.ndarray) -> np.ndarray:
    """How often each state follows each within the sequences."""
    inner = np.ones(len(states), bool)
    inner[layout.starts[:-1][layout.lengths > 0]] = False
    after = np.flatnonzero(inner)
    return np.bincount(states[after - 1].astype(int) * 2 + states[after].astype(int), minlength=4).reshape(2, 2).astype(float)


def fit(layout: Layout, items: np.ndarray, rows: np.ndarray, flat: np.ndarray, size: int, states: np.ndarray,
        steps: int, rate: float, bias: float = 0.0, penalty: float = 0.05, damping: float = 1e-6) -> tuple[np.ndarray, float, np.ndarray]:
    """Feature weights, bias and transition weights by the likelihood's gradient,
    with a step size of its own for each weight (Adam).

    ``items`` gives each item's kind; ``rows`` and ``flat`` pair kinds with the
    features that they have, out of ``size``. Features whose slope is below
    ``damping`` move slowly, which keeps rare ones from fitting noise."""
    n = int(items.max(initial=-1)) + 1
    seen = seen_transitions(layout, states)
    # Features, then the bias, then the transitions.
    weights = np.zeros(size + 5, np.float32)
    weights[size] = bias
    speed, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.bincount(rows, weights[flat], n) + weights[size]
        shares, expected = marginals(layout, scores[items], weights[size + 1:].reshape(2, 2).astype(float))
        error = np.bincount(items, states - shares, n)
        slope = np.bincount(flat, error[rows], size + 5).astype(np.float32)
        slope[size:] = error.sum(), *(seen - expected).ravel()
        slope -= np.float32(penalty) * weights
        speed += np.float32(0.1) * (slope - speed)
        square += np.float32(0.01) * (slope * slope - square)
        now = rate * (1 - (step - 1) / steps) / (1 - 0.9 ** step)
        weights += np.float32(now) * speed / (np.sqrt(square / np.float32(1 - 0.99 ** step)) + np.float32(damping))
    return weights[:size], float(weights[size]), weights[size + 1:].reshape(2, 2).astype(float)
