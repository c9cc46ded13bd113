"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class RecurrentScorer:
    """Scores windows of input vectors.

    Both directions run as one stacked computation: ``W`` maps inputs and ``U``
    the last state to the reset, update and candidate gates. ``v`` weighs the
    positions (softmax over those that are not padding), ``o`` and ``b`` turn
    the weighted mean of the states into a logit.
    """

    def __init__(self, inputs: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.hidden = hidden

        def start(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)

        self.weights = {"W": start(2, inputs, 3 * hidden), "c": np.zeros((2, 1, 3 * hidden), np.float32),
                        "U": start(2, hidden, 3 * hidden), "v": 0.1 * start(2 * hidden),
                        "o": 0.1 * start(2 * hidden), "b": np.zeros(1, np.float32)}

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """The inputs' share of the gates (2, n, 3 * hidden) for n vectors."""
        return vectors @ self.weights["W"] + self.weights["c"]

    def _steps(self, gates: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
        """States and gates of both directions, position by position; ``at``
        (windows, positions) names the row of ``gates`` of each position."""
        h = self.hidden
        state = np.zeros((2, len(at), h), np.float32)
        for t in range(at.shape[1]):
            given = np.stack([gates[0][at[:, t]], gates[1][at[:, -1 - t]]])
            back = state @ self.weights["U"]
            both = _sigmoid(given[..., :2 * h] + back[..., :2 * h])
            reset, keep = both[..., :h], both[..., h:]
            new = np.tanh(given[..., 2 * h:] + reset * back[..., 2 * h:])
            before, state = state, new + keep * (state - new)
            yield before, reset, keep, new, back[..., 2 * h:], state

    def _pooled(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Attention (windows, positions) and pooled states; none for padding."""
        scores = np.where(mask, states @ self.weights["v"], -np.inf)
        top = np.max(scores, axis=1, keepdims=True, initial=-1e9)
        weight = np.exp(scores - top)
        weight /= np.maximum(weight.sum(axis=1, keepdims=True), 1e-9)
        return weight, np.einsum("nt,nth->nh", weight, states)

    @staticmethod
    def _aligned(states: list[np.ndarray]) -> np.ndarray:
        forward = np.stack([s[0] for s in states], axis=1)
        backward = np.stack([s[1] for s in reversed(states)], axis=1)
        return np.concatenate([forward, backward], axis=2)

    def scores(self, gates: np.ndarray, at: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """The probability that each window gives (windows of padding alone too)."""
        _, pooled = self._pooled(self._aligned([step[-1] for step in self._steps(gates, at)]), mask)
        return _sigmoid(pooled @ self.weights["o"] + self.weights["b"])

    def gradients(self, vectors: np.ndarray, at: np.ndarray, mask: np.ndarray,
                  target: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean log loss, for the weights and for the ``vectors``."""
        w, h = self.weights, self.hidden
        gates = self.gates(vectors)
        steps = list(self._steps(gates, at))
        states = self._aligned([s[-1] for s in steps])
        weight, pooled = self._pooled(states, mask)
        error = (_sigmoid(pooled @ w["o"] + w["b"]) - target) / len(target)
        out = {"o": pooled.T @ error, "b": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["o"]
        to_weight = np.einsum("nh,nth->nt", to_pooled, states)
        to_score = weight * (to_weight - (weight * to_weight).sum(axis=1, keepdims=True))
        out["v"] = np.einsum("nt,nth->h", to_score, states)
        to_states = weight[..., None] * to_pooled[:, None] + to_score[..., None] * w["v"]
        length = at.shape[1]
        to_gates, out["U"] = np.zeros_like(gates), np.zeros_like(w["U"])
        carried = np.zeros((2, len(at), h), np.float32)
        for t in reversed(range(length)):
            before, reset, keep, new, back, _ = steps[t]
            carried = carried + np.stack([to_states[:, t, :h], to_states[:, length - 1 - t, h:]])
            to_new = carried * (1 - keep) * (1 - new * new)
            to_keep = carried * (before - new) * keep * (1 - keep)
            to_reset = to_new * back * reset * (1 - reset)
            given = np.concatenate([to_reset, to_keep, to_new], axis=2)
            inner = np.concatenate([to_reset, to_keep, to_new * reset], axis=2)
            out["U"] += before.transpose(0, 2, 1) @ inner
            carried = carried * keep + inner @ w["U"].transpose(0, 2, 1)
            np.add.at(to_gates[0], at[:, t], given[0])
            np.add.at(to_gates[1], at[:, length - 1 - t], given[1])
        out["W"] = vectors.T @ to_gates
        out["c"] = to_gates.sum(axis=1, keepdims=True)
        return out, (to_gates @ w["W"].transpose(0, 2, 1)).sum(axis=0)


class Adam:
    """Adam steps on a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self._mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self._square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for k, g in gradients.items():
            self._mean[k] += 0.1 * (g - self._mean[k])
            self._square[k] += 0.001 * (g * g - self._square[k])
            mean = self._mean[k] / (1 - 0.9**self.steps)
            square = self._square[k] / (1 - 0.999**self.steps)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
