"""A bidirectional gated recurrent network over bytes, in numpy.

It labels every byte of its input. Arrays have the features first and the texts of a batch last.
"""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def _step(inputs: np.ndarray, recurrent: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step for all texts: the new state, and the gates, candidate and recurrent part behind it."""
    size = len(h)
    pulled = recurrent @ h
    gates = inputs[: 2 * size] + pulled[: 2 * size]
    gates *= 0.5  # the logistic function by way of tanh, which numpy computes faster than exp
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update, reset = gates[:size], gates[size:]
    candidate = reset * pulled[2 * size :]
    candidate += inputs[2 * size :]
    np.tanh(candidate, out=candidate)
    new = h - candidate
    new *= update
    new += candidate
    return new, update, reset, candidate, pulled[2 * size :]


class ByteGru:
    """Two GRUs, one reading from the left and one from the right, and a softmax over both states."""

    def __init__(self, labels: int, hidden: int = 8, seed: int = 3):
        random = np.random.default_rng(seed)
        self.hidden, self.labels = hidden, labels

        def normal(*shape: int, scale: float) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.weights: Weights = {"out": normal(labels, 2 * hidden, scale=0.3), "bias": np.zeros((labels, 1), np.float32)}
        for side in ("left", "right"):
            self.weights[f"{side}_bytes"] = normal(3 * hidden, 256, scale=0.5)
            self.weights[f"{side}_state"] = normal(3 * hidden, hidden, scale=hidden**-0.5)

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        """The label probabilities of every byte of ``data`` (steps, texts): (steps, labels, texts)."""
        steps, texts = data.shape
        scores = np.empty((steps, self.labels, texts), np.float32)
        scores[:] = self.weights["bias"]
        for side, order in (("left", range(steps)), ("right", range(steps - 1, -1, -1))):
            table, recurrent = self.weights[f"{side}_bytes"], self.weights[f"{side}_state"]
            out = self.weights["out"][:, : self.hidden] if side == "left" else self.weights["out"][:, self.hidden :]
            h = np.zeros((self.hidden, texts), np.float32)
            for t in order:
                h = _step(np.take(table, data[t], axis=1), recurrent, h)[0]
                scores[t] += out @ h
        np.exp(scores - scores.max(axis=1, keepdims=True), out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, label: np.ndarray) -> tuple[float, Weights]:
        """Mean cross-entropy of all bytes against their text's label, and its slopes by backpropagation through time."""
        (steps, texts), size = data.shape, self.hidden
        kept: dict[str, list] = {}
        states = np.zeros((steps, 2 * size, texts), np.float32)
        for side, order, rows in self._sides(steps):
            h = np.zeros((size, texts), np.float32)
            kept[side] = [None] * steps
            for t in order:
                new, *parts = _step(self.weights[f"{side}_bytes"][:, data[t]], self.weights[f"{side}_state"], h)
                kept[side][t] = (h, *parts)
                h = states[t, rows] = new
        scores = self.weights["out"] @ states + self.weights["bias"]
        p = np.exp(scores - scores.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        loss = float(-np.log(p[:, label, np.arange(texts)] + 1e-9).mean())
        p[:, label, np.arange(texts)] -= 1
        p /= steps * texts
        slopes = {"out": np.einsum("tlb,thb->lh", p, states), "bias": p.sum(axis=(0, 2))[:, None]}
        into_states = self.weights["out"].T @ p
        for side, order, rows in self._sides(steps):
            recurrent = self.weights[f"{side}_state"]
            d_state, flow = np.zeros_like(recurrent), np.zeros((size, texts), np.float32)
            d_inputs = np.empty((3 * size, steps, texts), np.float32)
            for t in reversed(order):
                h, update, reset, candidate, pulled = kept[side][t]
                flow = flow + into_states[t, rows]
                d_candidate = flow * (1 - update) * (1 - candidate**2)
                d_gates = (flow * (h - candidate) * update * (1 - update), d_candidate * pulled * reset * (1 - reset))
                through = np.concatenate([*d_gates, d_candidate * reset])
                d_inputs[:, t] = np.concatenate([*d_gates, d_candidate])
                d_state += through @ h.T
                flow = flow * update + recurrent.T @ through
            flat = data.reshape(-1)
            slopes[f"{side}_state"] = d_state
            slopes[f"{side}_bytes"] = np.stack([np.bincount(flat, row.reshape(-1), 256) for row in d_inputs])
        return loss, slopes

    def _sides(self, steps: int) -> list[tuple[str, range, slice]]:
        return [("left", range(steps), slice(0, self.hidden)), ("right", range(steps - 1, -1, -1), slice(self.hidden, None))]


class Adam:
    """Adam steps on a network's weights."""

    def __init__(self, weights: Weights, rate: float = 0.02):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, slopes: Weights) -> None:
        self.steps += 1
        for name, slope in slopes.items():
            self.mean[name] += 0.1 * (slope - self.mean[name])
            self.square[name] += 0.01 * (slope**2 - self.square[name])
            mean, square = self.mean[name] / (1 - 0.9**self.steps), self.square[name] / (1 - 0.99**self.steps)
            self.weights[name] -= (self.rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
