"""A gated recurrent layer in numpy, with backpropagation through time."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def gru_weights(rng: np.random.Generator, inputs: int, hidden: int) -> Weights:
    """Weights of a layer whose inputs are ``inputs`` symbols: a row for each, biases included."""
    scale = 1 / np.sqrt(hidden)
    normal = lambda *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
    return {"in": normal(inputs, 3 * hidden), "gates": normal(hidden, 2 * hidden), "new": normal(hidden, hidden)}


def forward(w: Weights, symbols: np.ndarray, state: np.ndarray, fresh: np.ndarray | None = None):
    """States after each step of ``symbols`` (steps x lanes), and what ``backward`` needs.

    ``fresh`` marks steps at which a lane starts anew from a zero state.
    """
    hidden = state.shape[1]
    out = np.empty((*symbols.shape, hidden), np.float32)
    seen = []
    h = state
    for t, x in enumerate(symbols):
        if fresh is not None and fresh[t].any():
            h = np.where(fresh[t][:, None], np.float32(0), h)
        x = w["in"][x]
        gates = h @ w["gates"]
        gates += x[:, : 2 * hidden]
        gates *= np.float32(0.5)
        np.tanh(gates, out=gates)
        gates += 1
        gates *= np.float32(0.5)
        new = (gates[:, :hidden] * h) @ w["new"]
        new += x[:, 2 * hidden :]
        np.tanh(new, out=new)
        seen.append((h, gates, new))
        h = np.add(gates[:, hidden:] * (h - new), new, out=out[t])
    return out, seen


def states_after(
    w: Weights, symbols: np.ndarray, state: np.ndarray, fresh: np.ndarray | None = None
) -> np.ndarray:
    """The states of ``forward`` alone, in about half its time.

    Gates are computed by tanh, as 1/(1+exp(-x)) is (1+tanh(x/2))/2, with the
    halves moved into the weights.
    """
    hidden = state.shape[1]
    part = lambda m, i, by: np.ascontiguousarray(m[:, i * hidden : (i + 1) * hidden] * np.float32(by))
    in_reset, in_keep, in_new = part(w["in"], 0, 0.5), part(w["in"], 1, 0.5), part(w["in"], 2, 1)
    to_reset, to_keep, to_new = part(w["gates"], 0, 0.5), part(w["gates"], 1, 0.5), w["new"] * np.float32(0.5)
    out = np.empty((*symbols.shape, hidden), np.float32)
    h = state
    for t, x in enumerate(symbols):
        if fresh is not None and fresh[t].any():
            h = np.where(fresh[t][:, None], np.float32(0), h)
        reset = h @ to_reset
        reset += in_reset[x]
        np.tanh(reset, out=reset)
        reset += 1
        reset *= h
        new = reset @ to_new
        new += in_new[x]
        np.tanh(new, out=new)
        keep = h @ to_keep
        keep += in_keep[x]
        np.tanh(keep, out=keep)
        keep += 1
        keep *= np.float32(0.5)
        keep *= h - new
        h = np.add(keep, new, out=out[t])
    return out


def backward(
    w: Weights, symbols: np.ndarray, seen: list, grads: np.ndarray, fresh: np.ndarray | None = None
) -> Weights:
    """Gradients of the weights, given those of the states after each step."""
    steps, lanes, hidden = grads.shape
    to_in = np.empty((steps, lanes, 3 * hidden), np.float32)
    out = {k: np.zeros_like(v) for k, v in w.items() if k != "in"}
    later = np.zeros((lanes, hidden), np.float32)
    for t in range(steps - 1, -1, -1):
        later = later + grads[t]
        h, gates, new = seen[t]
        reset, keep = gates[:, :hidden], gates[:, hidden:]
        to_new = later * (1 - keep) * (1 - new**2)
        to_reset = to_new @ w["new"].T
        to_gates = np.concatenate(
            [to_reset * h * reset * (1 - reset), later * (h - new) * keep * (1 - keep)], axis=1
        )
        out["new"] += (reset * h).T @ to_new
        out["gates"] += h.T @ to_gates
        to_in[t, :, : 2 * hidden], to_in[t, :, 2 * hidden :] = to_gates, to_new
        later = later * keep + to_reset * reset + to_gates @ w["gates"].T
        if fresh is not None:
            later[fresh[t]] = 0
    out["in"] = sum_rows(symbols.ravel(), to_in.reshape(-1, 3 * hidden), len(w["in"]))
    return out


def sum_rows(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows of each key from 0 to ``n - 1``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[keys[starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


class Adam:
    """Adam steps on a dictionary of weights, which are changed in place."""

    def __init__(self, weights: Weights, rate: float):
        self.weights, self.rate, self.steps = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, grads: Weights) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))
