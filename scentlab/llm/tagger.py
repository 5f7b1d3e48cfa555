"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Both directions run as one batched recurrence over windows of equal length. Training follows the exact
gradient of the CRF likelihood with Adam; decoding is Viterbi.
"""

from __future__ import annotations

import numpy as np

# Symbols: padding, the ASCII characters, and one for every other character.
PADDING, OTHER, SYMBOLS = 0, 128, 129


def encode(texts: list[str], width: int) -> np.ndarray:
    """Texts x width symbols, padded at the end."""
    points = np.frombuffer("".join(t[:width].ljust(width, "\0") for t in texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.minimum(points, OTHER).astype(np.int64).reshape(len(texts), width)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class Tagger:
    def __init__(self, tags: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        scale = 1 / np.sqrt(hidden)
        self.hidden = hidden
        self.weights = {
            "symbol": rng.normal(0, 0.3, (2, SYMBOLS, 4 * hidden)),  # direction, symbol, gates in, forget, out, cell
            "state": rng.normal(0, scale, (2, hidden, 4 * hidden)),
            "emit": rng.normal(0, scale, (2 * hidden, tags)),
            "bias": np.zeros(tags),
            "step": np.zeros((tags, tags)),  # from, to
            "first": np.zeros(tags),
        }
        self.weights["symbol"][:, :, hidden : 2 * hidden] += 1.0
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states, windows x width x 2 hidden; with ``keep`` also what the gradient needs."""
        w, h_size = self.weights, self.hidden
        n, width = x.shape
        both = np.stack([x, x[:, ::-1]])
        h = np.zeros((2, n, h_size), np.float32)
        c = np.zeros_like(h)
        out = np.empty((2, width, n, h_size), np.float32)
        trace = []
        direction = np.arange(2)[:, None]
        for t in range(width):
            gates = w["symbol"][direction, both[:, :, t]] + h @ w["state"]
            ifo = _sigmoid(gates[..., : 3 * h_size])
            g = np.tanh(gates[..., 3 * h_size :])
            i, f, o = ifo[..., :h_size], ifo[..., h_size : 2 * h_size], ifo[..., 2 * h_size :]
            before, h_before = c, h
            c = f * c + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            out[:, t] = h
            if keep:
                trace.append((i, f, o, g, before, tanh_c, h_before))
        states = np.concatenate([out[0], out[1, ::-1]], axis=2).transpose(1, 0, 2)
        return states, trace

    def emissions(self, x: np.ndarray) -> np.ndarray:
        return self._run(x)[0] @ self.weights["emit"] + self.weights["bias"]

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best tags of each window, and by how much each character's emission favours its tag over tag 0."""
        scores = self.emissions(x)
        n, width, _ = scores.shape
        step = self.weights["step"]
        best = scores[:, 0] + self.weights["first"]
        back = np.zeros(scores.shape, np.int8)
        for t in range(1, width):
            ways = best[:, :, None] + step
            back[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
        tags = np.empty((n, width), np.int8)
        tags[:, -1] = best.argmax(axis=1)
        for t in range(width - 1, 0, -1):
            tags[:, t - 1] = back[np.arange(n), t, tags[:, t]]
        chosen = np.take_along_axis(scores, tags[..., None].astype(np.int64), axis=2)[..., 0]
        return tags, chosen - scores[..., 0]

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per window, and its gradient."""
        w, h_size = self.weights, self.hidden
        n, width = x.shape
        states, trace = self._run(x, keep=True)
        scores = states @ w["emit"] + w["bias"]

        def log_sum(v: np.ndarray, axis: int) -> np.ndarray:
            top = v.max(axis=axis, keepdims=True)
            return np.log(np.exp(v - top).sum(axis=axis)) + top.squeeze(axis)

        ahead = np.empty_like(scores)
        ahead[:, 0] = scores[:, 0] + w["first"]
        for t in range(1, width):
            ahead[:, t] = log_sum(ahead[:, t - 1, :, None] + w["step"], 1) + scores[:, t]
        after = np.zeros_like(scores)
        for t in range(width - 2, -1, -1):
            after[:, t] = log_sum(w["step"] + (scores[:, t + 1] + after[:, t + 1])[:, None, :], 2)
        total = log_sum(ahead[:, -1], 1)
        d_scores = np.exp(ahead + after - total[:, None, None])
        pairs = ahead[:, :-1, :, None] + w["step"] + (scores[:, 1:] + after[:, 1:])[:, :, None, :] - total[:, None, None, None]
        d_step = np.exp(pairs).sum(axis=(0, 1))
        d_first = d_scores[:, 0].sum(axis=0)
        rows = np.arange(n)
        gold = w["first"][tags[:, 0]] + np.take_along_axis(scores, tags[..., None], axis=2).sum(axis=(1, 2)) + w["step"][tags[:, :-1], tags[:, 1:]].sum(axis=1)
        np.subtract.at(d_first, tags[:, 0], 1)
        np.subtract.at(d_step, (tags[:, :-1], tags[:, 1:]), 1)
        d_scores[rows[:, None], np.arange(width), tags] -= 1

        d_scores /= n
        grads = {"step": d_step / n, "first": d_first / n, "bias": d_scores.sum(axis=(0, 1))}
        grads["emit"] = states.reshape(-1, 2 * h_size).T @ d_scores.reshape(-1, d_scores.shape[2])
        d_states = (d_scores @ w["emit"].T).transpose(1, 0, 2)
        d_out = np.stack([d_states[..., :h_size], d_states[::-1, :, h_size:]])
        grads["symbol"], grads["state"] = np.zeros_like(w["symbol"]), np.zeros_like(w["state"])
        both, direction = np.stack([x, x[:, ::-1]]), np.arange(2)[:, None]
        dh = np.zeros((2, n, h_size), np.float32)
        dc = np.zeros_like(dh)
        for t in range(width - 1, -1, -1):
            i, f, o, g, before, tanh_c, h_before = trace[t]
            dh = dh + d_out[:, t]
            dc = dc + dh * o * (1 - tanh_c**2)
            d_gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh_c * o * (1 - o), dc * i * (1 - g**2)], axis=2)
            np.add.at(grads["symbol"], (direction, both[:, :, t]), d_gates)
            grads["state"] += h_before.transpose(0, 2, 1) @ d_gates
            dh, dc = d_gates @ w["state"].transpose(0, 2, 1), dc * f
        return float((total - gold).mean()), grads

    def train(self, x: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 32, rate: float = 0.03, seed: int = 11) -> float:
        """Adam over random batches; returns the last batches' mean loss."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        losses = []
        for s in range(1, steps + 1):
            chosen = rng.integers(0, len(x), min(batch, len(x)))
            loss, grads = self.gradient(x[chosen], tags[chosen])
            losses.append(loss)
            now = rate * min(1.0, 2 * (1 - s / (steps + 1)))
            norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g**2
                self.weights[k] -= (now * (mean[k] / (1 - 0.9**s)) / (np.sqrt(square[k] / (1 - 0.99**s)) + 1e-8)).astype(np.float32)
        return float(np.mean(losses[-20:]))
