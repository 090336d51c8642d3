"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

It reads windows of characters and names, for each character, the kind of
span it belongs to. The LSTM scores every kind at every place from both
sides' context; the CRF's transition scores make neighbouring places agree.
"""

from __future__ import annotations

import numpy as np

CODES = 130  # ASCII, any other character, and the padding beside a text
OTHER, PAD = 128, 129


def encode(windows: list[str], width: int) -> np.ndarray:
    """Character codes of windows, padded to ``width``."""
    codes = np.full((len(windows), width), PAD, dtype=np.int64)
    for row, window in zip(codes, windows, strict=True):
        points = np.frombuffer(window.encode("utf-32-le"), dtype="<u4")
        row[: len(points)] = np.minimum(points, OTHER)
    return codes


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Weights and methods of one tagger; ``kinds`` counts the tags, 0 being none."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)

        def small(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.2).astype(np.float32)

        self.hidden, self.kinds = hidden, kinds
        self.weights = {"out": small(2 * hidden, kinds), "bias": np.zeros(kinds, np.float32), "next": small(kinds, kinds)}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = small(CODES, 4 * hidden)
            self.weights[f"{side}_in"][:, hidden : 2 * hidden] += 1  # remember by default
            self.weights[f"{side}_own"] = small(hidden, 4 * hidden)

    def _read(self, codes: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """The hidden states of one reading direction, in that direction's order."""
        size = self.hidden
        entering, own = self.weights[f"{side}_in"], self.weights[f"{side}_own"]
        h = c = np.zeros((len(codes), size), np.float32)
        states = np.empty((codes.shape[1], len(codes), size), np.float32)
        for t in range(codes.shape[1]):
            gates = entering[codes[:, t]] + h @ own
            keep = _sigmoid(gates[:, : 3 * size])
            new = np.tanh(gates[:, 3 * size :])
            before, h_before = c, h
            c = keep[:, size : 2 * size] * c + keep[:, :size] * new
            shown = np.tanh(c)
            h = keep[:, 2 * size :] * shown
            states[t] = h
            if trace is not None:
                trace.append((keep, new, before, shown, h_before))
        return states

    def _learn_side(self, codes: np.ndarray, side: str, trace: list, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of one direction's weights, given those of its hidden states."""
        size = self.hidden
        own = self.weights[f"{side}_own"]
        entering, recurrent = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(own)
        dh = dc = np.zeros((len(codes), size), np.float32)
        for t in reversed(range(codes.shape[1])):
            keep, new, before, shown, h_before = trace[t]
            i, f, o = keep[:, :size], keep[:, size : 2 * size], keep[:, 2 * size :]
            dh = dh + wanted[t]
            dc = dc + dh * o * (1 - shown**2)
            gates = np.concatenate(
                [dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - new**2)], axis=1
            )
            np.add.at(entering, codes[:, t], gates)
            recurrent += h_before.T @ gates
            dh, dc = gates @ own.T, dc * f
        return {f"{side}_in": entering, f"{side}_own": recurrent}

    def _scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = np.concatenate([left, right[::-1]], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean negative log likelihood of the tags, and its gradients."""
        traces: dict[str, list] = {"left": [], "right": []}
        left = self._read(codes, "left", traces["left"])
        right = self._read(codes[:, ::-1], "right", traces["right"])
        scores, follow = self._scores(left, right), self.weights["next"]
        width, n = scores.shape[:2]
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[0] = scores[0]
        for t in range(1, width):
            forward[t] = scores[t] + _log_sum(forward[t - 1][:, :, None] + follow, 1)
        for t in reversed(range(width - 1)):
            backward[t] = _log_sum(follow + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
        whole = _log_sum(forward[-1], 1)
        wanted = np.exp(forward + backward - whole[:, None])
        pairs = np.exp(
            forward[:-1, :, :, None] + follow + (scores + backward)[1:, :, None, :] - whole[:, None, None]
        ).sum(axis=(0, 1))
        at, rows = np.arange(width)[:, None], np.arange(n)
        truth = tags.T
        gold = scores[at, rows, truth].sum() + follow[truth[:-1], truth[1:]].sum()
        wanted[at, rows, truth] -= 1
        np.add.at(pairs, (truth[:-1], truth[1:]), -1)
        wanted /= n
        both = np.concatenate([left, right[::-1]], axis=2)
        found = {
            "out": np.einsum("tnh,tnk->hk", both, wanted),
            "bias": wanted.sum(axis=(0, 1)),
            "next": pairs / n,
        }
        states = wanted @ self.weights["out"].T
        found |= self._learn_side(codes, "left", traces["left"], states[:, :, : self.hidden])
        found |= self._learn_side(codes[:, ::-1], "right", traces["right"], states[::-1, :, self.hidden :])
        return float(whole.sum() - gold) / n, found

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02, seed: int = 2) -> float:
        """Trains on labelled windows by Adam; returns the mean loss of the last steps."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        losses = []
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(codes), batch)
            loss, found = self.gradients(codes[rows], tags[rows])
            losses.append(loss)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in found.items():
                g = np.clip(g, -1, 1)
                mean[name] += 0.1 * (g - mean[name])
                spread[name] += 0.01 * (g * g - spread[name])
                direction = mean[name] / (1 - 0.9**step) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-6)
                self.weights[name] -= (pace * direction).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def tag(self, codes: np.ndarray) -> np.ndarray:
        """The best sequence of tags of every window."""
        scores = self._scores(self._read(codes, "left"), self._read(codes[:, ::-1], "right"))
        best, came = scores[0], []
        for t in range(1, len(scores)):
            reached = best[:, :, None] + self.weights["next"]
            came.append(reached.argmax(axis=1))
            best = reached.max(axis=1) + scores[t]
        tags = np.empty(codes.shape, dtype=np.int64)
        tags[:, -1] = best.argmax(axis=1)
        for t in reversed(range(len(came))):
            tags[:, t] = came[t][np.arange(len(codes)), tags[:, t + 1]]
        return tags
