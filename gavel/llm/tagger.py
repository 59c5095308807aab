"""A character tagger: bidirectional LSTM with conditional-random-field transitions, in numpy.

Characters are read as a few classes. Both directions run side by side as one stacked array, over a batch of
windows of equal length. Training maximises the likelihood of whole tag sequences with Adam.
"""

from __future__ import annotations

import numpy as np

_KEPT = "@.-_%+()[]{} \n\t/:=,;\"'#&*<>|$!?atdo"
_CLASS = np.full(129, 0, dtype=np.int64)
_CLASS[48:58] = 1
_CLASS[65:91] = 2
_CLASS[97:123] = 3
_CLASS[128] = 4
for _at, _char in enumerate(_KEPT):
    _CLASS[ord(_char)] = 5 + _at
CLASSES = 5 + len(_KEPT)


def character_classes(text: str) -> np.ndarray:
    """The class of each code point."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return _CLASS[np.minimum(points, 128)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Tagger:
    """Parameters by name; the first axis of the recurrent ones is the direction."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.p = {
            "inputs": draw.normal(0, 0.3, (2, CLASSES, 4 * hidden)).astype(np.float32),
            "state": draw.normal(0, 0.3, (2, hidden, 4 * hidden)).astype(np.float32),
            "out": draw.normal(0, 0.3, (2, hidden, tags)).astype(np.float32),
            "bias": np.zeros(tags, np.float32),
            "step": np.zeros((tags, tags), np.float32),
        }
        self.p["inputs"][:, :, hidden:2 * hidden] += 0.5

    def _run(self, windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states ``(time, direction, window, unit)`` of both directions, each in its own time order."""
        n, length = windows.shape
        h = c = np.zeros((2, n, self.hidden), np.float32)
        states, kept = np.empty((length, 2, n, self.hidden), np.float32), []
        u = self.hidden
        for t in range(length):
            ids = np.stack([windows[:, t], windows[:, length - 1 - t]])
            z = np.stack([self.p["inputs"][0][ids[0]], self.p["inputs"][1][ids[1]]]) + h @ self.p["state"]
            gates, fresh = _sigmoid(z[..., :3 * u]), np.tanh(z[..., 3 * u:])
            before, last = c, h
            c = gates[..., u:2 * u] * c + gates[..., :u] * fresh
            bent = np.tanh(c)
            states[t] = h = gates[..., 2 * u:] * bent
            if keep:
                kept.append((ids, gates, fresh, before, last, bent))
        return states, kept

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        return states[:, 0] @ self.p["out"][0] + states[::-1, 1] @ self.p["out"][1] + self.p["bias"]

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely tags of each window (Viterbi)."""
        scores = self._emissions(self._run(windows)[0])
        best, back = scores[0], []
        for emission in scores[1:]:
            paths = best[:, :, None] + self.p["step"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + emission
        tags = [best.argmax(axis=1)]
        for pointer in reversed(back):
            tags.append(pointer[np.arange(len(windows)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradients(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tag sequences, and its gradients."""
        n, length = windows.shape
        states, kept = self._run(windows, keep=True)
        scores = self._emissions(states)
        step = np.exp(self.p["step"])
        top = scores.max(axis=2, keepdims=True)
        weight = np.exp(scores - top)
        ahead, scale = np.empty_like(weight), np.empty((length, n, 1), np.float32)
        for t in range(length):
            a = weight[t] * (ahead[t - 1] @ step) if t else weight[0]
            scale[t] = a.sum(axis=1, keepdims=True)
            ahead[t] = a / scale[t]
        behind, pairs = np.ones((n, self.tags), np.float32), np.zeros_like(step)
        chance = np.empty_like(weight)
        chance[-1] = ahead[-1]
        for t in range(length - 1, 0, -1):
            carried = weight[t] * behind / scale[t]
            pairs += step * (ahead[t - 1].T @ carried)
            behind = carried @ step.T
            chance[t - 1] = ahead[t - 1] * behind
        times, rows = np.arange(length)[:, None], np.arange(n)[None]
        gold = scores[times, rows, tags.T].sum() + self.p["step"][tags[:, :-1], tags[:, 1:]].sum()
        loss = float(np.log(scale).sum() + top.sum() - gold) / n
        chance[times, rows, tags.T] -= 1
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        error = chance / n

        grads = {"step": pairs / n, "bias": error.sum(axis=(0, 1)),
                 "inputs": np.zeros_like(self.p["inputs"]), "state": np.zeros_like(self.p["state"])}
        both = np.stack([error, error[::-1]], axis=1)
        grads["out"] = np.einsum("tdnh,tdnk->dhk", states, both, optimize=True)
        d_states = both @ self.p["out"].transpose(0, 2, 1)
        dh, dc, u = 0.0, 0.0, self.hidden
        for t in range(length - 1, -1, -1):
            ids, gates, fresh, before, last, bent = kept[t]
            dh = dh + d_states[t]
            enter, forget, leave = gates[..., :u], gates[..., u:2 * u], gates[..., 2 * u:]
            dc = dc + dh * leave * (1 - bent * bent)
            dz = np.concatenate([dc * fresh * enter * (1 - enter), dc * before * forget * (1 - forget),
                                 dh * bent * leave * (1 - leave), dc * enter * (1 - fresh * fresh)], axis=2)
            grads["state"] += last.transpose(0, 2, 1) @ dz
            for d in (0, 1):
                hot = np.zeros((CLASSES, n), np.float32)
                hot[ids[d], np.arange(n)] = 1
                grads["inputs"][d] += hot @ dz[d]
            dh, dc = dz @ self.p["state"].transpose(0, 2, 1), dc * forget
        return loss, grads

    def fit(self, windows: np.ndarray, tags: np.ndarray, steps: int = 500, batch: int = 64, rate: float = 0.02) -> list[float]:
        """Adam over random batches with a falling rate; returns the loss of each step."""
        draw = np.random.default_rng(3)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        losses = []
        for t in range(1, steps + 1):
            rows = draw.integers(0, len(windows), batch)
            loss, grads = self.gradients(windows[rows], tags[rows])
            losses.append(loss)
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
            for k, g in grads.items():
                g = g * min(1.0, 5.0 / (norm + 1e-9))
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                pace = rate * (1 - 0.95 * t / steps)
                self.p[k] = (self.p[k] - pace * (mean[k] / (1 - 0.9**t)) / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-8)).astype(np.float32)
        return losses
