"""A character-level bidirectional LSTM with CRF transitions, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

KINDS = ("email", "ip", "card", "phone")
TAGS = 1 + 2 * len(KINDS)  # outside, then (begin, inside) per kind
SIGNS = 128


def signs(text: str) -> np.ndarray:
    """One small number per character: its ASCII code, or 1 beyond ASCII."""
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(code < SIGNS, np.maximum(code, 1), 1).astype(np.int64)


def tags_of(length: int, spans: list[tuple[str, int, int]]) -> np.ndarray:
    """Tags of a text of some length from (kind, start, end) spans."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        first = 1 + 2 * KINDS.index(kind)
        tags[start:end] = first + 1
        tags[start] = first
    return tags


def spans_of(tags: np.ndarray) -> list[tuple[str, int, int]]:
    """The (kind, start, end) spans that a tag sequence describes."""
    kind = (tags + 1) // 2
    begins = (kind > 0) & ((tags % 2 == 1) | (kind != np.concatenate(([0], kind[:-1]))))
    stops = np.flatnonzero(np.concatenate((begins | (kind == 0), [True])))
    starts = np.flatnonzero(begins)
    ends = stops[np.searchsorted(stops, starts, "right")]
    return [(KINDS[kind[a] - 1], int(a), int(b)) for a, b in zip(starts, ends)]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


@dataclass
class SpanTagger:
    """Weights of both directions, the output layer and the transitions."""

    hidden: int = 12
    seed: int = 5
    p: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.p:
            rng, h = np.random.default_rng(self.seed), self.hidden
            for side in "fb":
                self.p[f"in_{side}"] = rng.normal(0, 0.3, (SIGNS, 4 * h)).astype(np.float32)
                self.p[f"in_{side}"][:, h:2 * h] += 1  # forget little at first
                self.p[f"re_{side}"] = rng.normal(0, h**-0.5, (h, 4 * h)).astype(np.float32)
            self.p["out"] = rng.normal(0, 0.3, (2 * h + 1, TAGS)).astype(np.float32)
            self.p["step"] = np.zeros((TAGS, TAGS), np.float32)

    def _run(self, x: np.ndarray, side: str) -> list[tuple]:
        """States per position of one direction, in text order."""
        h = np.zeros((len(x), self.hidden), np.float32)
        c, states = h, []
        for t in range(x.shape[1]) if side == "f" else range(x.shape[1] - 1, -1, -1):
            gates = self.p[f"in_{side}"][x[:, t]] + h @ self.p[f"re_{side}"]
            i, f, o = np.split(_logistic(gates[:, :3 * self.hidden]), 3, axis=1)
            g, before, was = np.tanh(gates[:, 3 * self.hidden:]), c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states.append((i, f, o, g, before, was, squashed, h))
        return states if side == "f" else states[::-1]

    def emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        """Scores (rows, positions, tags), the features and states behind them."""
        states = {side: self._run(x, side) for side in "fb"}
        both = [np.stack([s[-1] for s in states[side]], axis=1) for side in "fb"]
        features = np.concatenate([*both, np.ones((*x.shape, 1), np.float32)], axis=2)
        return features @ self.p["out"], features, states

    def loss(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per row, and its gradients."""
        scores, features, states = self.emissions(x)
        n, length, _ = scores.shape
        step = self.p["step"]
        ahead, behind = [scores[:, 0]], [np.zeros((n, TAGS), np.float32)]
        for t in range(1, length):
            ahead.append(scores[:, t] + _logsum(ahead[-1][:, :, None] + step, 1))
        for t in range(length - 1, 0, -1):
            behind.append(_logsum(step + (scores[:, t] + behind[-1])[:, None], 2))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _logsum(ahead[:, -1], 1)
        rows, at = np.arange(n)[:, None], np.arange(length)
        gold = scores[rows, at, tags].sum() + step[tags[:, :-1], tags[:, 1:]].sum()
        d_scores = np.exp(ahead + behind - total[:, None, None])
        d_scores[rows, at, tags] -= 1
        pair = ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - total[:, None, None, None]
        grad = {"step": np.exp(pair).sum((0, 1))}
        np.subtract.at(grad["step"], (tags[:, :-1], tags[:, 1:]), 1)
        grad["out"] = np.einsum("ntf,ntk->fk", features, d_scores)
        d_features = d_scores @ self.p["out"].T
        for k, side in enumerate("fb"):
            d_own = d_features[:, :, k * self.hidden:(k + 1) * self.hidden]
            re = self.p[f"re_{side}"]
            d_in, d_re = np.zeros_like(self.p[f"in_{side}"]), np.zeros_like(re)
            dh, dc = np.zeros((n, self.hidden), np.float32), np.zeros((n, self.hidden), np.float32)
            for t in range(length - 1, -1, -1) if side == "f" else range(length):
                i, f, o, g, before, was, squashed, _ = states[side][t]
                dh = dh + d_own[:, t]
                dc = dc + dh * o * (1 - squashed**2)
                d_gates = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f),
                                          dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
                np.add.at(d_in, x[:, t], d_gates)
                d_re += was.T @ d_gates
                dh, dc = d_gates @ re.T, dc * f
            grad[f"in_{side}"], grad[f"re_{side}"] = d_in, d_re
        return float((total.sum() - gold) / n), {k: v / n for k, v in grad.items()}

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 220, rows: int = 64, rate: float = 0.03) -> SpanTagger:
        """Adam over random batches of equally long labelled windows."""
        rng = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        for s in range(1, steps + 1 if len(x) else 1):
            pick = rng.integers(0, len(x), rows)
            _, grad = self.loss(x[pick], tags[pick])
            size = max(1.0, float(np.sqrt(sum((g**2).sum() for g in grad.values()))) / 5)
            for k, g in grad.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g / size
                square[k] = 0.99 * square[k] + 0.01 * (g / size) ** 2
                change = mean[k] / (1 - 0.9**s) / (np.sqrt(square[k] / (1 - 0.99**s)) + 1e-6)
                self.p[k] = (self.p[k] - rate * (1 - 0.9 * s / steps) * change).astype(np.float32)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence of every row."""
        scores, _, _ = self.emissions(x)
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            ways = best[:, :, None] + self.p["step"]
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        tags = [best.argmax(1)]
        for b in reversed(back):
            tags.append(b[np.arange(len(x)), tags[-1]])
        return np.stack(tags[::-1], axis=1)
