"""A character tagger: bidirectional LSTM with CRF transitions, in NumPy."""

from __future__ import annotations

import numpy as np

#: Tag 0 is outside; kind k begins with tag 2k + 1 and goes on with 2k + 2.
OUTSIDE = 0
PUNCTUATION = "@.+-()_%:/=#,;'\"[]{}<>\n\t "


def symbols(text: str) -> list[int]:
    """Small integers for characters: what sort of letter or digit, or which punctuation."""
    return [1 if c.isdigit() else 2 if "a" <= c <= "z" else 3 if "A" <= c <= "Z" else 4 if c.isalpha()
            else 6 + PUNCTUATION.find(c) for c in text]  # 5: any other character


SYMBOLS = 6 + len(PUNCTUATION)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Scores and decodes windows of equal length; all windows go through together."""

    def __init__(self, kinds: int, hidden: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, 2 * kinds + 1
        self.p = {f"{name}{way}": rng.normal(0, 0.3 / np.sqrt(rows) * 3, (rows, 4 * hidden))
                  for way in "fb" for name, rows in (("x", SYMBOLS), ("h", hidden))}
        self.p |= {f"b{way}": np.r_[np.zeros(hidden), np.ones(hidden), np.zeros(2 * hidden)] for way in "fb"}
        self.p |= {"out": rng.normal(0, 0.3, (2 * hidden, self.tags)), "bias": np.zeros(self.tags),
                   "next": np.zeros((self.tags, self.tags))}
        self.forbidden = np.zeros((self.tags, self.tags))
        for tag in range(2, self.tags, 2):  # a kind goes on only after itself
            self.forbidden[[t for t in range(self.tags) if t not in (tag - 1, tag)], tag] = -1e4

    def _run(self, ids: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        n, length = ids.shape
        h, c, k = np.zeros((n, self.hidden)), np.zeros((n, self.hidden)), self.hidden
        outputs, trace = np.zeros((length, n, k)), []
        for t in range(length) if way == "f" else range(length - 1, -1, -1):
            z = self.p["x" + way][ids[:, t]] + h @ self.p["h" + way] + self.p["b" + way]
            gates, new = _sigmoid(z[:, :3 * k]), np.tanh(z[:, 3 * k:])
            i, f, o = gates[:, :k], gates[:, k:2 * k], gates[:, 2 * k:]
            before, c = (h, c), f * c + i * new
            h = o * np.tanh(c)
            outputs[t] = h
            trace.append((t, before, i, f, o, new, c))
        return outputs, trace

    def _scores(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict]:
        ahead, trace_f = self._run(ids, "f")
        back, trace_b = self._run(ids, "b")
        states = np.concatenate([ahead, back], axis=2)
        return states @ self.p["out"] + self.p["bias"], states, {"f": trace_f, "b": trace_b}

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The best tag sequence of each window."""
        scores, _, _ = self._scores(ids)
        moves = self.p["next"] + self.forbidden
        best, came = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + moves
            came.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        for origin in reversed(came):
            tags.append(origin[np.arange(len(ids)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradient(self, ids: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags, and its gradient."""
        scores, states, traces = self._scores(ids)
        length, n, _ = scores.shape
        moves = self.p["next"] + self.forbidden
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + moves, 1) + scores[t]
        for t in range(length - 2, -1, -1):
            back[t] = _log_sum(moves + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        g = {name: np.zeros_like(value) for name, value in self.p.items()}
        rows, loss = np.arange(n), total.sum()
        d = np.exp(ahead + back - total[None, :, None])
        for t in range(length):
            d[t, rows, gold[:, t]] -= 1
            loss -= scores[t, rows, gold[:, t]].sum()
            if t:
                pairs = ahead[t - 1][:, :, None] + moves + (scores[t] + back[t])[:, None, :] - total[:, None, None]
                g["next"] += np.exp(pairs).sum(axis=0)
                loss -= moves[gold[:, t - 1], gold[:, t]].sum()
        np.add.at(g["next"], (gold[:, :-1], gold[:, 1:]), -1)
        g["bias"] = d.sum(axis=(0, 1))
        shown = (ids.T[:, :, None] == np.arange(SYMBOLS)).astype(float)
        g["out"] = np.einsum("tnh,tnk->hk", states, d)
        from_tags, k = d @ self.p["out"].T, self.hidden
        for way, part in (("f", from_tags[:, :, :k]), ("b", from_tags[:, :, k:])):
            dh_next, dc_next, dzs = np.zeros((n, k)), np.zeros((n, k)), np.zeros((length, n, 4 * k))
            for t, (h0, c0), i, f, o, new, c in reversed(traces[way]):
                dh, squashed = part[t] + dh_next, np.tanh(c)
                dc = dc_next + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f),
                                     dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
                dzs[t] = dz
                g["h" + way] += h0.T @ dz
                dh_next, dc_next = dz @ self.p["h" + way].T, dc * f
            g["x" + way] = np.tensordot(shown, dzs, ([0, 1], [0, 1]))
            g["b" + way] = dzs.sum(axis=(0, 1))
        return loss / n, {name: value / n for name, value in g.items()}

    def fit(self, ids: np.ndarray, gold: np.ndarray, *, steps: int, batch: int = 64, rate: float = 0.03,
            seed: int = 7) -> float:
        """Adam over random batches; returns the last loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        mean = {name: np.zeros_like(v) for name, v in self.p.items()}
        square = {name: np.zeros_like(v) for name, v in self.p.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(ids), min(batch, len(ids)))
            loss, g = self.gradient(ids[chosen], gold[chosen])
            for name, value in g.items():
                value = np.clip(value, -5, 5)
                mean[name] = 0.9 * mean[name] + 0.1 * value
                square[name] = 0.99 * square[name] + 0.01 * value**2
                move = (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.p[name] -= rate * (1 - 0.9 * step / steps) * move
        return loss
