"""A character tagger in numpy: a bidirectional LSTM whose tags are tied by CRF transitions.

Characters enter as classes (letters, one class for digits, marks, white space), so the input part
of every gate is a table lookup. Texts are read as overlapping windows; all windows of a block go
through the network side by side, are decoded by Viterbi, and each character takes its tag from the
window in which it lies farther from the edge.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 8
WINDOW, OVERLAP = 256, 64
#: Windows that go through the network at once.
BATCH = 2048

_CLASSES = 66
DIGIT, _OTHER_LETTER, _OTHER, _PAD = 27, 63, 64, 65
_OF_BYTE = np.full(128, _OTHER, np.uint8)
_OF_BYTE[97:123] = np.arange(26)
_OF_BYTE[65:91] = 26
_OF_BYTE[48:58] = DIGIT
_OF_BYTE[[32, 10]] = 28, 29
_marks = [c for c in range(33, 127) if not chr(c).isalnum()]
_OF_BYTE[_marks] = 30 + np.arange(len(_marks))

_SCALE = np.repeat(np.array([0.5, 0.5, 0.5, 1], np.float32), HIDDEN)
_SHIFT = np.repeat(np.array([0.5, 0.5, 0.5, 0], np.float32), HIDDEN)


def char_classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 128, _OF_BYTE[codes & 127], np.where(codes >= 0xC0, _OTHER_LETTER, _OTHER)).astype(np.uint8)


def _lstm(x: np.ndarray, table: np.ndarray, recur: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states (time, windows, units) for classes ``x`` (time, windows), and what training needs of each step."""
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    c, out, trace = h, np.empty((*x.shape, HIDDEN), np.float32), []
    table, recur = table * _SCALE, recur * _SCALE
    for t in range(len(x)):
        gates = table[x[t]]
        gates += h @ recur
        np.tanh(gates, out=gates)
        gates *= _SCALE
        gates += _SHIFT
        i, f, o, g = (gates[:, k * HIDDEN: (k + 1) * HIDDEN] for k in range(4))
        before, earlier = c, h
        c = f * c + i * g
        bent = np.tanh(c)
        h = out[t] = o * bent
        trace.append((gates, before, earlier, bent))
    return out, trace


def _states(x: np.ndarray, table: np.ndarray, recur: np.ndarray) -> np.ndarray:
    """What ``_lstm`` gives, for reading only: (time, units, windows), each gate one block of memory."""
    n = x.shape[1]
    table, recur = np.ascontiguousarray((table * _SCALE).T), np.ascontiguousarray((recur * _SCALE).T)
    gates, seen = np.empty((4 * HIDDEN, n), np.float32), np.empty((4 * HIDDEN, n), np.float32)
    h, c, bent = (np.zeros((HIDDEN, n), np.float32) for _ in range(3))
    out = np.empty((len(x), HIDDEN, n), np.float32)
    i, f, o, g = (gates[k * HIDDEN: (k + 1) * HIDDEN] for k in range(4))
    opened = gates[: 3 * HIDDEN]
    for t in range(len(x)):
        np.matmul(recur, h, out=gates)
        gates += np.take(table, x[t], axis=1, out=seen, mode="clip")
        np.tanh(gates, out=gates)
        opened *= 0.5
        opened += 0.5
        c *= f
        c += np.multiply(i, g, out=bent)
        h = np.multiply(o, np.tanh(c, out=bent), out=out[t])
    return out


def _lstm_slopes(x: np.ndarray, recur: np.ndarray, trace: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate table and the recurrent weights."""
    d_table, d_recur = np.zeros((_CLASSES, 4 * HIDDEN), np.float32), np.zeros_like(recur)
    one_hot = np.eye(_CLASSES, dtype=np.float32)
    dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    for t in reversed(range(len(x))):
        gates, before, earlier, bent = trace[t]
        i, f, o, g = (gates[:, k * HIDDEN: (k + 1) * HIDDEN] for k in range(4))
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - bent**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - g**2)], 1)
        d_table += one_hot[x[t]].T @ dz
        d_recur += earlier.T @ dz
        dh, dc = dz @ recur.T, dc * f
    return d_table, d_recur


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Tags 0 (nothing) to ``tags - 1`` for every character."""

    def __init__(self, tags: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.tags = tags
        shapes = {"table_f": (_CLASSES, 4 * HIDDEN), "table_b": (_CLASSES, 4 * HIDDEN), "recur_f": (HIDDEN, 4 * HIDDEN),
                  "recur_b": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, tags), "bias": (1, tags), "moves": (tags, tags)}
        self.weights = {k: (rng.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        w = self.weights
        ahead, trace_f = _lstm(x, w["table_f"], w["recur_f"])
        back, trace_b = _lstm(x[::-1], w["table_b"], w["recur_b"])
        both = np.concatenate([ahead, back[::-1]], 2)
        return both @ w["out"] + w["bias"], (both, trace_f, trace_b)

    def slopes(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per window (negative log likelihood of tags ``y``) and its gradients."""
        w, (steps, n) = self.weights, x.shape
        scores, (both, trace_f, trace_b) = self._scores(x)
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = _log_sum(ahead[t - 1][:, :, None] + w["moves"], 1) + scores[t]
        for t in reversed(range(steps - 1)):
            back[t] = _log_sum(w["moves"] + (back[t + 1] + scores[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        d_scores = np.exp(ahead + back - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + w["moves"] + (scores + back)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        np.subtract.at(pairs, (y[:-1], y[1:]), 1)
        right = np.take_along_axis(scores, y[:, :, None], 2)
        loss = (total.sum() - right.sum() - w["moves"][y[:-1], y[1:]].sum()) / n
        np.put_along_axis(d_scores, y[:, :, None], np.take_along_axis(d_scores, y[:, :, None], 2) - 1, 2)
        d_both = d_scores @ w["out"].T
        table_f, recur_f = _lstm_slopes(x, w["recur_f"], trace_f, d_both[:, :, :HIDDEN])
        table_b, recur_b = _lstm_slopes(x[::-1], w["recur_b"], trace_b, d_both[::-1, :, HIDDEN:])
        made = {"table_f": table_f, "table_b": table_b, "recur_f": recur_f, "recur_b": recur_b,
                "out": np.tensordot(both, d_scores, ((0, 1), (0, 1))), "bias": d_scores.sum((0, 1))[None], "moves": pairs}
        return float(loss), {k: v / n for k, v in made.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.02, seed: int = 7) -> float:
        """Adam over windows ``x`` and tags ``y`` (windows, time); the last epoch's mean loss."""
        rng, step, loss = np.random.default_rng(seed), 0, 0.0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        n_steps = epochs * -(-len(x) // batch)
        for _ in range(epochs):
            losses = []
            for part in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
                loss, slopes = self.slopes(x[part].T, y[part].T)
                losses.append(loss)
                step += 1
                size = np.sqrt(sum(float((g**2).sum()) for g in slopes.values()))
                for k, g in slopes.items():
                    g = g * min(1.0, 5 / max(size, 1e-9))
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g**2
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                    self.weights[k] = (self.weights[k] - rate * (1 - 0.9 * step / n_steps) * move).astype(np.float32)
            loss = float(np.mean(losses))
        return loss

    def _best(self, x: np.ndarray) -> np.ndarray:
        """Viterbi tags for classes ``x`` (time, windows)."""
        w = self.weights
        scores = w["out"][:HIDDEN].T @ _states(x, w["table_f"], w["recur_f"])  # one row of windows per tag
        scores += w["out"][HIDDEN:].T @ _states(x[::-1], w["table_b"], w["recur_b"])[::-1]
        scores += w["bias"].T
        moves, best = w["moves"][:, :, None], scores[0]
        origin = np.zeros(scores.shape, np.uint8)
        for t in range(1, len(x)):
            most = best[0] + moves[0]  # one row of windows per tag to come
            for tag in range(1, self.tags):
                other = best[tag] + moves[tag]
                np.copyto(origin[t], tag, where=other > most)
                np.maximum(most, other, out=most)
            best = most + scores[t]
        tags = np.empty(x.shape, np.uint8)
        tags[-1] = best.argmax(0)
        every = np.arange(x.shape[1])
        for t in range(len(x) - 1, 0, -1):
            tags[t - 1] = origin[t, tags[t], every]
        return tags

    def tag(self, texts: list[np.ndarray], places: list[np.ndarray] | None = None) -> list[np.ndarray]:
        """Tags of each text, given by its character classes.

        With ``places``, indices into each text, only runs of one tag that hold such a place are sure to
        be found, each from end to end; windows that no such run can reach are not read and keep tag 0."""
        step, edge = WINDOW - OVERLAP, OVERLAP // 2
        made = [np.zeros(len(x), np.uint8) for x in texts]
        sizes = np.array([len(x) for x in texts], np.int64)
        counts = np.where(sizes > 0, -(-np.maximum(sizes - OVERLAP, 1) // step), 0)
        firsts = np.cumsum(counts) - counts
        text = np.repeat(np.arange(len(texts)), counts)
        begins = (np.arange(len(text)) - firsts[text]) * step
        lengths = np.minimum(sizes[text] - begins, WINDOW)
        # Windows are padded to the longest of as many as go through the network at once.
        order, widths = np.argsort(-lengths, kind="stable"), np.empty_like(lengths)
        widths[order] = np.repeat(lengths[order[::BATCH]], BATCH)[: len(order)]
        wanted, read = np.full(len(text), places is None), np.zeros(len(text), bool)
        for n, at in enumerate(places or ()):
            wanted[firsts[n] + np.clip((at - edge) // step, 0, counts[n] - 1)] = True
        while (wanted & ~read).any():
            part = order[(wanted & ~read)[order]]
            part = part[widths[part] == widths[part[0]]][:BATCH]
            read[part] = True
            x = np.full((len(part), widths[part[0]]), _PAD, np.uint8)
            for row, (n, begin, length) in enumerate(zip(text[part], begins[part], lengths[part])):
                x[row, :length] = texts[n][begin: begin + length]
            tags = self._best(np.ascontiguousarray(x.T)).T
            for row, (k, n, begin, length) in enumerate(zip(part, text[part], begins[part], lengths[part])):
                before, after = begin > 0, begin + WINDOW < sizes[n]
                own = tags[row, edge * before: length - edge * after]
                made[n][begin + edge * before:][: len(own)] = own
                # A run at the edge may go on in the next window.
                if before and own[0]:
                    wanted[k - 1] = True
                if after and own[-1]:
                    wanted[k + 1] = True
        return made
