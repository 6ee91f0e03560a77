"""A character-level bidirectional LSTM with CRF transitions that marks spans in text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Characters fall into 16 classes: 0 padding or control, 1 digit, 2 and 3 the letter cases, then each of these signs, and 15 the rest.
CLASSES = np.zeros(256, np.uint8)
CLASSES[33:127] = 15
for _class, _signs in enumerate(("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", " ", "\n", "@", ".", "+", "-", "(", ")", "_", "%", "?"), 1):
    CLASSES[list(_signs.encode())] = _class
CLASS_COUNT, HIDDEN = 16, 8


def character_classes(text: str) -> np.ndarray:
    """One class for each code point; all beyond ASCII count as a question mark."""
    return CLASSES[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]


@dataclass
class SpanTagger:
    """Tag 0 is outside a span, tag ``1 + k`` inside one of kind ``k`` of ``kinds``."""

    kinds: tuple[str, ...]
    seed: int = 4
    values: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        random, tags = np.random.default_rng(self.seed), 1 + len(self.kinds)
        gates = random.normal(0, 0.3, (2, 4 * HIDDEN, HIDDEN + CLASS_COUNT))
        gates[:, HIDDEN : 2 * HIDDEN, HIDDEN:] += 0.5
        shapes = [(2, tags, HIDDEN), (tags, 1), (tags, tags)]
        self.values = [v.astype(np.float32) for v in (gates, *(random.normal(0, 0.3, s) for s in shapes))]

    def _run(self, texts: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """The hidden states ``[t, direction, unit, text]``, each direction in its reading order, and what training needs."""
        weights, n = self.values[0], HIDDEN
        count, length = texts.shape
        seen = (texts.T[:, None] == np.arange(CLASS_COUNT, dtype=np.uint8)[:, None]).astype(np.float32)
        states = np.empty((length, 2, n, count), np.float32)
        cell, reads = np.zeros((2, n, count), np.float32), np.zeros((2, n + CLASS_COUNT, count), np.float32)
        gates, steps = np.empty((2, 4 * n, count), np.float32), []
        for t in range(length):
            reads[0, n:], reads[1, n:] = seen[t], seen[length - 1 - t]
            np.matmul(weights, reads, out=gates)
            np.tanh(gates, out=gates)
            # The three gates run from 0 to 2; halving the cell sum and the read-out weights makes up for it.
            gates[:, : 3 * n] += 1
            before, cell = cell, gates[:, :n] * gates[:, 3 * n :]
            cell += gates[:, n : 2 * n] * before
            cell *= 0.5
            squashed = np.tanh(cell)
            np.multiply(gates[:, 2 * n : 3 * n], squashed, out=states[t])
            if keep:
                steps.append((reads.copy(), gates.copy(), before, squashed))
            reads[:, :n] = states[t]
        return states, steps

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        """Each tag's score ``[t, tag, text]`` without transitions."""
        out, bias = self.values[1:3]
        return out[0] @ states[:, 0] + out[1] @ states[::-1, 1] + bias

    def tag(self, texts: np.ndarray) -> np.ndarray:
        """The best tag path of each row of classes (all rows of one length)."""
        scores, moves = self._emissions(self._run(texts, keep=False)[0]), self.values[3]
        tags = np.zeros(texts.shape, np.uint8)
        # No path gains more than this by its transitions for each character outside tag 0,
        # so a text in which tag 0 always leads by more has no span.
        gain = 2 * max(0.0, float(moves.max() - moves[0, 0]))
        open_rows = np.flatnonzero((scores[:, 1:].max(axis=1) > scores[:, 0] - gain).any(axis=0))
        if len(open_rows):
            scores = np.ascontiguousarray(scores[:, :, open_rows])
            best, back = scores[0], np.empty(scores.shape, np.uint8)
            for t in range(1, len(scores)):
                reach = best[:, None] + moves[:, :, None]
                best, back[t] = reach[0], 0
                for k in range(1, len(moves)):
                    better = reach[k] > best
                    best = np.where(better, reach[k], best)
                    back[t][better] = k
                best = best + scores[t]
            at, rows = best.argmax(axis=0), np.arange(len(open_rows))
            for t in range(len(scores) - 1, 0, -1):
                tags[open_rows, t] = at
                at = back[t][at, rows]
            tags[open_rows, 0] = at
        return tags

    def step(self, texts: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """The gradients of the tag paths' negative log-likelihood, from a mean over the texts."""
        weights, out, bias, moves = self.values
        states, steps = self._run(texts, keep=True)
        scores = self._emissions(states).transpose(0, 2, 1)
        length, count, many = scores.shape
        rows = np.arange(count)

        def total(x: np.ndarray, axis: int) -> np.ndarray:
            top = x.max(axis=axis, keepdims=True)
            return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)

        ahead, behind = [scores[0]], [np.zeros((count, many), np.float32)]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + moves, 1) + scores[t])
            behind.append(total((behind[-1] + scores[length - t])[:, None] + moves, 2))
        behind = behind[::-1]
        whole = total(ahead[-1], 1)[:, None]
        error = np.exp(np.stack(ahead) + np.stack(behind) - whole)
        d_moves = np.zeros_like(moves)
        for t in range(1, length):
            joint = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None] - whole[:, :, None]
            d_moves += np.exp(joint).sum(axis=0)
            np.subtract.at(d_moves, (tags[:, t - 1], tags[:, t]), 1)
        for t in range(length):
            error[t, rows, tags[:, t]] -= 1
        error = error.transpose(0, 2, 1) / count
        d_out = np.stack([np.einsum("tkb,thb->kh", error, states[:, 0]), np.einsum("tkb,thb->kh", error, states[::-1, 1])])
        d_states = np.stack([out[0].T @ error, (out[1].T @ error)[::-1]], axis=1)

        d_weights, n = np.zeros_like(weights), HIDDEN
        d_state, d_cell = np.zeros_like(states[0]), np.zeros_like(states[0])
        for t in range(length - 1, -1, -1):
            reads, gates, before, squashed = steps[t]
            i, f, o, g = (gates[:, k * n : (k + 1) * n] for k in range(4))
            d_state = d_state + d_states[t]
            d_cell = (d_cell + d_state * o * (1 - squashed**2)) / 2
            d_gates = np.concatenate(
                [d_cell * g * i * (2 - i), d_cell * before * f * (2 - f), d_state * squashed * o * (2 - o), d_cell * i * (1 - g**2)], axis=1
            )
            d_weights += d_gates @ reads.transpose(0, 2, 1)
            d_state, d_cell = weights[:, :, :n].transpose(0, 2, 1) @ d_gates, d_cell * f
        return [d_weights, d_out, error.sum(axis=(0, 2))[:, None], d_moves / count]

    def train(self, texts: np.ndarray, tags: np.ndarray, *, epochs: int = 12, rate: float = 0.02, batch: int = 64) -> None:
        """Adam over shuffled batches, with a falling rate."""
        random, t, steps = np.random.default_rng(self.seed), 0, epochs * -(-len(texts) // batch)
        mean, square = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values]
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for k in range(0, len(order), batch):
                own = order[k : k + batch]
                slower, t = rate * (1 - t / steps), t + 1
                for v, m, s, g in zip(self.values, mean, square, self.step(texts[own], tags[own]), strict=True):
                    m += 0.1 * (np.clip(g, -1, 1) - m)
                    s += 0.01 * (np.clip(g, -1, 1) ** 2 - s)
                    v -= slower * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8)
