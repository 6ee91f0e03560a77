"""Language identification with a convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import seeded_sample, texts_of

#: Bytes in a window; a text is cut into windows, the last one padded with zero bytes.
WINDOW = 128
#: Filter widths in bytes, and filters of each.
WIDTHS, FILTERS = (2, 3, 4), 16
BYTE_DIMS = 8
#: Labelled documents of each language that the network is trained on at most, and windows of each.
SAMPLE, SAMPLE_WINDOWS = 1500, 4

def has_letter(text: str) -> bool:
    """Whether a character of the text is a letter in Unicode's sense, which ``²``, ``½`` and ``Ⅷ`` are not."""
    return any(map(str.isalpha, text))


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, and the text that each one belongs to."""
    padded = [t.ljust(-(-max(len(t), 1) // WINDOW) * WINDOW, b"\0") for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(p) // WINDOW for p in padded])
    return np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW), owner


@dataclass
class ByteNetwork:
    """Byte vectors, filters of several widths, the largest response of each, and a softmax layer."""

    languages: list[str]
    vectors: np.ndarray
    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 3) -> ByteNetwork:
        random = np.random.default_rng(seed)
        many = FILTERS * len(WIDTHS)

        def draw(*shape: int) -> np.ndarray:
            return random.normal(0, 0.2, shape).astype(np.float32)

        net = cls(
            languages,
            vectors=draw(256, BYTE_DIMS),
            filters=draw(max(WIDTHS) * BYTE_DIMS, many),
            shift=np.zeros(many, np.float32),
            weights=draw(many, len(languages)),
            bias=np.zeros(len(languages), np.float32),
        )
        net.vectors[0] = 0
        net.filters *= cls.reach()
        return net

    @staticmethod
    def reach() -> np.ndarray:
        """1 where a filter covers an input, 0 beyond its width."""
        place = np.arange(max(WIDTHS) * BYTE_DIMS)[:, None] // BYTE_DIMS
        return (place < np.repeat(WIDTHS, FILTERS)).astype(np.float32)

    def respond(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each window's inputs by place, and the response of every filter there."""
        wide = max(WIDTHS)
        seen = self.vectors[texts]
        inputs = np.concatenate([seen[:, k : WINDOW - wide + k + 1] for k in range(wide)], axis=2)
        return inputs, inputs @ self.filters

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.shift, 0) @ self.weights + self.bias

    def chances(self, texts: np.ndarray) -> np.ndarray:
        """The chance of each language for each window."""
        out = np.empty((len(texts), len(self.languages)), np.float32)
        for k in range(0, len(texts), 64):
            out[k : k + 64] = self.logits(self.respond(texts[k : k + 64])[1].max(axis=1))
        out = np.exp(out - out.max(axis=1, keepdims=True))
        return out / out.sum(axis=1, keepdims=True)

    def step(self, texts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The gradients of the cross-entropy for a batch of labelled windows."""
        inputs, responses = self.respond(texts)
        at = responses.argmax(axis=1)
        rows = np.arange(len(texts))[:, None]
        pooled = np.take_along_axis(responses, at[:, None], 1)[:, 0] + self.shift
        active = np.maximum(pooled, 0)
        logits = active @ self.weights + self.bias
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights.T) * (pooled > 0)
        filters = np.einsum("bf,bfk->kf", back, inputs[rows, at]) * self.reach()
        vectors = np.zeros_like(self.vectors)
        into = (back[:, :, None] * self.filters.T).reshape(*back.shape, -1, BYTE_DIMS)
        for k in range(max(WIDTHS)):
            np.add.at(vectors, texts[rows, at + k], into[:, :, k])
        vectors[0] = 0
        return [vectors, filters, back.sum(0), active.T @ error, error.sum(0)]

    def train(self, texts: np.ndarray, labels: np.ndarray, *, epochs: int = 6, rate: float = 0.004) -> None:
        """Adam over shuffled batches of windows."""
        random = np.random.default_rng(1)
        values = [self.vectors, self.filters, self.shift, self.weights, self.bias]
        mean, square, t = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = random.permutation(len(texts))
            for k in range(0, len(order), 128):
                t += 1
                for v, m, s, g in zip(values, mean, square, self.step(texts[order[k : k + 128]], labels[order[k : k + 128]]), strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)


def train_language(labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", key_col: str = "doc_id") -> ByteNetwork:
    """Train on evenly spread windows of up to about ``SAMPLE`` documents of each language.

    Rows without a language or a text are ignored.
    """
    labelled = labelled.select(
        F.col(key_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    ).where("lang is not null and text is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = []
            for text in texts_of(batch):
                own = windows([text])[0]
                some.append(own[np.linspace(0, len(own) - 1, min(len(own), SAMPLE_WINDOWS)).astype(int)].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("lang"), pa.array(some, pa.binary())], ["key", "lang", "windows"])

    key_type = dict(labelled.dtypes)["key"]
    sample = seeded_sample(labelled, "lang", SAMPLE).mapInArrow(run, f"key {key_type}, lang string, windows binary")
    rows = sorted(sample.collect(), key=lambda r: (r["key"] is None, r["key"], r["windows"]))
    languages = sorted({r["lang"] for r in rows})
    network = ByteNetwork.new(languages or ["und"])
    if len(languages) > 1:
        texts = np.frombuffer(b"".join(r["windows"] for r in rows), np.uint8).reshape(-1, WINDOW)
        labels = np.repeat([languages.index(r["lang"]) for r in rows], [len(r["windows"]) // WINDOW for r in rows])
        network.train(texts, labels)
    return network


def identify_language(docs: DataFrame, network: ByteNetwork, *, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), the mean chance of that language over all windows of a text.

    Texts that are null or have no letter are ``und`` with score 0.  Columns of
    these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_of(batch, text_col)
            names, scores = [], []
            for k in range(0, len(texts), 256):
                part = texts[k : k + 256]
                parts, owner = windows(part)
                chances = network.chances(parts)
                sums = np.stack([np.bincount(owner, c, len(part)) for c in chances.T], axis=1)
                means = sums / sums.sum(axis=1, keepdims=True)
                for text, mean in zip(part, means, strict=True):
                    known = has_letter(text.decode("utf-8", "replace"))
                    names.append(network.languages[mean.argmax()] if known else "und")
                    scores.append(float(min(1.0, mean.max())) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")
