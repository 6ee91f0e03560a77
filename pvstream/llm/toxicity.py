"""Toxicity scores from an online logistic regression over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import seeded_sample, slices, texts_of

BITS = 20
#: Labelled documents of each class that the model is fitted on at most.
SAMPLE = 4000
#: ASCII characters other than letters and digits separate words here.
PLAIN = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def features(text: bytes) -> np.ndarray:
    """The distinct hashed words, word pairs and pairs that skip one word, as places below ``2**BITS``."""
    words = text.lower().translate(PLAIN).split()
    one = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = one * np.uint64(0x9E3779B97F4A7C15)
    pairs = (mixed[:-1] ^ one[1:]) * np.uint64(0xBF58476D1CE4E5B9)
    skips = (mixed[:-2] ^ one[2:]) * np.uint64(0x94D049BB133111EB)
    return np.unique((np.concatenate([mixed, pairs, skips]) >> np.uint64(64 - BITS)).astype(np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    """The non-zero weights by place, and the intercept."""

    places: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        table = np.zeros(1 << BITS, np.float32)
        table[self.places] = self.weights
        return table


def fit_ftrl(
    rows: list[np.ndarray], labels: np.ndarray, *, alpha: float = 2.0, beta: float = 1.0, l1: float = 8.0, l2: float = 0.0, epochs: int = 12
) -> ToxicityModel:
    """Follow-the-regularised-leader with a learning rate for every weight.

    A weight stays exactly zero until its summed gradients outweigh ``l1``.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    order = np.random.default_rng(5)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            at = np.append(rows[k], 1 << BITS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    final = weights(slice(None))
    places = np.flatnonzero(final[:-1])
    return ToxicityModel(places.astype(np.int32), final[places].astype(np.float32), float(final[-1]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, *, text_col: str = "text", label_col: str = "toxic", key_col: str = "doc_id"
) -> ToxicityModel:
    """Fit on up to about ``SAMPLE`` documents of each class; the intercept is then set for their true shares.

    ``labels`` names documents of ``docs`` by ``key_col``.  The sample is drawn from the labels
    alone, so that only its texts are read in full and no text is moved.  Labels other than 0 and 1 are ignored.  With a single class in the data
    every text scores that class's share.
    """
    labels = labels.select(F.col(key_col).alias("key"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    shares = dict(labels.groupBy("label").count().collect())
    # At most about twice SAMPLE ids.
    chosen = F.broadcast(seeded_sample(labels, "label", SAMPLE))
    labelled = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).join(chosen, "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t).tobytes() for t in texts_of(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), pa.array(found, pa.binary())], ["key", "label", "places"])

    key_type = dict(labelled.dtypes)["key"]
    sample = labelled.mapInArrow(run, f"key {key_type}, label int, places binary")
    rows = sorted(sample.collect(), key=lambda r: (r["key"] is None, r["key"], r["places"]))
    if len(shares) < 2:
        none = np.empty(0)
        return ToxicityModel(none.astype(np.int32), none.astype(np.float32), 20.0 if shares.get(1) else -20.0)
    labels = np.array([r["label"] for r in rows])
    model = fit_ftrl([np.frombuffer(r["places"], np.int32) for r in rows], labels)
    shift = np.log(shares[1] / shares[0]) - np.log(labels.sum() / (1 - labels).sum())
    return ToxicityModel(model.places, model.weights, model.intercept + float(shift))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add ``score_col``, the chance from 0 to 1 that a text is toxic; it replaces a column of that name.

    Reads whole texts and nothing else.  Null and empty texts get the intercept's chance.
    """
    docs = docs.drop(score_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense()
        for batch in slices(batches):
            sums = np.array([weights[features(t)].sum() for t in texts_of(batch, text_col)], np.float64) + model.intercept
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{score_col}` double")
