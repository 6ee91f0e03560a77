"""Packing documents' tokens into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.llm.common import slices, texts_of
from pvstream.llm.tokens import encoder

#: Sequences that a task keeps open.
OPEN_BINS = 1024
#: Pieces that are placed longest first before the next ones are looked at.
LOOKAHEAD = 1024


class OpenBins:
    """Online best fit with a fixed number of open bins.

    Bit ``f`` of one integer tells whether an open bin has ``f`` free places, so the
    tightest bin for a piece is the lowest set bit from its length on.  When no
    bin fits and all are in use, the fullest closes.
    """

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.free, self.bins = 0, [[] for _ in range(capacity + 1)]
        self.open = self.started = 0

    def _take(self, least: int) -> tuple[int, int] | None:
        fits = self.free >> least
        if not fits:
            return None
        space = least + (fits & -fits).bit_length() - 1
        number = self.bins[space].pop()
        if not self.bins[space]:
            self.free ^= 1 << space
        self.open -= 1
        return number, space

    def place(self, length: int) -> tuple[int, int]:
        """The bin of a piece and its offset there."""
        found = self._take(length)
        if found is None:
            if self.open == self.most:
                self._take(1)
            found = self.started, self.capacity
            self.started += 1
        number, space = found
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
        return number, self.capacity - space


def best_fit_pack(pieces: DataFrame, *, capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """Assign each piece a place in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset`` (both long, replacing columns of these
    names); a sequence's pieces follow each other without gaps from 0.  Every
    partition fills its own sequences as its rows stream by, so nothing is
    shuffled and memory is bounded by the open bins; at most those bins stay
    partly empty in each partition.  A piece of null or no length takes no room;
    one that is longer than ``capacity`` is an error.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, OPEN_BINS)
        base = TaskContext.get().partitionId() << 40
        for batch in batches:
            lengths = batch.column(length_col).fill_null(0).to_numpy(zero_copy_only=False)
            if len(lengths) and lengths.max() > capacity:
                raise ValueError(f"a piece of {lengths.max()} tokens exceeds the capacity of {capacity}")
            places = np.zeros((len(lengths), 2), np.int64)
            for k in range(0, len(lengths), LOOKAHEAD):
                for row in (k + np.argsort(-lengths[k : k + LOOKAHEAD], kind="stable")).tolist():
                    if lengths[row]:
                        places[row] = bins.place(int(lengths[row]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.mapInArrow(run, schema)


def token_pieces(
    docs: DataFrame, vocabulary: str, *, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length`` and ``ids`` (little-endian 32-bit
    ids).  Each document ends with ``end_id``.  The first piece takes what is
    left over, all others are full.  A null text counts as empty and gives the
    end id alone; null and repeated document ids are kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows, piece, start, ids = [], [], [], []
            for row, text in enumerate(texts_of(batch)):
                tokens = words.encode(text.decode("utf-8", "replace")) + end
                cut = [0, *range(len(tokens) % (4 * capacity) or 4 * capacity, len(tokens) + 1, 4 * capacity)]
                rows += [row] * (len(cut) - 1)
                piece += range(len(cut) - 1)
                start += [c // 4 for c in cut[:-1]]
                ids += [tokens[a:b] for a, b in zip(cut, cut[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )
        words.rest()

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")
