"""Packing documents into sequences together with the documents that read most like them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import slices, texts_of
from pvstream.llm.tokens import encoder

#: A shard of the index closes when it holds this many tokens or documents.
SHARD_TOKENS, SHARD_DOCS = 2_000_000, 4096
#: How many of a seed's terms, heaviest first, search for its neighbours.
QUERY_TERMS = 24
#: BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class Bm25Index:
    """An inverted index over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        self.many = many = len(docs)
        sizes = np.array([len(d) for d in docs])
        terms = np.concatenate(docs)
        kind = np.uint32 if (int(terms.max()) + 1) * many < 1 << 32 else np.uint64
        pairs = terms.astype(kind) * kind(many) + np.repeat(np.arange(many, dtype=kind), sizes)
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))
        times = np.diff(first, append=len(pairs))
        term, doc = np.divmod(pairs[first], kind(many))
        self.doc = doc.astype(np.uint16)
        starts = np.flatnonzero(np.diff(term, prepend=~term[:1]))
        holders = np.diff(starts, append=len(term))
        rarity = np.log1p((many - holders + 0.5) / (holders + 0.5)) * (holders > 1)
        length = K1 * (1 - B + B * sizes / sizes.mean())
        self.weight = (np.repeat(rarity, holders) * times * (K1 + 1) / (times + length[self.doc])).astype(np.float32)
        self.postings = list(zip(starts.tolist(), (starts + holders).tolist(), strict=True))
        # The postings of each document in turn, and the terms that they belong to.
        self.of_doc = np.argsort(self.doc, kind="stable")
        self.term = np.repeat(np.arange(len(starts), dtype=np.int32), holders)
        self.cuts = np.append(0, np.cumsum(np.bincount(self.doc, minlength=many))).tolist()

    def neighbours(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """The ``unused`` documents that share a query term with ``seed``, by falling BM25 score (ties: first one first)."""
        own = self.of_doc[self.cuts[seed] : self.cuts[seed + 1]]
        if len(own) > QUERY_TERMS:
            own = own[np.argpartition(-self.weight[own], QUERY_TERMS)[:QUERY_TERMS]]
        spans = [self.postings[t] for t in self.term[own].tolist()]
        docs = np.concatenate([self.doc[a:b] for a, b in spans])
        score = np.bincount(docs, np.concatenate([self.weight[a:b] for a, b in spans]), self.many) * unused
        while score[best := int(score.argmax())] > 0:
            yield best
            score[best] = 0


def fill_windows(docs: list[np.ndarray], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Lay all documents into windows: ``(document, start, length, window, offset)`` for each piece.

    A window's seed is the rest of the document that the last window cut, or else
    the next unused one.  The seed's nearest unused neighbours fill the window;
    when it has no more, the next unused document goes on.  All windows are full
    up to the last tokens, which go to windows whose lengths are powers of two.
    """
    index, unused = Bm25Index(docs), np.ones(len(docs), bool)
    waiting = iter(range(len(docs)))
    left = sum(map(len, docs))
    window = offset = 0
    room = min(capacity, 1 << left.bit_length() - 1)
    near: Iterator[int] = iter(())
    while left:
        doc = next(near, None)
        if doc is None:
            doc = next(d for d in waiting if unused[d])
        unused[doc], start = False, 0
        if not offset:
            near = index.neighbours(doc, unused)
        while start < len(docs[doc]):
            length = min(room - offset, len(docs[doc]) - start)
            yield doc, start, length, window, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == room and left:
                window, offset, room = window + 1, 0, min(capacity, 1 << left.bit_length() - 1)
                near = index.neighbours(doc, unused) if start < len(docs[doc]) else iter(())


def retrieval_pack(
    docs: DataFrame, vocabulary: str, *, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``capacity`` tokens, next to their lexical neighbours.

    The documents of a partition are indexed shard by shard as they stream by, and
    each shard fills its own sequences, so nothing is shuffled and memory follows the
    size of a shard or of one longer document.  Partition the input by topic first if
    its neighbours lie far apart.  Returns one row per piece: ``doc_id``, ``start``
    (the document's tokens before it), ``length``, ``doc_tokens``, ``ids``
    (little-endian 32-bit ids), ``sequence_id`` and ``offset``.  ``capacity`` must be
    a power of two; then every sequence's length is one, and none needs padding.

    Each document ends with ``end_id``.  A null text counts as empty and gives the
    end id alone; null and repeated document ids are kept as they are.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError(f"capacity must be a power of two, not {capacity}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        base, names, texts, tokens = TaskContext.get().partitionId() << 40, [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal base, tokens
            doc, start, length, window, offset = np.array(
                list(fill_windows([np.frombuffer(t, "<u4") for t in texts], capacity)), np.int64
            ).T
            ids = [texts[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), (start + length).tolist(), strict=True)]
            sizes = np.array([len(t) // 4 for t in texts])
            columns = [pa.array(names, pa.int64()).take(pa.array(doc)), start, length, sizes[doc], pa.array(ids, pa.binary()), window + base, offset]
            base += int(window[-1]) + 1
            tokens = 0
            names.clear()
            texts.clear()
            return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [f.split()[0] for f in PIECES.split(", ")])

        for batch in slices(batches, 256):
            for name, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                names.append(name)
                texts.append(words.encode(text.decode("utf-8", "replace")) + end)
                tokens += len(texts[-1]) // 4
                if tokens >= SHARD_TOKENS or len(texts) == SHARD_DOCS:
                    yield packed()
        if texts:
            yield packed()
        words.rest()

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, PIECES)
