"""Packing beside lexical neighbours: exact round trip, full windows, and neighbours that belong together."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from pvstream.llm.retrieval_packing import Bm25Index, fill_windows


def test_neighbours_have_the_highest_bm25_scores():
    draw = np.random.default_rng(2)
    docs = [draw.zipf(1.5, draw.integers(5, 20)) % 60 for _ in range(50)]
    index, mean = Bm25Index(docs), np.mean([len(d) for d in docs])
    unused = draw.random(50) < 0.7
    for seed in range(50):
        score = np.zeros(50)
        for term in set(docs[seed].tolist()):
            holders = sum(term in d for d in docs)
            for k, d in enumerate(docs):
                times = int((d == term).sum())
                rarity = np.log(1 + (50 - holders + 0.5) / (holders + 0.5)) * (holders > 1)
                score[k] += rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(d) / mean))
        found = list(index.neighbours(seed, unused))
        assert set(found) == set(np.flatnonzero((score > 0) & unused).tolist())
        assert np.all(np.diff(score[found]) < 1e-5)


def test_windows_hold_all_tokens_and_related_documents():
    """Made-up documents on 40 topics, dealt in turn."""
    draw = np.random.default_rng(1)
    docs = [draw.integers(0, 30, draw.integers(10, 60)) + 100 * (k % 40) for k in range(2000)] + [np.arange(1000)]
    pieces = list(fill_windows(docs, 128))
    of_doc, of_window = defaultdict(list), defaultdict(list)
    for doc, start, length, window, offset in pieces:
        of_doc[doc].append((start, length))
        of_window[window].append((offset, length, doc))
    for places in [*of_doc.values(), *([(o, n) for o, n, _ in w] for w in of_window.values())]:
        ends = np.cumsum([n for _, n in sorted(places)]).tolist()
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]]
    assert [sum(n for _, n in of_doc[k]) for k in range(len(docs))] == [len(d) for d in docs]
    sizes = [sum(n for _, n, _ in of_window[w]) for w in sorted(of_window)]
    assert all(s == 128 for s in sizes[:-7]) and all(s & (s - 1) == 0 for s in sizes)
    topics = [len({d % 40 for _, _, d in w}) / len(w) for w in of_window.values() if len(w) > 2]
    assert np.mean(topics) < 0.5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_packed_ids_are_the_documents(spark):
    from pvstream.llm.retrieval_packing import retrieval_pack
    from pvstream.llm.tokens import encoder, vocabulary_file

    vocabulary = vocabulary_file()
    rows = [(k, f"document {k % 7} tells of {'many ' * k}things", "own") for k in range(60)]
    rows += [(3, None, "own"), (None, "", "own"), (None, "no id", "own"), (61, "a long text " * 3000, "own"), (61, "a long text " * 3000, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    pieces = retrieval_pack(docs, vocabulary).collect()
    sequences = defaultdict(list)
    for r in pieces:
        assert len(r["ids"]) == 4 * r["length"] > 0
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in sequences.values():
        size = sum(n for _, n in places)
        assert sorted(places)[0][0] == 0 and max(o + n for o, n in places) == size <= 2048 and size & (size - 1) == 0
    encode = encoder(vocabulary).encode
    expected = sorted((str(i), encode(t or "") + b"\1\0\0\0") for i, t, _ in rows)
    single = [(i, ids) for i, ids in expected if i not in ("61", "3", "None")]
    found = defaultdict(bytes)
    for r in sorted(pieces, key=lambda r: r["start"]):
        found[str(r["doc_id"])] += r["ids"]
    assert [(i, found[i]) for i, _ in single] == single
    assert sum(r["length"] for r in pieces) == sum(len(ids) // 4 for _, ids in expected)
    assert retrieval_pack(docs.where("false"), vocabulary).count() == 0
