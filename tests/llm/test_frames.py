"""Fill-in-the-middle samples from compressed frames, against plain string code."""

from __future__ import annotations

import hashlib
import random
import re

import zstandard

from pvstream.llm.frames import FramedText, fill_in_middle, frames_of, restored, sample_digests, store_frames


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _expected(doc_id, text):
    """The sample that plain string slicing gives."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_match_plain_slicing_in_small_frames():
    draw = random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices(["a", "Bc", " ", "é", "語", "😀", "\n", "xyzxyzxyz", "<", "1"], k=draw.randrange(40)))
        frames, units, chars = frames_of(text.encode(), 7)
        found = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
        assert (units, chars) == (len(found), len(text))
        stored = FramedText(frames, units, chars)
        for unit in range(units + 2):
            place, before = stored.seek(unit), "".join(found[:unit])
            assert place[2] == len(before)
            assert b"".join(map(zstandard.decompress, stored.part((0, 0, 0), place))).decode() == before
            assert b"".join(map(zstandard.decompress, stored.part(place, stored.seek(units)))).decode() == text[len(before) :]


def test_a_cut_opens_few_frames():
    text = FramedText(*frames_of(b"some words " * 100_000))
    text.seek(text.units // 2)
    assert len(text.frames) > 10 and len(text.opened) <= 2


def test_samples(spark):
    """Made-up texts: nulls, markers, boundary characters that look like markers, and a text of several frames."""
    texts = [None, "", "a", "<P> here", "ends with <", "<S <P < M>", "two words", "x" * 200_000, "ü " * 90_000, "line\nline\r\n"]
    rows = [(k, texts[k % len(texts)], "own") for k in range(200)] + [(3, "two words", "own"), (3, "two words", "own"), (None, "two words", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    samples = fill_in_middle(store_frames(docs)).collect()
    expected = sorted((str(i), *map(str, _expected(i, t))) for i, t, _ in rows)
    outputs = [zstandard.ZstdDecompressor().stream_reader(b"".join(r["output"]), read_across_frames=True).read().decode() for r in samples]
    assert sorted((str(r["doc_id"]), *map(str, r[1:5]), o) for r, o in zip(samples, outputs, strict=True)) == expected
    assert sorted(b"".join(restored(r["output"], r["form"])).decode() for r in samples) == sorted(t or "" for _, t, _ in rows)
    digests = sample_digests(fill_in_middle(store_frames(docs))).collect()
    assert sorted((r["output_sha256"], r["restored_sha256"]) for r in digests) == sorted((_sha(_expected(i, t)[4]), _sha(t or "")) for i, t, _ in rows)
    assert {r["form"] for r in samples} == {"plain", "psm", "spm"}
    assert fill_in_middle(store_frames(docs.where("false"))).count() == 0
