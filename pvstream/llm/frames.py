"""Texts as seekable compressed frames, and fill-in-the-middle samples cut from them.

A text is stored as independent zstandard frames.  Each frame carries how many
units and code points precede it, so a cut is found by decompressing a single
frame.  A unit is a run of ASCII letters or one other code point.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import slices, texts_of

#: Bytes of text in a frame, before compression.
FRAME_BYTES = 1 << 16
MARKERS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The parts of a sample in the order in which each form writes them.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

FRAME = "struct<data: binary, units: long, chars: long>"
STORED = f"doc_id long, units long, chars long, marked boolean, frames array<{FRAME}>"
SAMPLES = "doc_id long, units long, form string, prefix_chars long, middle_chars long, output array<binary>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARKER = re.compile(b"|".join(MARKERS.values()))


def _starts(data: bytes, before: int) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes start a code point and which start a unit, after the byte ``before``."""
    codes = np.frombuffer(data, np.uint8)
    points = (codes & 0xC0) != 0x80
    letters = _LETTER[codes]
    inside = letters & np.append(_LETTER[before], letters[:-1])
    return points, points & ~inside


def _compressed(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(data)


def _text(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def frames_of(text: bytes, size: int = FRAME_BYTES) -> tuple[list[dict], int, int]:
    """The frames of a UTF-8 text, each with the units and code points that start before it, and both totals."""
    frames, units, chars, low = [], 0, 0, 0
    while low < len(text):
        high = low + size
        while high < len(text) and text[high] & 0xC0 == 0x80:
            high += 1
        part = text[low:high]
        points, starts = _starts(part, text[low - 1] if low else 0)
        frames.append({"data": _compressed(part), "units": units, "chars": chars})
        units, chars, low = units + int(starts.sum()), chars + int(points.sum()), high
    return frames, units, chars


def store_frames(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text as compressed frames with its numbers of units and code points.

    ``marked`` tells whether the text holds a marker of ``MARKERS``.  A null or
    empty text has no frames; null and repeated ids keep their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 256):
            texts = texts_of(batch)
            frames, units, chars = zip(*map(frames_of, texts), strict=True) if texts else ((), (), ())
            marked = [_MARKER.search(t) is not None for t in texts]
            kind = pa.list_(pa.struct([("data", pa.binary()), ("units", pa.int64()), ("chars", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(units, pa.int64()), pa.array(chars, pa.int64()), pa.array(marked, pa.bool_()), pa.array(frames, kind)],
                ["doc_id", "units", "chars", "marked", "frames"],
            )

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, STORED)


class FramedText:
    """A stored text that is cut without decompressing more than the frames that hold the cuts."""

    def __init__(self, frames: list[dict], units: int, chars: int):
        self.frames, self.units, self.chars = frames, units, chars
        self.before = [f["units"] for f in frames]
        self.opened: dict[int, bytes] = {}

    def _open(self, k: int) -> bytes:
        if k not in self.opened:
            self.opened[k] = _text(self.frames[k]["data"])
        return self.opened[k]

    def seek(self, unit: int) -> tuple[int, int, int]:
        """Where ``unit`` (from 0) starts: the frame, the byte in it and the code points before it; the end for later ones."""
        if unit >= self.units:
            return len(self.frames), 0, self.chars
        # Frames inside one run of letters start no unit, so the last frame that has fewer before it holds the unit.
        k = bisect_right(self.before, unit) - 1
        last = self._open(k - 1)[-1] if k else 0
        points, starts = _starts(self._open(k), last)
        byte = int(np.flatnonzero(starts)[unit - self.before[k]])
        return k, byte, self.frames[k]["chars"] + int(points[:byte].sum())

    def part(self, low: tuple[int, int, int], high: tuple[int, int, int]) -> Iterator[bytes]:
        """The frames between two places: whole ones as they are stored, cut ones compressed anew."""
        (k, a, _), (end, b, _) = low, high
        while k < end or (k == end and a < b):
            if a == 0 and k < end:
                yield self.frames[k]["data"]
            elif piece := self._open(k)[a : b if k == end else None]:
                yield _compressed(piece)
            k, a = k + 1, 0


def _draws(doc_id: int | None) -> list[int]:
    """Four 32-bit numbers that depend on the document's id alone."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]


def fill_in_middle(stored: DataFrame, *, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Turn texts of ``store_frames`` into fill-in-the-middle samples.

    Two cuts at seeded units part a text into prefix, middle and suffix.  ``form``
    ``psm`` writes ``<P>prefix<S>suffix<M>middle``, ``spm`` writes
    ``<S>suffix<P>prefix<M>middle``, and ``plain`` the text unchanged: for
    ``plain_percent`` of the texts, for empty ones and for those that already hold a
    marker.  ``output`` lists the sample's compressed frames in order; joined they
    are one zstandard stream.  ``prefix_chars`` and ``middle_chars`` count code
    points and are null for ``plain``.
    """

    def sample(row: dict) -> tuple:
        text, (h1, h2, h3, h4) = FramedText(row["frames"], row["units"], row["chars"]), _draws(row["doc_id"])
        if not text.units or row["marked"] or h3 % 100 >= 100 - plain_percent:
            return "plain", None, None, [f["data"] for f in text.frames]
        one, two = map(text.seek, sorted((h1 % (text.units + 1), h2 % (text.units + 1))))
        spans = {"prefix": ((0, 0, 0), one), "middle": (one, two), "suffix": (two, text.seek(text.units))}
        form = "spm" if h4 % 100 < spm_percent else "psm"
        output = [frame for name in FORMS[form] for frame in (_compressed(MARKERS[name]), *text.part(*spans[name]))]
        return form, one[2], two[2] - one[2], output

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            form, prefix, middle, output = zip(*map(sample, batch.to_pylist()), strict=True) if batch.num_rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("units"),
                    pa.array(form, pa.string()),
                    pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()),
                    pa.array(output, pa.list_(pa.binary())),
                ],
                ["doc_id", "units", "form", "prefix_chars", "middle_chars", "output"],
            )

    return stored.mapInArrow(run, SAMPLES)


def restored(output: list[bytes], form: str) -> Iterator[bytes]:
    """The original text, frame by frame, from a sample's frames and its form."""
    if form == "plain":
        yield from map(_text, output)
        return
    parts: dict[str, list[bytes]] = {}
    names = {marker: name for name, marker in MARKERS.items()}
    for frame in output:
        # A marker has a frame to itself, and no text in these forms holds one.
        name = names.get(_text(frame)) if len(frame) < 32 else None
        if name:
            current = parts.setdefault(name, [])
        else:
            current.append(frame)
    for name in ("prefix", "middle", "suffix"):
        yield from map(_text, parts[name])


def _sha256(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def sample_digests(samples: DataFrame) -> DataFrame:
    """Replace ``output`` by the SHA-256 of the sample's text and of the text restored from it, streamed frame by frame."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            outputs, forms = batch.column("output").to_pylist(), batch.column("form").to_pylist()
            written = [_sha256(map(_text, frames)) for frames in outputs]
            back = [_sha256(restored(frames, form)) for frames, form in zip(outputs, forms, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(written, pa.string()), pa.array(back, pa.string())],
                [*batch.schema.names[:-1], "output_sha256", "restored_sha256"],
            )

    kept = SAMPLES.rsplit(", ", 1)[0]
    return samples.select(*[c.split()[0] for c in SAMPLES.split(", ")]).mapInArrow(run, f"{kept}, output_sha256 string, restored_sha256 string")
