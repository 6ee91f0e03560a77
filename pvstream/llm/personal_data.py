"""Personal data in text: exact patterns, and spans that a trained tagger adds to them."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.llm.common import saved, seeded_sample, slices, texts_of
from pvstream.llm.span_tagger import SpanTagger, character_classes

KINDS = ("email", "ip", "card", "phone")
#: The tagger reads windows of this many characters; neighbours share the last ones.
WINDOW, SHARED = 384, 48
#: Windows that are tagged at a time.
BATCH = 1024
#: Documents that are searched for training spans at most, and windows of each sort that the tagger is trained on.
SAMPLE, TRAINED, TRAINED_LENGTH = 20_000, 1000, 80
#: Characters around a tagged span in which its whole form is looked for.
AROUND = 64

Span = tuple[int, int, int]

# Each pattern takes a whole run of its characters at once, so that a long run is read once.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]")

# Forms that people write and the patterns above miss: spaced or spelled-out signs,
# letters beyond ASCII, other separators.  They only settle where a tagged span ends.
_NAME, _DOT = r"[A-Za-z0-9\u00C0-\u024F_-]+", r"(?:\x20?[(\[{]\x20?(?:dot|\.)\x20?[)\]}]\x20?|\x20\.\x20|\x20dot\x20)"
_AT = r"(?:\x20?[(\[{]\x20?(?:at|@)\x20?[)\]}]\x20?|\x20?@\x20?)"
WRITTEN = (
    re.compile(rf"{_NAME}(?:[.%+]{_NAME})*(?:{_AT}{_NAME}(?:(?:{_DOT}|\.){_NAME})+|\x20at\x20{_NAME}(?:\x20dot\x20{_NAME})+)"),
    re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])"),
    re.compile(r"(?<![0-9])[0-9]{3,7}(?:[\x20./_-]{1,3}[0-9]{2,7}){2,4}(?![0-9])"),
    re.compile(
        r"(?<![0-9+])(?:(?:\+|00)[0-9]{1,3}(?:[\x20./()-]{1,3}[0-9]{2,5}){2,5}|\(?[0-9]{3}\)?[\x20./-]{1,2}[0-9]{3}[\x20./-][0-9]{4})(?![0-9])"
    ),
)


def luhn(digits: str) -> bool:
    """Whether the card checksum holds."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether a candidate has the form of its kind."""
    digits = NOT_DIGIT.sub("", text)
    if kind == 0:
        return EMAIL.fullmatch(text) is not None and "@" in text
    if kind == 1:
        return IP.fullmatch(text) is not None and all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))
    if kind == 2:
        return 14 <= len(digits) <= 19 and luhn(digits)
    return 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """``(start, kind, end)`` of what the patterns find; a match of the wrong form is dropped."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if valid(kind, m[0])]
    return sorted(spans)


def _cut(classes: np.ndarray) -> list[np.ndarray]:
    """Overlapping windows, the last one padded."""
    step = WINDOW - SHARED
    starts = range(0, max(1, len(classes) - SHARED), step)
    padded = np.zeros(starts[-1] + WINDOW, np.uint8)
    padded[: len(classes)] = classes
    return [padded[s : s + WINDOW] for s in starts]


def tagged_spans(texts: list[str], tagger: SpanTagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text.

    Where windows overlap, each character takes its tag from the window in which
    it lies further from the edge; spans are then read off the whole text.
    """
    rows = [_cut(character_classes(t)) for t in texts]
    flat = [w for own in rows for w in own]
    tags = np.concatenate([tagger.tag(np.stack(flat[k : k + BATCH])) for k in range(0, len(flat), BATCH)]) if flat else np.zeros((0, WINDOW))
    found, at, half = [], 0, SHARED // 2
    for text, own in zip(texts, rows, strict=True):
        part, at = tags[at : at + len(own)], at + len(own)
        spans: list[Span] = []
        if part.any():
            whole = np.concatenate([p[half if k else 0 : WINDOW - half if k < len(own) - 1 else WINDOW] for k, p in enumerate(part)])[: len(text)]
            starts = np.flatnonzero(np.append(True, whole[1:] != whole[:-1]))
            spans = [(int(a), int(whole[a]) - 1, int(b)) for a, b in zip(starts, np.append(starts[1:], len(whole)), strict=True) if whole[a]]
        found.append(spans)
    return found


def _written_span(text: str, tagged: Span) -> Span | None:
    """The whole written form that a tagged span touches, if there is one.

    The kinds made of digits look alike, so where a span lacks the form of its own kind, those of the others count.
    """
    start, own, end = tagged
    for kind in (own, *(k for k in (1, 2, 3) if own and k != own)):
        for m in WRITTEN[kind].finditer(text, max(0, start - AROUND), end + AROUND):
            if m.start() < end and start < m.end():
                numbers = NOT_DIGIT.sub(" ", m[0]).split()
                digits = "".join(numbers)
                right = (True, all(int(n) <= 255 for n in numbers), 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)
                if right[kind]:
                    return m.start(), kind, m.end()
    return None


def personal_spans(texts: list[str], tagger: SpanTagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the pattern spans, and all spans.

    A tagged span is added, in its whole written form, unless it lies within a
    pattern span or meets one of another kind.
    """
    out = []
    for text, tagged in zip(texts, tagged_spans(texts, tagger), strict=True):
        base, more = pattern_spans(text), set()
        for span in tagged:
            if any(b[0] <= span[0] and span[2] <= b[2] for b in base):
                continue
            found = _written_span(text, span)
            if found and not any(
                found[0] < b[2] and b[0] < found[2] and (b[1] != found[1] or (b[0] <= found[0] and found[2] <= b[2])) for b in base
            ):
                more.add(found)
        out.append((base, sorted([*base, *more])))
    return out


def rewritten(kind: int, text: str, random: np.random.Generator) -> str:
    """A span of the patterns in a form that they miss or find in part."""

    def one_of(*forms):
        return forms[int(random.integers(len(forms)))]

    digits = NOT_DIGIT.sub("", text)
    if kind == 0:
        name, host = text.split("@")
        if random.random() < 0.25:
            at = int(random.integers(len(name)))
            return f"{name[:at]}{one_of(*'áéíöüñç')}{name[at + 1 :]}@{host}"
        at, dot = one_of((" @ ", "."), ("(at)", "(dot)"), ("[at]", "[dot]"), (" at ", " dot "), (" (at) ", " (dot) "), (" [at] ", "."))
        return name + at + host.replace(".", dot)
    if kind == 1:
        return text.replace(".", one_of(" . ", "[.]", "(.)", "[dot]", " dot "))
    if kind == 2:
        return one_of(".", "/", "_", " - ", "  ").join(digits[k : k + 4] for k in range(0, len(digits), 4))
    last = digits[-10:]
    mark = one_of("-", ".", " ")
    return one_of(f"({last[:3]}) {last[3:6]}-{last[6:]}", f"{last[:3]}{mark}{last[3:6]}{mark}{last[6:]}", f"00{digits[:2]}{mark}{digits[2:5]}{mark}{digits[5:8]}{mark}{digits[8:]}")


def spans_text(spans: list[Span]) -> str:
    """``kind:start:end`` of each span, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _windows(text: str, random: np.random.Generator) -> Iterator[tuple[str, bytes, bytes]]:
    """Training windows ``(sort, classes, tags)``: around each pattern span, as written and rewritten, and one anywhere."""
    spans, half = pattern_spans(text), TRAINED_LENGTH // 2

    def window(text: str, spans: list[Span], at: int) -> tuple[bytes, bytes]:
        """``TRAINED_LENGTH`` characters from ``at`` on, which may lie before the text."""
        classes, tags = np.zeros((2, TRAINED_LENGTH), np.uint8)
        own = character_classes(text[max(0, at) : max(0, at + TRAINED_LENGTH)])
        skip = max(0, -at)
        classes[skip : skip + len(own)] = own
        for start, kind, end in spans:
            tags[max(0, start - at) : max(0, end - at)] = 1 + kind
        return classes.tobytes(), tags.tobytes()

    for start, kind, end in spans:
        yield ("plain", *window(text, spans, start - int(random.integers(half))))
        new = rewritten(kind, text[start:end], random)
        moved = len(new) - (end - start)
        others = [s if s[2] <= start else (s[0] + moved, s[1], s[2] + moved) for s in spans if s[2] <= start or s[0] >= end]
        near = text[max(0, start - TRAINED_LENGTH) : start] + new + text[end : end + TRAINED_LENGTH]
        shift = max(0, start - TRAINED_LENGTH)
        near_spans = [(a - shift, k, b - shift) for a, k, b in [*others, (start, kind, start + len(new))] if b > shift]
        yield ("rewritten", *window(near, near_spans, start - shift - int(random.integers(half))))
    yield ("any", *window(text, spans, int(random.integers(max(1, len(text)))) - half))


def train_tagger(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> SpanTagger:
    """Train on spans that the patterns label in a seeded sample of about ``SAMPLE`` documents.

    Each span is learnt as it is written and in another form that the patterns
    miss, such as a spelled-out address, so that the tagger finds more than they
    do.  Further windows are drawn anywhere; ``TRAINED`` windows of each sort are
    used at most.  Null and empty texts have no span; repeated rows are drawn
    together; without any document the tagger stays untrained.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [t.decode("utf-8", "replace") for t in texts_of(batch)]
            rows = [w for t in texts for w in _windows(t, np.random.default_rng(len(t)))]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary())],
                ["sort", "classes", "tags"],
            )

    docs = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"), F.lit(1).alias("all"))
    windows = seeded_sample(docs, "all", SAMPLE).mapInArrow(run, "sort string, classes binary, tags binary")
    windows = saved(windows, "tagger-windows")
    order = F.xxhash64("classes", "tags")
    rows = [r for sort in ("plain", "rewritten", "any") for r in windows.where(F.col("sort") == sort).orderBy(order, "tags").limit(TRAINED).collect()]
    tagger = SpanTagger(KINDS)
    if rows:
        tagger.train(*(np.frombuffer(b"".join(r[c] for r in rows), np.uint8).reshape(-1, TRAINED_LENGTH) for c in ("classes", "tags")))
    return tagger


def _searched(batch: pa.RecordBatch, column: str, tagger: SpanTagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Each text of a batch with its pattern spans and all its spans."""
    texts = [t.decode("utf-8", "replace") for t in texts_of(batch, column)]
    for text, (base, spans) in zip(texts, personal_spans(texts, tagger), strict=True):
        yield text, base, spans


def find_personal_data(docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text") -> DataFrame:
    """Add the personal data of each whole text.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the pattern spans,
    ``base_sha256`` is the digest of their list, and ``spans`` lists all spans as
    ``kind:start:end`` in code points, those of the tagger included.  Null and
    empty texts have none.  Columns of these names are replaced.
    """

    kinds = [f"n_{kind}" for kind in KINDS]
    names = [*kinds, "base_sha256", "spans"]
    docs = docs.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            found = [(base, spans_text(base), spans_text(spans)) for _, base, spans in _searched(batch, text_col, tagger)]
            counts = [pa.array([sum(s[1] == k for s in f[0]) for f in found], pa.int64()) for k in range(len(KINDS))]
            digests = pa.array([hashlib.sha256(f[1].encode()).hexdigest() for f in found], pa.string())
            made = [*counts, digests, pa.array([f[2] for f in found], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *made], [*batch.schema.names, *names])

    added = [T.StructField(n, T.LongType() if n in kinds else T.StringType()) for n in names]
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def redact_personal_data(docs: DataFrame, tagger: SpanTagger, *, text_col: str = "text") -> DataFrame:
    """Replace each personal span by its kind in brackets, such as ``[EMAIL]``; all other columns and null texts stay as they are."""
    at = docs.columns.index(text_col)

    def clean(text: str, spans: list[Span]) -> str:
        out, done = [], 0
        for start, kind, end in spans:
            if start >= done:
                out += [text[done:start], f"[{KINDS[kind].upper()}]"]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 512):
            old = batch.column(at)
            new = pa.array([clean(t, s) for t, _, s in _searched(batch, text_col, tagger)], old.type, mask=old.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([new if k == at else c for k, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
