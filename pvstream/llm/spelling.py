"""Grouping the spelling variants of a corpus's words with permuterm rotations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import saved, texts_of
from pvstream.session import checkpoint_root

#: Words that a task counts before it hands them on.
COUNTED = 500_000
#: One typing slip is made in about so many words when slips are asked for.
SLIP_EVERY = 97

_LETTERS = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame, *, slips: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each run of ASCII or Latin-1 letters occurs, with only A-Z lower-cased.

    ``slips`` first leaves out one letter of about one word in ``SLIP_EVERY``, chosen
    by a hash of the document's id and the word, so that a corpus without typing
    errors still has variants to find.  Null texts hold no words; a null id counts as
    an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for name, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch), strict=True):
                words = _LETTERS.findall(text.lower().decode("utf-8", "replace"))
                if not slips:
                    counts.update(words)
                else:
                    start = crc32(f"{'' if name is None else name}:".encode())
                    for word, n in Counter(words).items():
                        drawn = crc32(word.encode(), start)
                        if drawn % SLIP_EVERY == 0:
                            gone = drawn % len(word)
                            word = word[:gone] + word[gone + 1 :]
                        counts[word] += n
                if len(counts) > COUNTED:
                    yield flush()
        yield flush()

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    counted = docs.mapInArrow(run, "word string, n long")
    return counted.where("word != ''").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """The rotations of each word, closed by ``$``, under the prefix that its near words share.

    Two words that differ in one letter have rotations that end in that letter and
    share all before it.  A word that lacks the letter has exactly that prefix as a
    rotation.  So each rotation stands in two ranges: as a whole (``last`` is null)
    and, unless it ends in ``$``, by its prefix without the ``last`` letter.  ``first``
    marks the first of equal letters in a row, of which only one counts as left out.
    """
    spots = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    rest = F.expr("substring(word, at + 1)")
    whole = spots.select("word", "n", F.concat(rest, F.lit("$"), F.expr("substring(word, 1, at)")).alias("prefix"), F.lit(None).cast("boolean").alias("first"))
    lacking = spots.where("at > 0").select(
        "word",
        "n",
        F.concat(rest, F.lit("$"), F.expr("substring(word, 1, at - 1)")).alias("prefix"),
        F.expr("at = 1 OR substring(word, at, 1) != substring(word, at - 1, 1)").alias("first"),
    )
    return whole.unionAll(lacking)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, near)`` for each word that has near words: their number, and the most frequent one.

    Near words differ by exactly one inserted, deleted or replaced code point.
    ``near`` is a struct ``(n, word)``; among equally frequent words it is the smallest
    in code-point order.  ``words(word, n)`` holds distinct words without ``$``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Walk the sorted ranges; a range has at most one whole rotation and one word for each letter of the alphabet."""
        prefix, group = None, []

        def neighbours() -> Iterator[tuple[str, int, int, str]]:
            if len(group) > 1:
                ranked = sorted(group, key=lambda row: (-row[1], row[0]))
                lacking = sum(first is not None for _, _, first in group)
                leading = sum(first is True for _, _, first in group)
                whole = len(group) - lacking
                for word, n, first in group:
                    # A whole rotation meets the words that have one letter more; those meet each other as well.
                    many = leading if first is None else lacking - 1 + whole * first
                    if many:
                        best = next(r for r in ranked if r[0] != word and (r[2] if first is None else r[2] is not None or first))
                        yield word, many, best[1], best[0]

        def table(rows: list) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else ((), (), (), ())
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "many", "near_n", "near_word"])

        for batch in batches:
            found = []
            for now, *row in zip(*[batch.column(c).to_pylist() for c in ("prefix", "word", "n", "first")], strict=True):
                if now != prefix:
                    found += neighbours()
                    prefix, group = now, []
                group.append(row)
            yield table(found)
        yield table(list(neighbours()))

    ranges = _rotations(words).repartition("prefix").sortWithinPartitions("prefix")
    met = ranges.mapInArrow(scan, "word string, many long, near_n long, near_word string")
    order = F.struct((-F.col("near_n")).alias("less"), F.col("near_word").alias("word"))
    best = met.groupBy("word").agg(F.sum("many").alias("n_near"), F.min(order).alias("best"))
    return best.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)``: where following the forms ends.

    Each round doubles the steps that are followed, so a chain of ``k`` forms takes
    about ``log2(k)`` rounds.  Forms grow at least twofold in frequency, so chains are
    short and never closed.
    """
    checkpoint_root(forms.sparkSession)
    now = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = now.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")).checkpoint()
        now = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return now


def spelling_variants(words: DataFrame, *, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Each word of ``words(word, n)`` with the more usual word that it is likely a variant of.

    Takes words of at least ``min_length`` code points and ``min_count`` occurrences.
    ``form`` is a word's most frequent near word if that occurs at least ``ratio`` times as
    often, else null; ``root`` is the end of the chain of forms, or the word itself.
    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    words = saved(words.where((F.length("word") >= min_length) & (F.col("n") >= min_count)).select("word", "n"), "corpus-words")
    near = F.when(F.col("near.n") >= ratio * F.col("n"), F.col("near"))
    judged = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), near["word"].alias("form"), near["n"].alias("form_n")
    )
    judged = saved(judged, "corpus-word-forms")
    roots = _roots(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
