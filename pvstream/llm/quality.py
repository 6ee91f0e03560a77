"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import saved, texts_of, words_of

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(0x41, 0x5B))

#: What a document is judged by, each with the distance beyond which it stands out even in a uniform group.
MEASURES = {"symbol_share": 0.02, "upper_share": 0.1, "dup_line_share": 0.5, "repeat_share": 0.3, "word_length": 1.0}
#: Documents a group needs for thresholds of its own.
LEAST_GROUP = 200
#: How many times the distance from the median to an outer decile a value may lie beyond that decile.
REACH = 4.0

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_lines"]


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a ``width``-word window which occurs twice or more, its first occurrence included."""
    if len(words) <= width:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        windows = (windows ^ codes[k : len(codes) - width + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
        windows ^= windows >> np.uint64(31)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    again = times[which] > 1
    for k in range(width):
        inside[k : len(words) - width + k + 1] |= again
    return int(inside.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for a text."""
    words = words_of(text)
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        len(joined) - len(joined.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(joined) - len(joined.translate(None, UPPER)),
        len(lines),
    )


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(t) for t in texts_of(batch)], np.int64).reshape(-1, len(COUNTS))
        kept = [batch.column(c) for c in ("id", "lang", "source")]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, counts.T)], ["id", "lang", "source", *COUNTS])


def _thresholds(sketches: DataFrame, keys: list[str], level: str) -> DataFrame:
    """The lowest and highest value that passes, for each measure and group of ``keys``."""
    merged = sketches.groupBy(*keys).agg(
        F.sum("docs").alias("docs"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)
    )
    bounds = []
    for measure, slack in MEASURES.items():
        low, middle, high = (F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.1, 0.5, 0.9))
        bounds.append((low - REACH * (middle - low) - slack).alias(f"{measure}_low"))
        bounds.append((high + REACH * (high - middle) + slack).alias(f"{measure}_high"))
    return merged.where(F.col("docs") >= LEAST_GROUP).select(*keys, F.struct(*bounds).alias(level))


def adaptive_quality(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Judge documents by what is usual for their language and source.

    Returns one row per input row: the id, the counts of ``COUNTS``,
    ``base_failed`` (under 50 words, or more than half of them in repeated 3-word
    windows) and ``kept``.  A document that passes the base rules is kept unless
    one of ``MEASURES`` lies far outside the outer deciles of its group.

    Quantile sketches hold each group's distribution.  They merge, so a group
    under ``LEAST_GROUP`` documents takes the thresholds of its language, and a
    small language those of the whole table; if even that is small, only the base
    rules apply.  Null languages and sources are groups of their own; a null text
    has no words and fails.
    """
    docs = docs.select(
        F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"), F.col(text_col).alias("text")
    )
    types = dict(docs.dtypes)
    counts = docs.mapInArrow(
        _measure, ", ".join([f"{c} {types[c]}" for c in ("id", "lang", "source")] + [f"{c} long" for c in COUNTS])
    )
    measured = saved(counts, "quality-counts").withColumns(
        {
            "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
            "symbol_share": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
            "upper_share": F.col("n_upper") / F.greatest("word_chars", F.lit(1)),
            "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
            "repeat_share": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
            "word_length": F.col("word_chars") / F.greatest("n_words", F.lit(1)),
        }
    )
    sketches = saved(
        measured.where("not base_failed")
        .groupBy("lang", "source")
        .agg(F.count(F.lit(1)).alias("docs"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)),
        "quality-sketches",
    )
    own = _thresholds(sketches, ["lang", "source"], "own").withColumnsRenamed({"lang": "own_lang", "source": "own_source"})
    language = _thresholds(sketches, ["lang"], "language").withColumnRenamed("lang", "its_lang")
    everything = _thresholds(sketches, [], "everything")
    judged = (
        measured.join(own, F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source")), "left")
        .join(language, F.col("lang").eqNullSafe(F.col("its_lang")), "left")
        .join(F.broadcast(everything), F.lit(True), "left")
        .withColumn("bounds", F.coalesce("own", "language", "everything"))
    )
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"bounds.{m}_low"), F.col(f"bounds.{m}_high"))
    return judged.select(
        F.col("id").alias(id_col),
        *COUNTS,
        "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
