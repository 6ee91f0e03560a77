"""Mixing sources to target weights by fitting each source's budget exactly."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pvstream.llm.common import saved, texts_of, words_of

#: Parts into which the documents of one source are dealt by a seeded hash.
PARTS = 4096
#: The end of a budget that is fitted exactly, in documents of average size.
FITTED = 8


def source_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the total of ``sizes`` by weight, none above ``most`` times its own size.

    What a capped source cannot take is shared again among the others.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        whole = sum(weights[k] for k in free)
        capped = {k for k in free if left * weights[k] / whole > most * sizes[k]}
        if not capped:
            for k in free:
                targets[k] = left * weights[k] / whole
            break
        for k in capped:
            targets[k] = float(most * sizes[k])
        left -= sum(targets[k] for k in capped)
        free -= capped
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each size to take so that the sizes add up to ``budget``, or just below.

    A bounded knapsack that prefers sizes in the order given: bit ``b`` of an
    integer tells whether ``b`` words can be reached.
    """
    take = {size: 0 for size in counts if size > 0}
    left = max(0, min(budget, sum(size * counts[size] for size in take)))
    mask, steps, reached = (1 << (left + 1)) - 1, [], 1
    for size in take:
        free, group = min(counts[size], left // size), 1
        while free > 0 and not reached >> left & 1:
            many = min(group, free)
            steps.append((size, many, reached))
            reached |= reached << size * many & mask
            free, group = free - many, group * 2
    at = reached.bit_length() - 1
    for size, many, before in reversed(steps):
        if not before >> at & 1:
            take[size] += many
            at -= size * many
    return take


def fill_budget(sizes: Sequence[int], budget: int, usual: float) -> list[bool]:
    """Which documents to take, in the order drawn, so that their sizes add up to ``budget``, or just below.

    The document that crosses the budget comes first if at least half of it lies
    within, so that long documents are not passed over.  Documents are then taken
    as drawn while more than ``FITTED`` of the ``usual`` size are missing; what
    is missing after that is fitted exactly.
    """
    order, before = list(range(len(sizes))), 0
    for k, size in enumerate(sizes):
        if before + size > budget:
            if before + size / 2 <= budget and size <= budget:
                order.insert(0, order.pop(k))
            break
        before += size
    taken, left, at = [False] * len(sizes), budget, 0
    while at < len(order) and left > FITTED * usual:
        if sizes[order[at]] <= left:
            taken[order[at]] = True
            left -= sizes[order[at]]
        at += 1
    counts = Counter(sizes[k] for k in order[at:])
    places = fit_budget(counts, left)
    for k in order[at:]:
        if places.get(sizes[k], 0):
            taken[k] = True
            places[sizes[k]] -= 1
    return taken


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Which of a source's documents near the end of its budget to take; all before them are taken."""
    group = group.sort_values("before")
    first = group.iloc[0]
    taken = fill_budget(group["size"].tolist(), int(first["rest"] - first["before"]), float(first["usual"]))
    return group.loc[taken, ["key", "before"]]


def mix_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Choose how often each document enters a mix of the table's total size in words.

    Sources in code-point order, null last, take ``weights`` in turn.  A source's
    target stops at ``most`` times its size.  Whole repeats come first.  The rest
    of the target takes documents of all sizes in the order of a seeded hash of
    id and text; only the last few are chosen so that their sizes fit.

    Returns one row per input row: the id, ``digest`` (hash of the text),
    ``size``, ``source_size``, ``target``, ``taken`` (words that the mix takes of
    this document, repeats counted) and ``times`` (how often it is taken).  Null and empty texts have size 0 and are
    taken once; equal rows are chosen one by one.  Reruns choose alike.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.array([len(words_of(t)) for t in texts_of(batch)], pa.int64())
            columns = [batch.column(c) for c in ("id", "source", "digest")]
            yield pa.RecordBatch.from_arrays([*columns, sizes], ["id", "source", "digest", "size"])

    docs = docs.select(
        F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.xxhash64(text_col).alias("digest"),
        F.col(text_col).alias("text"),
    )
    id_type = dict(docs.dtypes)["id"]
    sized = saved(
        docs.mapInArrow(measure, f"id {id_type}, source string, digest long, size long").select(
            "id",
            "digest",
            "size",
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("key"),
            F.xxhash64("id", "digest", F.lit(seed)).alias("draw"),
        ),
        "mixing-sizes",
    ).withColumn("part", F.pmod("draw", F.lit(PARTS)))

    # One row for each source.
    measures = F.sum("size").alias("size"), F.max("size").alias("longest"), F.count_if(F.col("size") > 0).alias("docs")
    totals = sized.groupBy("key").agg(*measures).collect()
    totals.sort(key=lambda r: (r["key"] == "null", r["key"]))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, [weights[k % len(weights)] for k in range(len(totals))], most)
    whole = [min(most, int(t // s)) if s else 1 for t, s in zip(targets, sizes, strict=True)]
    rest = [round(t) - w * s if s and w < most else 0 for t, w, s in zip(targets, whole, sizes, strict=True)]
    usual = [r["size"] / max(1, r["docs"]) for r in totals]
    # Documents that start or end so many words from the end of the budget may be needed to fit it.
    near = [r["longest"] + int(5 * FITTED * u) for r, u in zip(totals, usual, strict=True)]
    plan = docs.sparkSession.createDataFrame(
        list(zip([r["key"] for r in totals], sizes, targets, whole, rest, usual, near, strict=True)),
        "key string, source_size long, target double, whole long, rest long, usual double, near long",
    )

    # Words of the same source that are drawn before a document: those of earlier parts, and of its own.
    def earlier(*by: str) -> WindowSpec:
        return Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)

    parts = sized.groupBy("key", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("key", "part", F.coalesce(F.sum("words").over(earlier("key").orderBy("part")), F.lit(0)).alias("start"))
    within = F.coalesce(F.sum("size").over(earlier("key", "part").orderBy("draw", "id", "digest")), F.lit(0))
    placed = (
        sized.withColumn("within", within)
        .join(parts, ["key", "part"])
        .join(F.broadcast(plan), "key")
        .withColumn("before", F.col("start") + F.col("within"))
        .withColumn("sure", F.col("before") + F.col("size") <= F.col("rest") - F.col("near"))
    )
    # Documents with words start at different places, so source and place name one document.
    last = placed.where("size > 0 and rest > 0 and not sure and before < rest + near").select("key", "before", "size", "rest", "usual")
    fitted = last.groupBy("key").applyInPandas(_fill, "key string, before long").withColumn("fits", F.lit(True))

    times = F.col("whole") + (F.col("sure") | F.coalesce("fits", F.lit(False))).cast("long")
    return placed.join(fitted, ["key", "before"], "left").select(
        F.col("id").alias(id_col),
        "digest",
        "size",
        "source_size",
        "target",
        (F.col("size") * times).alias("taken"),
        F.when(F.col("size") == 0, 1).otherwise(times).alias("times"),
    )


def mixed_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it does.

    Takes the options of ``mix_sources``.  Rows with the same id and text are
    treated alike.
    """
    chosen = (
        mix_sources(docs, id_col=id_col, text_col=text_col, **options)
        .groupBy(F.col(id_col).alias("_id"), F.col("digest").alias("_digest"))
        .agg(F.max("times").alias("_times"))
    )
    match = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_digest"))
    taken = docs.join(chosen.where("_times > 0"), match).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return taken.select(*docs.columns)
