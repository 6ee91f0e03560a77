"""Emission of running totals: count-triggered firings, panes and interval ticks.

Firings of a count trigger depend only on how many events a window has
accepted: a window of ``n`` events fires at ``N, 2N, ... , n - n mod N``.  They
are generated from per-window counts, split into chunks that are spread over
tasks, so a hot window's firings are not produced by one task.  Pane
boundaries need each event's rank, which ``rank_in_arrival_order`` supplies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvstream.config import duration_micros

# Firings generated per task-sized chunk of a window's firing sequence.
FIRING_CHUNK = 1_000_000


def firings_from_counts(
    counts: DataFrame,
    every: int,
    keys: Sequence[str],
    *,
    start: str = "_before",
    count: str = "_added",
    out: str = "pv",
) -> DataFrame:
    """Every multiple of ``every`` in ``(start, start + count]``, one row per firing.

    ``counts`` holds one row per key with the total before (``start``, may be
    null for 0) and the events added (``count``).  Returns ``(*keys, out)``.
    """
    if every < 1:
        raise ValueError("every must be at least 1")
    before = F.coalesce(F.col(start), F.lit(0)).cast("long")
    after = before + F.col(count).cast("long")
    first = F.floor(before / every).cast("long") + 1
    last = F.floor(after / every).cast("long")
    spans = counts.select(*keys, first.alias("_first"), last.alias("_last")).where(F.col("_last") >= F.col("_first"))
    n_chunks = F.floor((F.col("_last") - F.col("_first")) / FIRING_CHUNK).cast("long")
    chunks = spans.select(*keys, "_first", "_last", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks)).alias("_chunk"))
    spread = chunks.repartition(*keys, "_chunk")
    lo = F.col("_first") + F.col("_chunk") * FIRING_CHUNK
    hi = F.least(F.col("_last"), lo + (FIRING_CHUNK - 1))
    seq = F.sequence(lo * every, hi * every, F.lit(every).cast("long"))
    return spread.select(*keys, F.explode(seq).alias(out))


def panes(ranked: DataFrame, every: int, key: str, ident: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Group ranked events into complete panes of ``every`` events.

    ``ranked`` carries ``pv``, each event's 1-based rank in its window.  Returns
    ``(key, pv, pane_pv, _first, _last)`` where ``_first`` and ``_last`` are
    structs of the ordering and identity columns of the pane's first and last event.
    """
    pos = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *ident])])
    pane = F.floor((F.col("pv") - 1) / every).cast("long")
    grouped = ranked.groupBy(key, pane.alias("_pane")).agg(
        F.count(F.lit(1)).alias("pane_pv"), F.min(pos).alias("_first"), F.max(pos).alias("_last")
    )
    complete = grouped.where(F.col("pane_pv") == every)
    return complete.select(key, ((F.col("_pane") + 1) * every).alias("pv"), "pane_pv", "_first", "_last")


def interval_ticks(accepted: DataFrame, interval: str, key: str) -> DataFrame:
    """Per window and non-empty event-time tick, the tick's count and the running total.

    A message at ``ts`` belongs to the first tick strictly after ``ts``.
    Returns ``(key, tick_us, pane_pv, pv)``; ``pv`` counts the window's
    messages before the tick.  A window has at most ``size / interval`` ticks,
    which bounds the running sum's partition.
    """
    step = duration_micros(interval)
    if step <= 0:
        raise ValueError("interval must be positive")
    ts_us = F.unix_micros(F.col("ts"))
    tick = ts_us - F.pmod(ts_us, F.lit(step)) + F.lit(step)
    per_tick = accepted.groupBy(key, tick.alias("tick_us")).agg(F.count(F.lit(1)).alias("pane_pv"))
    upto = Window.partitionBy(key).orderBy("tick_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_tick.withColumn("pv", F.sum("pane_pv").over(upto))
