"""Event-time lateness without a global sort.

The watermark in force when a message arrives is the largest event time of
the valid messages that arrived before it, minus ``lag``.  A valid message is
late when that watermark has reached its window's end minus 1 ms.

Deciding lateness needs no running maximum.  A message ``m`` of window ``W``
is late exactly when some valid message ``v`` arrived before it with
``ts(v) - lag + 1 ms >= end(W)``, that is, when ``ts(v) - lag + 1 ms`` falls
in a window after ``W``.  So it is enough to know, for every window ``W``,
the earliest arrival among valid messages whose shifted time lies in a later
window: the moment ``W`` closed.  The earliest instant per window is one hash
aggregate (map-side combined, a few rows per window and task); only the few
messages of such an instant are then compared by partition and offset.  A suffix
minimum over the small per-window table and a join back finish the job, so the
hottest window costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, MICROS_PER_MILLI, duration_micros
from pvstream.operators.windows import DAY, Tumbling


def arrival(order: Sequence[str]) -> Column:
    """The arrival position of a row: a struct of the ordering columns, compared field by field."""
    return F.struct(*[F.col(c) for c in order])


def _reach_start(window: Tumbling, lag_us: int) -> Column:
    """The window into which a valid event pushes the watermark's closing point."""
    return window.start_of(F.unix_micros(F.col("ts")) - F.lit(lag_us) + F.lit(MICROS_PER_MILLI))


def _small(table: DataFrame, window: Tumbling) -> DataFrame:
    """A table with a few rows per window, broadcast where its size is bounded.

    Years 1 to 9999 hold fewer than four million windows of a day or more.
    """
    return F.broadcast(table) if window.size_us >= DAY.size_us else table


def watermark_pushes(valid: DataFrame, order: Sequence[str], window: Tumbling = DAY, lags: Sequence[str] = (DEFAULTS.lag,)) -> DataFrame:
    """Into which windows the events of each window push the watermark under each lag: a few rows per window.

    Returns ``(_own, _r0, _r1, ..., _t, ts)`` with the first instant of arrival and the latest event time.
    """
    own = window.start_of(F.unix_micros(F.col("ts"))).alias("_own")
    reaches = [_reach_start(window, duration_micros(lag)).alias(f"_r{i}") for i, lag in enumerate(lags)]
    return valid.groupBy(own, *reaches).agg(F.min(F.col(order[0])).alias("_t"), F.max("ts").alias("ts"))


def window_close_arrivals(
    valid: DataFrame,
    order: Sequence[str],
    window: Tumbling = DAY,
    lags: Sequence[str] = (DEFAULTS.lag,),
    *,
    wcol: str = "wstart_us",
    at_instants: Callable[[DataFrame], DataFrame] | None = None,
    pushed: DataFrame | None = None,
) -> DataFrame:
    """Per window, the arrival of the first valid message that closed it under each lag.

    Returns ``(wcol, _close0, _close1, ...)`` with one row per window that holds a
    valid event or receives a pushed watermark; a ``_close`` is null for windows
    still open at the end of the input.  ``at_instants`` may name a cheaper way to
    read the valid events of some instants, given as a table of ``order[0]``, and
    ``pushed`` what ``watermark_pushes`` already found.
    """
    pos = arrival(order)
    reaches = [_reach_start(window, duration_micros(lag)) for lag in lags]
    pushed = watermark_pushes(valid, order, window, lags) if pushed is None else pushed
    earliest = (
        pushed.select(F.explode(F.array(*[F.struct(F.lit(i).alias("lag"), F.col(f"_r{i}").alias("w"), "_t") for i in range(len(lags))])).alias("m"))
        .groupBy("m.lag", "m.w")
        .agg(F.min("m._t").alias("_t"))
    )
    # The messages that arrived at such an instant, of which the first one counts.
    instants = _small(earliest.select(F.col("_t").alias(order[0])).distinct(), window)
    at_once = at_instants(instants) if at_instants else valid.join(instants, order[0], "left_semi")
    closers = at_once.select(F.explode(F.array(*[F.struct(F.lit(i).alias("lag"), r.alias("w"), pos.alias("a")) for i, r in enumerate(reaches)])).alias("m"))
    # The filter holds for every row; with it this branch reuses the aggregate above.
    own = pushed.where("_t IS NOT NULL").select(F.lit(None).alias("lag"), F.col("_own").alias("w"), F.lit(None).alias("a"))
    firsts = (
        closers.select("m.*")
        .unionAll(own)
        .groupBy("w")
        .agg(*[F.min(F.when(F.col("lag") == i, F.col("a"))).alias(f"_first{i}") for i in range(len(lags))])
    )
    # One row per window: a single ordered partition over this table is small by construction.
    later = Window.orderBy(F.col("w").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return firsts.select(F.col("w").alias(wcol), *[F.min(f"_first{i}").over(later).alias(f"_close{i}") for i in range(len(lags))])


def flag_late(
    valid: DataFrame,
    order: Sequence[str],
    window: Tumbling = DAY,
    lag: str = DEFAULTS.lag,
    *,
    wcol: str = "wstart_us",
    at_instants: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``late`` to valid events that already carry their window start ``wcol``."""
    return flag_after_close(valid, window_close_arrivals(valid, order, window, (lag,), wcol=wcol, at_instants=at_instants), order, window, wcol=wcol)


def flag_after_close(valid: DataFrame, closes: DataFrame, order: Sequence[str], window: Tumbling = DAY, *, wcol: str = "wstart_us") -> DataFrame:
    """Add ``late`` to valid events, given what ``window_close_arrivals`` found for one lag."""
    late = F.coalesce(F.col("_close0") < arrival(order), F.lit(False))
    return valid.join(_small(closes, window), on=wcol, how="left").withColumn("late", late).drop("_close0")


def late_counts_by_lag(
    valid: DataFrame,
    order: Sequence[str],
    lags_seconds: Sequence[int],
    window: Tumbling = DAY,
    *,
    wcol: str = "wstart_us",
    at_instants: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per lag and window, the accepted and late counts, with one join of the events.

    Returns ``(lag_seconds, wcol, accepted_pv, late_pv)``.  Each event is joined
    once with its window's closing arrivals and judged under all lags together.
    """
    lags, pos = [int(s) for s in lags_seconds], arrival(order)
    texts = [f"{lag} seconds" for lag in lags]
    closes = _small(window_close_arrivals(valid, order, window, texts, wcol=wcol, at_instants=at_instants), window)
    judged = valid.select(wcol, *order).join(closes, on=wcol, how="left")
    flags = [F.coalesce(F.col(f"_close{i}") < pos, F.lit(False)) for i in range(len(lags))]
    counted = judged.groupBy(wcol).agg(
        *[F.count_if(~flag).alias(f"_a{i}") for i, flag in enumerate(flags)],
        *[F.count_if(flag).alias(f"_l{i}") for i, flag in enumerate(flags)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(lag).cast("long").alias("lag_seconds"),
                F.col(f"_a{i}").alias("accepted_pv"),
                F.col(f"_l{i}").alias("late_pv"),
            )
            for i, lag in enumerate(lags)
        ]
    )
    return counted.select(wcol, F.explode(rows).alias("r")).select("r.lag_seconds", wcol, "r.accepted_pv", "r.late_pv")
