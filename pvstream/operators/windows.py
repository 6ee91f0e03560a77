"""Tumbling event-time windows.

Window starts are ``1970-01-01 00:00:00 UTC + shift + k * size``.  A window is
identified by its start in epoch microseconds, computed with exact integer
arithmetic, and labelled with its start as local text.  With the defaults the
windows are the calendar days of zone +08:00.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, duration_micros
from pvstream.functions.timefmt import LABEL_PATTERN, local_text


@dataclass(frozen=True)
class Tumbling:
    """A tumbling window: ``size`` and ``shift`` as durations."""

    size: str = DEFAULTS.size
    shift: str = DEFAULTS.shift

    @property
    def size_us(self) -> int:
        value = duration_micros(self.size)
        if value <= 0:
            raise ValueError(f"window size must be positive: {self.size!r}")
        return value

    @property
    def shift_us(self) -> int:
        return duration_micros(self.shift)

    def start_of(self, micros: Column) -> Column:
        """The start, in epoch micros, of the window holding the instant ``micros``."""
        size, shift = self.size_us, self.shift_us
        return micros - F.pmod(micros - F.lit(shift), F.lit(size))

    def end_of(self, start_us: Column) -> Column:
        return start_us + F.lit(self.size_us)


DAY = Tumbling()
HOUR = Tumbling(size="1 hour", shift="0 hours")


def assign_window(events: DataFrame, window: Tumbling = DAY, *, ts: str = "ts", out: str = "wstart_us") -> DataFrame:
    """Add ``out``: the start of the window holding ``ts``, in epoch microseconds."""
    return events.withColumn(out, window.start_of(F.unix_micros(F.col(ts))))


def window_label(start_us: Column, zone: str = DEFAULTS.zone, pattern: str = LABEL_PATTERN) -> Column:
    """A window's label: its start as ``yyyy-MM-dd HH:mm:ss`` in ``zone``."""
    return local_text(start_us, zone, pattern)



def aggregate_windows(
    events: DataFrame,
    *aggregates: Column,
    keys: tuple[str, ...] = (),
    window: Tumbling = DAY,
    zone: str = DEFAULTS.zone,
    ts: str = "ts",
) -> DataFrame:
    """Apply caller-supplied aggregates to each (keys, window) group.

    With no aggregates the window's event count is returned as ``pv``.  Any
    built-in or grouped-aggregate pandas UDF can be passed; partial
    aggregation happens before the shuffle for the built-ins.  Returns
    ``(*keys, window_start, *aggregates)`` with ``window_start`` the label.
    """
    exprs = aggregates or (F.count(F.lit(1)).alias("pv"),)
    grouped = assign_window(events, window, ts=ts).groupBy(*keys, "wstart_us").agg(*exprs)
    names = [c for c in grouped.columns if c not in (*keys, "wstart_us")]
    return grouped.select(*keys, window_label(F.col("wstart_us"), zone).alias("window_start"), *names)
