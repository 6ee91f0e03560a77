"""Hours with unusually few or many page views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS
from pvstream.operators.windows import window_label

#: How far from its usual total an hour may lie, in robust standard deviations.
LIMIT = 5.0
_HOUR_US = 3_600_000_000


def hourly_anomalies(hours: DataFrame, *, limit: float = LIMIT, zone: str = DEFAULTS.zone) -> DataFrame:
    """Flag hours far from the usual total of their hour of the week.

    ``hours(wstart_us, pv)`` holds hours with page views; every silent hour between the
    first and the last is added with 0, so an outage is found even if nothing arrived.
    ``usual_pv`` is the median over all weeks.  The spread is 1.4826 times the median distance
    from it, which a few odd weeks don't move, but at least the square root of the
    median, as counts vary by chance, and at least 1.  Returns ``window_start``, ``pv``, ``usual_pv``,
    ``score`` (spreads above or below) and ``kind``: ``silent``, ``low`` or ``high``.
    """
    span = hours.agg(F.min("wstart_us").alias("a"), F.max("wstart_us").alias("b")).where("a IS NOT NULL")
    every = span.select(F.explode(F.sequence("a", "b", F.lit(_HOUR_US))).alias("wstart_us"))
    series = every.join(hours, "wstart_us", "left").select("wstart_us", F.coalesce("pv", F.lit(0)).alias("pv"))
    # A week has a whole number of hours, so equal remainders are the same hour of the week in any zone.
    series = series.withColumn("slot", F.pmod(F.col("wstart_us"), F.lit(168 * _HOUR_US)))
    usual = series.groupBy("slot").agg(F.median("pv").alias("usual_pv"))
    placed = series.join(usual, "slot")
    spread = placed.groupBy("slot").agg(F.median(F.abs(F.col("pv") - F.col("usual_pv"))).alias("_distance"))
    scale = F.greatest(1.4826 * F.col("_distance"), F.sqrt("usual_pv"), F.lit(1.0))
    scored = placed.join(spread, "slot").withColumn("score", (F.col("pv") - F.col("usual_pv")) / scale)
    kind = F.when(F.col("score") > 0, "high").when(F.col("pv") == 0, "silent").otherwise("low")
    return scored.where(F.abs("score") > limit).select(
        window_label(F.col("wstart_us"), zone).alias("window_start"), "pv", "usual_pv", "score", kind.alias("kind")
    )
