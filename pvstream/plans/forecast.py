"""Forecast of daily page-view totals.

The model is a robust trend plus a day-of-week effect, fitted on the daily
totals, which are one row per day however large the traffic:

1. Clip each day's total to ``median +/- 5 * MAD`` so that a sales-day spike
   does not tilt the trend.
2. Fit the trend by least squares on the clipped totals (``regr_slope`` and
   ``regr_intercept``).
3. Take the day-of-week effect as the median residual per weekday.
4. The band is ``+/- 1.96`` robust standard deviations of what remains.

All steps are Spark aggregates over the per-day table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS, duration_micros
from pvstream.operators.windows import window_label
from pvstream.session import checkpoint_root

_DAY_US = duration_micros("1 day")


def forecast_daily(daily: DataFrame, *, horizon: int = 7, zone: str = DEFAULTS.zone) -> DataFrame:
    """Forecast the ``horizon`` days after the last day of ``daily``.

    ``daily`` has ``wstart_us`` (day window start) and ``pv``.  Returns
    ``(window_start, pv_forecast, pv_low, pv_high)``, one row per coming day.
    Fitted values enter the per-row expressions as scalar subqueries.
    """
    # The per-day table is tiny; materialize it once so the fit does not recompute the totals.
    checkpoint_root(daily.sparkSession)
    days = daily.select("wstart_us", F.col("pv").cast("double").alias("y")).checkpoint(eager=True)
    first = days.agg(F.min("wstart_us")).scalar()
    indexed = days.select(
        "wstart_us",
        "y",
        ((F.col("wstart_us") - first) / _DAY_US).cast("double").alias("t"),
        F.pmod((F.col("wstart_us") / _DAY_US).cast("long"), F.lit(7)).alias("dow"),
    )
    med = indexed.agg(F.percentile("y", 0.5)).scalar()
    mad = indexed.agg(F.percentile(F.abs(F.col("y") - med), 0.5)).scalar()
    spread = F.greatest(mad, F.lit(1.0)) * 5
    clipped = indexed.withColumn("yc", F.least(F.greatest(F.col("y"), med - spread), med + spread))

    slope = F.coalesce(clipped.agg(F.regr_slope("yc", "t")).scalar(), F.lit(0.0))
    intercept = F.coalesce(clipped.agg(F.regr_intercept("yc", "t")).scalar(), F.lit(0.0))
    resid = clipped.withColumn("r", F.col("yc") - (intercept + slope * F.col("t")))
    season = resid.groupBy("dow").agg(F.percentile("r", 0.5).alias("s"))
    sigma = (
        resid.join(season, on="dow")
        .agg(F.percentile(F.abs(F.col("r") - F.col("s")), 0.5) * 1.4826)
        .scalar()
    )

    last = indexed.agg(F.max("wstart_us").alias("last_us"), F.max("t").alias("t_last"))
    future = last.select(
        "last_us", "t_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    ).select(
        (F.col("last_us") + F.col("k") * _DAY_US).alias("wstart_us"),
        (F.col("t_last") + F.col("k")).alias("t"),
    ).withColumn("dow", F.pmod((F.col("wstart_us") / _DAY_US).cast("long"), F.lit(7)))
    ahead = future.join(season, on="dow", how="left")
    point = F.greatest(intercept + slope * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0)), F.lit(0.0))
    band = F.coalesce(sigma, F.lit(0.0)) * 1.96
    return ahead.select(
        window_label(F.col("wstart_us"), zone).alias("window_start"),
        point.alias("pv_forecast"),
        F.greatest(point - band, F.lit(0.0)).alias("pv_low"),
        (point + band).alias("pv_high"),
    )
