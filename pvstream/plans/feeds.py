"""Totals across both feeds: the topic and the landed JSON-lines files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS
from pvstream.operators.decode import decode_events, valid_events
from pvstream.operators.windows import DAY, assign_window, window_label
from pvstream.sources.files import landed_lines


def _daily_counts(rows: DataFrame, name: str) -> DataFrame:
    valid = assign_window(valid_events(decode_events(rows, zone=DEFAULTS.zone)), DAY)
    return valid.groupBy("wstart_us").agg(F.count(F.lit(1)).alias(name))


def combined_daily_totals(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Per +08:00 day: valid topic events, valid file lines and their sum.

    File lines are taken once per ``(file_path, line_no)`` and cleaned of one
    byte-order mark and one trailing carriage return before they are checked.
    """
    topic = _daily_counts(messages.select("value"), "topic_pv")
    files = _daily_counts(landed_lines(lines).select("value"), "file_pv")
    both = topic.join(files, on="wstart_us", how="full_outer")
    topic_pv = F.coalesce(F.col("topic_pv"), F.lit(0)).cast("long")
    file_pv = F.coalesce(F.col("file_pv"), F.lit(0)).cast("long")
    return both.select(
        window_label(F.col("wstart_us")).alias("window_start"),
        topic_pv.alias("topic_pv"),
        file_pv.alias("file_pv"),
        (topic_pv + file_pv).alias("pv"),
    )
