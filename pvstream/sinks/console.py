"""Console output: each result printed as one ``(label,count)`` line."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tuple_lines(df: DataFrame, label: str = "window_start", count: str = "pv") -> DataFrame:
    """Format each row as ``(label,count)``, for example ``(2026-11-11 00:00:00,2)``."""
    return df.select(F.format_string("(%s,%d)", F.col(label), F.col(count)).alias("line"))


def print_lines(lines: DataFrame, out: Callable[[], TextIO] | None = None) -> None:
    """Print a column of lines on the executors that hold them, each to the stream that ``out()`` gives there.

    By default they go to the executors' standard output, which a cluster keeps with
    its logs, so no line passes through the driver.
    """

    def write(rows) -> None:
        stream = out() if out else sys.stdout
        stream.writelines(row[0] + "\n" for row in rows)
        stream.flush()

    lines.foreachPartition(write)
