"""JSON-lines files landed by the second feed.

A landed file becomes one row per line: ``file_path``, ``file_mtime``,
``line_no`` (from 1) and ``value``, the line without its newline.  Files are
read whole so that line numbers are exact; a landed batch file is small, and
each file is read by one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.functions.payload import strip_line

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("file_mtime", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def _relative_path(path: F.Column, root: str) -> F.Column:
    """A file's path below the landing folder ``root``, whatever URI scheme the source reports."""
    bare = root.rstrip("/")
    if bare.startswith("file:"):
        bare = bare[len("file:"):]
    pattern = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?/*" + re.escape(bare.lstrip("/")) + r"/(.*)$"
    return F.regexp_extract(path, pattern, 1)


def _split_lines(files: DataFrame, relative_to: str | None = None) -> DataFrame:
    """One row per line of each whole file read with ``wholetext``."""
    text = F.col("value")
    # A final newline ends the last line rather than starting an empty one.
    body = F.when(text.endswith("\n"), F.expr("substring(value, 1, char_length(value) - 1)")).otherwise(text)
    path = F.col("_metadata.file_path")
    lines = files.select(
        (path if relative_to is None else _relative_path(path, relative_to)).alias("file_path"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(F.when(F.char_length(text) > 0, F.split(body, "\n", -1))).alias("pos", "value"),
    )
    return lines.select(
        "file_path", "file_mtime", (F.col("pos") + 1).cast("long").alias("line_no"), "value"
    )


def read_landed_file_stream(
    spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None, relative_paths: bool = True
) -> DataFrame:
    """Stream landed JSON-lines files (in any sub-folder) as lines, oldest modification time first.

    The file source's own log records each file once, so a restarted query
    does not read a file twice.  ``file_path`` is relative to ``folder``
    unless ``relative_paths`` is false.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _split_lines(reader.load(folder), folder if relative_paths else None)


def read_line_table_stream(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed lines that are already rows of a Parquet table with ``LINE_SCHEMA``.

    Spark splits the table between tasks, so a landed file may be of any length.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of landed JSON-lines files, one row per line, paths relative to ``folder``."""
    files = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    return _split_lines(files.load(folder), folder)


def landed_lines(lines: DataFrame) -> DataFrame:
    """Distinct file lines with one byte-order mark and one trailing CR removed.

    A line listed twice under the same ``(file_path, line_no)`` is one line; a
    file landed again under another path keeps its own lines.
    """
    return lines.dropDuplicates(["file_path", "line_no"]).withColumn("value", strip_line(F.col("value")))
