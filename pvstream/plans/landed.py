"""Reports on landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.operators.decode import decode_events
from pvstream.session import checkpoint_root
from pvstream.sources.files import landed_lines


def _copies_of(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``(file_path, original_path)`` for files with equal numbered lines, ``lines(file_path, line_no, text)`` and ``files`` with fingerprints.

    Files with one fingerprint are compared in full with the first of them.  Should one
    differ all the same, the differing files are compared among themselves in turn.
    """
    checkpoint_root(lines.sparkSession)
    same, found = ["lines", "print1", "print2"], None
    left = files
    while True:
        first = left.groupBy(*same).agg(F.min(F.struct("file_mtime", "file_path"))["file_path"].alias("original_path"))
        pairs = left.join(first, same).where("file_path != original_path").select("file_path", "original_path", *same)
        texts = lines.select(F.col("file_path").alias("original_path"), "line_no", F.col("text").alias("_text"))
        equal = F.count_if(F.col("text").eqNullSafe(F.col("_text")))
        compared = (
            pairs.join(lines, "file_path")
            .join(texts, ["original_path", "line_no"], "left")
            .groupBy("file_path", "original_path", "lines")
            .agg(equal.alias("_equal"))
            .checkpoint()
        )
        copies = compared.where("_equal = lines").select("file_path", "original_path", "lines")
        found = copies if found is None else found.unionAll(copies)
        differing = compared.where("_equal < lines")
        if differing.isEmpty():
            return found
        left = left.join(differing.select("file_path"), "file_path", "left_semi").checkpoint()


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Landed files that repeat an earlier file's content under another name.

    Two files are copies when their numbered lines are equal to the byte.  The
    original is the one that landed first, or on a tie has the smallest path.
    Returns one row per other copy with ``lines`` and ``pv``, the page views that it
    would count twice.  Each file is reduced to a fingerprint of sums, which tasks combine before the
    shuffle; only files whose fingerprints agree are compared line by line.
    """
    distinct = lines.groupBy("file_path", "line_no").agg(F.min("file_mtime").alias("file_mtime"), F.first("value").alias("text"))
    prints = [F.sum(F.xxhash64(F.lit(seed), "line_no", F.coalesce("text", F.lit("\0null"))).cast("decimal(20,0)")) for seed in (1, 2)]
    files = distinct.groupBy("file_path").agg(
        F.min("file_mtime").alias("file_mtime"), F.count(F.lit(1)).alias("lines"), prints[0].alias("print1"), prints[1].alias("print2")
    )
    checkpoint_root(lines.sparkSession)
    copies = _copies_of(distinct, files.checkpoint())
    theirs = lines.join(copies.select("file_path"), "file_path", "left_semi")
    views = decode_events(landed_lines(theirs)).groupBy("file_path").agg(F.count("ts").alias("pv"))
    return copies.join(views, "file_path").select("file_path", "original_path", "lines", "pv")


# Reference SQL (DuckDB); validity is judged as for the topic.
DUPLICATE_FILES_SQL = r"""
WITH l AS (SELECT file_path, line_no, min(file_mtime) AS file_mtime, any_value(value) AS value FROM pv_file_lines GROUP BY ALL),
e AS (SELECT *, regexp_replace(regexp_replace(value, '^\x{FEFF}', ''), '\r$', '') AS clean FROM l),
t AS (SELECT *, CASE WHEN json_valid(clean) AND json_type(clean) = 'OBJECT' THEN json_extract_string(clean, '$.event_time') END AS et FROM e),
f AS (SELECT file_path, min(file_mtime) AS landed_at, count(*) AS lines, list({'n': line_no, 'v': value} ORDER BY line_no) AS body,
        count(CASE WHEN regexp_full_match(et, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                   THEN try_strptime(et, '%Y-%m-%d %H:%M:%S.%g') END) AS pv FROM t GROUP BY 1),
o AS (SELECT *, first_value(file_path) OVER (PARTITION BY body ORDER BY landed_at, file_path) AS original_path FROM f)
SELECT file_path, original_path, lines, pv FROM o WHERE file_path != original_path
"""
