"""Landed JSON-lines files: line numbers, cleaning and the file-stream replay."""

from __future__ import annotations

import os
from datetime import datetime

from pvstream.config import FILE_KEY, FILE_ORDER
from pvstream.sources.files import LINE_SCHEMA, landed_lines, read_landed_file_stream, read_landed_files, read_line_table_stream
from pvstream.streaming.aggregates import counted
from pvstream.streaming.jobs import distinct_lines, daily_totals_stream, land_raw_stream, replay_lines
from pvstream.streaming.processor import StreamOutputs
from tests.rows import payload


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    os.utime(path, (mtime, mtime))


def test_lines_are_numbered_and_cleaned(spark, scratch):
    # Made-up landed files with a byte-order mark, CRLF endings, blank lines and no final newline.
    first = "\ufeff" + payload("2020-12-24 10:00:00.000") + "\r\n\n" + payload("2020-12-24 11:00:00.000") + "\r\n"
    second = payload("2020-12-24 12:00:00.000") + "\n   \n" + payload("2020-12-24 13:00:00.000")
    _write(scratch, "dt=2020-12-24/a.jsonl", first, 1_000_000)
    _write(scratch, "dt=2020-12-24/b.jsonl", second, 1_000_010)
    _write(scratch, "dt=2020-12-24/b.jsonl-copy", second, 1_000_020)
    rows = sorted((r["file_path"], r["line_no"], r["value"]) for r in landed_lines(read_landed_files(spark, scratch)).collect())
    assert rows == [
        ("dt=2020-12-24/a.jsonl", 1, payload("2020-12-24 10:00:00.000")),
        ("dt=2020-12-24/a.jsonl", 2, ""),
        ("dt=2020-12-24/a.jsonl", 3, payload("2020-12-24 11:00:00.000")),
        ("dt=2020-12-24/b.jsonl", 1, payload("2020-12-24 12:00:00.000")),
        ("dt=2020-12-24/b.jsonl", 2, "   "),
        ("dt=2020-12-24/b.jsonl", 3, payload("2020-12-24 13:00:00.000")),
        ("dt=2020-12-24/b.jsonl-copy", 1, payload("2020-12-24 12:00:00.000")),
        ("dt=2020-12-24/b.jsonl-copy", 2, "   "),
        ("dt=2020-12-24/b.jsonl-copy", 3, payload("2020-12-24 13:00:00.000")),
    ]
    # The copy counts again: 6 valid lines in one day, fired at 2, 4 and 6.
    fired = replay_lines(spark, read_landed_file_stream(spark, scratch, max_files_per_trigger=1), scratch + "-job")
    assert sorted(r["pv"] for r in fired.collect()) == [2, 4, 6]


def test_file_stream_reads_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write(landing, "a.jsonl", payload("2020-12-24 10:00:00.000") + "\n", 1_000_000)
    folder = os.path.join(scratch, "job")

    def run():
        lines = read_landed_file_stream(spark, landing, max_files_per_trigger=1)
        return daily_totals_stream(
            spark, lines, folder, StreamOutputs(firings=True, live={"pv": counted()}), order=FILE_ORDER, ident=FILE_KEY, columns=LINE_SCHEMA
        )

    first = run()
    assert [(r["window_start"], r["pv"]) for r in first.live().collect()] == [("2020-12-24 00:00:00", 1)]
    _write(landing, "b.jsonl", payload("2020-12-24 11:00:00.000") + "\n", 1_000_010)
    second = run()
    assert [(r["window_start"], r["pv"]) for r in second.live().collect()] == [("2020-12-24 00:00:00", 2)]
    assert [(r["window_start"], r["pv"]) for r in second.result("firings").collect()] == [("2020-12-24 00:00:00", 2)]


def test_line_table_is_streamed_without_its_files(spark, scratch):
    # Made-up lines: one is listed twice at once, one again in a later part of the table.
    at = datetime(2020, 12, 24, 12, 0, 0, 123456)
    lines = [("a.jsonl", at, k, payload(f"2020-12-24 1{k}:00:00.000") + "\r") for k in (1, 2, 3)]
    table = os.path.join(scratch, "lines")

    def ingest():
        source = read_line_table_stream(spark, table, max_files_per_trigger=1)
        return land_raw_stream(distinct_lines(source), os.path.join(scratch, "raw"), os.path.join(scratch, "checkpoint"))

    spark.createDataFrame([lines[0], lines[0], lines[1]], LINE_SCHEMA).coalesce(1).write.parquet(table)
    assert ingest().count() == 2
    spark.createDataFrame([lines[1], lines[2]], LINE_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    assert sorted(map(tuple, ingest().collect())) == [(path, time, k, value[:-1]) for path, time, k, value in lines]
    # The line that comes again in a later micro-batch counts once.
    for most in (1, 10):
        source = read_line_table_stream(spark, table, max_files_per_trigger=most)
        assert [r["pv"] for r in replay_lines(spark, source, os.path.join(scratch, f"job-{most}")).collect()] == [2]
