"""Backlog history, repeated files and anomalous hours on hand-written rows."""

from __future__ import annotations

import datetime as dt

from pvstream.plans.anomalies import hourly_anomalies
from pvstream.plans.landed import duplicate_files
from pvstream.plans.offsets import backlog_history
from pvstream.sources.files import LINE_SCHEMA
from tests.rows import UTC, payload

NOON = dt.datetime(2020, 12, 24, 12, tzinfo=UTC)


def _at(seconds):
    return NOON + dt.timedelta(seconds=seconds)


def test_backlog_with_ties_expired_offsets_and_empty_partitions(spark):
    messages = spark.createDataFrame([("pv", p, o, _at(s)) for p, o, s in ((0, 10, 0), (0, 11, 5), (0, 12, 5), (0, 13, 9), (1, 3, 100))], "topic string, partition int, offset long, timestamp timestamp")
    cases = [  # partition, committed offset, seconds, log end, backlog, behind in ms
        (0, 10, 5, 13, 3, 5000), (0, 11, 5, 13, 2, 0), (0, 4, 9.5, 14, 4, 9500), (0, 14, 20, 14, 0, 0), (0, 99, 20, 14, 0, 0),
        (0, 10, -1, None, 0, 0), (0, 13, 6, 13, 0, 0), (1, 3, 50, None, 0, 0), (2, 7, 5, None, 0, 0),
    ]
    rows = [("g", "pv", p, o, _at(s), note) for p, o, s, *_ in cases for note in ("", None)]
    commits = spark.createDataFrame(rows, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string")
    expected = sorted((p, o, s * 1000, end or -1, n, ms) for p, o, s, end, n, ms in cases)
    for blocks in (1, 5):
        found = backlog_history(commits, messages, blocks=blocks).selectExpr(
            "partition", "committed_offset", f"CAST(unix_millis(committed_at) - {int(NOON.timestamp() * 1000)} AS INT)", "coalesce(log_end, -1)", "backlog", "behind_ms"
        )
        assert sorted(map(tuple, found.collect())) == expected


def test_repeated_files(spark):
    """Made-up files: copies, the same lines in another order, an overlap, a row listed twice and a differing carriage return."""
    one, two = payload("2020-12-24 10:00:00.000"), payload("2020-12-24 11:00:00.000")
    files = {"b": (5, [one, two]), "a": (9, [one, two]), "c": (9, [one, two]), "order": (1, [two, one]), "part": (1, [one]), "cr": (1, [one, two + "\r"]), "x": (2, [""]), "y": (2, [""])}
    rows = [(path, _at(s), k, value) for path, (s, values) in files.items() for k, value in enumerate(values, 1)]
    found = duplicate_files(spark.createDataFrame(rows + rows[:3], LINE_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("a", "b", 2, 2), ("c", "b", 2, 2), ("y", "x", 1, 0)]


def test_planted_outages_and_spikes_are_flagged(spark):
    """Made-up hours with a daily and weekly rhythm; one silent, one weak and one crowded hour are planted."""
    hour = 3_600_000_000
    pv = {h: 100 + 80 * (h % 24 > 7) + 60 * (h // 24 % 7 > 4) + h * 7919 % 11 for h in range(24 * 56)}
    del pv[500]
    pv |= {700: 20, 900: 900}
    hours = spark.createDataFrame([(h * hour, n) for h, n in pv.items()], "wstart_us long, pv long")
    found = {r["kind"]: (r["window_start"], r["pv"]) for r in hourly_anomalies(hours, zone="+00:00").collect()}
    label = lambda h: (dt.datetime(1970, 1, 1) + dt.timedelta(hours=h)).strftime("%Y-%m-%d %H:%M:%S")
    assert found == {"silent": (label(500), 0), "low": (label(700), 20), "high": (label(900), 900)}
    assert hourly_anomalies(hours.where("false")).count() == 0
