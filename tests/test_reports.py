"""Approximate reports against exact answers, the forecast, and the store, offset and sink rules."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from pvstream import jobs
from pvstream.plans.events import daily_revisions, replay_ranges
from pvstream.plans.forecast import forecast_daily
from pvstream.plans.kvstore import reconcile
from pvstream.plans.offsets import consumer_lag, resume_positions
from pvstream.sinks.options import validate_sink_options
from tests.conftest import data_dir
from tests.rows import UTC, messages, payload


def test_approx_sessions_within_five_percent(spark):
    folder = data_dir("sf0.01")
    est = {r["window_start"]: r for r in jobs.approx_daily_sessions(spark, folder).collect()}
    exact = {r["window_start"]: r for r in jobs.window_aggregate(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for key, row in exact.items():
        assert est[key]["pv"] == row["pv"]
        assert abs(est[key]["sessions_est"] - row["sessions"]) <= 0.05 * row["sessions"]


def test_delay_quantiles_have_bounded_rank_error(spark):
    folder = data_dir("sf0.01")
    from pvstream.plans.events import _delays
    from pvstream.sources.tables import read_table

    delays = _delays(read_table(spark, folder, "pv_messages")).toPandas()
    got = {r["window_start"]: r for r in jobs.approx_arrival_delay_quantiles(spark, folder).collect()}
    from pvstream.operators.windows import window_label

    labels = spark.createDataFrame([(int(w),) for w in delays["wstart_us"].unique()], "w BIGINT")
    names = {r["w"]: r["l"] for r in labels.select("w", window_label(F.col("w")).alias("l")).collect()}
    for wstart, group in delays.groupby("wstart_us"):
        values = np.sort(group["delay_ms"].to_numpy())
        n = len(values)
        row = got[names[wstart]]
        assert row["n"] == n
        assert row["p50"] <= row["p95"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            value = row[col]
            assert value in set(values.tolist())
            lo = values[max(0, int(np.ceil((q - 0.01) * n)) - 1)]
            hi = values[min(n - 1, int(np.ceil((q + 0.01) * n)) - 1)]
            assert lo <= value <= hi


def test_forecast_recovers_trend_and_weekday_effect(spark):
    # A made-up series: a rising trend, a weekday pattern and one sales-day spike.
    start = dt.datetime(2026, 9, 30, 16, tzinfo=dt.timezone.utc)
    day_us = 86_400_000_000
    first_us = int(start.timestamp() * 1_000_000)
    weekday = [0, 20, 40, 10, -30, -60, 20]
    rows = []
    for k in range(63):
        pv = 1000 + 5 * k + weekday[(first_us // day_us + k) % 7]
        if k == 41:
            pv *= 10
        rows.append((first_us + k * day_us, pv))
    history = spark.createDataFrame(rows[:56], "wstart_us BIGINT, pv BIGINT")
    held_out = dict(rows[56:])
    forecast = forecast_daily(history, horizon=7).collect()
    assert len(forecast) == 7
    labels = spark.createDataFrame([(w,) for w in held_out], "w BIGINT")
    from pvstream.operators.windows import window_label

    truth = {r["l"]: held_out[r["w"]] for r in labels.select("w", window_label(F.col("w")).alias("l")).collect()}
    errors = [abs(r["pv_forecast"] - truth[r["window_start"]]) / truth[r["window_start"]] for r in forecast]
    assert max(errors) < 0.02
    assert all(r["pv_low"] <= r["pv_forecast"] <= r["pv_high"] for r in forecast)


def test_sink_option_rules(spark):
    # Declarations made up for the test.
    opt = "array<struct<key:string,value:string>>"
    sinks = spark.createDataFrame(
        [
            ("ok", "append-table", [("path", "/x")]),
            ("bare", "append-table", []),
            ("fs", "filesystem", [("path", "/x")]),
            ("upper", "append-table", [("PATH", "/x")]),
            ("twice", "append-table", [("path", "/a"), ("path", "/b")]),
            ("nullpath", "append-table", [("path", None)]),
            ("extra", "append-table", [("path", "/x"), ("format", "csv")]),
            ("nullkey", "append-table", [(None, "/x")]),
        ],
        f"sink_name string, connector string, options {opt}",
    )
    got = {r["sink_name"]: (r["valid"], r["reason"], r["path"]) for r in validate_sink_options(sinks).collect()}
    assert got == {
        "ok": (True, None, "/x"),
        "bare": (True, None, None),
        "fs": (False, "other_connector", None),
        "upper": (False, "unknown_option", None),
        "twice": (False, "duplicate_option", None),
        "nullpath": (False, "null_value", None),
        "extra": (False, "unknown_option", None),
        "nullkey": (False, "unknown_option", None),
    }


def test_store_reconcile_statuses(spark):
    store = spark.createDataFrame(
        [("d1", "10"), ("d2", " 10 "), ("d3", "11"), ("d4", "99999999999999999999"), ("x", "1"), ("d5", "-0")],
        "key string, value string",
    )
    expected = spark.createDataFrame([("d1", 10), ("d2", 10), ("d3", 12), ("d4", 1), ("d6", 4), ("d5", 0)], "key string, expected bigint")
    got = {r["key"]: r["status"] for r in reconcile(store, expected).collect()}
    assert got == {"d1": "match", "d2": "unparseable", "d3": "differs", "d4": "unparseable", "x": "extra", "d6": "missing", "d5": "match"}


def test_offsets_lag_and_resume(spark):
    ts = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([(p, o) for p in (0, 1) for o in range(100, 110)], "partition int, offset bigint")
    commits = spark.createDataFrame(
        [
            ("g", "pv", 0, 105, ts),
            ("g", "pv", 0, 103, ts + dt.timedelta(hours=1)),
            ("g", "pv", 0, 108, ts + dt.timedelta(hours=1)),
            ("g", "pv", 1, 5, ts),
            ("h", "pv", 0, 110, ts),
        ],
        "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp",
    )
    lag = {(r["group_id"], r["partition"]): (r["committed_offset"], r["lag"], r["status"]) for r in consumer_lag(commits, msgs).collect()}
    assert lag == {
        ("g", 0): (108, 2, "ok"),
        ("g", 1): (5, 10, "out_of_range"),
        ("h", 0): (110, 0, "ok"),
        ("h", 1): (None, 10, "no_commit"),
    }
    starts = {r["partition"]: r["start_offset"] for r in resume_positions(commits, msgs, "g").collect()}
    assert starts == {0: 108, 1: 100}
    from pvstream.plans.offsets import kafka_starting_offsets

    assert kafka_starting_offsets(resume_positions(commits, msgs, "g")) == '{"pv": {"0": 108, "1": 100}}'


def test_revisions_and_replay_ranges(spark):
    """Arrivals are 12 hours apart from 2020-12-24 08:00 in +08:00; the third message is bad."""
    times = ["2020-12-24 08:00:00.000", "2020-12-24 19:00:00.000", None, "2020-12-24 23:00:00.000", "2020-12-26 01:00:00.000"]
    topic = messages(spark, [payload(t) for t in times], start=dt.datetime(2020, 12, 24, tzinfo=UTC), step_seconds=43_200)
    first, last = "2020-12-24 00:00:00", "2020-12-26 00:00:00"
    assert sorted(map(tuple, daily_revisions(topic).collect())) == [
        (first, "2020-12-24", 2, 2),
        (first, "2020-12-25", 1, 3),
        (last, "2020-12-26", 1, 1),
    ]
    assert sorted(map(tuple, replay_ranges(topic).collect())) == [(first, "pv", 0, 0, 3, 3), (last, "pv", 0, 4, 4, 1)]
