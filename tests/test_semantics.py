"""Golden cases for decoding, windows, lateness, triggers and time conversions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pvstream.functions.timefmt import format_epoch_millis, format_epoch_text
from pvstream.operators.decode import decode_events
from pvstream.plans import events as E
from tests.rows import messages, payload


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_day_boundaries_and_odd_counts(spark):
    times = [
        "2020-12-24 00:00:00.000",
        "2020-12-24 07:59:59.999",
        "2020-12-24 08:00:00.000",
        "2020-12-24 09:37:53.371",
        "2020-12-24 23:59:59.999",
        "2020-12-25 00:00:00.000",
        "2020-12-25 00:00:00.100",
        "2020-12-26 12:00:00.000",
    ]
    msgs = messages(spark, [payload(t) for t in times])
    assert _pairs(E.daily_totals(msgs), "window_start", "pv") == [
        ("2020-12-24 00:00:00", 5),
        ("2020-12-25 00:00:00", 2),
        ("2020-12-26 00:00:00", 1),
    ]
    assert _pairs(E.count_triggered(msgs), "window_start", "pv") == [
        ("2020-12-24 00:00:00", 2),
        ("2020-12-24 00:00:00", 4),
        ("2020-12-25 00:00:00", 2),
    ]
    panes = E.evicted_panes(msgs, blocks=3)
    assert _pairs(panes, "window_start", "pv", "pane_pv", "first_offset", "last_offset") == [
        ("2020-12-24 00:00:00", 2, 2, 0, 1),
        ("2020-12-24 00:00:00", 4, 2, 2, 3),
        ("2020-12-25 00:00:00", 2, 2, 5, 6),
    ]
    exact = {r["window_start"]: r for r in E.emitted_vs_exact(msgs).collect()}
    assert exact["2020-12-24 00:00:00"]["last_emitted_pv"] == 4
    assert exact["2020-12-24 00:00:00"]["unreported"] == 1
    assert exact["2020-12-26 00:00:00"]["last_emitted_pv"] is None


def test_out_of_order_and_late_events(spark):
    # Arrival order of the events; the last one's window has been closed by the 25th.
    times = [
        "2020-12-24 10:00:00.000",
        "2020-12-24 10:00:01.000",
        "2020-12-24 10:00:05.000",
        "2020-12-24 12:00:00.000",
        "2020-12-24 09:00:00.000",
        "2020-12-24 09:00:01.000",
        "2020-12-24 13:00:00.000",
        "2020-12-25 00:00:00.000",
        "2020-12-25 00:00:01.000",
        "2020-12-25 00:00:02.000",
        "2020-12-24 23:00:00.000",
    ]
    msgs = messages(spark, [payload(t) for t in times])
    assert _pairs(E.count_triggered(msgs), "window_start", "pv") == [
        ("2020-12-24 00:00:00", 2),
        ("2020-12-24 00:00:00", 4),
        ("2020-12-24 00:00:00", 6),
        ("2020-12-25 00:00:00", 2),
    ]
    late = E.late_rows(msgs, blocks=4).collect()
    assert [r["offset"] for r in late] == [10]
    assert late[0]["watermark"] == dt.datetime(2020, 12, 24, 16, 0, 2)
    accepted = {r["offset"] for r in E.accepted_rows(msgs).collect()}
    assert accepted == set(range(10))
    # A lag of one day keeps the straggler.
    assert E.late_rows(msgs, lag="1 day", blocks=4).count() == 0


def test_bad_record_reasons(spark):
    values = [
        "{bad",
        "",
        "   ",
        None,
        "[]",
        '"pv"',
        '{"session_id":"a"}',
        '{"event_time":null}',
        '{"event_time":"2020"}',
        '{"event_time":20201224}',
        '{"event_time":"2020-12-24 09:37:53:371"}',
        '{"event_time":"2020-12-24 09:37:53"}',
        '{"event_time":"2020-12-24 09:37:53.5"}',
        '{"event_time":"2020-12-24 09:37:53.371xyz"}',
        '{"event_time":"2020-12-32 00:00:00.000"}',
        '{"event_time":"2020-11-31 00:00:00.000"}',
        '{"event_time":" 2020-12-24 09:37:53.371"}',
        '{"event_time":"2020-12-24 09:37:53.371"}',
        '{"session_id":7,"event_time":"2020-12-24 09:37:53.371","z":{"k":[1]}}',
    ]
    msgs = messages(spark, values)
    reasons = {r["offset"]: r["reason"] for r in E.quarantined(msgs).collect()}
    expected = ["malformed_json"] * 6 + ["missing_event_time"] * 2 + ["short_event_time"] * 2
    expected += ["unparseable_event_time"] * 7
    assert [reasons.get(i) for i in range(len(values))] == expected + [None, None]
    decoded = {r["offset"]: r for r in E.decoded_fields(msgs).collect()}
    assert decoded[18]["session_id"] == "7"
    assert decoded[9]["event_time"] == "20201224"


def test_time_conversions(spark):
    msgs = messages(spark, [payload("2020-12-24 09:37:53.371")])
    assert E.event_epoch_ms(msgs).first()["epoch_ms"] == 1608773873371
    df = spark.createDataFrame(
        [(1608773843371, "1608773843371"), (-1, "-1"), (None, " 12"), (0, "1e5"), (1, "")],
        "ms BIGINT, text STRING",
    )
    out = df.select(format_epoch_millis(F.col("ms"), "+08:00").alias("a"), format_epoch_text(F.col("text"), "+08:00").alias("b"))
    rows = [(r["a"], r["b"]) for r in out.collect()]
    assert rows[0] == ("2020-12-24 09:37:23.371", "2020-12-24 09:37:23.371")
    assert rows[1] == ("1970-01-01 07:59:59.999", "1970-01-01 07:59:59.999")
    assert rows[2] == (None, None)
    assert rows[3][1] is None and rows[4][1] is None
    # The first and last instants that render with a four-digit year in +08:00, and one past each.
    edges = spark.createDataFrame(
        [(-62135596800000 - 28800000,), (-62135596800000 - 28800001,), (253402300799999 - 28800000,), (253402300800000 - 28800000,)],
        "ms BIGINT",
    )
    rendered = [r[0] for r in edges.select(format_epoch_millis(F.col("ms"), "+08:00")).collect()]
    assert rendered == ["0001-01-01 00:00:00.000", None, "9999-12-31 23:59:59.999", None]
    micros = spark.createDataFrame([("1794042132514000",)], "text STRING")
    assert micros.select(format_epoch_text(F.col("text"), "+08:00")).first()[0] is None


def test_time_text_ignores_session_zone(spark):
    msgs = messages(spark, [payload("2020-12-24 23:30:00.000")])
    before = E.daily_totals(msgs).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = E.daily_totals(msgs).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == [before[0]]
    assert before[0]["window_start"] == "2020-12-24 00:00:00"


def test_parse_zone_differs_from_window_offset(spark):
    times = ["2020-12-24 17:00:00.000", "2020-12-24 18:00:00.000", "2020-12-25 01:00:00.000", "2020-12-25 02:00:00.000"]
    msgs = messages(spark, [payload(t) for t in times])
    got = _pairs(E.day_key_counts(msgs, zone="+00:00"), "day_key", "window_start", "pv")
    assert got == [("2020-12-24", "2020-12-24 16:00:00", 2), ("2020-12-25", "2020-12-24 16:00:00", 2)]


def test_interval_firing(spark):
    times = ["2020-12-24 10:00:00.100", "2020-12-24 10:00:01.900", "2020-12-24 10:00:02.000", "2020-12-24 10:00:07.500"]
    msgs = messages(spark, [payload(t) for t in times])
    got = _pairs(E.interval_triggered(msgs), "tick", "pane_pv", "pv")
    assert got == [("2020-12-24 10:00:02", 2, 2), ("2020-12-24 10:00:04", 1, 3), ("2020-12-24 10:00:08", 1, 4)]


def test_retries_count_and_dedup(spark):
    same = payload("2020-12-24 10:00:00.000", session="a")
    msgs = messages(spark, [same, same, payload("2020-12-24 11:00:00.000", session="b"), payload("2020-12-24 12:00:00.000", session=None)])
    row = E.deduplicated_totals(msgs).first()
    assert (row["pv"], row["distinct_pv"], row["retries"]) == (4, 3, 1)
    summary = E.window_summary(msgs).first()
    assert (summary["pv"], summary["sessions"]) == (4, 2)


def test_bad_record_policies(spark):
    import pytest

    from pvstream.operators.decode import apply_bad_record_policy, bad_records, decode_events, valid_events

    good = payload("2020-12-24 09:37:53.371")
    unreadable = payload("2020-12-24 09:37:53:371")
    decoded = decode_events(messages(spark, [good, unreadable, payload("2020")]))
    lenient = apply_bad_record_policy(decoded, "epoch_zero")
    assert sorted(r["ts"] for r in valid_events(lenient).collect())[0] == dt.datetime(1970, 1, 1)
    assert [r["reason"] for r in bad_records(lenient).collect()] == ["short_event_time"]
    with pytest.raises(Exception, match="unparseable_event_time"):
        apply_bad_record_policy(decode_events(messages(spark, [good, unreadable])), "fail").collect()
    assert valid_events(apply_bad_record_policy(decoded, "quarantine")).count() == 1


def test_window_aggregate_with_caller_logic(spark):
    from pvstream.operators.decode import decode_events, valid_events
    from pvstream.operators.windows import aggregate_windows

    msgs = messages(spark, [payload("2020-12-24 10:00:00.000", "a"), payload("2020-12-24 11:00:00.000", "a"), payload("2020-12-25 10:00:00.000", "b")])
    events = valid_events(decode_events(msgs))
    default = _pairs(aggregate_windows(events), "window_start", "pv")
    assert default == [("2020-12-24 00:00:00", 2), ("2020-12-25 00:00:00", 1)]
    custom = aggregate_windows(events, F.count_distinct("session_id").alias("sessions"), keys=("name",))
    assert _pairs(custom, "name", "window_start", "sessions") == [("liu", "2020-12-24 00:00:00", 1), ("liu", "2020-12-25 00:00:00", 1)]


def test_window_assignment_with_other_sizes(spark):
    times = [
        "2020-12-24 00:00:00.000",
        "2020-12-24 05:59:59.999",
        "2020-12-24 06:00:00.000",
        "2020-12-24 13:30:00.000",
        "1969-12-31 23:59:59.999",
    ]
    msgs = messages(spark, [payload(t) for t in times])
    got = {r["offset"]: r for r in E.window_assignments(msgs, size="6 hours", shift="-2 hours").collect()}
    for offset, text in enumerate(times):
        local = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
        instant = local - dt.timedelta(hours=8)
        epoch = dt.datetime(1970, 1, 1)
        k = (instant - (epoch - dt.timedelta(hours=2))) // dt.timedelta(hours=6)
        start = epoch - dt.timedelta(hours=2) + k * dt.timedelta(hours=6)
        row = got[offset]
        assert row["window_start"] == start
        assert row["window_end"] == start + dt.timedelta(hours=6)
        assert row["window_label"] == (start + dt.timedelta(hours=8)).strftime("%Y-%m-%d %H:%M:%S")
    hourly = _pairs(E.hourly_totals(msgs), "window_start", "pv")
    assert ("2020-12-24 05:00:00", 1) in hourly and ("2020-12-24 06:00:00", 1) in hourly


def test_far_years_and_trailing_newlines_are_exact(spark):
    """Milliseconds stay exact in far years; digits followed by a newline are not a number."""
    from pvstream.functions.timefmt import epoch_millis, floor_millis, format_epoch_text, parse_local_time
    from pvstream.plans.kvstore import stored_number

    rows = spark.createDataFrame([("5000-03-01 11:22:33.457", "5\n", 95617855353457001)], "t string, d string, us long")
    found = rows.select(
        epoch_millis(parse_local_time(F.col("t"), "+00:00")),
        floor_millis(F.col("us")),
        format_epoch_text(F.col("d"), "+08:00"),
        stored_number(F.col("d")),
    ).first()
    assert found[0] % 1000 == 457
    assert tuple(found)[1:] == (95617855353457, None, None)


def test_payloads_are_one_object_and_keep_number_text(spark):
    """Text after the object makes a payload malformed; numbers keep the text they were sent as."""
    time = '"event_time":"2026-10-01 00:00:00.000"'
    good = {
        f'{{"session_id":1.50,{time}}}': "1.50",
        f'{{"session_id" : 1e5,{time}}} ': "1e5",
        f'{{"session_id":"1.5",{time}}}': "1.5",
        f'{{"session_id":12,{time},"x":{{"session_id":3.0}}}}': "12",
    }
    bad = [f"{{{time}}} xyz", f"{{{time}}}{{{time}}}", f"{{{time}}},{{{time}}}", f"{{{time}}}]", f"[{{{time}}}]", "null", "5", " "]
    rows = decode_events(messages(spark, [*good, *bad])).orderBy("offset").collect()
    assert [r["session_id"] for r in rows[: len(good)]] == list(good.values())
    assert [r["reason"] for r in rows] == [None] * len(good) + ["malformed_json"] * len(bad)


def test_quarantine_passes_valid_events_on(spark, scratch):
    """The job keeps the bad records it returns apart from the valid events, which carry their instant."""
    from pvstream import jobs

    messages(spark, [payload("2026-10-01 00:00:00.000"), "broken", payload("2026-10-01 00:00:01.000")]).write.parquet(f"{scratch}/pv_messages.parquet")
    bad = jobs.quarantine_bad_records(spark, scratch)
    assert [r["reason"] for r in bad.collect()] == ["malformed_json"]
    events = spark.read.parquet(bad.inputFiles()[0].rsplit("/", 2)[0] + "/events")
    assert [r["ts"].second for r in events.orderBy("offset").collect()] == [0, 1]
