"""Live window results: any batch cut and a restart leave the batch result, under the caller's own logic."""

from __future__ import annotations

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from pvstream.plans import events as E
from pvstream.sinks.keyed import KeyedTable
from pvstream.sources.topic import read_topic_stream
from pvstream.streaming.aggregates import Distinct, added, largest
from pvstream.streaming.jobs import daily_totals_stream, window_summary_logic
from pvstream.streaming.processor import DailyTotalsProcessor, StreamOutputs
from tests.rows import messages, payload
from tests.test_streaming import TIMES, _land, _rows, _text


def test_keyed_table_rewrites_only_touched_buckets(spark, scratch):
    schema = spark.createDataFrame([], "key string, n bigint, note string").schema
    table = KeyedTable(spark, f"{scratch}/table", schema, ["key"])
    assert table.read().count() == 0 and table.latest_version() is None
    expected = {str(k): (k, "old") for k in range(100)} | {None: (7, "old")}
    table.write(spark.createDataFrame([(k, *v) for k, v in expected.items()], schema), 0)
    stamp = lambda: {d: os.stat(f"{scratch}/table/rows/{d}").st_mtime_ns for d in os.listdir(f"{scratch}/table/rows") if d.startswith("bucket")}
    for version in (1, 2, 2, 3, 4, 5):
        before = stamp()
        table.upsert(spark.createDataFrame([("3", version, "new"), (None, 1, "new")], schema), version, {"n": lambda was, now: was + now})
        assert sum(before[d] != after for d, after in stamp().items()) <= 2
    # Version 2 was written twice and counts once.
    expected |= {"3": (3 + 1 + 2 + 3 + 4 + 5, "new"), None: (7 + 5, "new")}
    assert {r["key"]: (r["n"], r["note"]) for r in table.read().collect()} == expected
    assert {r["key"]: r["n"] for r in table.read(4).collect()}["3"] == 13


def _sessions(spark):
    """Made-up messages whose sessions come again in later micro-batches, on both days and late."""
    values = [payload(t, session=f"s{k % 3}") for k, t in enumerate(TIMES)] + [payload("2020-12-25 08:00:00.000", session="s9"), "broken"]
    return messages(spark, values)


@pytest.mark.parametrize("cuts", [[(0, 13)], [(0, 2), (2, 8), (8, 13)]])
def test_window_logic_gives_the_batch_result_after_a_restart(spark, scratch, cuts):
    msgs = _sessions(spark)
    logic = window_summary_logic() | {"names": Distinct(F.col("name")), "letters": added(F.sum(F.length("name"))), "last_offset": largest(F.col("offset"))}

    def run():
        source = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        return daily_totals_stream(spark, source, f"{scratch}/job", StreamOutputs(firings=False, live=logic))

    _land(msgs, scratch, cuts[:1])
    run()
    _land(msgs, scratch, cuts[1:], first=1)
    live = run().live()
    accepted = E.accepted_events(msgs)
    expected = accepted.groupBy(E.window_label(F.col("wstart_us")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("session_id").alias("sessions"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct("name").alias("names"), F.sum(F.length("name")).alias("letters"), F.max("offset").alias("last_offset"),
    )
    assert _rows(live, *live.columns) == _rows(expected, *live.columns)
    assert [r[2] for r in _rows(live, *live.columns)] == [3, 4]


def test_first_micro_batch_counts_its_own_texts(spark, scratch):
    """A backlog's texts are all new, so they are counted without joining them with those that the stream remembers."""
    logic = window_summary_logic() | {"payloads": Distinct(F.col("value"))}
    processor = DailyTotalsProcessor(spark, f"{scratch}/job", StreamOutputs(firings=False, live=logic))
    processor(_sessions(spark), 0)
    accepted = E.accepted_events(_sessions(spark)).groupBy(E.window_label(F.col("wstart_us")).alias("window_start"))
    expected = accepted.agg(F.count_distinct("session_id").alias("sessions"), F.count_distinct("value").alias("payloads"))
    assert _rows(processor.live(), *expected.columns) == _rows(expected, *expected.columns)


def test_counting_texts_reads_the_messages_once(spark, scratch, monkeypatch):
    """Events are read in one scan, which skips the files that hold the texts first met."""
    plans, upsert = [], KeyedTable.upsert

    def noted(table, updates, *rest):
        plans.append(updates._jdf.queryExecution().executedPlan().toString())
        upsert(table, updates, *rest)

    monkeypatch.setattr(KeyedTable, "upsert", noted)
    _land(_sessions(spark), scratch, [(0, 13)])
    source = read_topic_stream(spark, f"{scratch}/topic")
    live = daily_totals_stream(spark, source, f"{scratch}/job", StreamOutputs(firings=False, live={"n": Distinct(F.col("session_id"))})).live()
    assert _rows(live, "window_start", "n") == [("2020-12-24 00:00:00", 3), ("2020-12-25 00:00:00", 4)]
    # Each scan of the events is joined with the instants at which windows closed.
    assert plans[0].count("BroadcastHashJoin [wstart_us") == 1 and "IsNull(_first_text.name)" in plans[0]


@pytest.mark.parametrize("cuts", [[(0, 6)], [(0, 1), (1, 3), (3, 6)]])
def test_null_texts_are_not_counted_but_keep_their_window(spark, scratch, cuts):
    """A day's first text may come after its first event, come again, or never come."""
    names = {"2020-12-24": [None, None, "liu", "liu"], "2020-12-25": [None, None]}
    _land(messages(spark, [payload(f"{day} 10:00:00.000", name=name) for day, found in names.items() for name in found]), scratch, cuts)
    source = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
    live = daily_totals_stream(spark, source, f"{scratch}/job", StreamOutputs(firings=False, live={"names": Distinct(F.col("name"))})).live()
    assert _rows(live, "window_start", "names") == [("2020-12-24 00:00:00", 1), ("2020-12-25 00:00:00", 0)]


def test_policies_and_day_keys(spark, scratch):
    """Firings per day key and window, with an unreadable time at epoch zero, in two micro-batches."""
    day, key = "2020-12-24", {"day_key": F.substring("event_time", 1, 10)}
    values = [payload(f"{day} {h}") for h in ("01:00:00.000", "10:00:00:000", "23:00:00.000", "02:00:00.000", "11:00:00:000")] + ["broken"]
    _land(messages(spark, values), scratch, [(0, 3), (3, 6)])
    printed = os.path.join(scratch, "console")

    def run(name, **settings):
        source = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        outputs = StreamOutputs(quarantine=True, console=partial(open, printed, "a"))
        return daily_totals_stream(spark, source, f"{scratch}/{name}", outputs, keys=key, **settings)

    lenient = run("lenient", lag=None, policy="epoch_zero")
    assert _rows(lenient.result("firings"), "day_key", "window_start", "pv") == [(day, "1970-01-01 00:00:00", 2), (day, f"{day} 00:00:00", 2)]
    assert sorted(_text(printed).splitlines()) == ["(1970-01-01 00:00:00,2)", f"({day} 00:00:00,2)"]
    assert _rows(lenient.result("quarantine"), "reason") == [("malformed_json",)]
    # Read at +00:00, the day lies in two windows that start at 16:00; 02:00 comes after the first one closed.
    abroad = run("abroad", zone="+00:00", every=1)
    assert _rows(abroad.result("firings"), "day_key", "window_start", "pv") == [(day, "2020-12-23 16:00:00", 1), (day, f"{day} 16:00:00", 1)]
    assert sorted(r[0] for r in _rows(abroad.result("quarantine"), "reason")) == ["late", "malformed_json", "unparseable_event_time", "unparseable_event_time"]
    with pytest.raises(Exception, match="unparseable_event_time"):
        run("strict", policy="fail")
