"""Streaming jobs: results do not depend on micro-batch cuts and survive a restart."""

from __future__ import annotations

import os
import re
from functools import partial

from pyspark.sql import functions as F

from pvstream.plans import events as E
from pvstream.sinks.kv import KeyValueTable
from pvstream.sinks.options import AppendTableSink
from pvstream.sources.topic import read_topic_stream
from pvstream.streaming.aggregates import Distinct, counted
from pvstream.streaming.jobs import daily_totals_stream
from pvstream.streaming.processor import DailyTotalsProcessor, StreamOutputs
from tests.rows import messages, payload

TIMES = [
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
# Micro-batches as the rows arrive: the late event comes alone at the end.
CUTS = [(0, 3), (3, 4), (4, 7), (7, 9), (9, 10), (10, 11)]


def _land(df, folder, cuts, first=0):
    """Write each cut as its own Parquet file, with rising modification times."""
    rows = df.orderBy("offset")
    for i, (lo, hi) in enumerate(cuts):
        part = f"{folder}/staging-{first + i}"
        rows.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        target = os.path.join(folder, "topic", f"{first + i:04d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.replace(os.path.join(part, name), target)
        os.utime(target, (1_000_000 + first + i, 1_000_000 + first + i))


def _run(spark, folder, outputs, per_trigger):
    source = read_topic_stream(spark, f"{folder}/topic", max_files_per_trigger=per_trigger)
    return daily_totals_stream(spark, source, f"{folder}/job", outputs)


def _text(path):
    with open(path, encoding="utf-8") as lines:
        return lines.read()


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_firings_do_not_depend_on_batches(spark, scratch):
    msgs = messages(spark, [payload(t) for t in TIMES])
    expected = _rows(E.count_triggered(msgs), "window_start", "pv")
    assert expected == [("2020-12-24 00:00:00", 2), ("2020-12-24 00:00:00", 4), ("2020-12-24 00:00:00", 6), ("2020-12-25 00:00:00", 2)]
    for per_trigger, name in ((1, "small"), (100, "one")):
        folder = os.path.join(scratch, name)
        _land(msgs, folder, CUTS)
        console = os.path.join(folder, "console")
        outputs = StreamOutputs(firings=True, live={"pv": counted()}, quarantine=True, console=partial(open, console, "a"))
        proc = _run(spark, folder, outputs, per_trigger)
        assert _rows(proc.result("firings"), "window_start", "pv") == expected
        assert sorted(_text(console).splitlines()) == sorted(f"({w},{p})" for w, p in expected)
        assert _rows(proc.live(), "window_start", "pv") == [("2020-12-24 00:00:00", 7), ("2020-12-25 00:00:00", 3)]
        assert _rows(proc.result("quarantine"), "offset", "reason") == [(10, "late")]
        if per_trigger == 1:
            # Six micro-batches ran; state keeps at most three versions.
            for name in ("mark", "counts"):
                slots = [d for d in os.listdir(f"{folder}/job/state/{name}") if d.startswith("slot=")]
                assert 1 <= len(slots) <= 3


def test_restart_continues_from_checkpoint(spark, scratch):
    msgs = messages(spark, [payload(t) for t in TIMES])
    _land(msgs, scratch, CUTS[:1])
    outputs = StreamOutputs(firings=True)
    first = _run(spark, scratch, outputs, 1)
    assert _rows(first.result("firings"), "window_start", "pv") == [("2020-12-24 00:00:00", 2)]
    _land(msgs, scratch, CUTS[1:], first=1)
    second = _run(spark, scratch, outputs, 1)
    got = second.result("firings")
    assert _rows(got, "window_start", "pv") == _rows(E.count_triggered(msgs), "window_start", "pv")
    assert _rows(got.where("batch_id > 0"), "window_start", "pv")[0] == ("2020-12-24 00:00:00", 4)


def test_replaying_a_batch_changes_nothing(spark, scratch):
    msgs = messages(spark, [payload(t) for t in TIMES])
    store = KeyValueTable(spark, f"{scratch}/store")
    store.write(spark.createDataFrame([("2020-12-24 00:00:00", "999"), ("other ", "1")], "key STRING, value STRING"), 0)
    outputs = StreamOutputs(firings=True, kv=store, table=AppendTableSink("t", f"{scratch}/table"))
    _land(msgs, scratch, CUTS)
    proc = _run(spark, scratch, outputs, 1)
    # Re-running the last batches by hand, as a restart after a failure would.
    for batch_id in (3, 4):
        lo, hi = CUTS[batch_id]
        proc(msgs.where((F.col("offset") >= lo) & (F.col("offset") < hi)), batch_id)
    assert _rows(store.read(), "key", "value") == [
        ("2020-12-24 00:00:00", "6"),
        ("2020-12-25 00:00:00", "2"),
        ("other ", "1"),
    ]
    table = spark.read.parquet(f"{scratch}/table")
    assert _rows(table, "window_start", "pv") == _rows(E.count_triggered(msgs), "window_start", "pv")


def test_events_of_a_batch_are_not_held_in_memory(spark, scratch, monkeypatch):
    """Steps read the columns they need from files, so a large source file is no large read for one task."""
    held, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: held.append(df.columns) or persist(df, *level))
    msgs = messages(spark, [payload(t) for t in TIMES])
    _land(msgs, scratch, [(0, 11)])
    outputs = StreamOutputs(firings=True, quarantine=True, live={"pv": Distinct(F.col("value"))})
    proc = _run(spark, scratch, outputs, 1)
    assert _rows(proc.live(), "window_start", "pv") == [("2020-12-24 00:00:00", 7), ("2020-12-25 00:00:00", 3)]
    assert held and not [columns for columns in held if "value" in columns]


def test_counting_jobs_keep_no_payloads(spark, scratch):
    """Only jobs that return payloads, or let the caller use them, write them to the files of a micro-batch."""
    for outputs, kept in ((StreamOutputs(), False), (StreamOutputs(quarantine=True), True)):
        folder = f"{scratch}/{kept}"
        _land(messages(spark, [payload(t) for t in TIMES]), folder, [(0, len(TIMES))])
        proc = _run(spark, folder, outputs, 1)
        assert proc.result("firings").count() == 4
        assert ("value" in spark.read.parquet(f"{folder}/job/batch/*/events").columns) == kept


def test_bad_and_late_messages_are_read_once(spark, scratch, monkeypatch):
    """One scan of the payloads finds both kinds of messages that are set aside."""
    plans, write = [], DailyTotalsProcessor._write

    def noted(processor, df, *rest):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(processor, df, *rest)

    monkeypatch.setattr(DailyTotalsProcessor, "_write", noted)
    proc = DailyTotalsProcessor(spark, f"{scratch}/job", StreamOutputs(firings=False, quarantine=True))
    # Made-up bad payloads among events, of which the last one is late.
    proc(messages(spark, [None, *[payload(t) for t in TIMES], "broken"]), 0)
    assert _rows(proc.result("quarantine"), "offset", "reason") == [(0, "malformed_json"), (11, "late"), (12, "malformed_json")]
    assert len(plans) == 1 and len(re.findall(r"FileScan parquet \[[^]]*\bvalue#", plans[0])) == 1


def test_a_batch_is_counted_once(spark, scratch, monkeypatch):
    """Later micro-batches add their events to the counts of earlier ones in one go, which all outputs and the new state share."""
    read, state = spark.sparkContext.accumulator(0), DailyTotalsProcessor._state

    @F.udf("bigint")
    def noted(start):
        read.add(1)
        return start

    proc = DailyTotalsProcessor(spark, f"{scratch}/job", StreamOutputs(interval="2 seconds"))
    msgs = messages(spark, [payload(t) for t in TIMES])
    proc(msgs.where("offset < 4"), 0)
    monkeypatch.setattr(DailyTotalsProcessor, "_state", lambda *of: state(*of).withColumn("wstart_us", noted("wstart_us")))
    proc(msgs.where("offset >= 4"), 1)
    # The state held one window with three ticks.
    assert read.value == 1 + 3
    assert _rows(proc.result("firings"), "window_start", "pv") == _rows(E.count_triggered(msgs), "window_start", "pv")


def test_interval_and_dedup_streams_match_batch(spark, scratch):
    values = [payload(t) for t in TIMES] + [payload(TIMES[0])]
    msgs = messages(spark, values)
    _land(msgs, scratch, CUTS[:-1] + [(10, 12)])
    proc = _run(spark, scratch, StreamOutputs(firings=False, interval="2 seconds", live={"pv": Distinct(F.sha2("value", 256))}), 1)
    proc.flush()
    assert _rows(proc.result("interval"), "window_start", "tick", "pane_pv", "pv") == _rows(
        E.interval_triggered(msgs), "window_start", "tick", "pane_pv", "pv"
    )
    # The repeated payload arrives last and counts once.
    assert _rows(proc.live(), "window_start", "pv") == [("2020-12-24 00:00:00", 7), ("2020-12-25 00:00:00", 3)]


def test_random_cuts_give_batch_results(spark, scratch):
    import random

    from pyspark.sql import Window

    from pvstream.sources.topic import TOPIC_SCHEMA
    from tests.test_arrival_scans import _random_topic

    rows = _random_topic(spark, 300, seed=11)
    msgs = spark.createDataFrame(rows, TOPIC_SCHEMA)
    ranked = msgs.withColumn("_rank", F.row_number().over(Window.orderBy("timestamp", "partition", "offset")) - 1)
    points = sorted(random.Random(3).sample(range(1, len(rows)), 3))
    cuts = list(zip([0] + points, points + [len(rows)]))
    for i, (lo, hi) in enumerate(cuts):
        part = f"{scratch}/staging-{i}"
        ranked.where((F.col("_rank") >= lo) & (F.col("_rank") < hi)).drop("_rank").coalesce(1).write.parquet(part)
        name = next(n for n in os.listdir(part) if n.endswith(".parquet"))
        target = os.path.join(scratch, "topic", f"{i:04d}.parquet")
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.replace(os.path.join(part, name), target)
        os.utime(target, (2_000_000 + i, 2_000_000 + i))
    proc = _run(spark, scratch, StreamOutputs(firings=True, quarantine=True, live={"pv": counted()}), 1)
    assert proc.last_batch() == len(cuts) - 1
    assert _rows(proc.result("firings"), "window_start", "pv") == _rows(E.count_triggered(msgs), "window_start", "pv")
    late = {(r["partition"], r["offset"]) for r in E.late_rows(msgs, blocks=3).collect()}
    quarantined = proc.result("quarantine")
    assert {(r["partition"], r["offset"]) for r in quarantined.where("reason = 'late'").collect()} == late
    assert quarantined.where("reason != 'late'").count() == E.quarantined(msgs).count()
    exact = {r["window_start"]: r["accepted_pv"] for r in E.emitted_vs_exact(msgs).collect() if r["accepted_pv"] > 0}
    assert {r["window_start"]: r["pv"] for r in proc.live().collect()} == exact
    # State holds a counter per open window, not events.
    counts = spark.read.parquet(f"{scratch}/job/state/counts").where(f"batch_id = {len(cuts) - 1}")
    assert counts.count() <= len(exact)


class _FileClient:
    """A made-up key-value client for the test: appends each SET to a file of its own."""

    def __init__(self, folder):
        import uuid

        self.path = os.path.join(folder, uuid.uuid4().hex)
        self.handle = open(self.path, "w", encoding="utf-8")

    def set(self, key, value):
        self.handle.write(f"{key}\t{value}\n")

    def close(self):
        self.handle.close()


def test_updates_reach_an_external_store(spark, scratch):
    from pvstream.sinks.kv import set_with_client

    updates = spark.createDataFrame([("2020-12-24 00:00:00", 6), ("2020-12-25 00:00:00", 2)], "key STRING, value BIGINT")
    set_with_client(updates.repartition(2), partial(_FileClient, scratch))
    sent = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name), encoding="utf-8") as handle:
            sent += [tuple(line.rstrip("\n").split("\t")) for line in handle]
    assert sorted(sent) == [("2020-12-24 00:00:00", "6"), ("2020-12-25 00:00:00", "2")]


def test_raw_landing_is_exactly_once_across_restarts(spark, scratch):
    from pvstream.streaming.jobs import land_raw_stream

    msgs = messages(spark, [payload(t) for t in TIMES] + [None, "{broken"])
    _land(msgs, scratch, [(0, 5), (5, 9)])

    def run():
        source = read_topic_stream(spark, f"{scratch}/topic", max_files_per_trigger=1)
        return land_raw_stream(source, f"{scratch}/raw", f"{scratch}/raw-checkpoint")

    assert run().count() == 9
    _land(msgs, scratch, [(9, 13)], first=2)
    raw = run()
    assert raw.count() == 13
    assert raw.select("partition", "offset").distinct().count() == 13
    assert _rows(raw, "offset", "value") == _rows(msgs, "offset", "value")


def test_interval_job_prints_ticks_and_keeps_bad_records(spark, scratch):
    """Each emitted tick is printed as ``(window_start,pv)``; a bad record lands in the quarantine table."""
    _land(messages(spark, [*(payload(t) for t in TIMES[:3]), "broken"]), scratch, [(0, 4)])
    out = os.path.join(scratch, "console")
    job = _run(spark, scratch, StreamOutputs(firings=False, quarantine=True, interval="2 seconds", console=partial(open, out, "a")), 1)
    job.flush()
    assert sorted(_text(out).split()) == ["(2020-12-24", "(2020-12-24", "00:00:00,2)", "00:00:00,3)"]
    assert _rows(job.result("quarantine"), "reason") == [("malformed_json",)]
