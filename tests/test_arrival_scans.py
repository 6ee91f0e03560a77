"""The block scans against a brute-force replay in arrival order."""

from __future__ import annotations

import datetime as dt
import random

from pvstream.plans import events as E
from pvstream.sources.topic import TOPIC_SCHEMA
from tests.rows import UTC, payload


def _random_topic(spark, n: int, seed: int):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 12, 20, tzinfo=UTC)
    rows = []
    for i in range(n):
        arrival = base + dt.timedelta(minutes=rnd.randint(0, 6 * 24 * 60))
        event = arrival + dt.timedelta(hours=8) - dt.timedelta(minutes=rnd.choice([0, 1, 5, 300, 2000, 3000]))
        roll = rnd.random()
        if roll < 0.05:
            value = None
        elif roll < 0.1:
            value = "{broken"
        else:
            value = payload(event.strftime("%Y-%m-%d %H:%M:%S.") + f"{rnd.randint(0, 999):03d}", session=f"s{rnd.randint(0, 9)}")
        rows.append(("pv", rnd.randint(0, 2), i, arrival, 1, None, value, None))
    return rows


def _brute_force(rows):
    """Replay rows one by one: watermark, lateness and running totals per day."""
    order = sorted(rows, key=lambda r: (r[3], r[1], r[2]))
    best = None
    watermark, running, counts = {}, {}, {}
    for r in order:
        key = (r[1], r[2])
        watermark[key] = best
        value = r[6]
        local = None
        if value and value.startswith("{") and "event_time" in value:
            text = value.split('"event_time": "')[1][:23]
            local = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
        if local is None:
            continue
        ts = local - dt.timedelta(hours=8)
        day = local.date()
        window_end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) - dt.timedelta(hours=8)
        late = best is not None and best >= window_end - dt.timedelta(milliseconds=1)
        if not late:
            counts[day] = counts.get(day, 0) + 1
            running[key] = counts[day]
        best = ts if best is None else max(best, ts)
    return watermark, running


def test_scans_match_replay(spark):
    rows = _random_topic(spark, 600, seed=7)
    msgs = spark.createDataFrame(rows, TOPIC_SCHEMA)
    watermark, running = _brute_force(rows)
    got_wm = {(r["partition"], r["offset"]): r["watermark"] for r in E.arrival_watermarks(msgs, blocks=5).collect()}
    assert got_wm == watermark
    got_run = {(r["partition"], r["offset"]): r["pv"] for r in E.running_totals(msgs, blocks=5).collect()}
    assert got_run == running
    # Lateness by aggregation agrees with the replay as well.
    accepted = {(r["partition"], r["offset"]) for r in E.accepted_rows(msgs).collect()}
    assert accepted == set(running)
