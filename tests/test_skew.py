"""A hot window holding most events: results stay exact and no block is hot."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from pvstream.config import TOPIC_ORDER
from pvstream.operators.arrival import arrival_blocks
from pvstream.plans import events as E
from pvstream.sources.topic import TOPIC_SCHEMA
from tests.rows import UTC, payload


def test_hot_window_is_split_over_blocks(spark):
    rnd = random.Random(5)
    base = dt.datetime(2020, 12, 24, tzinfo=UTC)
    rows = []
    for i in range(2000):
        hot = i % 3 != 0
        arrival = base + dt.timedelta(seconds=i * 20)
        local = dt.datetime(2020, 12, 24, 12) if hot else arrival + dt.timedelta(hours=8)
        text = local.strftime("%Y-%m-%d %H:%M:%S.") + f"{rnd.randint(0, 999):03d}"
        # Every hot event shares one arrival second as well: a hot key in every sense.
        stamp = base if hot else arrival
        rows.append(("pv", i % 4, i, stamp, 1, None, payload(text), None))
    msgs = spark.createDataFrame(rows, TOPIC_SCHEMA)
    blocks = arrival_blocks(msgs.select(*TOPIC_ORDER), TOPIC_ORDER, 8)
    sizes = [r["count"] for r in blocks.groupBy("_blk").count().collect()]
    assert max(sizes) <= 2 * len(rows) / 8
    ranked = E.running_totals(msgs, blocks=8).where(F.col("window_start") == "2020-12-24 00:00:00")
    values = sorted(r["pv"] for r in ranked.collect())
    assert values == list(range(1, len(values) + 1))
    fired = E.count_triggered(msgs).where(F.col("window_start") == "2020-12-24 00:00:00").count()
    assert fired == len(values) // 2
