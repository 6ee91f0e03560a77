"""Small topic tables built in tests.  All payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pvstream.sources.topic import TOPIC_SCHEMA

UTC = dt.timezone.utc


def payload(event_time: str | None, session: str | None = "s1", name: str | None = "liu") -> str:
    body = {"session_id": session, "name": name}
    if event_time is not None:
        body["event_time"] = event_time
    return json.dumps(body, ensure_ascii=False)


def messages(spark, values, partition: int = 0, start: dt.datetime | None = None, step_seconds: float = 1.0):
    """Topic rows in arrival order: one per value, one ``step_seconds`` apart."""
    start = start or dt.datetime(2020, 12, 24, 0, 0, tzinfo=UTC)
    rows = []
    for i, value in enumerate(values):
        arrival = start + dt.timedelta(seconds=i * step_seconds)
        rows.append(("pv", partition, i, arrival, 1, None, value, None))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
