"""Encoding round trips: re-encoded and published messages decode to the same fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pvstream import jobs
from pvstream.functions.payload import decode_payload, payload_fields
from tests.conftest import data_dir


def _decode(df, value="value"):
    fields = payload_fields(decode_payload(F.col(value)), F.col(value))
    return df.select("*", *[fields[n].alias(f"d_{n}") for n in ("session_id", "name", "event_time")])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_republished_events_decode_to_the_same_fields(spark, tables):
    folder = data_dir(tables)
    clean = _decode(jobs.republish_clean_events(spark, folder))
    original = jobs.decode_events(spark, folder)
    joined = clean.join(original, on=["partition", "offset"], how="left")
    assert joined.where(F.col("session_id").isNull() & F.col("event_time").isNull()).count() == 0
    same = (
        F.col("d_session_id").eqNullSafe(F.col("session_id"))
        & F.col("d_name").eqNullSafe(F.col("name"))
        & F.col("d_event_time").eqNullSafe(F.col("event_time"))
    )
    assert joined.where(~same).count() == 0
    assert clean.where(~F.col("value").startswith('{"session_id":')).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_published_views_decode_to_their_fields(spark, tables):
    folder = data_dir(tables)
    published = _decode(jobs.publish_page_views(spark, folder))
    outbox = spark.read.parquet(f"{folder}/pv_outbox.parquet").dropDuplicates(["view_id"])
    joined = published.join(outbox.select("view_id", "session_id", "name"), on="view_id")
    assert joined.count() == outbox.count() == published.count()
    same = F.col("d_session_id").eqNullSafe(F.col("session_id")) & F.col("d_name").eqNullSafe(F.col("name"))
    assert joined.where(~same).count() == 0
    assert published.where(F.col("key").isNotNull()).count() == 0
