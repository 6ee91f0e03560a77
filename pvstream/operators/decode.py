"""Decode topic payloads and split valid events from bad records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.config import DEFAULTS
from pvstream.functions.payload import (
    EVENT_FIELDS,
    REASONS,
    bad_reason,
    decode_payload,
    event_time_instant,
    payload_fields,
)


def decode_events(messages: DataFrame, *, value: str = "value", zone: str = DEFAULTS.zone) -> DataFrame:
    """Add the decoded fields and the validity of each message.

    Adds ``session_id``, ``name``, ``event_time`` (the payload members, null
    when absent or when the payload is not a JSON object), ``ts`` (the event
    instant, null unless valid) and ``reason`` (null for a valid event, else
    the first reason from ``REASONS``).  The payload is parsed once per row.
    No row is dropped.
    """
    # The payload and its time are parsed by one-row generators: predicates on their
    # columns cannot be pushed below a Generate, so Catalyst does not copy the
    # parse into pushed-down filters and each payload is parsed exactly once.
    parsed = messages.select("*", F.inline(F.array(F.struct(decode_payload(F.col(value)).alias("_payload")))))
    fields = payload_fields(F.col("_payload"), F.col(value))
    instant = event_time_instant(fields["time_text"], zone).alias("ts")
    timed = parsed.select("*", F.inline(F.array(F.struct(instant)))).select(
        *messages.columns,
        *[fields[name].alias(name) for name in EVENT_FIELDS],
        fields["is_object"].alias("_is_object"),
        "ts",
    )
    reason = bad_reason(F.col("_is_object"), F.col("event_time"), F.col("ts"))
    return timed.withColumn("reason", reason).drop("_is_object")


def valid_events(decoded: DataFrame) -> DataFrame:
    """The messages whose payload is a valid event."""
    return decoded.where(F.col("ts").isNotNull())


def bad_records(decoded: DataFrame) -> DataFrame:
    """The messages that are not valid events, each with its reason."""
    return decoded.where(F.col("ts").isNull())


# What to do with bad records.
POLICIES = ("quarantine", "epoch_zero", "fail")


def apply_bad_record_policy(decoded: DataFrame, policy: str = "quarantine") -> DataFrame:
    """Decoded messages with ``ts`` and ``reason`` as a bad-record policy sees them.

    * ``quarantine``: as they are; ``valid_events`` go on and ``bad_records`` are set aside.
    * ``epoch_zero``: an unreadable ``event_time`` of 10 or more characters takes the
      instant 1970-01-01 00:00:00 UTC and counts as valid; other bad records are set aside.
    * ``fail``: a bad record stops the job, with its reason in the error.
    """
    reason = F.col("reason")
    if policy == "quarantine":
        return decoded
    if policy == "fail":
        check = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("bad record: "), reason)))
        return decoded.where(check.isNull())
    if policy == "epoch_zero":
        unreadable = reason == F.lit(REASONS[3])
        return decoded.withColumns(
            {
                "ts": F.when(unreadable, F.timestamp_micros(F.lit(0))).otherwise(F.col("ts")),
                "reason": F.when(~unreadable, reason),
            }
        )
    raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
