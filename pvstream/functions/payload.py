"""Decoding and encoding of page-view payloads.

A payload is one JSON object with the members ``session_id``, ``name`` and
``event_time``.  Decoding is schema-on-read: other members are ignored, a
string member gives its unescaped text and a number its JSON text.  A record is
classed as bad with the first reason that applies, in the order of ``REASONS``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.functions.timefmt import parse_local_time

EVENT_FIELDS = ("session_id", "name", "event_time")
EVENT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_FIELDS])

# Reasons a record is bad, in the order they are tested.
REASONS = ("malformed_json", "missing_event_time", "short_event_time", "unparseable_event_time")

# A payload is read as the first of two array elements; the second one shows that nothing followed it.
_END = "end of payload"
_PARSE_SCHEMA = T.ArrayType(T.StructType(EVENT_SCHEMA.fields + [T.StructField("_end", T.StringType())]))
# Strict JSON: no single quotes, NaN or leading zeros; anything unparseable gives null.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
}
# A text that may be a number that the parser wrote anew, as 1.5 for 1.50 or 0 for -0.
_REWRITTEN = r'^(0|-?[0-9]+[.E][0-9.E+-]*|"-?Infinity")\z'
# The next number outside a string, where a value may stand; the first group is all before it.
_NUMBER = (
    r'\G((?:[^"0-9\-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+\-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)


def decode_payload(value: Column) -> Column:
    """Parse a payload into an array for ``payload_fields``.

    The array has exactly two elements, the first not null, when the text is one
    JSON object with nothing but white space around it.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"_end":"{_END}"}}]')), _PARSE_SCHEMA, _JSON_OPTIONS)


def _exact_text(parsed: Column, value: Column, name: str) -> Column:
    """``parsed``, or the member's own text where it may be a number that the parser wrote anew.

    Those few payloads are parsed again with all their numbers in quotes.
    """
    quoted = decode_payload(F.regexp_replace(value, _NUMBER, '$1"$2"'))
    return F.when(parsed.rlike(_REWRITTEN), F.get(quoted, F.lit(0))[name]).otherwise(parsed)


def payload_fields(parsed: Column, value: Column) -> dict[str, Column]:
    """The columns that a parsed payload yields: ``is_object``, the three fields and ``time_text``.

    ``is_object`` is false when the text is null, blank, not JSON, or JSON that
    is not a single object; all fields are then null.  ``time_text`` is
    ``event_time`` without the care for numbers, which are never valid times.
    """
    first, last = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
    is_object = F.coalesce((F.size(parsed) == 2) & first.isNotNull() & (last["_end"] == _END), F.lit(False))
    return {"is_object": is_object, "time_text": F.when(is_object, first["event_time"])} | {
        name: F.when(is_object, _exact_text(first[name], value, name)) for name in EVENT_FIELDS
    }


def bad_reason(is_object: Column, event_time: Column, ts: Column) -> Column:
    """The first reason from ``REASONS`` that applies, or null for a valid event."""
    return (
        F.when(~is_object, F.lit(REASONS[0]))
        .when(event_time.isNull(), F.lit(REASONS[1]))
        .when(F.char_length(event_time) < 10, F.lit(REASONS[2]))
        .when(ts.isNull(), F.lit(REASONS[3]))
    )


def event_time_instant(event_time: Column, zone: str) -> Column:
    """The event's instant: ``event_time`` read strictly as local time in ``zone``."""
    return parse_local_time(event_time, zone)


def encode_event(session_id: Column, name: Column, event_time: Column) -> Column:
    """The producer's JSON text: exactly the three members in order, with no white space.

    Nulls are written as JSON null; strings escape only quote, backslash and
    control characters and keep other Unicode as it is.
    """
    return F.to_json(
        F.struct(
            session_id.cast("string").alias("session_id"),
            name.cast("string").alias("name"),
            event_time.cast("string").alias("event_time"),
        ),
        {"ignoreNullFields": "false"},
    )


def strip_line(value: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return from a line."""
    no_bom = F.when(value.startswith("\ufeff"), F.substring(value, 2, 1 << 30)).otherwise(value)
    return F.when(
        no_bom.endswith("\r"), F.substring(no_bom, F.lit(1), F.char_length(no_bom) - 1)
    ).otherwise(no_bom)
