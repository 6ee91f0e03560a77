"""Column expressions: payload decoding and zone-explicit time conversions."""

from pvstream.functions.payload import (
    EVENT_FIELDS,
    EVENT_SCHEMA,
    REASONS,
    decode_payload,
    encode_event,
    strip_line,
)
from pvstream.functions.timefmt import (
    format_epoch_millis,
    format_epoch_text,
    local_text,
    parse_local_time,
)

__all__ = [
    "EVENT_FIELDS",
    "EVENT_SCHEMA",
    "REASONS",
    "decode_payload",
    "encode_event",
    "strip_line",
    "format_epoch_millis",
    "format_epoch_text",
    "local_text",
    "parse_local_time",
]
