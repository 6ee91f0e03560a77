"""Defaults shared by every job, and the parsing of durations and zones.

The defaults describe the production job: one-day windows aligned to local
midnight in zone +08:00, a firing every second event, a 2-second event-time
tick for the interval trigger, and no watermark lag.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000

_UNIT_MICROS = {
    "microsecond": 1,
    "us": 1,
    "millisecond": 1_000,
    "ms": 1_000,
    "second": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "s": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
    "d": 86_400 * MICROS_PER_SECOND,
    "week": 7 * 86_400 * MICROS_PER_SECOND,
}
_TERM = re.compile(r"\s*([+-]?\d+)\s*([a-z]+?)s?\s*(?=[+-]?\d|$)")


def duration_micros(value: str | int | float | _dt.timedelta) -> int:
    """Return a duration in microseconds.

    Accepts text such as ``"1 day"``, ``"-8 hours"`` or ``"1 hour 30 minutes"``,
    a ``timedelta``, or a number of seconds.
    """
    if isinstance(value, _dt.timedelta):
        return (value.days * 86_400 + value.seconds) * MICROS_PER_SECOND + value.microseconds
    if isinstance(value, (int, float)):
        return int(round(value * MICROS_PER_SECOND))
    text = value.strip().lower()
    pos, total = 0, 0
    while pos < len(text):
        match = _TERM.match(text, pos)
        if not match or match.end() == pos:
            raise ValueError(f"not a duration: {value!r}")
        unit = match.group(2)
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown time unit {unit!r} in {value!r}")
        total += int(match.group(1)) * _UNIT_MICROS[unit]
        pos = match.end()
    if pos == 0:
        raise ValueError(f"not a duration: {value!r}")
    return total


_OFFSET = re.compile(r"^(?:UTC|GMT)?([+-])(\d{1,2})(?::?(\d{2}))?$")


def zone_offset_seconds(zone: str) -> int:
    """Seconds east of UTC for a fixed-offset zone such as ``+08:00`` or ``UTC``.

    Zones with daylight saving have no single offset, so they are rejected: a
    window aligned to local midnight must keep the same length all year.
    """
    text = zone.strip().upper()
    if text in ("UTC", "Z", "GMT", "+00:00", "-00:00"):
        return 0
    match = _OFFSET.match(text)
    if not match:
        raise ValueError(f"zone must be a fixed UTC offset such as +08:00, got {zone!r}")
    sign = -1 if match.group(1) == "-" else 1
    hours, minutes = int(match.group(2)), int(match.group(3) or 0)
    if hours > 18 or minutes > 59:
        raise ValueError(f"offset out of range: {zone!r}")
    return sign * (hours * 3_600 + minutes * 60)


def zone_suffix(zone: str) -> str:
    """The zone as ``+HH:MM`` text, the form appended to local times for parsing."""
    seconds = zone_offset_seconds(zone)
    sign = "-" if seconds < 0 else "+"
    seconds = abs(seconds)
    return f"{sign}{seconds // 3600:02d}:{seconds % 3600 // 60:02d}"


@dataclass(frozen=True)
class Defaults:
    """The production job's settings; every operator takes them as keyword defaults."""

    zone: str = "+08:00"
    size: str = "1 day"
    shift: str = "-8 hours"
    every: int = 2
    interval: str = "2 seconds"
    lag: str = "0 seconds"


DEFAULTS = Defaults()

# Arrival order of topic messages and of landed file lines.
TOPIC_ORDER = ("timestamp", "partition", "offset")
TOPIC_KEY = ("partition", "offset")
FILE_ORDER = ("file_mtime", "file_path", "line_no")
FILE_KEY = ("file_path", "line_no")
