"""Time conversions between instants, epoch numbers and local wall-clock text.

Every function takes the zone as a fixed UTC offset and never consults
``spark.sql.session.timeZone``: local text is produced by adding the offset to
the epoch and formatting a ``TIMESTAMP_NTZ``, and local text is parsed with
the offset appended.  Results therefore do not change with the session zone.
All of it is built-in Spark expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pvstream.config import MICROS_PER_MILLI, MICROS_PER_SECOND, zone_offset_seconds, zone_suffix

# The wire format of event times: local time to the millisecond.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
# Exactly 23 characters with three fraction digits; the parser itself would accept fewer.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
LABEL_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Local instants that render with a four-digit year, 0001-01-01 to 9999-12-31.
_MIN_LOCAL_MICROS = -62_135_596_800 * MICROS_PER_SECOND
_MAX_LOCAL_MICROS = 253_402_300_800 * MICROS_PER_SECOND - 1


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _one_micro() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def local_text(micros: Column, zone: str, pattern: str = LABEL_PATTERN) -> Column:
    """Render epoch microseconds as wall-clock text in ``zone``.

    Null when the micros are null or the local time falls outside years 1 to 9999.
    """
    local = micros + F.lit(zone_offset_seconds(zone) * MICROS_PER_SECOND)
    in_range = local.between(_MIN_LOCAL_MICROS, _MAX_LOCAL_MICROS)
    return F.when(in_range, F.date_format(_epoch_ntz() + local * _one_micro(), pattern))


def parse_local_time(text: Column, zone: str) -> Column:
    """Strictly read ``yyyy-MM-dd HH:mm:ss.SSS`` local text in ``zone`` as a TIMESTAMP.

    Null unless the text has exactly that shape and names a real calendar time:
    day 32 does not roll over, trailing text and padding are not ignored, and
    ``.5`` is not read as 5 or 500 milliseconds.
    """
    parsed = F.concat(text, F.lit(zone_suffix(zone))).try_cast("timestamp")
    return F.when(text.rlike(EVENT_TIME_SHAPE), parsed)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, rounded down for sub-millisecond instants."""
    return F.unix_millis(ts)


def floor_millis(micros: Column) -> Column:
    """Whole milliseconds of a micros value, rounded towards minus infinity."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_MILLI)), F.lit(MICROS_PER_MILLI))


def format_epoch_millis(millis: Column, zone: str) -> Column:
    """Epoch milliseconds as local ``yyyy-MM-dd HH:mm:ss.SSS`` text in ``zone``."""
    micros = F.try_multiply(millis.cast("long"), F.lit(MICROS_PER_MILLI))
    return local_text(micros, zone, EVENT_TIME_PATTERN)


# Epoch-millisecond text: an optional minus sign and 1 to 18 ASCII digits, nothing else.
EPOCH_TEXT_SHAPE = r"^-?[0-9]{1,18}\z"


def format_epoch_text(text: Column, zone: str) -> Column:
    """Epoch milliseconds held as decimal text, rendered as local time text.

    Text with spaces, exponents, decimals or other characters gives null.
    """
    return F.when(text.rlike(EPOCH_TEXT_SHAPE), format_epoch_millis(text.cast("long"), zone))
