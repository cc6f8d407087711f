"""Time expressions: strict text-to-timestamp parsing and dispatch windows.

Parsed times are built as explicit UTC instants (a trailing ``Z`` is added
before the cast), so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as sent on the topics: seconds required, up to six
# fraction digits, no offset or a trailing Z (both mean UTC).
ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$"
# Taxi export start time: MM/dd/yyyy HH:mm, two-digit fields, four-digit year.
TRIP_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def iso_utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 UTC text to a timestamp; anything else gives null."""
    body = F.regexp_replace(text, "Z$", "")
    ts = F.concat(body, F.lit("Z")).try_cast("timestamp")
    return F.when(text.rlike(ISO_UTC_PATTERN), ts)


def trip_timestamp(text: Column) -> Column:
    """Parse ``MM/dd/yyyy HH:mm`` wall-clock text as a UTC timestamp.

    Text that does not match exactly, or names no real date and time
    (month 13, hour 25, 30 February), gives null rather than an error.
    """
    iso = F.regexp_replace(text, TRIP_TIME_PATTERN, "$3-$1-$2T$4:$5:00Z")
    return F.when(text.rlike(TRIP_TIME_PATTERN), iso.try_cast("timestamp"))


def window_end(ts: Column, interval_s: int) -> Column:
    """End of the tumbling window aligned to 1970-01-01 that contains ``ts``.

    ``window_end - interval <= ts < window_end``; computed on exact
    microsecond integers.
    """
    step = F.lit(int(interval_s) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step) + step)


def window_floor(ts: Column, interval_s: int) -> Column:
    """Start of the tumbling window that contains ``ts``."""
    step = F.lit(int(interval_s) * 1_000_000)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def shift_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(seconds) * 1_000_000))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC, independent of the session zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_label(ts: Column) -> Column:
    """``yyyyMMdd-HHmmss`` label of a timestamp in UTC."""
    secs = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    tod = F.pmod(secs, F.lit(86400))
    hh = F.lpad(F.floor(tod / 3600).cast("string"), 2, "0")
    mm = F.lpad(F.floor(F.pmod(tod, F.lit(3600)) / 60).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(tod, F.lit(60)).cast("string"), 2, "0")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lit("-"), hh, mm, ss)
