"""Capture-time parsing and UTC calendar arithmetic as built-in expressions.

Every helper here works on the instant itself (microseconds since the epoch),
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted capture-time text: date, 'T', hh:mm:ss, optional fraction,
# optional zone 'Z' or +hh:mm / -hh:mm. No zone means UTC.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_event_ts(text: Column) -> Column:
    """ISO-8601 capture time to a UTC instant; anything else gives null."""
    text = F.regexp_replace(text, r"(\.\d{6})\d+", "$1")  # finer than a timestamp holds
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_INSTANT), zoned.try_cast("timestamp"))


def delay_seconds(ingest_ts: Column, event_ts: Column) -> Column:
    """ingest_ts minus event_ts in seconds, as a double (negative when early)."""
    return (F.unix_micros(ingest_ts) - F.unix_micros(event_ts)) / F.lit(float(MICROS_PER_SECOND))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: Column) -> Column:
    """The instant at which a UTC calendar date begins."""
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))


def utc_hour_of_day(ts: Column) -> Column:
    """The UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_truncate(ts: Column, unit: str) -> Column:
    """Truncate an instant to the start of its UTC hour or day."""
    size = {"hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size)) * F.lit(size))


def utc_week_monday(ts: Column) -> Column:
    """The Monday (UTC) that starts the ISO week of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    # 1970-01-01 was a Thursday: (days + 3) mod 7 is 0 on Mondays.
    return F.date_from_unix_date((days - F.pmod(days + F.lit(3), F.lit(7))).cast("int"))
