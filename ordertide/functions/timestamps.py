"""Strict ISO-8601 parsing of order times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An ISO date, or a date-time with 'T' or space, optional fraction and an optional
# 'Z' or +hh:mm / -hh:mm offset. Digits are ASCII only.
ISO_TIMESTAMP_REGEX = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_DATE_ONLY_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_HAS_ZONE_REGEX = r"(Z|[+-][0-9]{2}:[0-9]{2})\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO text to a timestamp; anything else, impossible dates included, is NULL.

    A bare date means midnight UTC and text without an offset is read as UTC,
    whatever the session time zone.
    """
    with_zone = (
        F.when(text.rlike(_DATE_ONLY_REGEX), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_HAS_ZONE_REGEX), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(text.rlike(ISO_TIMESTAMP_REGEX), with_zone.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, by arithmetic on epoch microseconds."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds, e.g. 2024-01-31T09:05:00.000000Z, in any session time zone."""
    micros = F.pmod(F.unix_micros(ts), F.lit(86_400_000_000))
    seconds = F.floor(micros / 1_000_000)
    clock = F.format_string("T%02d:%02d:%02d.%06dZ", F.floor(seconds / 3600), F.floor(seconds / 60) % 60,
                            seconds % 60, micros % 1_000_000)
    return F.concat(utc_date(ts).cast("string"), clock)
