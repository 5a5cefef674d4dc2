"""Strict date parsing and UTC timestamp arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats for the session log (yyyyMMdd) and for requests (year-month-day, zero padding optional).
# Anchored with \z because $ would accept a trailing newline. Year 0 is not a valid calendar year.
COMPACT_DAY_PATTERN = r"\A(?!0000)[0-9]{8}\z"
DASHED_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

MICROS_PER_MILLISECOND = 1_000
MICROS_PER_HOUR = 3_600_000 * MICROS_PER_MILLISECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def compact_day(text: Column) -> Column:
    """Parse ``text`` as a yyyyMMdd date of exactly eight ASCII digits, returning null if invalid."""
    iso_date = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(text.rlike(COMPACT_DAY_PATTERN), iso_date.try_cast("date"))


def dashed_day(text: Column) -> Column:
    """Parse ``text`` strictly as a year-month-day date, returning null if invalid."""
    return F.when(text.rlike(DASHED_DAY_PATTERN), text.try_cast("date"))


def truncate_time(timestamp: Column, interval_micros: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval_micros`` microseconds."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def utc_day(timestamp: Column, offset_micros: int = 0) -> Column:
    """Return the date of ``timestamp``, with days starting ``offset_micros`` microseconds after midnight UTC."""
    shifted_micros = F.unix_micros(timestamp) - offset_micros
    epoch_days = F.call_function(
        "div",
        shifted_micros - F.pmod(shifted_micros, F.lit(MICROS_PER_DAY)),
        F.lit(MICROS_PER_DAY),
    )
    return F.date_from_unix_date(epoch_days.cast("int"))
