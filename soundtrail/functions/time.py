"""Event-time conversions between epoch milliseconds and timestamps.

All conversions are independent of the session time zone: instants are
built from epoch milliseconds, and wall-clock (zone-less) values are built
by adding milliseconds to the UTC epoch, so the same job gives the same rows
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch_ntz() -> Column:
    """1970-01-01 00:00:00 without zone; parsed from text, so no zone is involved."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def millis_to_instant(millis: Column) -> Column:
    """Epoch milliseconds to an instant (TIMESTAMP)."""
    return F.timestamp_millis(millis)


def instant_to_millis(ts: Column) -> Column:
    """Instant to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def millis_to_utc_wallclock(millis: Column) -> Column:
    """Epoch milliseconds to the UTC wall-clock time without zone (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MILLISECOND", millis, _epoch_ntz())


def utc_wallclock_to_millis(ts_ntz: Column) -> Column:
    """UTC wall-clock time (TIMESTAMP_NTZ) back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ts_ntz)


def seconds_text_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds rendered as text and parsed back, as in SQL test fixtures."""
    return F.to_timestamp(F.from_unixtime(seconds))


DAY_MS = 86_400_000
# Epoch milliseconds of the first and the last instant of the years 0001 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def utc_day(millis: Column) -> Column:
    """UTC calendar day of epoch milliseconds."""
    return F.date_from_unix_date(((millis - F.pmod(millis, F.lit(DAY_MS))) / F.lit(DAY_MS)).cast("int"))


def nearest_unit(epoch: Column, seen: Column) -> Column:
    """``'ms'`` or ``'s'``: the unit in which ``epoch`` is nearer to the instant ``seen``, ``'ms'`` when equally near.

    Readings outside the years 0001 to 9999 do not count; null when neither does.
    """
    def distance(micros_per_unit: int) -> Column:
        return F.abs(epoch * F.lit(micros_per_unit) - F.unix_micros(seen))
    milliseconds, seconds = epoch.between(FIRST_MS, LAST_MS), epoch.between(FIRST_MS // 1000, LAST_MS // 1000)
    return (F.when(seconds, F.when(distance(1_000_000) < distance(1000), F.lit("s")).otherwise(F.lit("ms")))
            .when(milliseconds, F.lit("ms")))
