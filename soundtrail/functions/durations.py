"""Parsing of duration parameters (gaps, delays, bucket widths)."""

from __future__ import annotations

import datetime as _dt
import re

_UNITS_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "sec": 1000, "second": 1000, "seconds": 1000,
    "m": 60_000, "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def to_millis(value: int | str | _dt.timedelta) -> int:
    """A duration as whole milliseconds: an int (already ms), a timedelta, or text like ``"20 minutes"``."""
    if isinstance(value, bool):
        raise TypeError("a duration cannot be a boolean")
    if isinstance(value, int):
        return value
    if isinstance(value, _dt.timedelta):
        return int(value / _dt.timedelta(milliseconds=1))
    match = re.fullmatch(r"\s*(\d+)\s*([A-Za-z]+)\s*", str(value))
    if not match or match.group(2).lower() not in _UNITS_MS:
        raise ValueError(f"cannot read duration {value!r}")
    return int(match.group(1)) * _UNITS_MS[match.group(2).lower()]


def interval_text(millis: int) -> str:
    """Milliseconds as a Spark interval string, e.g. ``"1200000 milliseconds"``."""
    return f"{int(millis)} milliseconds"
