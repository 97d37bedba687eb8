"""Validation of raw listening events.

An event is valid when songId, timestamp, type and userId are all present and
type is exactly one of the wire values. Invalid rows are not dropped silently:
:func:`quarantine_events` keeps them with the first failing check, so valid
plus quarantined rows always account for the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Wire values of the event type, compared exactly (case and spaces matter).
EVENT_TYPES = ("PLAY", "PAUSE", "SKIP")

RAW_FIELDS = ("songId", "timestamp", "type", "userId")


def invalid_reason(song_id: str = "songId", timestamp: str = "timestamp", type_: str = "type",
                   user_id: str = "userId") -> Column:
    """First failing check of a raw event, or null for a valid one."""
    return (F.when(F.col(song_id).isNull(), F.lit("null songId"))
            .when(F.col(timestamp).isNull(), F.lit("null timestamp"))
            .when(F.col(type_).isNull(), F.lit("null type"))
            .when(F.col(user_id).isNull(), F.lit("null userId"))
            .when(~F.col(type_).isin(*EVENT_TYPES), F.lit("bad type")))


def is_valid_event(song_id: str = "songId", timestamp: str = "timestamp", type_: str = "type",
                   user_id: str = "userId") -> Column:
    """True for a valid raw event; never null."""
    return (F.col(song_id).isNotNull() & F.col(timestamp).isNotNull() & F.col(user_id).isNotNull()
            & F.col(type_).isNotNull() & F.col(type_).isin(*EVENT_TYPES))


def valid_events(landed: DataFrame) -> DataFrame:
    """Valid rows as raw events (songId, timestamp, type, userId).

    The predicate is a plain conjunction of null checks and an IN list, so it
    reaches the Parquet scan as pushed filters.
    """
    return landed.where(is_valid_event()).select(*RAW_FIELDS)


def valid_landed_events(landed: DataFrame) -> DataFrame:
    """Valid rows with every landed column (arrival time included)."""
    return landed.where(is_valid_event())


def quarantine_events(landed: DataFrame) -> DataFrame:
    """Invalid rows with all their columns and the first failing check."""
    return (landed.withColumn("reason", invalid_reason())
            .where(F.col("reason").isNotNull()))
