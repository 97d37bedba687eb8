"""Text rendering of records as printed report lines.

These reproduce the record formats of the listening-event jobs exactly:
instants in ISO-8601 UTC with a millisecond fraction only when it is not
zero, durations as ``[-]H:MM:SS``, and ``Name{field=value, ...}`` records
with ``null`` for missing values. All are built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from soundtrail.functions.time import millis_to_utc_wallclock

NULL_TEXT = "null"


def _text(c: Column) -> Column:
    """Value as text, ``null`` when missing."""
    return F.coalesce(c.cast("string"), F.lit(NULL_TEXT))


def iso_instant(millis: Column) -> Column:
    """Epoch milliseconds as an ISO-8601 UTC instant, e.g. ``2026-03-02T10:15:30Z``.

    Seconds are always printed; a ``.SSS`` fraction only when the
    milliseconds are not zero; years past 9999 carry a leading ``+``.
    """
    wall = millis_to_utc_wallclock(millis)
    frac = F.pmod(millis, F.lit(1000))
    text = F.concat(
        F.when(F.year(wall) > 9999, F.lit("+")).otherwise(F.lit("")),
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(frac != 0, F.format_string(".%03d", frac)).otherwise(F.lit("")),
        F.lit("Z"))
    return F.when(millis.isNotNull(), text)


def hms_duration(millis: Column) -> Column:
    """Duration in ms as ``[-]H:MM:SS``: whole seconds of the absolute value, hours unwrapped."""
    secs = F.abs(millis).cast("long") / 1000
    whole = F.floor(secs)
    body = F.format_string("%d:%02d:%02d", F.floor(whole / 3600), F.floor(F.pmod(whole, F.lit(3600)) / 60),
                           F.pmod(whole, F.lit(60)))
    return F.concat(F.when(millis < 0, F.lit("-")).otherwise(F.lit("")), body)


def song_text(song: Column) -> Column:
    """``Song{id=I, length=L, name='N', author='A'}`` or ``null`` for a missing song."""
    text = F.concat(F.lit("Song{id="), _text(song["id"]), F.lit(", length="), _text(song["length"]),
                    F.lit(", name='"), _text(song["name"]), F.lit("', author='"), _text(song["author"]),
                    F.lit("'}"))
    return F.when(song.isNotNull(), text).otherwise(F.lit(NULL_TEXT))


def song_event_text(song_id: Column, millis: Column, type_: Column, user_id: Column) -> Column:
    """``SongEvent{songId=S, timestamp=T, type=Y, userId=U}``."""
    return F.concat(F.lit("SongEvent{songId="), _text(song_id), F.lit(", timestamp="),
                    F.coalesce(iso_instant(millis), F.lit(NULL_TEXT)), F.lit(", type="), _text(type_),
                    F.lit(", userId="), _text(user_id), F.lit("}"))


def dead_letter_text(song_id: Column, millis: Column, type_: Column, user_id: Column) -> Column:
    """The dead-letter line for an event that could not be enriched."""
    return F.concat(F.lit("Could not enrich event: "), song_event_text(song_id, millis, type_, user_id))


def enriched_event_text(song: Column, millis: Column, type_: Column, user_id: Column) -> Column:
    """``EnrichedSongEvent{song=S, timestamp=T, type=Y, userId=U}``."""
    return F.concat(F.lit("EnrichedSongEvent{song="), song_text(song), F.lit(", timestamp="),
                    F.coalesce(iso_instant(millis), F.lit(NULL_TEXT)), F.lit(", type="), _text(type_),
                    F.lit(", userId="), _text(user_id), F.lit("}"))


def user_statistics_text(user_id: Column, count: Column, start_ms: Column, end_ms: Column,
                         duration: Column) -> Column:
    """``UserStatistics{userId=U, count=C, start=S, end=E, duration=D}``."""
    return F.concat(F.lit("UserStatistics{userId="), _text(user_id), F.lit(", count="), _text(count),
                    F.lit(", start="), iso_instant(start_ms), F.lit(", end="), iso_instant(end_ms),
                    F.lit(", duration="), hms_duration(duration), F.lit("}"))


def song_count_text(user_id: Column, song_count: Column) -> Column:
    """``SongCount{userId=U, songCount=C}``."""
    return F.concat(F.lit("SongCount{userId="), _text(user_id), F.lit(", songCount="), _text(song_count),
                    F.lit("}"))
