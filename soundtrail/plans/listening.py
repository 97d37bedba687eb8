"""Listening reports over the raw log and the catalog: listening time, what is played next, daily charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtrail.operators import listening
from soundtrail.operators.sessions import DEFAULT_GAP
from soundtrail.plans.common import catalog, raw_events

# The statements below are DuckDB SQL over the tables registered as views.
_EVENTS_AND_SONGS = """
WITH e AS (
  SELECT DISTINCT songId, "timestamp" AS ms, type, userId FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
), c AS (
  SELECT * FROM (SELECT DISTINCT id, length, name, author FROM songs) QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

# Listening time per song: a play ends at the listener's next event, at the latest after the song's length.
LISTENING_TIME_SQL = f"""{_EVENTS_AND_SONGS}, n AS (
  SELECT *, min(ms) OVER (PARTITION BY userId ORDER BY ms RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM e
)
SELECT songId, name AS title, count(*) AS plays, count(*) FILTER (WHERE later IS NULL OR later - ms >= length) AS full_plays,
       CAST(sum(least(coalesce(later - ms, length), length)) AS BIGINT) AS listened_ms
FROM n JOIN c ON id = songId WHERE type = 'PLAY' AND length > 0 GROUP BY songId, name
"""

# The ten most played songs of each UTC day.
DAILY_CHART_SQL = f"""{_EVENTS_AND_SONGS}, d AS (
  SELECT CAST(make_timestamp(ms * 1000) AS DATE) AS day, songId, count(*) AS plays, count(DISTINCT userId) AS listeners
  FROM e WHERE type = 'PLAY' AND songId IN (SELECT id FROM c) GROUP BY ALL
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY plays DESC, songId) AS INTEGER) AS rank, songId,
       name AS title, author, plays, listeners
FROM d JOIN c ON id = songId QUALIFY rank <= 10
"""

# Consecutive plays within 20-minute sessions, counted per pair of catalog songs.
SONG_TRANSITIONS_SQL = f"""{_EVENTS_AND_SONGS}, f AS (
  SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) > 1200000 THEN 1 ELSE 0 END AS s FROM e
), g AS (
  SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM f
), p AS (
  SELECT songId, lead(songId) OVER (PARTITION BY userId, sid ORDER BY ms, songId) AS next_songId FROM g WHERE type = 'PLAY'
), t AS (
  SELECT songId, next_songId, count(*) AS times FROM p
  WHERE songId IN (SELECT id FROM c) AND next_songId IN (SELECT id FROM c) GROUP BY ALL
)
SELECT songId, next_songId, times, CAST(times AS DOUBLE) / sum(times) OVER (PARTITION BY songId) AS share FROM t
"""


def song_listening_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog song: plays, plays heard to the end, and how long it was listened to."""
    return listening.listening_time(raw_events(spark, tables_dir), catalog(spark, tables_dir))


def daily_song_chart(spark: SparkSession, tables_dir: str, size: int = 10) -> DataFrame:
    """The most played catalog songs of each UTC day, ten by default."""
    return listening.daily_chart(raw_events(spark, tables_dir), catalog(spark, tables_dir), size)


def song_transitions(spark: SparkSession, tables_dir: str, gap=DEFAULT_GAP) -> DataFrame:
    """How often each catalog song is followed by each other one within a session."""
    return listening.transitions(raw_events(spark, tables_dir), catalog(spark, tables_dir), gap)
