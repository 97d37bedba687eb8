"""Artist-streak jobs over the enriched log and over the raw log enriched on the fly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.render import song_count_text
from soundtrail.operators.streaks import DEFAULT_STREAK_GAP, DEFAULT_THRESHOLD, artist_streaks
from soundtrail.plans.common import DEFAULT_ARTIST, enriched_from_raw
from soundtrail.sources.tables import read_enriched_events


def _streak_sql(source: str, reset_condition: str) -> str:
    return f"""
WITH RECURSIVE e AS (
  SELECT userId, ts, row_number() OVER (PARTITION BY userId ORDER BY ts) AS rn FROM ({source})
), s(userId, rn, ts, c) AS (
  SELECT userId, rn, ts, 1 FROM e WHERE rn = 1
  UNION ALL
  SELECT e.userId, e.rn, e.ts, CASE WHEN {reset_condition} THEN 1 ELSE s.c + 1 END
  FROM s JOIN e ON e.userId = s.userId AND e.rn = s.rn + 1
)
SELECT CAST(userId AS INT) AS userId, CAST(c AS INT) AS songCount FROM s WHERE c >= 3
"""


_ENRICHED_ARTIST_ROWS = """
SELECT userId, "timestamp" AS ts FROM enriched_events
WHERE song IS NOT NULL AND "timestamp" IS NOT NULL AND song.author = 'Quiet Meridian'
"""

_RAW_ARTIST_ROWS = """
SELECT v.userId, v."timestamp" AS ts
FROM song_events v
JOIN (SELECT d.* FROM (SELECT DISTINCT id, length, name, author FROM songs) d
      WHERE d.id IN (SELECT id FROM (SELECT DISTINCT id, length, name, author FROM songs)
                     GROUP BY id HAVING count(*) = 1)) cat
  ON v.songId = cat.id
WHERE v.songId IS NOT NULL AND v."timestamp" IS NOT NULL AND v.userId IS NOT NULL
  AND v.type IN ('PLAY', 'PAUSE', 'SKIP') AND cat.author = 'Quiet Meridian'
"""

# Row-by-row state machine on DuckDB (recursive over each user's events in
# time order), for "Quiet Meridian" with a 15-minute (900,000 ms) gap.
ARTIST_STREAKS_SQL = _streak_sql(_ENRICHED_ARTIST_ROWS, "e.ts - s.ts > 900000 AND s.c >= 2")
ARTIST_STREAKS_STRICT_SQL = _streak_sql(_ENRICHED_ARTIST_ROWS, "e.ts - s.ts > 900000")
ARTIST_STREAKS_FROM_RAW_SQL = _streak_sql(_RAW_ARTIST_ROWS, "e.ts - s.ts > 900000 AND s.c >= 2")
STREAK_REPORT_SQL = f"""
SELECT 'SongCount{{userId=' || userId || ', songCount=' || songCount || '}}' AS line
FROM ({ARTIST_STREAKS_SQL})
"""


def _artist_rows(enriched: DataFrame, artist: str) -> DataFrame:
    return enriched.where(F.col("song").isNotNull() & F.col("timestamp").isNotNull()
                          & (F.col("song.author") == F.lit(artist))).select("userId", "timestamp")


def enriched_artist_streaks(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                            gap=DEFAULT_STREAK_GAP, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Streak counts of one artist over the enriched log; a lone event never expires."""
    return artist_streaks(_artist_rows(read_enriched_events(spark, tables_dir), artist), gap, threshold)


def strict_artist_streaks(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                          gap=DEFAULT_STREAK_GAP, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Streak counts where every state, a lone event's included, expires after the gap."""
    return artist_streaks(_artist_rows(read_enriched_events(spark, tables_dir), artist), gap, threshold,
                          expire_singletons=True)


def raw_log_artist_streaks(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                           gap=DEFAULT_STREAK_GAP, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Streak counts over raw events enriched against the clean catalog."""
    return artist_streaks(_artist_rows(enriched_from_raw(spark, tables_dir), artist), gap, threshold)


def streak_report_lines(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                        gap=DEFAULT_STREAK_GAP) -> DataFrame:
    """Streak counts rendered as ``SongCount{...}`` lines."""
    counts = enriched_artist_streaks(spark, tables_dir, artist, gap)
    return counts.select(song_count_text(F.col("userId"), F.col("songCount")).alias("line"))
