"""Session jobs: per-user event-time sessions over the landed logs and topics.

Each job reads its input, takes event time from the payload's epoch
milliseconds, and sessionises it with a 20-minute gap by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.render import user_statistics_text
from soundtrail.functions.time import utc_day
from soundtrail.operators import sessions as S
from soundtrail.plans.common import enriched_from_raw, raw_events
from soundtrail.sources.tables import read_enriched_events

# Sessions of the enriched log: userId widened to BIGINT, start and end as
# instants, bounds in epoch milliseconds. Runs on DuckDB over the tables
# registered as views; a session starts where the previous event of the user
# lies more than 20 minutes (1,200,000 ms) back.
ENRICHED_SESSIONS_SQL = """
WITH e AS (
  SELECT userId, "timestamp" AS ms FROM enriched_events WHERE "timestamp" IS NOT NULL
), f AS (
  SELECT userId, ms,
         CASE WHEN lag(ms) OVER (PARTITION BY userId ORDER BY ms) IS NULL
                OR ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) > 1200000 THEN 1 ELSE 0 END AS s
  FROM e
), g AS (
  SELECT userId, ms, sum(s) OVER (PARTITION BY userId ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT CAST(userId AS BIGINT) AS userId, CAST(count(*) AS BIGINT) AS "count",
       make_timestamp(min(ms) * 1000) AS start, make_timestamp((max(ms) + 1200000) * 1000) AS "end",
       CAST(max(ms) + 1200000 - min(ms) AS BIGINT) AS duration
FROM g GROUP BY userId, sid
"""

# Sessions of the valid raw log (same rules as above).
RAW_SESSIONS_SQL = """
WITH e AS (
  SELECT userId, "timestamp" AS ms FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL
    AND type IN ('PLAY', 'PAUSE', 'SKIP')
), f AS (
  SELECT userId, ms,
         CASE WHEN lag(ms) OVER (PARTITION BY userId ORDER BY ms) IS NULL
                OR ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) > 1200000 THEN 1 ELSE 0 END AS s
  FROM e
), g AS (
  SELECT userId, ms, sum(s) OVER (PARTITION BY userId ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT CAST(userId AS BIGINT) AS userId, CAST(count(*) AS BIGINT) AS "count",
       make_timestamp(min(ms) * 1000) AS start, make_timestamp((max(ms) + 1200000) * 1000) AS "end",
       CAST(max(ms) + 1200000 - min(ms) AS BIGINT) AS duration
FROM g GROUP BY userId, sid
"""


_VALID_RAW = """songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL
    AND type IN ('PLAY', 'PAUSE', 'SKIP')"""


def _sessions_sql(source: str, measures: str = "") -> str:
    """Sessions of ``source`` (userId, ms, type) with a 20-minute gap, as DuckDB SQL."""
    return f"""
WITH e AS ({source}), f AS (
  SELECT *, CASE WHEN lag(ms) OVER (PARTITION BY userId ORDER BY ms) IS NULL
                   OR ms - lag(ms) OVER (PARTITION BY userId ORDER BY ms) > 1200000 THEN 1 ELSE 0 END AS s
  FROM e
), g AS (
  SELECT *, sum(s) OVER (PARTITION BY userId ORDER BY ms RANGE UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT CAST(userId AS BIGINT) AS userId, CAST(count(*) AS BIGINT) AS "count",
       make_timestamp(min(ms) * 1000) AS start, make_timestamp((max(ms) + 1200000) * 1000) AS "end",
       CAST(max(ms) + 1200000 - min(ms) AS BIGINT) AS duration, min(ms) AS start_ms, max(ms) + 1200000 AS end_ms
       {measures}
FROM g GROUP BY userId, sid
"""


_RAW_SOURCE = f'SELECT userId, "timestamp" AS ms, type FROM song_events WHERE {_VALID_RAW}'
_CATALOG_HIT_SOURCE = f"""
SELECT userId, "timestamp" AS ms, type FROM song_events
WHERE {_VALID_RAW}
  AND songId IN (SELECT id FROM (SELECT DISTINCT id, length, name, author FROM songs) GROUP BY id HAVING count(*) = 1)
"""
_TYPE_MEASURES = """, CAST(count(*) FILTER (WHERE type = 'PLAY') AS BIGINT) AS plays,
       CAST(count(*) FILTER (WHERE type = 'PAUSE') AS BIGINT) AS pauses,
       CAST(count(*) FILTER (WHERE type = 'SKIP') AS BIGINT) AS skips"""

# Sessions over valid raw events whose song is a clean-catalog id.
CATALOG_SONG_SESSIONS_SQL = f"""
SELECT userId, "count", start, "end", duration FROM ({_sessions_sql(_CATALOG_HIT_SOURCE)})
"""

# Plays, pauses and skips per raw-log session.
SESSION_TYPES_SQL = f"""
SELECT userId, start, plays, pauses, skips FROM ({_sessions_sql(_RAW_SOURCE, _TYPE_MEASURES)})
"""

# Per-user totals over raw-log sessions.
USER_SESSION_TOTALS_SQL = f"""
SELECT userId, CAST(count(*) AS BIGINT) AS sessions, CAST(sum("count") AS BIGINT) AS events,
       CAST(sum(duration) AS BIGINT) AS total_duration, min(start) AS first_start, max("end") AS last_end
FROM ({_sessions_sql(_RAW_SOURCE)}) GROUP BY userId
"""

# Totals per user and UTC day on which sessions start.
DAILY_SESSIONS_SQL = f"""
SELECT userId, CAST(start AS DATE) AS day, count(*) AS sessions, CAST(sum("count") AS BIGINT) AS events,
       CAST(sum(duration) AS BIGINT) AS total_duration
FROM ({_sessions_sql(_RAW_SOURCE)}) GROUP BY ALL
"""


def _iso_sql(ms: str) -> str:
    """ISO-8601 UTC text of epoch milliseconds, fraction only when not zero (DuckDB)."""
    return (f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN ({ms}) % 1000 <> 0 THEN printf('.%03d', ({ms}) % 1000) ELSE '' END || 'Z'")


def _hms_sql(d: str) -> str:
    """[-]H:MM:SS of a duration in ms (DuckDB)."""
    return (f"CASE WHEN ({d}) < 0 THEN '-' ELSE '' END || printf('%d:%02d:%02d', abs({d}) // 1000 // 3600, "
            f"(abs({d}) // 1000 % 3600) // 60, abs({d}) // 1000 % 60)")


# Raw-log sessions as report lines.
SESSION_REPORT_SQL = f"""
SELECT userId, start, 'UserStatistics{{userId=' || userId || ', count=' || "count" || ', start=' ||
       {_iso_sql('start_ms')} || ', end=' || {_iso_sql('end_ms')} || ', duration=' || {_hms_sql('duration')} || '}}'
       AS line
FROM ({_sessions_sql(_RAW_SOURCE)})
"""

def enriched_log_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Sessions over the enriched event log; every row with an event time counts."""
    return S.session_stats(read_enriched_events(spark, tables_dir), gap)


def raw_log_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Sessions over the valid raw events, whether or not their song is known."""
    return S.session_stats(raw_events(spark, tables_dir), gap)


def catalog_song_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Sessions over raw events whose song is in the clean catalog."""
    return S.session_stats(enriched_from_raw(spark, tables_dir), gap)


def session_report_lines(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Raw-log sessions rendered as ``UserStatistics{...}`` report lines."""
    stats = raw_log_sessions(spark, tables_dir, gap)
    line = user_statistics_text(F.col("userId"), F.col("count"), F.unix_millis("start"), F.unix_millis("end"),
                                F.col("duration"))
    return stats.select("userId", "start", line.alias("line"))


def session_event_types(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Raw-log sessions with their counts of plays, pauses and skips."""
    stats = S.session_stats(raw_events(spark, tables_dir), gap, measures=S.type_measures())
    return stats.select("userId", "start", "plays", "pauses", "skips")


def user_session_totals(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Per-user number of sessions, events and listening time over the raw log."""
    return S.user_session_summary(raw_log_sessions(spark, tables_dir, gap))


def session_duration_percentiles(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of raw-log session duration."""
    return S.duration_quantiles(raw_log_sessions(spark, tables_dir, gap))


def daily_user_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Raw-log sessions, events and listening time per user and UTC day; a session belongs to the day it starts."""
    return (raw_log_sessions(spark, tables_dir, gap)
            .groupBy("userId", utc_day(F.unix_millis("start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("count").alias("events"),
                 F.sum("duration").alias("total_duration")))
