"""Repeated-play jobs over the play log and over the raw event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.operators.runs import NEXT_ROW, PAST_LAST, repeated_runs
from soundtrail.plans.common import landed_valid_events
from soundtrail.sources.tables import read_listens

# Next-row matches by definition on DuckDB: per user in listeningid order,
# runs of equal non-null songs of three or more rows followed by a
# different non-null song; each run row with two run rows after it starts one.
REPEAT_RUNS_SQL = """
WITH r AS (
  SELECT userid, song, listeningid,
         lag(song) OVER w AS prev_song, lead(song) OVER w AS next_song,
         row_number() OVER w AS rn
  FROM listens WINDOW w AS (PARTITION BY userid ORDER BY listeningid)
), s AS (
  SELECT *, sum(CASE WHEN song IS NULL OR prev_song IS NULL OR song <> prev_song THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM r
), g AS (
  SELECT *, count(*) OVER (PARTITION BY userid, run) AS n,
         row_number() OVER (PARTITION BY userid, run ORDER BY rn) AS pos,
         max(listeningid) OVER (PARTITION BY userid, run) AS last_id
  FROM s
), t AS (
  SELECT *, max(CASE WHEN pos = n THEN CASE WHEN next_song IS NOT NULL THEN 1 ELSE 0 END END)
            OVER (PARTITION BY userid, run) AS term
  FROM g
)
SELECT userid, song, listeningid AS fli, last_id AS lli
FROM t WHERE song IS NOT NULL AND n >= 3 AND term = 1 AND pos <= n - 2
"""

REPEAT_RUN_COUNTS_SQL = f"""
SELECT song, CAST(count(*) AS BIGINT) AS matches, CAST(count(DISTINCT userid) AS BIGINT) AS listeners
FROM ({REPEAT_RUNS_SQL}) GROUP BY song
"""

# Matches over valid raw events in arrival order, the song id as the song.
REPEAT_RUNS_EVENTS_SQL = """
WITH v AS (
  SELECT * FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
), r AS (
  SELECT userId, songId, ingest_ts, lag(songId) OVER w AS prev_song, lead(songId) OVER w AS next_song,
         row_number() OVER w AS rn
  FROM v WINDOW w AS (PARTITION BY userId ORDER BY ingest_ts, "timestamp", songId, type)
), s AS (
  SELECT *, sum(CASE WHEN prev_song IS NULL OR songId <> prev_song THEN 1 ELSE 0 END)
            OVER (PARTITION BY userId ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM r
), t AS (
  SELECT *, count(*) OVER (PARTITION BY userId, run) AS n,
         row_number() OVER (PARTITION BY userId, run ORDER BY rn) AS pos,
         max(ingest_ts) OVER (PARTITION BY userId, run) AS last_ingest,
         max(CASE WHEN next_song IS NOT NULL AND next_song <> songId THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId, run) AS term
  FROM s
)
SELECT userId, songId, ingest_ts AS first_ingest, last_ingest FROM t WHERE n >= 3 AND term = 1 AND pos <= n - 2
"""


# Width of the arrival ranges that split each user's rows across tasks: a
# range of listening ids, and an hour of arrival time for the raw log.
LISTEN_ID_CHUNK = 1_000_000
ARRIVAL_CHUNK_MICROS = 3_600_000_000


# Past-last matches on DuckDB by walking each user's rows from the first:
# at a row that starts three or more equal songs followed by a different,
# non-null song, emit and jump past that following row; otherwise step on.
REPEAT_RUNS_PAST_LAST_SQL = """
WITH RECURSIVE r AS (
  SELECT userid, song, listeningid, row_number() OVER w AS rn, lag(song) OVER w AS prev_song,
         lead(song) OVER w AS next_song, lead(listeningid) OVER w AS next_id
  FROM listens WINDOW w AS (PARTITION BY userid ORDER BY listeningid)
), s AS (
  SELECT *, sum(CASE WHEN song IS NULL OR prev_song IS NULL OR song <> prev_song THEN 1 ELSE 0 END)
            OVER (PARTITION BY userid ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM r
), c AS (
  SELECT *, max(rn) OVER (PARTITION BY userid, run) AS e, max(listeningid) OVER (PARTITION BY userid, run) AS last_id
  FROM s
), t AS (
  SELECT c.*, CASE WHEN ends.next_id IS NOT NULL AND ends.next_song IS NOT NULL THEN 1 ELSE 0 END AS term
  FROM c JOIN c AS ends ON ends.userid = c.userid AND ends.rn = c.e
), walk(userid, i) AS (
  SELECT DISTINCT userid, 1 FROM t
  UNION ALL
  SELECT w.userid, CASE WHEN t.song IS NOT NULL AND t.term = 1 AND t.e - t.rn + 1 >= 3 THEN t.e + 2 ELSE w.i + 1 END
  FROM walk w JOIN t ON t.userid = w.userid AND t.rn = w.i
)
SELECT t.userid, t.song, t.listeningid AS fli, t.last_id AS lli
FROM walk w JOIN t ON t.userid = w.userid AND t.rn = w.i
WHERE t.song IS NOT NULL AND t.term = 1 AND t.e - t.rn + 1 >= 3
"""

def listen_repeat_runs(spark: SparkSession, tables_dir: str, after_match: str = NEXT_ROW,
                       min_repeats: int = 3, chunk_width: int = LISTEN_ID_CHUNK) -> DataFrame:
    """Repeated-play matches per user over the play log, in listeningid order."""
    chunk = F.floor(F.col("listeningid") / F.lit(chunk_width))
    return repeated_runs(read_listens(spark, tables_dir), "userid", "song", ["listeningid"], "listeningid",
                         min_repeats, after_match, chunk=chunk)


def listen_repeat_runs_past_last(spark: SparkSession, tables_dir: str, min_repeats: int = 3) -> DataFrame:
    """Repeated-play matches, resuming after the row that ended each match."""
    return listen_repeat_runs(spark, tables_dir, PAST_LAST, min_repeats)


def event_repeat_runs(spark: SparkSession, tables_dir: str, min_repeats: int = 3) -> DataFrame:
    """Repeated-play matches over valid raw events in arrival order, the song id as the song."""
    ev = landed_valid_events(spark, tables_dir)
    chunk = F.floor(F.unix_micros("ingest_ts") / F.lit(ARRIVAL_CHUNK_MICROS))
    return repeated_runs(ev, "userId", "songId", ["ingest_ts", "timestamp", "songId", "type"], "ingest_ts",
                         min_repeats, NEXT_ROW, fli="first_ingest", lli="last_ingest", chunk=chunk)


def repeat_run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song title: number of next-row matches and of matching listeners."""
    matches = listen_repeat_runs(spark, tables_dir)
    return matches.groupBy("song").agg(F.count(F.lit(1)).alias("matches"),
                                       F.count_distinct("userid").alias("listeners"))
