"""Raw event-log jobs: typed scan, quarantine, time conversion, dedup,
JSON export, replay ordering, lateness and per-song and per-artist counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.time import instant_to_millis, millis_to_instant, millis_to_utc_wallclock, nearest_unit
from soundtrail.operators import replay
from soundtrail.operators.validation import quarantine_events
from soundtrail.plans.common import catalog, landed_valid_events, raw_events
from soundtrail.sources.tables import read_song_events

# Invalid raw rows with the first failing check.
QUARANTINE_SQL = """
SELECT *, CASE WHEN songId IS NULL THEN 'null songId' WHEN "timestamp" IS NULL THEN 'null timestamp'
               WHEN type IS NULL THEN 'null type' WHEN userId IS NULL THEN 'null userId' ELSE 'bad type' END AS reason
FROM song_events
WHERE songId IS NULL OR "timestamp" IS NULL OR userId IS NULL OR type IS NULL OR type NOT IN ('PLAY', 'PAUSE', 'SKIP')
"""

# Epoch milliseconds to instants and back.
EVENT_TIME_SQL = """
SELECT "timestamp" AS millis, make_timestamp("timestamp" * 1000) AS event_time,
       CAST(make_timestamp("timestamp" * 1000) AS TIMESTAMP) AS event_time_local, "timestamp" AS back
FROM song_events WHERE "timestamp" IS NOT NULL
"""

_VALID = """songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL
  AND type IN ('PLAY', 'PAUSE', 'SKIP')"""

# One row per distinct valid event with its first arrival and copy count.
EVENTS_DEDUP_SQL = f"""
SELECT songId, "timestamp", type, userId, min(ingest_ts) AS ingest_ts, CAST(count(*) AS BIGINT) AS copies
FROM song_events WHERE {_VALID} GROUP BY ALL
"""

# Valid events with their compact JSON text.
EVENTS_TO_JSON_SQL = f"""
SELECT songId, "timestamp", type, userId,
       '{{"songId":' || songId || ',"timestamp":' || "timestamp" || ',"type":"' || type || '","userId":' || userId || '}}'
       AS json
FROM song_events WHERE {_VALID}
"""

# Replay order: arrival (event time plus 5 minutes for odd users) then tie keys.
ARRIVAL_ORDER_SQL = f"""
WITH a AS (
  SELECT songId, "timestamp", type, userId,
         "timestamp" + CASE WHEN userId % 2 <> 0 THEN 300000 ELSE 0 END AS arrival_ms
  FROM song_events WHERE {_VALID}
)
SELECT songId, "timestamp", type, userId, make_timestamp(arrival_ms * 1000) AS arrival,
       row_number() OVER (ORDER BY arrival_ms, userId, "timestamp", songId, type) AS seq
FROM a
"""

# Late rows behind a 5-minute watermark taken over strictly earlier arrivals.
LATE_ARRIVALS_SQL = f"""
WITH v AS (
  SELECT *, CASE WHEN "timestamp" * 1000 <= epoch_us(ingest_ts) THEN "timestamp" END AS raises
  FROM song_events WHERE {_VALID}
), w AS (
  SELECT *, max(raises) OVER (ORDER BY ingest_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)
            - 300000 AS wm
  FROM v
)
SELECT songId, "timestamp", type, userId, ingest_ts, make_timestamp(wm * 1000) AS watermark,
       CAST(wm - "timestamp" AS BIGINT) AS lateness_ms
FROM w WHERE "timestamp" < wm
"""

# Per song id: events by type, listeners and the clean-catalog title.
SONG_EVENT_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM song_events WHERE {_VALID}),
d AS (SELECT DISTINCT id, length, name, author FROM songs),
cat AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
c AS (
  SELECT songId, count(*) AS events, count(*) FILTER (WHERE type = 'PLAY') AS plays,
         count(*) FILTER (WHERE type = 'PAUSE') AS pauses, count(*) FILTER (WHERE type = 'SKIP') AS skips,
         count(DISTINCT userId) AS listeners
  FROM v GROUP BY songId
)
SELECT c.songId, CAST(events AS BIGINT) AS events, CAST(plays AS BIGINT) AS plays,
       CAST(pauses AS BIGINT) AS pauses, CAST(skips AS BIGINT) AS skips,
       CAST(listeners AS BIGINT) AS listeners, cat.name AS title
FROM c LEFT JOIN cat ON c.songId = cat.id
"""

# Per exact author string: events and distinct listeners among catalog hits.
ARTIST_EVENT_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM song_events WHERE {_VALID}),
d AS (SELECT DISTINCT id, length, name, author FROM songs),
cat AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1))
SELECT cat.author, CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT v.userId) AS BIGINT) AS listeners
FROM v JOIN cat ON v.songId = cat.id WHERE cat.author IS NOT NULL GROUP BY cat.author
"""

# Event times read in the unit, milliseconds or seconds, that brings them nearer to the arrival.
REPAIRED_TIMES_SQL = f"""
WITH v AS (
  SELECT songId, "timestamp", type, userId, epoch_us(ingest_ts) AS arrived,
         CASE WHEN "timestamp" BETWEEN -62135596800000 AND 253402300799999 THEN "timestamp" * 1000 END AS ms,
         CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799 THEN "timestamp" * 1000000 END AS s
  FROM song_events WHERE {_VALID}
), u AS (
  SELECT *, CASE WHEN abs(s - arrived) < abs(ms - arrived) THEN 's' WHEN ms IS NOT NULL THEN 'ms' END AS unit FROM v
)
SELECT songId, "timestamp", type, userId, unit, make_timestamp(CASE unit WHEN 's' THEN s ELSE ms END) AS event_time,
       strftime(make_timestamp(CASE unit WHEN 's' THEN s ELSE ms END), '%Y-%m-%d %H:%M:%S') AS event_time_text
FROM u
"""


def typed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events of the landed log, read with the fixed schema."""
    return raw_events(spark, tables_dir)


def quarantined_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid raw rows with every landed column and the failing check."""
    return quarantine_events(read_song_events(spark, tables_dir))


def event_time_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch milliseconds as an instant, as a UTC wall-clock time, and back."""
    ev = read_song_events(spark, tables_dir).where(F.col("timestamp").isNotNull())
    inst = millis_to_instant(F.col("timestamp"))
    return ev.select(F.col("timestamp").alias("millis"), inst.alias("event_time"),
                     millis_to_utc_wallclock(F.col("timestamp")).alias("event_time_local"),
                     instant_to_millis(inst).alias("back"))


def deduplicated_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct valid event: first arrival and number of copies.

    A plain grouping aggregate: copies of one event are combined map-side
    before the shuffle.
    """
    ev = landed_valid_events(spark, tables_dir)
    return ev.groupBy("songId", "timestamp", "type", "userId").agg(
        F.min("ingest_ts").alias("ingest_ts"), F.count(F.lit(1)).alias("copies"))


def events_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with their compact JSON object text."""
    from soundtrail.functions.jsoncodec import event_json
    ev = raw_events(spark, tables_dir)
    return ev.select("songId", "timestamp", "type", "userId", event_json().alias("json"))


def replay_order(spark: SparkSession, tables_dir: str, delay=replay.DEFAULT_DELAY) -> DataFrame:
    """Valid events with their replay arrival time and position."""
    return replay.arrival_order(raw_events(spark, tables_dir), delay)


def write_replay(spark: SparkSession, tables_dir: str, output_dir: str, delay=replay.DEFAULT_DELAY) -> None:
    """Write the events for replay to a new folder, range-partitioned and sorted by position."""
    ordered = replay_order(spark, tables_dir, delay)
    ordered.repartitionByRange("seq").sortWithinPartitions("seq").write.parquet(output_dir)


def late_rows(spark: SparkSession, tables_dir: str, delay=replay.DEFAULT_DELAY) -> DataFrame:
    """Valid rows that arrived behind a bounded out-of-orderness watermark."""
    return replay.late_arrivals(landed_valid_events(spark, tables_dir), delay)


def song_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per song id: events, plays, pauses, skips, distinct listeners and catalog title.

    Aggregates first and joins the catalog to the per-song result, so the
    join sees one row per song instead of one per event.
    """
    ev = raw_events(spark, tables_dir)
    t = F.col("type")
    per_song = ev.groupBy("songId").agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(t == "PLAY", 1)).alias("plays"),
        F.count(F.when(t == "PAUSE", 1)).alias("pauses"), F.count(F.when(t == "SKIP", 1)).alias("skips"),
        F.count_distinct("userId").alias("listeners"))
    titles = catalog(spark, tables_dir).select(F.col("id").alias("_cid"), F.col("name").alias("title"))
    return (per_song.join(titles, F.col("songId") == F.col("_cid"), "left")
            .select("songId", "events", "plays", "pauses", "skips", "listeners", "title"))


def artist_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact author string: events and distinct listeners among catalog hits.

    Events are first reduced to (song, user) pairs with their counts, so the
    catalog join and the final grouping work on pairs rather than events.
    """
    pairs = raw_events(spark, tables_dir).groupBy("songId", "userId").agg(F.count(F.lit(1)).alias("n"))
    authors = (catalog(spark, tables_dir).where(F.col("author").isNotNull())
               .select(F.col("id").alias("songId"), "author"))
    per_author_user = pairs.join(authors, "songId").groupBy("author", "userId").agg(F.sum("n").alias("n"))
    return per_author_user.groupBy("author").agg(
        F.sum("n").cast("long").alias("events"), F.count(F.lit(1)).alias("listeners"))


def approximate_song_listeners(spark: SparkSession, tables_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct listeners per song id (HyperLogLog++ sketches merged across tasks)."""
    ev = raw_events(spark, tables_dir)
    return ev.groupBy("songId").agg(F.approx_count_distinct("userId", relative_sd).alias("listeners"))


def repaired_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events with their true time, whether it was sent in milliseconds or in seconds."""
    unit = nearest_unit(F.col("timestamp"), F.col("ingest_ts"))
    millis = F.when(F.col("unit") == "s", F.col("timestamp") * 1000).when(F.col("unit") == "ms", F.col("timestamp"))
    return (landed_valid_events(spark, tables_dir).withColumn("unit", unit).withColumn("_millis", millis)
            .select("songId", "timestamp", "type", "userId", "unit", millis_to_instant(F.col("_millis")).alias("event_time"),
                    F.left(millis_to_utc_wallclock(F.col("_millis")).cast("string"), F.lit(19)).alias("event_time_text")))
