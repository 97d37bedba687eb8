"""Enrichment jobs: look each raw event's song up in the clean catalog.

Hits become enriched events with the song nested; misses stay raw and go to
a dead-letter output. Hits plus misses always equal the valid input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.render import dead_letter_text, enriched_event_text
from soundtrail.operators import enrich as E
from soundtrail.operators.catalog import clean_catalog
from soundtrail.operators.validation import quarantine_events
from soundtrail.plans.common import DEFAULT_ARTIST, catalog, raw_events
from soundtrail.sources.tables import read_enriched_events, read_song_events, read_songs

# Valid raw events (the shared predicate of the raw-log queries below).
VALID_EVENTS_SQL = """
SELECT songId, "timestamp", type, userId FROM song_events
WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
"""

_CLEAN_CATALOG_CTE = """
cat AS (
  SELECT d.* FROM (SELECT DISTINCT id, length, name, author FROM songs) d
  JOIN (SELECT id FROM (SELECT DISTINCT id, length, name, author FROM songs) GROUP BY id HAVING count(*) = 1) k
  USING (id)
)"""

# Hits: valid events whose song id is a clean-catalog id, song nested.
ENRICH_VALID_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}), {_CLEAN_CATALOG_CTE}
SELECT {{'id': cat.id, 'length': cat.length, 'name': cat.name, 'author': cat.author}} AS song,
       v."timestamp", v.type, v.userId
FROM v JOIN cat ON v.songId = cat.id
"""

# Misses: valid events without a clean-catalog song, unchanged.
ENRICH_INVALID_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}), {_CLEAN_CATALOG_CTE}
SELECT v.* FROM v WHERE v.songId NOT IN (SELECT id FROM cat)
"""

# Every valid event once, with the song struct or null, and the hit flag.
ENRICH_SPLIT_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}), {_CLEAN_CATALOG_CTE}
SELECT v.songId, v."timestamp", v.type, v.userId,
       CASE WHEN cat.id IS NULL THEN NULL
            ELSE {{'id': cat.id, 'length': cat.length, 'name': cat.name, 'author': cat.author}} END AS song,
       cat.id IS NOT NULL AS matched
FROM v LEFT JOIN cat ON v.songId = cat.id
"""

ENRICH_LOOKUP_SQL = f"""
WITH v AS ({VALID_EVENTS_SQL}), {_CLEAN_CATALOG_CTE}
SELECT v.songId, v."timestamp", v.type, v.userId,
       CASE WHEN cat.id IS NULL THEN NULL
            ELSE {{'id': cat.id, 'length': cat.length, 'name': cat.name, 'author': cat.author}} END AS song
FROM v LEFT JOIN cat ON v.songId = cat.id
"""

# Enriched rows reduced back to raw events.
PROJECT_RAW_SQL = """
SELECT song.id AS songId, "timestamp", type, userId FROM enriched_events
"""

# Enriched rows of one artist, exact match.
FILTER_BY_ARTIST_SQL = """
SELECT * FROM enriched_events WHERE song.author = 'Quiet Meridian'
"""

# Disagreements between embedded songs and the clean catalog.
ENRICHMENT_DRIFT_SQL = f"""
WITH {_CLEAN_CATALOG_CTE.strip()},
e AS (SELECT song.id AS id, song.length AS length, song.name AS name, song.author AS author
      FROM enriched_events WHERE song.id IS NOT NULL)
SELECT e.id, e.length, e.name, e.author, cat.length AS cat_length, cat.name AS cat_name,
       cat.author AS cat_author, cat.id IS NOT NULL AS in_catalog, CAST(count(*) AS BIGINT) AS "rows"
FROM e LEFT JOIN cat ON e.id = cat.id
WHERE cat.id IS NULL OR e.length IS DISTINCT FROM cat.length OR e.name IS DISTINCT FROM cat.name
   OR e.author IS DISTINCT FROM cat.author
GROUP BY ALL
"""


def _iso_ms(ms: str) -> str:
    """ISO-8601 UTC text of epoch milliseconds, fraction only when not zero (DuckDB)."""
    return (f"strftime(make_timestamp(({ms}) * 1000), '%Y-%m-%dT%H:%M:%S') || "
            f"CASE WHEN ({ms}) % 1000 <> 0 THEN printf('.%03d', ({ms}) % 1000) ELSE '' END || 'Z'")


def _text(v: str) -> str:
    return f"coalesce(CAST({v} AS VARCHAR), 'null')"


# Dead-letter lines of the lookup misses.
DEAD_LETTER_LINES_SQL = f"""
SELECT 'Could not enrich event: SongEvent{{songId=' || songId || ', timestamp=' || {_iso_ms('"timestamp"')} ||
       ', type=' || type || ', userId=' || userId || '}}' AS line
FROM ({ENRICH_INVALID_SQL})
"""

# Enriched events with an event time as printed record lines.
ENRICHED_EVENT_LINES_SQL = f"""
SELECT 'EnrichedSongEvent{{song=' ||
       CASE WHEN song IS NULL THEN 'null' ELSE
         'Song{{id=' || {_text('song.id')} || ', length=' || {_text('song.length')} || ', name=''' ||
         {_text('song.name')} || ''', author=''' || {_text('song.author')} || '''}}' END ||
       ', timestamp=' || {_iso_ms('"timestamp"')} || ', type=' || {_text('type')} || ', userId=' || userId || '}}'
       AS line
FROM enriched_events WHERE "timestamp" IS NOT NULL
"""

def lookup_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid raw event with ``song``: the catalog struct, or null on a miss."""
    return E.lookup(raw_events(spark, tables_dir), catalog(spark, tables_dir))


def enriched_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events whose song is in the catalog, as enriched events."""
    return E.hits(raw_events(spark, tables_dir), catalog(spark, tables_dir))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events whose song is not in the catalog, unchanged."""
    return E.misses(raw_events(spark, tables_dir), catalog(spark, tables_dir))


def dead_letter_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup miss rendered as its dead-letter text line."""
    miss = dead_letters(spark, tables_dir)
    return miss.select(dead_letter_text(F.col("songId"), F.col("timestamp"), F.col("type"),
                                        F.col("userId")).alias("line"))


def split_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event once, with its catalog song (or null) and ``matched``."""
    return E.split_lookup(raw_events(spark, tables_dir), catalog(spark, tables_dir))


def raw_from_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events reduced to raw events, songId taken from the nested song."""
    return E.project_raw(read_enriched_events(spark, tables_dir))


def artist_events(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST) -> DataFrame:
    """Enriched events of one artist, matched exactly."""
    return E.filter_by_artist(read_enriched_events(spark, tables_dir), artist)


def enriched_event_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events with an event time rendered as ``EnrichedSongEvent{...}`` lines."""
    ev = read_enriched_events(spark, tables_dir).where(F.col("timestamp").isNotNull())
    return ev.select(enriched_event_text(F.col("song"), F.col("timestamp"), F.col("type"),
                                         F.col("userId")).alias("line"))


def embedded_song_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs embedded in enriched events that disagree with the clean catalog.

    Events are pre-aggregated per distinct embedded song before the join, so
    the catalog join sees one row per distinct song version, not per event.
    """
    ev = read_enriched_events(spark, tables_dir).where(F.col("song.id").isNotNull())
    embedded = (ev.groupBy(F.col("song.id").alias("id"), F.col("song.length").alias("length"),
                           F.col("song.name").alias("name"), F.col("song.author").alias("author"))
                .agg(F.count(F.lit(1)).alias("rows")))
    cat = catalog(spark, tables_dir).select(
        F.col("id").alias("_cid"), F.col("length").alias("cat_length"), F.col("name").alias("cat_name"),
        F.col("author").alias("cat_author"))
    joined = embedded.join(cat, F.col("id") == F.col("_cid"), "left")
    same = (F.col("length").eqNullSafe(F.col("cat_length")) & F.col("name").eqNullSafe(F.col("cat_name"))
            & F.col("author").eqNullSafe(F.col("cat_author")))
    return (joined.where(F.col("_cid").isNull() | ~same)
            .select("id", "length", "name", "author", "cat_length", "cat_name", "cat_author",
                    F.col("_cid").isNotNull().alias("in_catalog"), "rows"))


def enrichment_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   catalog_path: str | None = None) -> DataFrame:
    """The whole enrichment job over the landed log.

    ``catalog_path`` points at the song catalog (Parquet); by default it is
    the ``songs`` table of ``tables_dir``.

    Reads the log with its fixed schema, quarantines invalid rows, rejects
    conflicting catalog ids, and looks every valid event up once. With
    ``output_dir`` it writes four tables there: ``enriched`` (hits as
    enriched events), ``dead_letters`` (misses unchanged, with their message
    line), ``quarantine`` (invalid rows with reasons) and
    ``catalog_conflicts``; none of them may exist yet. The lookup result is
    written once and both outputs are read back from it, so the source is
    scanned a single time.
    Returns every valid event with its song (or null) and ``matched``.
    """
    from soundtrail.operators.catalog import catalog_conflicts
    from soundtrail.schemas import SONG
    landed = read_song_events(spark, tables_dir)
    songs = spark.read.schema(SONG).parquet(catalog_path) if catalog_path else read_songs(spark, tables_dir)
    split = E.split_lookup(raw_events(spark, tables_dir), clean_catalog(songs))
    if output_dir is None:
        return split
    split.write.parquet(f"{output_dir}/lookup")
    result = spark.read.parquet(f"{output_dir}/lookup")
    result.where("matched").select("song", "timestamp", "type", "userId").write.parquet(
        f"{output_dir}/enriched")
    (result.where(~F.col("matched"))
     .select("songId", "timestamp", "type", "userId",
             dead_letter_text(F.col("songId"), F.col("timestamp"), F.col("type"), F.col("userId")).alias("line"))
     .write.parquet(f"{output_dir}/dead_letters"))
    quarantine_events(landed).write.parquet(f"{output_dir}/quarantine")
    catalog_conflicts(songs).write.parquet(f"{output_dir}/catalog_conflicts")
    return result


def enrichment_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment job into a fresh run folder and return its lookup table."""
    from soundtrail.runtime import new_run_dir
    return enrichment_job(spark, tables_dir, new_run_dir(spark, "enrichment"))
