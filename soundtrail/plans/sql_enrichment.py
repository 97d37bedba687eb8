"""Enrichment written in Spark SQL: temp views, an enriched view, and a table function.

``register_enrichment`` registers three names for SQL:

* ``listening_events`` - valid raw events, ``timestamp`` as the UTC
  wall-clock time (TIMESTAMP_NTZ, millisecond precision);
* ``song_catalog`` - the clean catalog;
* ``enriched_songs`` - each event left-joined to the catalog, the looked-up
  fields named ``title``, ``author`` and ``length``;

and the table function ``Enrich(songId)``, which yields the (title, author,
length) of a catalog song, or no row. It is a SQL function whose body is a
query, so ``LEFT JOIN LATERAL Enrich(songId)`` is decorrelated by the
optimizer into an ordinary equi-join with the catalog; it is never called
once per row, and it works on streams as a stream-static join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.time import millis_to_utc_wallclock
from soundtrail.plans.common import catalog, raw_events

EVENTS_VIEW = "listening_events"
CATALOG_VIEW = "song_catalog"
ENRICHED_VIEW = "enriched_songs"
ENRICH_FUNCTION = "Enrich"

ENRICHED_VIEW_DDL = f"""
CREATE OR REPLACE TEMPORARY VIEW {ENRICHED_VIEW} AS
SELECT e.songId, e.timestamp, e.type, e.userId, c.name AS title, c.author, c.length
FROM {EVENTS_VIEW} e LEFT JOIN {CATALOG_VIEW} c ON e.songId = c.id
"""

ENRICH_FUNCTION_DDL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION {ENRICH_FUNCTION}(song_id BIGINT)
RETURNS TABLE (title STRING, author STRING, length INT)
RETURN SELECT name, author, length FROM {CATALOG_VIEW} WHERE id = song_id
"""

MATCHED_SQL = f"SELECT * FROM {ENRICHED_VIEW} WHERE title IS NOT NULL"
UNMATCHED_SQL = f"SELECT * FROM {ENRICHED_VIEW} WHERE title IS NULL"
ENRICH_BY_FUNCTION_SQL = f"""
SELECT e.songId, e.timestamp, e.type, e.userId, t.title, t.author, t.length
FROM {EVENTS_VIEW} e LEFT JOIN LATERAL {ENRICH_FUNCTION}(e.songId) t ON TRUE
"""

# The enriched view on DuckDB over the landed tables.
ENRICHED_VIEW_SQL = """
WITH v AS (
  SELECT * FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
), d AS (SELECT DISTINCT id, length, name, author FROM songs),
cat AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1))
SELECT v.songId, CAST(make_timestamp(v."timestamp" * 1000) AS TIMESTAMP) AS "timestamp", v.type, v.userId,
       cat.name AS title, cat.author, cat.length
FROM v LEFT JOIN cat ON v.songId = cat.id
"""
ENRICHED_MATCHED_SQL = f"SELECT * FROM ({ENRICHED_VIEW_SQL}) WHERE title IS NOT NULL"
ENRICHED_UNMATCHED_SQL = f"SELECT * FROM ({ENRICHED_VIEW_SQL}) WHERE title IS NULL"


def sql_events(events: DataFrame) -> DataFrame:
    """Raw events with the event time as a UTC wall-clock TIMESTAMP_NTZ."""
    return events.select("songId", millis_to_utc_wallclock(F.col("timestamp")).alias("timestamp"), "type",
                         "userId")


def register_enrichment(spark: SparkSession, events: DataFrame, song_catalog: DataFrame) -> None:
    """Register the events and catalog views, the enriched view and ``Enrich``."""
    sql_events(events).createOrReplaceTempView(EVENTS_VIEW)
    song_catalog.createOrReplaceTempView(CATALOG_VIEW)
    spark.sql(ENRICHED_VIEW_DDL)
    spark.sql(ENRICH_FUNCTION_DDL)


def _registered(spark: SparkSession, tables_dir: str) -> None:
    register_enrichment(spark, raw_events(spark, tables_dir), catalog(spark, tables_dir))


def enriched_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event with title, author and length from the catalog (nulls on a miss)."""
    _registered(spark, tables_dir)
    return spark.table(ENRICHED_VIEW)


def enriched_view_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched view rows whose title is present."""
    _registered(spark, tables_dir)
    return spark.sql(MATCHED_SQL)


def enriched_view_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched view rows whose title is null, including catalog songs without a name."""
    _registered(spark, tables_dir)
    return spark.sql(UNMATCHED_SQL)


def enriched_by_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment through the ``Enrich`` table function, left-joined laterally."""
    _registered(spark, tables_dir)
    return spark.sql(ENRICH_BY_FUNCTION_SQL)
