"""Enrichment of raw events from the clean catalog.

Every event yields exactly one row: hits carry the catalog song as a struct,
misses carry a null song. The struct is built only when the catalog key
matched, because a struct of null fields is not a null struct: a song whose
name is null is still a hit.

The join is a plain left equi-join without a broadcast hint. The catalog
grows with the data, so the planner decides: it broadcasts the catalog while
its estimated size stays under ``spark.sql.autoBroadcastJoinThreshold`` and
falls back to a sort-merge join beyond it, where adaptive execution splits
partitions of hot song ids (chart songs referenced everywhere).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.validation import RAW_FIELDS

SONG_STRUCT_FIELDS = ("id", "length", "name", "author")


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        F.col("id").alias("_cat_id"),
        F.struct(*[F.col(f) for f in SONG_STRUCT_FIELDS]).alias("_cat_song"))


def lookup(events: DataFrame, catalog: DataFrame, song_id: str = "songId") -> DataFrame:
    """Raw events with ``song``: the catalog row as a struct, or null on a miss.

    ``catalog`` must hold one row per id (see ``clean_catalog``).
    """
    joined = events.join(_catalog_side(catalog), F.col(song_id) == F.col("_cat_id"), "left")
    song = F.when(F.col("_cat_id").isNotNull(), F.col("_cat_song"))
    return joined.select(*[F.col(c) for c in events.columns], song.alias("song"))


def split_lookup(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lookup result plus ``matched``, true exactly when the song is present."""
    return lookup(events, catalog).withColumn("matched", F.col("song").isNotNull())


def hits(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events whose song id is in the catalog, unwrapped as enriched events.

    An inner join: the planner treats it as the hit half of the lookup and
    can prune the miss side entirely.
    """
    joined = events.join(_catalog_side(catalog), F.col("songId") == F.col("_cat_id"), "inner")
    return joined.select(F.col("_cat_song").alias("song"), "timestamp", "type", "userId")


def misses(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events whose song id is not in the catalog, unchanged (dead letters)."""
    return events.join(catalog.select(F.col("id").alias("songId")), "songId", "left_anti").select(*RAW_FIELDS)


def flat_enriched(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join that names the looked-up fields title, author and length.

    The event time becomes the UTC wall-clock time of the epoch milliseconds.
    """
    from soundtrail.functions.time import millis_to_utc_wallclock
    cat = catalog.select(F.col("id").alias("_cat_id"), F.col("name").alias("title"), "author", "length")
    joined = events.join(cat, F.col("songId") == F.col("_cat_id"), "left")
    return joined.select("songId", millis_to_utc_wallclock(F.col("timestamp")).alias("timestamp"),
                         "type", "userId", "title", "author", "length")


def project_raw(enriched: DataFrame) -> DataFrame:
    """Reduce enriched events back to raw events; songId comes from the nested song."""
    return enriched.select(F.col("song.id").alias("songId"), "timestamp", "type", "userId")


def filter_by_artist(enriched: DataFrame, artist: str) -> DataFrame:
    """Enriched events whose song author equals ``artist`` exactly."""
    return enriched.where(F.col("song.author") == F.lit(artist))
