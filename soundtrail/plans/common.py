"""Inputs shared by the listening-event jobs: valid events and the clean catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtrail.operators.catalog import clean_catalog
from soundtrail.operators.enrich import hits
from soundtrail.operators.validation import valid_events, valid_landed_events
from soundtrail.sources.tables import read_song_events, read_songs

# Artist used by the artist jobs by default.
DEFAULT_ARTIST = "Quiet Meridian"


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events (songId, timestamp, type, userId) of the landed log."""
    return valid_events(read_song_events(spark, tables_dir))


def landed_valid_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events with their arrival time ``ingest_ts``."""
    return valid_landed_events(read_song_events(spark, tables_dir))


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean song catalog, one row per usable id."""
    return clean_catalog(read_songs(spark, tables_dir))


def enriched_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events whose song is in the clean catalog, with the song nested."""
    return hits(raw_events(spark, tables_dir), catalog(spark, tables_dir))
