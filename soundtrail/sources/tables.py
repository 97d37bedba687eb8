"""Read the landed tables with their declared schemas, as tables or streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from soundtrail.runtime import table_path
from soundtrail.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of table ``name`` with its fixed schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``: new Parquet files become micro-batches.

    A table stored as one file is read from its folder with a file-name
    filter, since a streaming file source watches folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_songs(spark, tables_dir):
    return read_table(spark, tables_dir, "songs")


def read_song_events(spark, tables_dir):
    return read_table(spark, tables_dir, "song_events")


def read_enriched_events(spark, tables_dir):
    return read_table(spark, tables_dir, "enriched_events")


def read_listens(spark, tables_dir):
    return read_table(spark, tables_dir, "listens")


def read_avro_topic(spark, tables_dir):
    return read_table(spark, tables_dir, "avro_topic")


def read_json_topic(spark, tables_dir):
    return read_table(spark, tables_dir, "json_topic")


def read_schema_registry(spark, tables_dir):
    return read_table(spark, tables_dir, "schema_registry")
