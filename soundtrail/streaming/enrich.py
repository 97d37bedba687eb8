"""Streaming enrichment: the raw log as a stream, enriched against the static catalog.

The clean catalog is computed once per run and stored as a table in the
run folder; each micro-batch joins to it (a stream-static join). One
``foreachBatch`` writes three tables: ``enriched`` (hits as enriched events),
``dead_letters`` (misses unchanged, with their message line) and
``quarantine`` (invalid rows with reasons). Each reads the files of the batch
anew: they are much smaller than a cached copy with a song in every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions.render import dead_letter_text
from soundtrail.operators.catalog import clean_catalog
from soundtrail.operators.enrich import split_lookup
from soundtrail.operators.validation import quarantine_events, valid_events
from soundtrail.sources.tables import read_songs, read_stream
from soundtrail.streaming.bounded import StreamRun, run_until_drained
from soundtrail.streaming.sinks import read_table_of_batches, write_batch


def run_enrichment_stream(spark: SparkSession, source: DataFrame, catalog: DataFrame, run: StreamRun) -> None:
    """Drain ``source`` (landed raw events) into the run's enriched, dead-letter and quarantine tables."""
    catalog_path = f"{run.root}/catalog"
    try:
        spark.read.parquet(catalog_path)
    except Exception:
        catalog.write.parquet(catalog_path)
    enriched_path, dead_path, quarantine_path = (run.output("enriched"), run.output("dead_letters"),
                                                 run.output("quarantine"))

    def process(batch: DataFrame, batch_id: int) -> None:
        cat = batch.sparkSession.read.parquet(catalog_path)
        split = split_lookup(valid_events(batch), cat)
        write_batch(split.where("matched").select("song", "timestamp", "type", "userId"), enriched_path, batch_id)
        misses = split.where(~F.col("matched")).select(
            "songId", "timestamp", "type", "userId",
            dead_letter_text(F.col("songId"), F.col("timestamp"), F.col("type"), F.col("userId")).alias("line"))
        write_batch(misses, dead_path, batch_id)
        write_batch(quarantine_events(batch), quarantine_path, batch_id)

    def start():
        return (source.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint())
                .trigger(availableNow=True).start())

    run_until_drained(start)


def stream_enrichment_split(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the streaming enrichment and return every delivered row with its song and ``matched``."""
    from pyspark.sql.types import StringType, StructField, StructType

    from soundtrail.schemas import ENRICHED_EVENT, RAW_EVENT
    dead_letter_schema = StructType([*RAW_EVENT.fields, StructField("line", StringType())])
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_enrichment")
    run_enrichment_stream(spark, read_stream(spark, tables_dir, "song_events"),
                          clean_catalog(read_songs(spark, tables_dir)), run)
    hits = read_table_of_batches(spark, run.output("enriched"), ENRICHED_EVENT)
    misses = read_table_of_batches(spark, run.output("dead_letters"), dead_letter_schema)
    hit_rows = hits.select(F.col("song.id").alias("songId"), "timestamp", "type", "userId", "song",
                           F.lit(True).alias("matched"))
    miss_rows = misses.select("songId", "timestamp", "type", "userId",
                              F.lit(None).cast(ENRICHED_EVENT["song"].dataType).alias("song"),
                              F.lit(False).alias("matched"))
    return hit_rows.unionByName(miss_rows)
