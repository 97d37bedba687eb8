"""Streaming topic ingest and publishing.

Ingest reads a landed topic as a stream, drops positions already written
(rows landed twice are identical, whenever they land), decodes or parses each
value, and writes typed events and a quarantine of undecodable records.
Jobs on topic events read the typed table that ingest writes.
Publishing reads the growing raw log as a stream and lands each valid row
once as a framed Avro record with a null key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from soundtrail.functions import avro as A
from soundtrail.functions.jsoncodec import with_parsed_events
from soundtrail.operators.validation import quarantine_events, valid_landed_events
from soundtrail.sources.tables import read_schema_registry, read_stream
from soundtrail.sources.topics import POSITION, read_topic, write_topic
from soundtrail.operators.sessions import DEFAULT_GAP
from soundtrail.schemas import RAW_EVENT
from soundtrail.streaming.bounded import StreamRun, refuse_closed, run_until_drained
from soundtrail.streaming.sessions import SessionStream
from soundtrail.streaming.sinks import read_table_of_batches, write_batch

EVENT_COLUMNS = "songId bigint, timestamp bigint, type string, userId int"


def _new_positions(batch: DataFrame, tables: list[str], batch_id: int) -> DataFrame:
    """Records of a micro-batch at positions that no other micro-batch has written, each position once.

    Only written rows within the batch's range of offsets are read. What an
    earlier attempt at this same batch has written does not count.
    """
    records = batch.dropDuplicates(list(POSITION))
    low, high = batch.agg(F.min("offset"), F.max("offset")).first()
    for table in tables:
        try:
            written = batch.sparkSession.read.schema(
                "topic string, partition int, offset bigint, batch_id bigint").parquet(table)
        except AnalysisException:  # nothing written yet
            continue
        seen = written.where((F.col("batch_id") != batch_id) & F.col("offset").between(low, high))
        records = records.join(seen, list(POSITION), "left_anti")
    return records


def _run_ingest(source: DataFrame, run: StreamRun, decode) -> None:
    events_path, quarantine_path = run.output("events"), run.output("quarantine")

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = decode(_new_positions(batch, [events_path, quarantine_path], batch_id)).persist()
        try:
            write_batch(decoded.where("_ok").drop("_ok", "value"), events_path, batch_id)
            write_batch(decoded.where(~F.col("_ok")).select("topic", "partition", "offset", "value"),
                        quarantine_path, batch_id)
        finally:
            decoded.unpersist()

    def start():
        return (source.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint())
                .trigger(availableNow=True).start())

    run_until_drained(start)


def stream_ingest_avro(spark: SparkSession, tables_dir: str,
                       run_dir: str | None = None) -> DataFrame:
    """Decode the landed Avro topic as a stream into a typed events table, each position once."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_ingest_avro")
    schemas = A.registry_schemas(read_schema_registry(spark, tables_dir), "SongEventAvro")
    source = read_stream(spark, tables_dir, "avro_topic")

    def decode(batch: DataFrame) -> DataFrame:
        out = A.decode_frames(batch.select("topic", "partition", "offset", "value"), "value", schemas)
        if "device" not in out.columns:
            out = out.withColumn("device", F.lit(None).cast("string"))
        return out.select("topic", "partition", "offset", "value", F.col("decoded").alias("_ok"),
                          F.col("schema_id").cast("int").alias("schema_id"), "songId", "timestamp", "type",
                          "userId", "device")

    _run_ingest(source, run, decode)
    return read_table_of_batches(spark, run.output("events")).select(
        "partition", "offset", "schema_id", "songId", "timestamp", "type", "userId", "device")


def stream_ingest_json(spark: SparkSession, tables_dir: str,
                       run_dir: str | None = None) -> DataFrame:
    """Parse the landed JSON topic as a stream into a typed events table, each position once."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_ingest_json")
    source = read_stream(spark, tables_dir, "json_topic")

    def decode(batch: DataFrame) -> DataFrame:
        parsed = with_parsed_events(batch, "value", "_event")
        return parsed.select("topic", "partition", "offset", "value", F.col("_event").isNotNull().alias("_ok"),
                             "_event.songId", "_event.timestamp", "_event.type", "_event.userId")

    _run_ingest(source, run, decode)
    return read_table_of_batches(spark, run.output("events")).select(
        "partition", "offset", "songId", "timestamp", "type", "userId")


def stream_publish_avro(spark: SparkSession, tables_dir: str, topic: str = "input-avro",
                        run_dir: str | None = None) -> DataFrame:
    """Publish the growing raw log as framed Avro records (schema 1, null key), each landed row once."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_publish_avro")
    records_path, quarantine_path = run.output("records"), run.output("quarantine")
    source = read_stream(spark, tables_dir, "song_events")
    values_of = {f.name: F.col(f.name) for f in A.SONG_EVENT_V1}

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            framed = A.with_frame(valid_landed_events(batch), "value", A.SONG_EVENT_SCHEMA_ID, A.SONG_EVENT_V1, values_of)
            write_batch(framed.select("songId", "timestamp", "type", "userId", "value"), records_path, batch_id)
            write_topic(framed.select("value", F.col("ingest_ts").alias("timestamp")), topic, run.output("topics"),
                        run.checkpoint(), batch_id)
            write_batch(quarantine_events(batch), quarantine_path, batch_id)
        finally:
            batch.unpersist()

    def start():
        return (source.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint())
                .trigger(availableNow=True).start())

    run_until_drained(start)
    return read_table_of_batches(spark, records_path).select("songId", "timestamp", "type", "userId", "value")


def _topic_events(spark: SparkSession, tables_dir: str, run: StreamRun) -> DataFrame:
    """Bring the typed events table of the run up to date with the landed topic and read it as a stream."""
    stream_ingest_avro(spark, tables_dir, run_dir=f"{run.root}/ingest")
    return (spark.readStream.schema(EVENT_COLUMNS).option("recursiveFileLookup", "true")
            .parquet(StreamRun(f"{run.root}/ingest").output("events")))


def topic_session_stream(spark: SparkSession, events: DataFrame, run: StreamRun, address: str, topic: str,
                         gap=DEFAULT_GAP) -> SessionStream:
    """Sessions of a stream of decoded topic events, each published to ``topic`` as a statistics record once it closes."""
    from soundtrail.plans.topics import statistics_records

    def publish(sessions: DataFrame, batch_id: int) -> None:
        write_topic(statistics_records(sessions).select("value"), topic, address, run.checkpoint(), batch_id)
    return SessionStream(spark, events, RAW_EVENT, run, gap, publish=publish)


def topic_event_stream(spark: SparkSession, tables_dir: str, topic: str, address: str) -> DataFrame:
    """Events decoded from ``topic`` at ``address`` as a stream, from its earliest offset on."""
    schemas = A.registry_schemas(read_schema_registry(spark, tables_dir), "SongEventAvro")
    decoded = A.decode_frames(read_topic(spark, topic, address, streaming=True).select("value"), "value", schemas)
    return decoded.where("decoded").select(*RAW_EVENT.fieldNames())


def stream_topic_sessions(spark: SparkSession, tables_dir: str, gap=DEFAULT_GAP, topic: str = "output-avro",
                          close: bool = False, run_dir: str | None = None) -> DataFrame:
    """Topic to topic as one stream: decode landed Avro events, sessionise, publish framed statistics.

    Each session is published once, after it closes, to ``topic`` among the
    run's ``topics``. A stopped run resumes without losing or repeating
    sessions. ``close`` ends the run and closes the sessions still open.
    """
    from soundtrail.plans.topics import statistics_records
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_topic_sessions")
    refuse_closed(spark, run)
    stream = topic_session_stream(spark, _topic_events(spark, tables_dir, run), run, run.output("topics"), topic, gap)
    stream.drain(close)
    return statistics_records(stream.results()[0])


def all_topic_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of the landed Avro topic, by a stream that closes them all at the end of its input."""
    return stream_topic_sessions(spark, tables_dir, close=True)


def stream_topic_sql_enrichment(spark: SparkSession, tables_dir: str, topic: str = "output-sql-avro",
                                run_dir: str | None = None) -> DataFrame:
    """The SQL enrichment job as a stream: decoded topic events joined to the catalog in SQL.

    Matched rows are framed as enriched records, which land in ``records`` and
    are published to ``topic`` among the run's ``topics``; unmatched rows (title null) are kept in ``unmatched``. Both come from
    one read of the source per micro-batch, written under the batch id so
    a replayed batch lands once.
    """
    from soundtrail.plans.common import catalog
    from soundtrail.plans.sql_enrichment import ENRICHED_VIEW, register_enrichment
    from soundtrail.plans.topics import enriched_records
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_topic_sql")
    events = _topic_events(spark, tables_dir, run)
    register_enrichment(spark, events, catalog(spark, tables_dir))
    enriched = spark.table(ENRICHED_VIEW)
    records_path, unmatched_path = run.output("records"), run.output("unmatched")

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            matched = enriched_records(batch.where(F.col("title").isNotNull()))
            write_batch(matched, records_path, batch_id)
            write_topic(matched.select("value"), topic, run.output("topics"), run.checkpoint(), batch_id)
            write_batch(batch.where(F.col("title").isNull()), unmatched_path, batch_id)
        finally:
            batch.unpersist()

    def start():
        return (enriched.writeStream.foreachBatch(process).option("checkpointLocation", run.checkpoint())
                .trigger(availableNow=True).start())

    run_until_drained(start)
    return read_table_of_batches(spark, records_path).select(
        "songId", "timestamp", "type", "userId", "title", "author", "length", "value")
