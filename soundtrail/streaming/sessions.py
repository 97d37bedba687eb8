"""Streaming session statistics.

Events are read as a stream, event time comes from the payload, a 5-minute
watermark bounds lateness, and each session is appended once, after it has
closed. Open sessions live in checkpointed state, so a stopped job resumes
where it left off; a replay closes its last sessions with an end marker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundtrail.functions.durations import interval_text, to_millis
from soundtrail.operators.sessions import DEFAULT_GAP
from soundtrail.schemas import ENRICHED_EVENT, LANDED_EVENT, RAW_EVENT, SESSION_STATS
from soundtrail.sources.tables import read_stream
from soundtrail.streaming.bounded import StreamRun, control_stream, end_marker, refuse_closed, write_end_marker
from soundtrail.streaming.session_state import EVENT_FIELDS, USER_GROUPS, keep_sessions, session_rows
from soundtrail.streaming.sinks import read_table_of_batches, write_batch

DEFAULT_WATERMARK = "5 minutes"
LATE_EVENT = RAW_EVENT


def plain_watermark(events: DataFrame, delay=DEFAULT_WATERMARK) -> DataFrame:
    """Events with event time ``_ts``, which may arrive ``delay`` behind the latest one."""
    return events.withColumn("_ts", F.timestamp_millis("timestamp")).withWatermark("_ts", interval_text(to_millis(delay)))


def user_watermark(events: DataFrame) -> DataFrame:
    """Events with a watermark by user.

    Odd users' events arrive five minutes late, so one of their events shows
    that time has reached its event time, and an even user's event only that
    it has reached event time minus five minutes. ``_ts`` is that time, and
    the latest one is the watermark for all users.
    """
    odd = F.pmod(F.col("userId"), F.lit(2)) != 0
    behind = F.when(odd, F.lit(0)).otherwise(F.lit(to_millis(DEFAULT_WATERMARK)))
    return events.withColumn("_ts", F.timestamp_millis(F.col("timestamp") - behind)).withWatermark("_ts", "0 seconds")


class SessionStream:
    """A stream that appends closed sessions to the run's ``sessions`` table and late events to ``late_events``.

    Open sessions stay in the run's state, so a run goes on where it stopped.
    Closing ends it for good: everything that lands later would count as late,
    so a closed run refuses to go on. ``publish`` gets the sessions of each batch
    and its number, possibly more than once.
    """

    def __init__(self, spark: SparkSession, source: DataFrame, schema, run: StreamRun, gap=DEFAULT_GAP,
                 timed: Callable[[DataFrame], DataFrame] = plain_watermark,
                 publish: Callable[[DataFrame, int], None] | None = None):
        refuse_closed(spark, run)
        self.spark, self.schema, self.run, self.gap_ms, self.publish = spark, schema, run, to_millis(gap), publish
        events = source.unionByName(control_stream(spark, run, schema)).where(F.col("timestamp").isNotNull())
        song = F.col("songId") if "songId" in events.columns else F.col("song.id")
        self._kept = keep_sessions(timed(events.select(song.alias("songId"), "timestamp", "type", "userId")), self.gap_ms)

    def start(self, idle_batches: bool = True) -> StreamingQuery:
        """Start the stream. Without ``idle_batches`` sessions close with the next input, not in a batch of their own.

        State is small, so it is kept in as many parts as tasks run at once: each costs a task and files in every batch.
        """
        def process(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                sessions = session_rows(batch, self.gap_ms)
                write_batch(sessions, self.run.output("sessions"), batch_id)
                if self.publish:
                    self.publish(sessions, batch_id)
                write_batch(batch.where("late").select(*EVENT_FIELDS), self.run.output("late_events"), batch_id)
            finally:
                batch.unpersist()
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches).lower(),
                    "spark.sql.shuffle.partitions": str(min(self.spark.sparkContext.defaultParallelism, USER_GROUPS))}
        before = {name: self.spark.conf.get(name) for name in settings}
        for name, value in settings.items():  # a stream keeps the settings that it starts with
            self.spark.conf.set(name, value)
        try:
            return self._kept.writeStream.foreachBatch(process).option("checkpointLocation", self.run.checkpoint()).start()
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)

    def mark_end(self) -> None:
        """Let all open sessions close."""
        write_end_marker(self.spark, self.run, end_marker(self.spark, self.schema))

    def drain(self, close: bool, idle_batches: bool = True) -> None:
        """Process what has landed, and close the run if asked to."""
        query = self.start(idle_batches)
        try:
            query.processAllAvailable()
            for _ in range(2 - idle_batches if close else 0):  # a marker moves the watermark, the next batch closes sessions
                self.mark_end()
                query.processAllAvailable()
        finally:
            query.stop()

    def results(self) -> tuple[DataFrame, DataFrame]:
        """Sessions closed and late events met so far."""
        return (read_table_of_batches(self.spark, self.run.output("sessions"), SESSION_STATS),
                read_table_of_batches(self.spark, self.run.output("late_events"), LATE_EVENT))


def stream_enriched_sessions(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             close: bool = False) -> DataFrame:
    """Sessions of the enriched log read as a stream, each appended once when it closes.

    Sessions still open at the end of the input stay in the run's state for
    the next call with the same ``run_dir``, unless ``close`` ends the run.
    """
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_sessions")
    stream = SessionStream(spark, read_stream(spark, tables_dir, "enriched_events"), ENRICHED_EVENT, run)
    stream.drain(close)
    return stream.results()[0]


def all_enriched_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every session of the enriched log, by a stream that closes them all at the end of its input."""
    return stream_enriched_sessions(spark, tables_dir, close=True)


def land_by_arrival(landed: DataFrame, path: str, slices: int) -> Iterator[bool]:
    """Land events in ``slices`` equal stretches of arrival time, one at each step; true for the last.

    Each slice is read by its range of ``ingest_ts``, which a log written in
    order of arrival finds in few of its files.
    """
    low, high = landed.agg(F.min(F.unix_micros("ingest_ts")), F.max(F.unix_micros("ingest_ts"))).first()
    low, high = low or 0, high or 0
    edges = [F.timestamp_micros(F.lit(low + (high - low) * i // slices)) for i in range(slices)]
    for i, start in enumerate(edges):
        part = landed.where(F.col("ingest_ts") >= start)
        if i + 1 < slices:
            part = part.where(F.col("ingest_ts") < edges[i + 1])
        write_batch(part, path, i)
        yield i + 1 == slices


def _replay(spark: SparkSession, tables_dir: str, run: StreamRun, slices: int, gap,
            timed: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Replay the valid raw log in order of arrival: a stream processes a slice, rests while the next lands, and goes on.

    A stream that ran on would meet a slice in parts, as its files appear, and take the later parts for late.
    Events dated later than their own arrival would move the watermark past
    all others, so they go to the run's ``future_events`` instead.
    """
    from soundtrail.plans.common import landed_valid_events
    landed = landed_valid_events(spark, tables_dir)
    dated_ahead = F.col("timestamp") > F.unix_millis("ingest_ts")
    write_batch(landed.where(dated_ahead), run.output("future_events"), 0)
    path, stream = f"{run.root}/replay", None
    for last in land_by_arrival(landed.where(~dated_ahead), path, slices):
        if stream is None:
            source = spark.readStream.schema(LANDED_EVENT).option("recursiveFileLookup", "true").parquet(path)
            stream = SessionStream(spark, source, LANDED_EVENT, run, gap, timed)
        stream.drain(close=last, idle_batches=False)
    return stream.results()


def stream_late_event_sessions(spark: SparkSession, tables_dir: str, slices: int = 8,
                               run_dir: str | None = None) -> DataFrame:
    """Replay the raw log in arrival order, slice by slice, as a session stream, and count what is late.

    Returns one row: sessions emitted, input rows, rows set aside because they
    are dated later than their arrival, and rows dropped because the session
    that they would join had closed. The run's ``late_events`` holds the last.
    """
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_late_events")
    sessions, late = _replay(spark, tables_dir, run, slices, DEFAULT_GAP, plain_watermark)
    replayed = spark.read.schema(LANDED_EVENT).parquet(f"{run.root}/replay").count()
    ahead = spark.read.schema(LANDED_EVENT).parquet(run.output("future_events")).count()
    return sessions.agg(F.count(F.lit(1)).alias("sessions")).select(
        "sessions", F.lit(replayed + ahead).cast("long").alias("input_rows"), F.lit(ahead).cast("long").alias("future_rows"),
        F.lit(late.count()).cast("long").alias("dropped_rows"))


def stream_tiered_sessions(spark: SparkSession, tables_dir: str, slices: int = 8, gap=DEFAULT_GAP,
                           run_dir: str | None = None) -> DataFrame:
    """Session stream of the raw log replayed in arrival order under the per-user rule of :func:`user_watermark`."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_tiered_watermark")
    return _replay(spark, tables_dir, run, slices, gap, user_watermark)[0]


def corrections(published: DataFrame, complete: DataFrame) -> DataFrame:
    """Sessions to ``retract`` from the published ones and to ``add`` to them, to arrive at the complete ones."""
    sides = (published.select("*", F.lit(1).alias("_side")).unionByName(complete.select("*", F.lit(-1).alias("_side")))
             .groupBy("userId", "count", "start", "end", "duration").agg(F.sum("_side").alias("_side")))
    action = F.when(F.col("_side") > 0, F.lit("retract")).otherwise(F.lit("add"))
    return sides.where("_side != 0").select(action.alias("action"), "userId", "count", "start", "end", "duration")


def late_session_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What to retract from and add to the sessions of the per-user watermark stream once late events are in."""
    from soundtrail.plans.sessions import raw_log_sessions
    return corrections(stream_tiered_sessions(spark, tables_dir), raw_log_sessions(spark, tables_dir))
