"""Topics kept as files: gapless offsets, resumed reading, batches that count once."""

from collections import Counter
import json
import os

from pyspark.sql import functions as F

from soundtrail.functions.jsoncodec import with_parsed_events
from soundtrail.plans import sessions, topics
from soundtrail.plans.common import raw_events
from soundtrail.sources.topic_log import append_to_topic_log, read_topic_log, stream_to_topic_log
from soundtrail.sources.topics import read_topic, write_topic
from soundtrail.streaming.bounded import StreamRun
from soundtrail.streaming.topics import topic_event_stream, topic_session_stream


def records(spark, numbers):
    return spark.createDataFrame([(str(n).encode(),) for n in numbers], "value binary")


def positions(df):
    """Offsets of each partition, in order."""
    found = {}
    for row in df.orderBy("partition", "offset").collect():
        found.setdefault(row.partition, []).append(row.offset)
    return found


def test_offsets_have_no_gaps_over_several_writes(spark, tmp_path):
    path = str(tmp_path / "plays")
    for start in (0, 500, 1000):
        append_to_topic_log(records(spark, range(start, start + 500)).repartition(4), path, "plays")
    read = read_topic_log(spark, path)
    assert all(offsets == list(range(len(offsets))) for offsets in positions(read).values())
    assert sorted(int(row.value) for row in read.collect()) == list(range(1500))
    assert {(row.topic, row.key, row.timestampType) for row in read.collect()} == {("plays", None, 1)}


def test_order_keys_times_and_partitions_are_kept(spark, tmp_path):
    path = str(tmp_path / "topic")
    rows = spark.range(0, 3000, numPartitions=3).select(
        F.col("id").cast("string").cast("binary").alias("value"), F.lit(b"k").alias("key"),
        (F.col("id") % 7).cast("int").alias("partition"), F.timestamp_seconds("id").alias("timestamp"), F.lit("x").alias("topic"))
    append_to_topic_log(rows, path, "named")
    for partition, offsets in positions(read_topic_log(spark, path)).items():
        values = [int(r.value) for r in read_topic_log(spark, path).where(F.col("partition") == partition).orderBy("offset").collect()]
        assert values == list(range(partition, 3000, 7)) and offsets == list(range(len(values)))
    first = read_topic_log(spark, path).where("offset = 0 and partition = 3").first()
    assert (first.key, first.topic, first.timestampType, first.timestamp.second) == (b"k", "named", 0, 3)


def test_a_named_write_counts_once(spark, tmp_path):
    path = str(tmp_path / "topic")
    for _ in range(2):
        append_to_topic_log(records(spark, range(10)), path, "t", writer="load-1")
    append_to_topic_log(records(spark, range(10, 20)), path, "t", writer="load-2")
    assert read_topic_log(spark, path).count() == 20
    named = {file["name"] for commit in os.listdir(f"{path}/commits") for file in json.load(open(f"{path}/commits/{commit}"))["files"]}
    assert named == set(os.listdir(f"{path}/records"))


def test_an_empty_topic_reads_as_no_records(spark, tmp_path):
    assert read_topic_log(spark, str(tmp_path / "none")).count() == 0
    append_to_topic_log(records(spark, []), str(tmp_path / "none"), "t")
    assert read_topic_log(spark, str(tmp_path / "none")).count() == 0


def copy(spark, source, target, checkpoint, **options):
    query = stream_to_topic_log(read_topic_log(spark, source, streaming=True, **options).select("value"), target, "copy",
                                checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def test_streams_resume_at_the_next_offset_and_replay_without_repeats(spark, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("source", "target", "checkpoint"))
    append_to_topic_log(records(spark, range(100)), source, "s")
    copy(spark, source, target, checkpoint)
    append_to_topic_log(records(spark, range(100, 150)), source, "s")
    # The batch was written, but the stream stopped before it noted that: it runs again.
    copy(spark, source, target, checkpoint)
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")
    copy(spark, source, target, checkpoint)
    assert sorted(int(row.value) for row in read_topic_log(spark, target).collect()) == list(range(150))


def test_streams_start_at_given_offsets(spark, tmp_path):
    source, target, late = (str(tmp_path / n) for n in ("source", "target", "late"))
    append_to_topic_log(records(spark, range(50)).coalesce(1), source, "s")
    copy(spark, source, target, str(tmp_path / "a"), starting_offsets='{"0": 45}')
    assert sorted(int(row.value) for row in read_topic_log(spark, target).collect()) == list(range(45, 50))
    copy(spark, source, late, str(tmp_path / "b"), starting_offsets="latest")
    append_to_topic_log(records(spark, range(50, 53)).coalesce(1), source, "s")
    copy(spark, source, late, str(tmp_path / "b"), starting_offsets="latest")
    assert sorted(int(row.value) for row in read_topic_log(spark, late).collect()) == [50, 51, 52]


EVENT = ["songId", "timestamp", "type", "userId"]


def events_of(spark, tables, topic, address, run):
    """Events that a stream decodes from an Avro topic."""
    stream = topic_event_stream(spark, tables, topic, address)
    query = (stream.writeStream.format("parquet").option("path", f"{run}/out").option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return Counter(tuple(r) for r in spark.read.schema(stream.schema).parquet(f"{run}/out").select(*EVENT).collect())


def test_published_logs_are_read_back_from_their_topics(spark, small_tables, tmp_path):
    out, log = str(tmp_path / "out"), Counter(tuple(r) for r in raw_events(spark, small_tables).collect())
    for times in (1, 2):
        topics.publish_log_as_avro(spark, small_tables, output_dir=out)
        assert events_of(spark, small_tables, "input-avro", f"{out}/topics", str(tmp_path / "a")) == Counter(
            {event: n * times for event, n in log.items()})
    records = read_topic(spark, "input-avro", f"{out}/topics")
    assert all(offsets == list(range(len(offsets))) for offsets in positions(records).values())

    topics.publish_log_as_json(spark, small_tables, output_dir=out)
    parsed = with_parsed_events(read_topic(spark, "input", f"{out}/topics"), "value", "event").select("event.*")
    assert Counter(tuple(r) for r in parsed.select(*EVENT).collect()) == log

    enriched = topics.publish_enriched_log(spark, small_tables, output_dir=str(tmp_path / "enriched"))
    assert events_of(spark, small_tables, "input-avro", str(tmp_path / "enriched/topics"), str(tmp_path / "b")) == Counter(
        tuple(r) for r in enriched.select(*EVENT).collect())


def test_the_log_is_published_in_order_of_arrival(spark, small_tables, tmp_path):
    topics.publish_log(spark, small_tables, "t", str(tmp_path))
    records = read_topic(spark, "t", str(tmp_path))
    times = records.groupBy("partition").agg(F.sort_array(F.collect_list(F.struct("offset", "timestamp"))).alias("all")).collect()
    assert all(a.timestamp <= b.timestamp for p in times for a, b in zip(p.all, p.all[1:]))


def test_topic_to_topic_sessions_resume(spark, small_tables, tmp_path):
    """The input topic grows between two runs of the stream; its output topic holds every session once."""
    address, log = str(tmp_path / "topics"), raw_events(spark, small_tables)
    cut = log.approxQuantile("timestamp", [0.5], 0.0)[0]
    run = StreamRun(str(tmp_path / "run"))
    for part, close in ((log.where(F.col("timestamp") <= cut), False), (log.where(F.col("timestamp") > cut), True)):
        write_topic(topics.avro_event_records(part).select("value"), "input-avro", address)
        events = topic_event_stream(spark, small_tables, "input-avro", address)
        topic_session_stream(spark, events, run, address, "output-avro").drain(close)
    published = read_topic(spark, "output-avro", address)
    expected = topics.statistics_records(sessions.raw_log_sessions(spark, small_tables))
    assert Counter(r.value for r in published.collect()) == Counter(r.value for r in expected.collect())
    assert {r.key for r in published.collect()} == {None}
