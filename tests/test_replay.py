"""Replays of the raw log in order of arrival, and the log landed as a topic."""

import os
from collections import Counter

from pyspark.sql import functions as F

from soundtrail.operators.validation import valid_events
from soundtrail.plans import sessions, topics
from soundtrail.schemas import LANDED_EVENT
from soundtrail.sources.tables import read_table
from soundtrail.streaming import sessions as stream_sessions


def test_slices_follow_arrival_and_hold_every_event(spark, small_tables, tmp_path):
    landed = read_table(spark, small_tables, "song_events")
    path = str(tmp_path / "replay")
    assert list(stream_sessions.land_by_arrival(landed, path, 3)) == [False, False, True]
    slices = spark.read.parquet(path).groupBy("batch_id").agg(
        F.min("ingest_ts").alias("low"), F.max("ingest_ts").alias("high"), F.count("*").alias("n")).orderBy("batch_id").collect()
    assert sum(s.n for s in slices) == landed.count()
    assert all(a.high < b.low for a, b in zip(slices, slices[1:]))


def test_slices_of_an_empty_log(spark, tmp_path):
    path = str(tmp_path / "replay")
    assert list(stream_sessions.land_by_arrival(spark.createDataFrame([], LANDED_EVENT), path, 2)) == [False, True]
    assert spark.read.schema(LANDED_EVENT).parquet(path).count() == 0


def test_corrections_turn_published_sessions_into_complete_ones(spark, small_tables, tmp_path):
    published = stream_sessions.stream_tiered_sessions(spark, small_tables, slices=3, run_dir=str(tmp_path / "run"))
    complete = sessions.raw_log_sessions(spark, small_tables)
    result = Counter(tuple(r) for r in published.collect())
    for action, *session in stream_sessions.corrections(published, complete).collect():
        result[tuple(session)] += 1 if action == "add" else -1
    assert +result == Counter(tuple(r) for r in complete.collect())
    assert min(result.values()) >= 0


def test_landed_topic_is_gapless_and_decodes_to_the_log(spark, small_tables, tmp_path):
    folder = str(tmp_path / "landed")
    read_table(spark, small_tables, "schema_registry").write.parquet(os.path.join(folder, "schema_registry.parquet"))
    records = topics.landed_event_topic(spark, small_tables, folder)
    offsets = records.groupBy("partition").agg(F.sort_array(F.collect_list("offset")).alias("all")).collect()
    assert all(p.all == list(range(len(p.all))) for p in offsets)
    earlier = records.alias("a").join(records.alias("b"), F.expr(
        "a.partition = b.partition and a.offset + 1 = b.offset and a.timestamp > b.timestamp"))
    assert earlier.count() == 0
    decoded = topics.decoded_avro_events(spark, folder).select("songId", "timestamp", "type", "userId")
    log = valid_events(read_table(spark, small_tables, "song_events"))
    assert Counter(decoded.collect()) == Counter(log.collect())
    invalid = spark.read.parquet(os.path.join(folder, "quarantine.parquet")).count()
    assert invalid + log.count() == read_table(spark, small_tables, "song_events").count()
