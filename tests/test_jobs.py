"""Laws and properties of jobs that have no single SQL statement."""

import datetime as dt

from pyspark.sql import functions as F

from soundtrail.functions import avro as A
from soundtrail.operators.catalog import clean_catalog
from soundtrail.operators.enrich import hits, lookup, misses
from soundtrail.plans import enrichment, events, runs, sessions, topics
from soundtrail.sources.tables import read_song_events
from models import runs_model, sessions_model


def catalog_rows(spark):
    rows = [(1, 160000, "Yesterday", "The Beatles"), (2, 179000, "Paint It Black", "The Rolling Stones"),
            (3, 1, None, "Nameless"), (4, 5, "a", "b"), (4, 6, "a", "b"), (5, None, None, None),
            (5, None, None, None)]
    return spark.createDataFrame(rows, "id long, length int, name string, author string")


def test_clean_catalog_keeps_identical_copies_and_drops_conflicts(spark):
    got = sorted(tuple(r) for r in clean_catalog(catalog_rows(spark)).collect())
    assert [r[0] for r in got] == [1, 2, 3, 5]


def test_lookup_hits_and_misses_partition_the_events(spark):
    cat = clean_catalog(catalog_rows(spark))
    ev = spark.createDataFrame([(2, 1, "PLAY", 10), (1000, 2, "PLAY", 10), (3, 3, "SKIP", 1), (4, 4, "PLAY", 1),
                                (5, 5, "PLAY", 1), (2, 1, "PLAY", 10)],
                               "songId long, timestamp long, type string, userId int")
    looked = {(r["songId"], r["timestamp"]): r["song"] for r in lookup(ev, cat).collect()}
    assert looked[(2, 1)]["name"] == "Paint It Black"
    assert looked[(1000, 2)] is None
    assert looked[(3, 3)] is not None and looked[(3, 3)]["name"] is None
    assert looked[(4, 4)] is None
    assert looked[(5, 5)] is not None
    assert hits(ev, cat).count() + misses(ev, cat).count() == ev.count() == lookup(ev, cat).count()


def test_dead_letter_line(spark, small_tables):
    line = enrichment.dead_letter_lines(spark, small_tables).first()["line"]
    assert line.startswith("Could not enrich event: SongEvent{songId=")
    assert "Z, type=" in line


def test_scan_and_quarantine_cover_the_log(spark, odd_tables):
    total = read_song_events(spark, odd_tables).count()
    assert events.typed_events(spark, odd_tables).count() + events.quarantined_events(spark, odd_tables).count() == total


def test_session_jobs_agree(spark, odd_tables):
    stats = sessions.raw_log_sessions(spark, odd_tables)
    kinds = sessions.session_event_types(spark, odd_tables)
    joined = stats.join(kinds, ["userId", "start"])
    assert joined.where(F.col("plays") + F.col("pauses") + F.col("skips") != F.col("count")).count() == 0
    assert joined.count() == stats.count()
    summary = sessions.user_session_totals(spark, odd_tables)
    assert summary.agg(F.sum("sessions")).first()[0] == stats.count()


def test_session_report_line(spark, small_tables):
    line = sessions.session_report_lines(spark, small_tables).first()["line"]
    assert line.startswith("UserStatistics{userId=") and ", duration=" in line


def test_quantiles_are_ordered_and_within_rank_error(spark, small_tables):
    q = sorted((r["p"], r["duration"]) for r in sessions.session_duration_percentiles(spark, small_tables).collect())
    durations = sorted(r["duration"] for r in sessions.raw_log_sessions(spark, small_tables).collect())
    n = len(durations)
    assert [p for p, _ in q] == [0.5, 0.9, 0.99]
    assert q[0][1] <= q[1][1] <= q[2][1]
    for p, d in q:
        below = sum(1 for x in durations if x < d)
        at_most = sum(1 for x in durations if x <= d)
        assert below - 0.01 * n <= p * n <= at_most + 0.01 * n


def test_past_last_runs_match_row_model_on_odd_tables(spark, odd_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_tables}/listens.parquet")
            .select("userid", "song", "listeningid").collect()]
    got = sorted(tuple(r) for r in runs.listen_repeat_runs_past_last(spark, odd_tables).collect())
    assert got == runs_model(rows, past_last=True)


def test_approximate_listeners_within_bounds(spark, small_tables):
    approx = {r["songId"]: r["listeners"] for r in events.approximate_song_listeners(spark, small_tables).collect()}
    exact = {r["songId"]: r["listeners"] for r in events.song_counts(spark, small_tables).collect()}
    assert approx.keys() == exact.keys()
    for song, n in exact.items():
        assert abs(approx[song] - n) <= (0.05 * n if n >= 100 else 2)


def test_avro_roundtrips_lose_nothing(spark, small_tables):
    ev = topics.avro_events_roundtrip(spark, small_tables)
    src = events.typed_events(spark, small_tables)
    assert sorted(tuple(r) for r in ev.drop("value").collect()) == sorted(tuple(r) for r in src.collect())
    stats = topics.avro_stats_roundtrip(spark, small_tables).drop("value")
    assert sorted(tuple(r) for r in stats.collect()) == \
        sorted(tuple(r) for r in sessions.raw_log_sessions(spark, small_tables).collect())


def test_decoded_topic_positions_are_unique(spark, odd_tables):
    dec = topics.decoded_avro_events(spark, odd_tables)
    assert dec.count() == dec.select("partition", "offset").distinct().count()
    quarantined = topics.undecodable_avro_records(spark, odd_tables).count()
    positions = spark.read.parquet(f"{odd_tables}/avro_topic.parquet").select("topic", "partition", "offset").distinct()
    assert dec.count() + quarantined == positions.count()


def test_topic_sessions_frames_decode_to_statistics(spark, small_tables):
    out = topics.topic_sessions(spark, small_tables)
    dec = A.decode_frames(out.select("value", "userId", "count", "duration"), "value", {2: A.USER_STATISTICS},
                          prefix="d_")
    assert dec.where((F.col("d_userId") != F.col("userId")) | (F.col("d_count") != F.col("count"))
                     | (F.col("d_duration") != F.col("duration")) | ~F.col("d_decoded")).count() == 0


def test_merged_feed_positions_are_consecutive(spark, small_tables):
    merged = topics.merged_feeds(spark, small_tables)
    n = merged.count()
    seq = merged.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(seq) == (1, n, n)


def test_json_topic_sessions_match_model(spark, small_tables):
    parsed = [(r["userId"], r["timestamp"]) for r in topics.parsed_json_events(spark, small_tables).collect()]
    got = sorted((r["userId"], r["count"], int(r["start"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000))
                 for r in topics.json_topic_sessions(spark, small_tables).collect())
    assert got == sorted((u, c, s) for u, c, s, _ in sessions_model(parsed, 1_200_000))
