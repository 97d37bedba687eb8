"""Stream forms equal their batch forms, also when the input arrives in two parts
with a stop and restart in between; nothing is lost or written twice."""

import os
import random

import pytest
from pyspark.sql import functions as F

from soundtrail.operators.catalog import clean_catalog
from soundtrail.operators.enrich import split_lookup
from soundtrail.operators.sessions import session_stats
from soundtrail.operators.streaks import artist_streaks
from soundtrail.operators.validation import valid_events
from soundtrail.plans import runs as run_jobs
from soundtrail.plans import topics
from soundtrail.sources.tables import read_table
from soundtrail.streaming import sessions as stream_sessions
from soundtrail.streaming import stateful
from soundtrail.streaming import topics as stream_topics
from soundtrail.streaming.bounded import StreamRun, run_until_drained
from soundtrail.streaming.enrich import run_enrichment_stream, stream_enrichment_split
from soundtrail.streaming.sessions import SessionStream, plain_watermark, user_watermark
from soundtrail.streaming.sinks import write_batch
from soundtrail.schemas import ENRICHED_EVENT, LANDED_EVENT
from models import runs_model, streaks_model


def _tuples(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, tables_dir, name, part):
    df.write.mode("append").parquet(os.path.join(tables_dir, f"{name}.parquet", f"part={part}"))


def test_sessions_stream_resumes_and_equals_batch(spark, small_tables, tmp_path):
    ev = read_table(spark, small_tables, "enriched_events").where("timestamp is not null")
    cut = ev.approxQuantile("timestamp", [0.5], 0.0)[0]
    land = str(tmp_path / "landing")
    run = StreamRun(str(tmp_path / "run"))
    _land(ev.where(F.col("timestamp") <= cut), land, "enriched_events", 1)
    source = spark.readStream.schema(ENRICHED_EVENT).option("recursiveFileLookup", "true").parquet(
        os.path.join(land, "enriched_events.parquet"))
    SessionStream(spark, source, ENRICHED_EVENT, run).drain(close=False)
    _land(ev.where(F.col("timestamp") > cut), land, "enriched_events", 2)
    stream = SessionStream(spark, source, ENRICHED_EVENT, run)
    stream.drain(close=True)
    out, _ = stream.results()
    assert _tuples(out) == _tuples(session_stats(ev))


def test_enrichment_stream_delivers_each_row_once(spark, small_tables, tmp_path):
    landed = read_table(spark, small_tables, "song_events")
    songs = read_table(spark, small_tables, "songs")
    cut = landed.approxQuantile("timestamp", [0.5], 0.0)[0]
    land = str(tmp_path / "landing")
    run = StreamRun(str(tmp_path / "run"))
    first = landed.where(F.col("timestamp") <= cut)
    _land(first, land, "song_events", 1)
    source = spark.readStream.schema(landed.schema).option("recursiveFileLookup", "true").parquet(
        os.path.join(land, "song_events.parquet"))
    run_enrichment_stream(spark, source, clean_catalog(songs), run)
    _land(landed.subtract(first).union(first.where("false")), land, "song_events", 2)
    run_enrichment_stream(spark, source, clean_catalog(songs), run)
    hits = spark.read.parquet(run.output("enriched")).drop("batch_id")
    misses = spark.read.parquet(run.output("dead_letters")).drop("batch_id")
    quarantine = spark.read.parquet(run.output("quarantine")).drop("batch_id")
    expected = split_lookup(valid_events(landed.where(F.col("timestamp") <= cut).unionByName(
        landed.subtract(first))), clean_catalog(songs))
    assert hits.count() == expected.where("matched").count()
    assert misses.count() == expected.where("not matched").count()
    assert quarantine.count() == first.count() + landed.subtract(first).count() - expected.count()


def test_streak_streams_equal_batch(spark, small_tables, tmp_path):
    for strict in (False, True):
        out = stateful.stream_artist_streaks(spark, small_tables, expire_singletons=strict,
                                             run_dir=str(tmp_path / f"run{strict}"))
        ev = read_table(spark, small_tables, "enriched_events")
        rows = ev.where("song is not null and timestamp is not null and song.author = 'Quiet Meridian'")
        assert _tuples(out) == _tuples(artist_streaks(rows.select("userId", "timestamp"), expire_singletons=strict))


def test_run_stream_resumes_without_repeats(spark, small_tables, tmp_path):
    listens = read_table(spark, small_tables, "listens")
    cut = listens.approxQuantile("listeningid", [0.5], 0.0)[0]
    land = str(tmp_path / "landing")
    _land(listens.where(F.col("listeningid") <= cut), land, "listens", 1)
    run_dir = str(tmp_path / "run")
    stateful.stream_repeat_runs(spark, land, run_dir=run_dir)
    _land(listens.where(F.col("listeningid") > cut), land, "listens", 2)
    out = stateful.stream_repeat_runs(spark, land, run_dir=run_dir)
    assert _tuples(out) == _tuples(run_jobs.listen_repeat_runs(spark, small_tables))


def test_users_who_share_a_run_state_keep_their_own_runs(spark, tmp_path, monkeypatch):
    rnd, rows, queries = random.Random(3), [], []
    for row_id in range(1, 1500):
        row = (rnd.choice([None, -1, *range(32), 40]), rnd.choice(["x", "x", "x", "X", None]), row_id)
        rows += [row] * rnd.choice([1, 1, 1, 2])  # some listens land twice
    monkeypatch.setattr(stateful, "run_until_drained", lambda start: queries.append(run_until_drained(start)))
    for part, landed in enumerate([rows[:900], rows[900:]]):
        _land(spark.createDataFrame(landed, "userid int, song string, listeningid long"), str(tmp_path), "listens", part)
        out = stateful.stream_repeat_runs(spark, str(tmp_path), run_dir=str(tmp_path / "run"))
    # The rows without a user are those of one user.
    expected = runs_model([(-9 if user is None else user, song, row_id) for user, song, row_id in rows])
    assert _tuples(out.fillna(-9, "userid")) == expected
    assert queries[-1].lastProgress["stateOperators"][0]["numRowsTotal"] == 4


def test_avro_ingest_stream_writes_each_position_once(spark, small_tables, tmp_path):
    land = str(tmp_path / "landing")
    topic = read_table(spark, small_tables, "avro_topic")
    registry = read_table(spark, small_tables, "schema_registry")
    registry.write.parquet(os.path.join(land, "schema_registry.parquet"))
    _land(topic, land, "avro_topic", 1)
    run_dir = str(tmp_path / "run")
    stream_topics.stream_ingest_avro(spark, land, run_dir=run_dir)
    # The same records landed a second time are not written again.
    _land(topic, land, "avro_topic", 2)
    out = stream_topics.stream_ingest_avro(spark, land, run_dir=run_dir)
    assert _tuples(out) == _tuples(topics.decoded_avro_events(spark, small_tables))


def test_topic_to_topic_streams_equal_batch(spark, small_tables, tmp_path):
    sessions_out = stream_topics.stream_topic_sessions(spark, small_tables, close=True, run_dir=str(tmp_path / "sessions"))
    assert _tuples(sessions_out) == _tuples(topics.topic_sessions(spark, small_tables))
    enriched_out = stream_topics.stream_topic_sql_enrichment(spark, small_tables, run_dir=str(tmp_path / "sql"))
    assert _tuples(enriched_out) == _tuples(topics.topic_sql_enrichment(spark, small_tables))


def test_late_rows_of_closed_sessions_are_dropped(spark, tmp_path):
    import datetime as dt
    from soundtrail.schemas import LANDED_EVENT

    def at(h, m):
        return int(dt.datetime(2012, 2, 10, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)

    land = tmp_path / "events"
    batches = [[(1, at(13, 5), "PLAY", 1)], [(1, at(13, 5), "PLAY", 1)],
               [(1, at(12, 50), "PLAY", 2), (1, at(12, 10), "PLAY", 3)]]
    run = StreamRun(str(tmp_path / "run"))
    for i, rows in enumerate(batches):
        spark.createDataFrame([(*r, None) for r in rows], LANDED_EVENT).coalesce(1).write.parquet(
            str(land / f"batch={i}"))
        source = spark.readStream.schema(LANDED_EVENT).option("recursiveFileLookup", "true").parquet(str(land))
        stream = SessionStream(spark, source, LANDED_EVENT, run)
        stream.drain(close=(i == len(batches) - 1))
    out, late = stream.results()
    users = sorted(r["userId"] for r in out.collect())
    assert users == [1, 2]
    assert _tuples(late) == [batches[2][1]]


def _drain(df, tmp_path, name):
    path, checkpoint = str(tmp_path / name / "out"), str(tmp_path / name / "checkpoint")
    query = (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return df.sparkSession.read.parquet(path)


def test_typed_scan_works_on_a_stream(spark, small_tables, tmp_path):
    from soundtrail.sources.tables import read_stream
    streamed = _drain(valid_events(read_stream(spark, small_tables, "song_events")), tmp_path, "scan")
    assert _tuples(streamed) == _tuples(valid_events(read_table(spark, small_tables, "song_events")))


def test_enrich_table_function_works_on_a_stream(spark, small_tables, tmp_path):
    from soundtrail.plans import sql_enrichment as S
    from soundtrail.sources.tables import read_stream
    catalog = clean_catalog(read_table(spark, small_tables, "songs"))
    S.register_enrichment(spark, valid_events(read_stream(spark, small_tables, "song_events")), catalog)
    streamed = _drain(spark.sql(S.ENRICH_BY_FUNCTION_SQL), tmp_path, "udtf")
    assert _tuples(streamed) == _tuples(S.enriched_by_function(spark, small_tables))


def test_streak_state_expires_after_the_gap(spark, tmp_path):
    import datetime as dt
    from soundtrail.schemas import ENRICHED_EVENT, LANDED_EVENT

    def at(h, m):
        return int(dt.datetime(2020, 2, 10, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)

    song = (2, 179000, "Paint It Black", "Quiet Meridian")
    rows = [(song, at(12, 0), "PLAY", 10), (song, at(12, 5), "PLAY", 10), (song, at(12, 1), "PLAY", 20),
            (song, at(14, 0), "PLAY", 30)]
    land = str(tmp_path / "enriched")
    spark.createDataFrame(rows, ENRICHED_EVENT).coalesce(1).write.parquet(land)
    for strict, remaining in ((False, 2), (True, 1)):
        source = spark.readStream.schema(ENRICHED_EVENT).parquet(land)
        query = stateful.run_streak_stream(spark, source, StreamRun(str(tmp_path / f"run{strict}")),
                                           expire_singletons=strict)
        states = query.lastProgress["stateOperators"][0]["numRowsTotal"]
        # User 10's streak of two and, in strict mode, user 20's lone event have expired;
        # user 30's event at 14:00 is within the gap of the watermark (13:55).
        assert states == remaining


@pytest.mark.parametrize("strict", [False, True])
def test_users_who_share_a_streak_state_keep_their_own_streaks(spark, tmp_path, strict):
    rnd, users, minute = random.Random(8), [None, -1, *range(8), 9], 60_000
    rows = [(rnd.choice(users), t * minute) for t in range(1, 600)] + [(user, 600 * minute) for user in users] * 2
    run, song = StreamRun(str(tmp_path / "run")), (2, 179000, "Paint It Black", "Quiet Meridian")
    for part, landed in enumerate([rows[:300], rows[300:]]):
        events = [(song, ts, "PLAY", user) for user, ts in landed]
        _land(spark.createDataFrame(events, ENRICHED_EVENT), str(tmp_path), "enriched_events", part)
        source = spark.readStream.schema(ENRICHED_EVENT).option("recursiveFileLookup", "true").parquet(
            str(tmp_path / "enriched_events.parquet"))
        query = stateful.run_streak_stream(spark, source, run, expire_singletons=strict)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4  # the latest events of all users wait
    stateful.run_streak_stream(spark, source, run, expire_singletons=strict, close=True)
    # The rows without a user are those of one user.
    expected = streaks_model([(-9 if user is None else user, ts) for user, ts in rows], 15 * minute, strict=strict)
    assert _tuples(spark.read.parquet(run.output("streaks")).fillna(-9, "userId")) == expected


def test_publish_stream_resumes_without_republishing(spark, small_tables, tmp_path):
    landed = read_table(spark, small_tables, "song_events")
    cut = landed.approxQuantile("timestamp", [0.5], 0.0)[0]
    land = str(tmp_path / "landing")
    registry = read_table(spark, small_tables, "schema_registry")
    registry.write.parquet(os.path.join(land, "schema_registry.parquet"))
    _land(landed.where(F.col("timestamp") <= cut), land, "song_events", 1)
    run_dir = str(tmp_path / "run")
    stream_topics.stream_publish_avro(spark, land, run_dir=run_dir)
    _land(landed.where(~(F.col("timestamp") <= cut) | F.col("timestamp").isNull()), land, "song_events", 2)
    out = stream_topics.stream_publish_avro(spark, land, run_dir=run_dir)
    assert _tuples(out) == _tuples(topics.published_avro_events(spark, small_tables))


def test_per_user_watermark_rule_is_stricter_for_even_users(spark, tmp_path):
    import datetime as dt
    from soundtrail.schemas import LANDED_EVENT

    def at(h, m):
        return int(dt.datetime(2012, 2, 10, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)

    batches = [[(1, at(13, 0), "PLAY", 1)], [(1, at(12, 38), "PLAY", 4), (1, at(13, 1), "PLAY", 2)]]
    results = {}
    for tiered in (False, True):
        land = tmp_path / f"events{tiered}"
        run = StreamRun(str(tmp_path / f"run{tiered}"))
        for i, rows in enumerate(batches):
            spark.createDataFrame([(*r, None) for r in rows], LANDED_EVENT).coalesce(1).write.parquet(
                str(land / f"batch={i}"))
            source = spark.readStream.schema(LANDED_EVENT).option("recursiveFileLookup", "true").parquet(str(land))
            close = i == len(batches) - 1
            stream = SessionStream(spark, source, LANDED_EVENT, run, timed=user_watermark if tiered else plain_watermark)
            stream.drain(close=close)
            out, _ = stream.results()
        results[tiered] = sorted(r["userId"] for r in out.collect())
    # An odd user's event at 13:00 moves time to 13:00 under the per-user rule. The even user's
    # event at 12:38 would form a session closing at 12:58: late there, but not under a plain
    # 5-minute watermark (12:55). An event is late only when its whole session has closed.
    assert results[False] == [1, 2, 4]
    assert results[True] == [1, 2]


def test_per_user_watermark_reads_events_once(spark):
    events = spark.createDataFrame([(1, 600_000, "PLAY", 1), (1, 600_000, "PLAY", 2)], "songId long, timestamp long, type string, userId int")
    timed = user_watermark(events)
    assert "Union" not in timed._jdf.queryExecution().analyzed().toString()
    assert [(r.userId, r.reached) for r in timed.select("userId", F.unix_millis("_ts").alias("reached")).collect()] == [(1, 600_000), (2, 300_000)]


def test_topic_streams_equal_batch_whichever_half_lands_first(spark, small_tables, tmp_path):
    topic = read_table(spark, small_tables, "avro_topic")
    registry = read_table(spark, small_tables, "schema_registry")
    cut = topic.selectExpr("percentile(unix_millis(timestamp), 0.5)").first()[0]
    early = F.unix_millis("timestamp") <= cut
    land, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    registry.write.parquet(os.path.join(land, "schema_registry.parquet"))
    read_table(spark, small_tables, "songs").write.parquet(os.path.join(land, "songs.parquet"))
    for part, half in enumerate((~early, early)):
        _land(topic.where(half), land, "avro_topic", part)
        out = stream_topics.stream_topic_sql_enrichment(spark, land, run_dir=run_dir)
    assert _tuples(out) == _tuples(topics.topic_sql_enrichment(spark, small_tables))


def test_ingest_restarts_when_the_last_commit_was_lost(spark, small_tables, tmp_path):
    run_dir = tmp_path / "run"
    first = _tuples(stream_topics.stream_ingest_json(spark, small_tables, run_dir=str(run_dir)))
    commits = run_dir / "checkpoints" / "query" / "commits"
    for file in commits.iterdir():
        file.unlink()
    assert _tuples(stream_topics.stream_ingest_json(spark, small_tables, run_dir=str(run_dir))) == first


def test_closed_run_refuses_more_input(spark, small_tables, tmp_path):
    from soundtrail.streaming.sessions import stream_enriched_sessions
    run_dir = str(tmp_path / "run")
    stream_enriched_sessions(spark, small_tables, run_dir=run_dir, close=True)
    with pytest.raises(ValueError, match="closed"):
        stream_enriched_sessions(spark, small_tables, run_dir=run_dir)


def test_an_event_joins_a_session_that_is_still_open_behind_the_watermark(spark, tmp_path):
    """Three batches; the event at minute 1 has no time left of its own, but the session around it is open."""
    def event(minute, user):
        return (1, minute * 60_000, "PLAY", user, None)

    land, run = tmp_path / "events", StreamRun(str(tmp_path / "run"))
    batches = [[event(15, 2), event(32, 1)], [event(1, 2), event(1, 3), event(34, 1)], [event(50, 3), event(33, 2)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LANDED_EVENT).coalesce(1).write.parquet(str(land / f"batch={i}"))
        source = spark.readStream.schema(LANDED_EVENT).option("recursiveFileLookup", "true").parquet(str(land))
        stream = SessionStream(spark, source, LANDED_EVENT, run)
        stream.drain(close=i == 2)
    sessions, late = stream.results()
    found = sorted((r["userId"], r["count"], r["duration"] // 60_000) for r in sessions.collect())
    assert found == [(1, 2, 22), (2, 3, 52), (3, 1, 20)]
    assert _tuples(late) == [event(1, 3)[:4]]


def test_topic_sessions_go_on_after_a_stop_and_refuse_to_after_the_end(spark, small_tables, tmp_path):
    topic = read_table(spark, small_tables, "avro_topic")
    cut = topic.selectExpr("percentile(unix_millis(timestamp), 0.5)").first()[0]
    early = F.unix_millis("timestamp") <= cut
    land, run_dir = str(tmp_path / "landing"), str(tmp_path / "run")
    read_table(spark, small_tables, "schema_registry").write.parquet(os.path.join(land, "schema_registry.parquet"))
    for part, half in enumerate((early, ~early)):
        _land(topic.where(half), land, "avro_topic", part)
        out = stream_topics.stream_topic_sessions(spark, land, close=part == 1, run_dir=run_dir)
    late = spark.read.schema(LANDED_EVENT).parquet(f"{run_dir}/out/late_events").count()
    assert out.agg(F.sum("count")).first()[0] + late == topics.decoded_avro_events(spark, small_tables).count()
    with pytest.raises(ValueError, match="closed"):
        stream_topics.stream_topic_sessions(spark, land, run_dir=run_dir)


def test_streaks_equal_batch_however_the_input_is_cut(spark, small_tables, tmp_path):
    """Batches overlap: each holds events up to four minutes older than the latest before it."""
    events = read_table(spark, small_tables, "enriched_events").where("song.author = 'Quiet Meridian' and timestamp is not null")
    rows = sorted(events.collect(), key=lambda r: (r.timestamp + r.timestamp // 1000 % 240_000, r.timestamp))
    land, run = tmp_path / "events", StreamRun(str(tmp_path / "run"))
    for part in range(3):
        cut = rows[len(rows) * part // 3:len(rows) * (part + 1) // 3]
        spark.createDataFrame(cut, ENRICHED_EVENT).coalesce(1).write.parquet(str(land / f"part={part}"))
        source = spark.readStream.schema(ENRICHED_EVENT).option("recursiveFileLookup", "true").parquet(str(land))
        stateful.run_streak_stream(spark, source, run, close=part == 2)
    assert _tuples(spark.read.parquet(run.output("streaks"))) == _tuples(artist_streaks(events.select("userId", "timestamp")))


def test_enrichment_stream_writes_from_the_files_of_its_batch(spark, small_tables, tmp_path, monkeypatch):
    plans = []

    def write(rows, path, batch_id):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write_batch(rows, path, batch_id)
    monkeypatch.setattr("soundtrail.streaming.enrich.write_batch", write)
    stream_enrichment_split(spark, small_tables, str(tmp_path / "run"))
    assert len(plans) == 3 and not any("InMemoryTableScan" in plan for plan in plans)


@pytest.mark.parametrize("replay", [stream_sessions.stream_late_event_sessions, stream_sessions.stream_tiered_sessions])
def test_a_replay_takes_one_batch_a_slice_and_one_state_a_task(spark, small_tables, tmp_path, replay):
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        replay(spark, small_tables, slices=2, run_dir=str(tmp_path)).collect()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len(list(tmp_path.glob("out/sessions/batch_id=*"))) == 2 + 2  # two more close the last sessions
    assert len(list(tmp_path.glob("checkpoints/query/state/0/[0-9]*"))) == spark.sparkContext.defaultParallelism
