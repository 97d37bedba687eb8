import datetime as dt
import random

from pyspark.sql import functions as F

from soundtrail.operators.sessions import session_stats, sessionize
from models import sessions_model

MIN = 60_000


def ms(h, m, day=10, month=2, year=2012):
    return int(dt.datetime(year, month, day, h, m, tzinfo=dt.timezone.utc).timestamp() * 1000)


def rows_of(df):
    return sorted((r["userId"], r["count"], r["start"], r["end"], r["duration"]) for r in df.collect())


def test_long_gap_splits_sessions(spark):
    events = spark.createDataFrame([(1, ms(12, 0)), (1, ms(12, 3)), (1, ms(13, 0)), (1, ms(13, 2))],
                                   "userId int, timestamp long")
    got = session_stats(events).select("userId", "count", F.unix_millis("start").alias("s"),
                                       F.unix_millis("end").alias("e"), "duration").collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, ms(12, 0), ms(12, 23), 1380000),
                                              (1, 2, ms(13, 0), ms(13, 22), 1320000)]


def test_out_of_order_users_and_exact_gap_merge(spark):
    events = spark.createDataFrame([(2, ms(12, 5)), (1, ms(12, 4)), (2, ms(12, 25)), (1, ms(12, 21))],
                                   "userId int, timestamp long")
    got = session_stats(events).select("userId", "count", F.unix_millis("start").alias("s"),
                                       F.unix_millis("end").alias("e"), "duration").collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, ms(12, 4), ms(12, 41), 2220000),
                                              (2, 2, ms(12, 5), ms(12, 45), 2400000)]


def test_single_event_and_gap_plus_one(spark):
    events = spark.createDataFrame([(1, 0), (2, 0), (2, 20 * MIN + 1)], "userId int, timestamp long")
    got = sorted((r["userId"], r["count"], r["duration"]) for r in session_stats(events).collect())
    assert got == [(1, 1, 1200000), (2, 1, 1200000), (2, 1, 1200000)]


def test_user_widens_to_long_and_schema(spark):
    events = spark.createDataFrame([(1, 0)], "userId int, timestamp long")
    out = session_stats(events)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "bigint", "timestamp",
                                                                      "timestamp", "bigint"]


def test_bucketed_sessions_match_row_model_across_bucket_edges(spark):
    rnd = random.Random(7)
    rows = []
    for user in range(12):
        t = rnd.randrange(0, 3 * 3_600_000)
        for _ in range(rnd.randrange(1, 80)):
            t += rnd.choice([0, 1, 5 * MIN, 20 * MIN, 20 * MIN + 1, 45 * MIN, 3 * 3_600_000])
            rows.append((user, t))
    rows += [(99, None), (98, 3 * 3_600_000 - 1), (98, 3 * 3_600_000 + 20 * MIN - 1)]
    events = spark.createDataFrame(rows, "userId int, timestamp long")
    # A bucket barely wider than two gaps forces many sessions across bucket edges.
    got = sessionize(events, 20 * MIN, bucket=41 * MIN).collect()
    expected = sessions_model(rows, 20 * MIN)
    assert sorted((r["userId"], r["count"], r["first_ms"], r["last_ms"] + 20 * MIN) for r in got) == expected
