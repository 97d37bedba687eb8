"""Property tests: generated inputs against the row-by-row models."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundtrail.operators.runs import NEXT_ROW, PAST_LAST, repeated_runs
from soundtrail.operators.streaks import artist_streaks
from models import runs_model, streaks_model

MIN = 60_000
FEW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

listens = st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "B", "b ", None])), min_size=1,
                   max_size=60)


@FEW
@given(rows=listens, width=st.integers(1, 9), past_last=st.booleans())
def test_runs_match_model(spark, rows, width, past_last):
    data = [(user, song, i + 1) for i, (user, song) in enumerate(rows)]
    df = spark.createDataFrame(data, "userid int, song string, listeningid long")
    chunk = F.floor(F.col("listeningid") / F.lit(width))
    got = repeated_runs(df, after_match=PAST_LAST if past_last else NEXT_ROW, chunk=chunk).collect()
    assert sorted(tuple(r) for r in got) == runs_model(data, past_last=past_last)


gaps = st.lists(st.tuples(st.integers(1, 3), st.sampled_from([0, 1, 5 * MIN, 15 * MIN, 15 * MIN + 1, 3 * 3_600_000])),
                min_size=1, max_size=50)


@FEW
@given(steps=gaps, strict=st.booleans())
def test_streaks_match_model(spark, steps, strict):
    clock, data = {}, []
    for user, gap in steps:
        clock[user] = clock.get(user, 0) + gap
        data.append((user, clock[user]))
    df = spark.createDataFrame(data, "userId int, timestamp long")
    got = artist_streaks(df, 15 * MIN, expire_singletons=strict, bucket="1 hour", carry_range="2 hours").collect()
    assert sorted(tuple(r) for r in got) == streaks_model(data, 15 * MIN, strict=strict)
