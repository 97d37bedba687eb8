import random

import pytest
from pyspark.sql import functions as F

from soundtrail.operators.runs import NEXT_ROW, PAST_LAST, repeated_runs
from soundtrail.operators.streaks import artist_streaks
from models import runs_model, streaks_model

MIN = 60_000


def streak_rows(df):
    return sorted((r["userId"], r["songCount"]) for r in df.collect())


def test_three_events_reach_three(spark):
    ev = spark.createDataFrame([(10, 0), (10, 5 * MIN), (10, 10 * MIN)], "userId int, timestamp long")
    assert streak_rows(artist_streaks(ev)) == [(10, 3)]


def test_gap_resets_streak(spark):
    ev = spark.createDataFrame([(10, 0), (10, 5 * MIN), (10, 30 * MIN)], "userId int, timestamp long")
    assert streak_rows(artist_streaks(ev)) == []


@pytest.mark.parametrize("times,default,strict", [
    ([0, 1, 2, 3, 4], [3, 4, 5], [3, 4, 5]),
    ([0, 180, 185], [3], []),
    ([0, 5, 20], [3], [3]),
])
def test_edge_cases(spark, times, default, strict):
    ev = spark.createDataFrame([(1, t * MIN) for t in times], "userId int, timestamp long")
    assert [c for _, c in streak_rows(artist_streaks(ev))] == default
    assert [c for _, c in streak_rows(artist_streaks(ev, expire_singletons=True))] == strict


@pytest.mark.parametrize("carry_range", ["1 day", "20 minutes", "3 hours"])
@pytest.mark.parametrize("strict", [False, True])
def test_streaks_match_row_model(spark, strict, carry_range):
    rnd = random.Random(11 + strict)
    rows = []
    for user in range(15):
        t = 0
        for _ in range(rnd.randrange(1, 60)):
            t += rnd.choice([0, 1, 5 * MIN, 15 * MIN, 15 * MIN + 1, 16 * MIN, 40 * MIN, 2 * 3_600_000])
            rows.append((user, t))
    ev = spark.createDataFrame(rows, "userId int, timestamp long")
    got = streak_rows(artist_streaks(ev, 15 * MIN, expire_singletons=strict, bucket="1 hour",
                                     carry_range=carry_range))
    assert got == streaks_model(rows, 15 * MIN, strict=strict)


def run_rows(df, user="userid", song="song"):
    return sorted((r[user], r[song], r["fli"], r["lli"]) for r in df.collect())


def listens(spark, songs, user=1):
    return spark.createDataFrame([(user, s, i + 1) for i, s in enumerate(songs)],
                                 "userid int, song string, listeningid long")


def test_no_repeat_no_match(spark):
    assert run_rows(repeated_runs(listens(spark, ["Angie", "Billie Jean"]))) == []


def test_one_match_reports_last_repeat(spark):
    df = listens(spark, ["Angie", "Billie Jean", "Billie Jean", "Billie Jean", "Layla"])
    assert run_rows(repeated_runs(df)) == [(1, "Billie Jean", 2, 4)]


def test_after_match_modes(spark):
    df = listens(spark, list("abaacaaaad"))
    assert run_rows(repeated_runs(df, after_match=NEXT_ROW)) == [(1, "a", 6, 9), (1, "a", 7, 9)]
    assert run_rows(repeated_runs(df, after_match=PAST_LAST)) == [(1, "a", 6, 9)]
    df = listens(spark, list("aaabbbc"))
    assert run_rows(repeated_runs(df, after_match=NEXT_ROW)) == [(1, "a", 1, 3), (1, "b", 4, 6)]
    assert run_rows(repeated_runs(df, after_match=PAST_LAST)) == [(1, "a", 1, 3)]


@pytest.mark.parametrize("songs", [["a", "a", "a"], ["a", "a", "a", None, "b"]])
def test_unterminated_runs_do_not_match(spark, songs):
    for mode in (NEXT_ROW, PAST_LAST):
        assert run_rows(repeated_runs(listens(spark, songs), after_match=mode)) == []


@pytest.mark.parametrize("mode", [NEXT_ROW, PAST_LAST])
def test_runs_match_row_model(spark, mode):
    rnd = random.Random(5)
    rows, next_id = [], 1
    for user in range(20):
        for _ in range(rnd.randrange(0, 120)):
            song = rnd.choice(["x", "x", "y", "Y", "y ", None])
            # Occasional copies of a row: same id, same song.
            for _ in range(2 if rnd.random() < 0.05 else 1):
                rows.append((user, song, next_id))
            next_id += 1
    df = spark.createDataFrame(rows, "userid int, song string, listeningid long")
    got = run_rows(repeated_runs(df, after_match=mode))
    assert got == runs_model(rows, past_last=(mode == PAST_LAST))


@pytest.mark.parametrize("mode", [NEXT_ROW, PAST_LAST])
@pytest.mark.parametrize("width", [1, 2, 3, 7, 50, 10_000])
def test_chunked_runs_match_row_model(spark, width, mode):
    rnd = random.Random(width)
    rows, next_id = [], 1
    for _ in range(600):
        user = rnd.choice([1, 1, 1, 2, 3])
        song = rnd.choice(["x", "x", "x", "y", None] if mode == NEXT_ROW else ["x", "x", "y", "y", "z", None])
        for _ in range(2 if rnd.random() < 0.05 else 1):
            rows.append((user, song, next_id))
        next_id += 1
    df = spark.createDataFrame(rows, "userid int, song string, listeningid long")
    chunk = F.floor(F.col("listeningid") / F.lit(width))
    got = run_rows(repeated_runs(df, after_match=mode, chunk=chunk))
    assert got == runs_model(rows, past_last=(mode == PAST_LAST))


@pytest.mark.parametrize("text", ["aaabbbaaabbbaaac", "aaaabbbcccdddeeef", "abbbcccdddeeeffg", "aaab.bbcccdddx"])
def test_chains_of_exact_runs_across_chunks(spark, text):
    # "." stands for a listen without a song.
    rows = [(1, None if ch == "." else ch, i + 1) for i, ch in enumerate(text)]
    df = spark.createDataFrame(rows, "userid int, song string, listeningid long")
    for width in (1, 2, 3, 5, 100):
        chunk = F.floor(F.col("listeningid") / F.lit(width))
        for mode in (NEXT_ROW, PAST_LAST):
            got = run_rows(repeated_runs(df, after_match=mode, chunk=chunk))
            assert got == runs_model(rows, past_last=(mode == PAST_LAST)), (width, mode)


@pytest.mark.parametrize("width", [2, 100])
def test_past_last_runs_without_a_user_are_left_out(spark, width):
    rows = [(user, song, i + 1) for user in (None, 1) for i, song in enumerate("abbbaaaacccdddda")]
    df = spark.createDataFrame(rows, "userid int, song string, listeningid long")
    got = run_rows(repeated_runs(df, after_match=PAST_LAST, chunk=F.floor(F.col("listeningid") / F.lit(width))))
    assert got == runs_model([row for row in rows if row[0]], past_last=True)
