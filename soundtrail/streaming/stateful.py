"""Stateful streams: artist streaks and repeated-play runs with per-user state.

Both use ``applyInPandasWithState``: rows of users with neighbouring ids arrive as
Arrow batches in a Python worker together with the state of these users, which
Spark checkpoints with the query.

Events of a streak wait in the state until the watermark has passed them, and
are then counted in order of event time. Rows that arrive later lie behind the
watermark and never get here, so the result is that of the batch job however
the input is cut into micro-batches. Besides waiting events a user's state is a count
and the latest event time. It is removed once the streak has expired (and, in
strict mode, a lone event), so idle users hold no state.

Runs follow the order of listening ids. Within a micro-batch a user's rows are put
in that order; micro-batches must follow it too.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from soundtrail.functions.durations import interval_text, to_millis
from soundtrail.operators.streaks import DEFAULT_STREAK_GAP, DEFAULT_THRESHOLD
from soundtrail.plans.common import DEFAULT_ARTIST
from soundtrail.schemas import ENRICHED_EVENT
from soundtrail.sources.tables import read_stream
from soundtrail.streaming.bounded import (StreamRun, control_stream, end_marker, refuse_closed, run_until_drained,
                                          write_end_marker)

STREAK_OUTPUT = "userId INT, songCount INT"
STREAK_STATE = "streaks ARRAY<STRUCT<userId: INT, count: INT, last: BIGINT, waiting: ARRAY<BIGINT>>>"
RUN_OUTPUT = "userid INT, song STRING, fli BIGINT, lli BIGINT"
RUN_STATE = "runs ARRAY<STRUCT<userid: INT, song: STRING, ids: ARRAY<BIGINT>>>"

# Widths of the ranges of user ids that share a state: a call of a state function costs milliseconds however little it does.
# Streak states hold waiting events, which are written again with each change, so fewer users share one.
# A stream finds its states by its width, so it must stay as it is while streams go on.
USERS_PER_STREAK_STATE = 8
USERS_PER_RUN_STATE = 32


def user_range(user: str, width: int) -> Column:
    """The range of ``width`` user ids that a row's user belongs to; null for rows without a user."""
    return F.floor(F.col(user) / F.lit(width))


def users_of(key: tuple, users: pd.Series) -> list[int | None]:
    """The user ids of rows of the range ``key``, as numbers or None."""
    return [None] * len(users) if pd.isna(key[0]) else users.tolist()


def count_streak(times: list[int], count: int, last: int, gap_ms: int, threshold: int,
                 expire_singletons: bool) -> tuple[int, int, list[int]]:
    """Go on counting over the next events in order; also returns the counts to report."""
    reported = []
    for ts in times:
        if count and ts - last > gap_ms and (count >= 2 or expire_singletons):
            count = 0
        count, last = count + 1, ts
        if count >= threshold:
            reported.append(count)
    return count, last, reported


def streak_state_function(gap_ms: int, threshold: int, expire_singletons: bool):
    """The streak state machine of a range of users as a grouped-state function."""

    def advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        streaks = {user: (count, last, waiting) for user, count, last, waiting in (state.get[0] if state.exists else ())}
        watermark = state.getCurrentWatermarkMs()
        for batch in () if state.hasTimedOut else batches:
            for user, ts in zip(users_of(key, batch["userId"]), batch["timestamp"].tolist()):
                streaks.setdefault(user, (0, 0, []))[2].append(ts)
        kept, timeouts, out_user, out_count = [], [], [], []
        for user, (count, last, waiting) in streaks.items():
            waiting.sort()
            ready = bisect_right(waiting, watermark)
            count, last, reported = count_streak(waiting[:ready], count, last, gap_ms, threshold, expire_singletons)
            out_user += [user] * len(reported)
            out_count += reported
            del waiting[:ready]
            mortal = count >= 2 or expire_singletons
            if waiting or count and not (mortal and last + gap_ms < watermark):
                kept.append((user, count, last, waiting))
                if waiting:
                    timeouts.append(waiting[0])
                elif mortal:
                    timeouts.append(max(last + gap_ms, watermark) + 1)
        if kept:
            state.update((kept,))
            if timeouts:
                state.setTimeoutTimestamp(min(timeouts))
        elif state.exists:
            state.remove()
        if out_count:
            yield pd.DataFrame({"userId": out_user, "songCount": out_count})

    return advance


def run_streak_stream(spark: SparkSession, source: DataFrame, run: StreamRun, artist: str = DEFAULT_ARTIST,
                      gap=DEFAULT_STREAK_GAP, threshold: int = DEFAULT_THRESHOLD, expire_singletons: bool = False,
                      watermark: str = "5 minutes", close: bool = False) -> StreamingQuery:
    """Append the streaks of an enriched-event stream to the run's ``streaks`` table; return the stopped query.

    The last events wait in the run's state for the next call, unless ``close`` ends the run.
    """
    refuse_closed(spark, run)
    events = source.unionByName(control_stream(spark, run, ENRICHED_EVENT))
    timed = (events.where(F.col("timestamp").isNotNull()).withColumn("_ts", F.timestamp_millis("timestamp"))
             .withWatermark("_ts", interval_text(to_millis(watermark))))
    # Written so that it mentions the event time: the filter then stays
    # above the watermark and every event, of any artist, advances time.
    of_artist = timed.where((F.col("song.author") == F.lit(artist)) | F.col("_ts").isNull())
    by_range = of_artist.select(user_range("userId", USERS_PER_STREAK_STATE).alias("_users"), "userId", "timestamp", "_ts")
    streaks = by_range.groupBy("_users").applyInPandasWithState(
        streak_state_function(to_millis(gap), threshold, expire_singletons), STREAK_OUTPUT, STREAK_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    query = (streaks.writeStream.format("parquet").outputMode("append").option("path", run.output("streaks"))
             .option("checkpointLocation", run.checkpoint()).start())
    try:
        query.processAllAvailable()
        if close:
            write_end_marker(spark, run, end_marker(spark, ENRICHED_EVENT))
            query.processAllAvailable()
    finally:
        query.stop()
    return query


def stream_artist_streaks(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                          gap=DEFAULT_STREAK_GAP, expire_singletons: bool = False,
                          run_dir: str | None = None, close: bool = True) -> DataFrame:
    """Artist streaks of the enriched log read as a stream; ``close`` ends the run with its last events."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_streaks")
    run_streak_stream(spark, read_stream(spark, tables_dir, "enriched_events"), run, artist, gap,
                      expire_singletons=expire_singletons, close=close)
    return spark.read.schema(STREAK_OUTPUT).parquet(run.output("streaks"))


def stream_artist_streaks_strict(spark: SparkSession, tables_dir: str, artist: str = DEFAULT_ARTIST,
                                 gap=DEFAULT_STREAK_GAP, run_dir: str | None = None) -> DataFrame:
    """Artist streaks as a stream where every state, a lone event's included, expires."""
    return stream_artist_streaks(spark, tables_dir, artist, gap, expire_singletons=True, run_dir=run_dir)


def run_state_function(min_repeats: int):
    """The open-run state machine (next-row matches) of a range of users as a grouped-state function."""

    def advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        runs = {user: (song, ids) for user, song, ids in (state.get[0] if state.exists else ())}
        rows = pd.concat(batches).sort_values("listeningid", kind="stable")
        out_user, out_song, out_fli, out_lli = [], [], [], []
        for user, current, row_id in zip(users_of(key, rows["userid"]), rows["song"].tolist(), rows["listeningid"].tolist()):
            song, ids = runs.get(user, (None, []))
            if current is None:
                runs.pop(user, None)
                continue
            if current == song:
                ids.append(row_id)
                continue
            for first in ids[: max(0, len(ids) - (min_repeats - 1))]:
                out_user.append(user)
                out_song.append(song)
                out_fli.append(first)
                out_lli.append(ids[-1])
            runs[user] = (current, [row_id])
        state.update(([(user, song, ids) for user, (song, ids) in runs.items()],))
        if out_song:
            yield pd.DataFrame({"userid": out_user, "song": out_song, "fli": out_fli, "lli": out_lli})

    return advance


def stream_repeat_runs(spark: SparkSession, tables_dir: str, min_repeats: int = 3,
                       run_dir: str | None = None) -> DataFrame:
    """Repeated-play matches of the play log read as a stream, each emitted once its run ends."""
    run = StreamRun(run_dir) if run_dir else StreamRun.fresh(spark, "stream_repeat_runs")
    source = read_stream(spark, tables_dir, "listens").select("userid", "song", "listeningid")
    by_range = source.withColumn("_users", user_range("userid", USERS_PER_RUN_STATE)).groupBy("_users")
    matches = by_range.applyInPandasWithState(
        run_state_function(min_repeats), RUN_OUTPUT, RUN_STATE, "append", GroupStateTimeout.NoTimeout)

    def start():
        return (matches.writeStream.format("parquet").outputMode("append").option("path", run.output("matches"))
                .option("checkpointLocation", run.checkpoint()).trigger(availableNow=True).start())

    run_until_drained(start)
    return spark.read.schema(RUN_OUTPUT).parquet(run.output("matches"))
