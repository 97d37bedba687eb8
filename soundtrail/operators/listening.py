"""How songs are listened to: how long plays last, what is played next, daily charts.

All operators take valid raw events and count an event once however often it
was delivered. Events are laid out by user and time bucket, so a user with a
large share of all rows is spread over many tasks; what crosses a bucket's
edge is settled on one small row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.durations import to_millis
from soundtrail.functions.time import utc_day
from soundtrail.operators.partitioning import tasks_for
from soundtrail.operators.sessions import DEFAULT_BUCKET, DEFAULT_GAP

IS_PLAY = "type = 'PLAY'"


def _by_user_and_time(events: DataFrame, bucket_ms: int) -> DataFrame:
    """Distinct events with their ``_bucket``; one shuffle serves the removal of copies and all windows."""
    ts = F.col("timestamp")
    bucket = ((ts - F.pmod(ts, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("long")
    return (events.select("songId", "timestamp", "type", "userId", bucket.alias("_bucket"))
            .repartition(tasks_for(events), "userId", "_bucket").distinct())


def timed_plays(events: DataFrame, bucket=DEFAULT_BUCKET) -> DataFrame:
    """PLAY events with ``until``, the time of the same user's next later event, or null without one."""
    timed = _by_user_and_time(events, to_millis(bucket))
    # Latest first, so that the frame of later events only ever grows.
    later = (Window.partitionBy("userId", "_bucket").orderBy(F.desc("timestamp"))
             .rangeBetween(Window.unboundedPreceding, -1))
    buckets = timed.groupBy("userId", "_bucket").agg(F.min("timestamp").alias("_first"))
    after = F.lead("_first").over(Window.partitionBy("userId").orderBy("_bucket"))
    return (timed.withColumn("_next", F.min("timestamp").over(later)).where(IS_PLAY)
            .join(buckets.select("userId", "_bucket", after.alias("_after")), ["userId", "_bucket"], "left")
            .select("songId", "timestamp", "userId", F.coalesce("_next", "_after").alias("until")))


def listening_time(events: DataFrame, catalog: DataFrame, bucket=DEFAULT_BUCKET) -> DataFrame:
    """Per catalog song with a positive length: plays, plays to the end, and milliseconds listened.

    A play lasts until the listener's next event, at most the song's length.
    """
    songs = catalog.where("length > 0").select(F.col("id").alias("songId"), F.col("name").alias("title"), "length")
    lasted = F.least(F.coalesce(F.col("until") - F.col("timestamp"), F.col("length")), F.col("length"))
    return (timed_plays(events, bucket).join(songs, "songId").withColumn("_lasted", lasted)
            .groupBy("songId", "title")
            .agg(F.count(F.lit(1)).alias("plays"), F.count(F.when(F.col("_lasted") == F.col("length"), 1)).alias("full_plays"),
                 F.sum("_lasted").cast("long").alias("listened_ms")))


def next_plays(events: DataFrame, gap=DEFAULT_GAP, bucket=DEFAULT_BUCKET) -> DataFrame:
    """``(songId, next_songId)`` for every two consecutive plays of a user's session.

    Plays are ordered by time, then song id; events of all types keep a session going.
    """
    gap_ms, bucket_ms = to_millis(gap), to_millis(bucket)
    if bucket_ms <= 2 * gap_ms:
        raise ValueError("the bucket width must exceed twice the gap")

    def pairs(rows: DataFrame, keys: list[str], first: str, last: str, opens, closes) -> DataFrame:
        """Rows in order, with ``_session`` and ``_before``, the session and song of the last play before."""
        order = Window.partitionBy(*keys).orderBy(first, "_tie")
        new = F.when(F.col(first) - F.lag(last).over(order) > gap_ms, 1).otherwise(0)
        numbered = rows.withColumn("_new", new).withColumn(
            "_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        play = F.when(closes.isNotNull(), F.struct("_session", closes.alias("song")))
        return numbered.withColumn("_before", F.last(play, ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, -1))).withColumn("_opens", opens)

    def linked(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("_opens").isNotNull() & (F.col("_before._session") == F.col("_session")))
                .select(F.col("_before.song").alias("songId"), F.col("_opens").alias("next_songId")))

    played = F.when(F.expr(IS_PLAY), F.col("songId"))
    inside = pairs(_by_user_and_time(events, bucket_ms).withColumn("_tie", F.col("songId")), ["userId", "_bucket"],
                   "timestamp", "timestamp", played, played)
    # Stretches of a session within a gap of their bucket's edge may go on in the next bucket.
    play = F.when(F.expr(IS_PLAY), F.struct("timestamp", "songId"))
    stretches = inside.groupBy("userId", "_bucket", "_session").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
        F.min(play)["songId"].alias("_first_song"), F.max(play)["songId"].alias("_last_song"))
    low = F.col("_bucket") * bucket_ms
    at_edge = stretches.where((F.col("_first") - low <= gap_ms) | (low + bucket_ms - F.col("_last") <= gap_ms))
    across = pairs(at_edge.drop("_session").withColumn("_tie", F.lit(0)), ["userId"], "_first", "_last",
                   F.col("_first_song"), F.col("_last_song"))
    return linked(inside).unionAll(linked(across))


def transitions(events: DataFrame, catalog: DataFrame, gap=DEFAULT_GAP, bucket=DEFAULT_BUCKET) -> DataFrame:
    """How often each catalog song is followed by each other one, and its share of all that follow the song."""
    ids = catalog.select("id")
    counted = next_plays(events, gap, bucket).groupBy("songId", "next_songId").agg(F.count(F.lit(1)).alias("times"))
    known = (counted.join(ids, F.col("songId") == F.col("id"), "left_semi")
             .join(ids, F.col("next_songId") == F.col("id"), "left_semi"))
    return known.withColumn("share", F.col("times") / F.sum("times").over(Window.partitionBy("songId")))


def daily_chart(events: DataFrame, catalog: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` most played catalog songs of each UTC day; of equals, the lower song id comes first."""
    plays = events.where(IS_PLAY).select("songId", "timestamp", "userId").distinct()
    per_listener = plays.groupBy(utc_day(F.col("timestamp")).alias("day"), "songId", "userId").agg(
        F.count(F.lit(1)).alias("n"))
    per_song = per_listener.groupBy("day", "songId").agg(
        F.sum("n").alias("plays"), F.count(F.lit(1)).alias("listeners"))
    songs = catalog.select(F.col("id").alias("songId"), F.col("name").alias("title"), "author")
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("plays"), "songId"))
    return (per_song.join(songs, "songId").withColumn("rank", rank).where(F.col("rank") <= size)
            .select("day", "rank", "songId", "title", "author", "plays", "listeners"))
