"""Artist streaks: a user's running count of consecutive events of one artist.

Per user, in event-time order, the first event sets the count to 1. Each
later event first resets the count to 0 when the gap to the previous event
exceeds the limit and the count is at least 2, then adds 1; a lone event
therefore never expires (strict mode lets it expire too). Every event that
leaves the count at the threshold or above reports (user, count).

Batch form. Splitting a user's events where the gap exceeds the limit gives
pieces, which are exactly sessions with that gap, so they come from the
bucketed sessioniser and a heavy user is spread over many tasks. Inside a
piece the count rises by one per event from a carry: 0, or 1 when the piece
follows an odd number of consecutive one-event pieces (the count of those
alternates 1, 2, 1, ...). The carry is found with window functions over the
pieces, which are far fewer than events, and each piece then emits its
counts with ``sequence``; no event is revisited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.durations import to_millis
from soundtrail.operators.sessions import DEFAULT_BUCKET, sessionize

DEFAULT_STREAK_GAP = "15 minutes"
DEFAULT_THRESHOLD = 3


DEFAULT_CARRY_RANGE = "1 day"


def streak_pieces(events: DataFrame, gap=DEFAULT_STREAK_GAP, user: str = "userId", millis: str = "timestamp",
                  expire_singletons: bool = False, bucket=DEFAULT_BUCKET, carry_range=DEFAULT_CARRY_RANGE) -> DataFrame:
    """Pieces of each user's streak events with their carry: user, first_ms, size, carry.

    The carry of a piece is the parity of the one-event pieces directly
    before it. It is evaluated per (user, range of piece start times) with
    windows; the count a range inherits from earlier ranges (one-event
    pieces since the last larger piece) comes from a small pass over
    per-range summaries, so a heavy user's pieces are spread too.
    """
    pieces = sessionize(events, gap, user, millis, bucket=bucket)
    if expire_singletons:
        return pieces.select(user, "first_ms", F.col("count").alias("size"), F.lit(0).alias("carry"))
    range_ms = to_millis(carry_range)
    pieces = (pieces.withColumn("_range", F.floor(F.col("first_ms") / F.lit(range_ms)))
              .withColumn("_single", (F.col("count") == 1).cast("int")))
    in_range = Window.partitionBy(user, "_range").orderBy("first_ms")
    before = in_range.rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("_singles_before", F.coalesce(F.sum("_single").over(before), F.lit(0)))
              .withColumn("_last_multi", F.max(F.when(F.col("count") > 1, F.col("_singles_before"))).over(before)))
    ranges = (pieces.groupBy(user, "_range")
              .agg(F.sum("_single").alias("_singles"),
                   F.max(F.when(F.col("count") > 1, F.col("_singles_before"))).alias("_singles_at_last_multi")))
    prior = Window.partitionBy(user).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("_singles_prior", F.coalesce(F.sum("_singles").over(prior), F.lit(0)))
    mark = F.when(F.col("_singles_at_last_multi").isNotNull(),
                  F.col("_singles_prior") + F.col("_singles_at_last_multi"))
    ranges = ranges.select(user, "_range", (F.col("_singles_prior")
                                            - F.coalesce(F.max(mark).over(prior), F.lit(0))).alias("_inherited"))
    pieces = pieces.join(ranges, [user, "_range"])
    run_of_singles = F.when(F.col("_last_multi").isNotNull(), F.col("_singles_before") - F.col("_last_multi")) \
        .otherwise(F.col("_inherited") + F.col("_singles_before"))
    return pieces.select(user, "first_ms", F.col("count").alias("size"),
                         F.pmod(run_of_singles, F.lit(2)).cast("int").alias("carry"))


def artist_streaks(events: DataFrame, gap=DEFAULT_STREAK_GAP, threshold: int = DEFAULT_THRESHOLD,
                   expire_singletons: bool = False, user: str = "userId", millis: str = "timestamp",
                   bucket=DEFAULT_BUCKET, carry_range=DEFAULT_CARRY_RANGE) -> DataFrame:
    """Reported counts (userId int, songCount int), one row per event reaching ``threshold``.

    ``events`` are the streak events of one artist; rows with a null event
    time are ignored.
    """
    pieces = streak_pieces(events, gap, user, millis, expire_singletons, bucket, carry_range)
    top = F.col("carry") + F.col("size")
    low = F.greatest(F.lit(threshold), F.col("carry") + 1)
    return (pieces.where(top >= threshold)
            .select(F.col(user).cast("int").alias("userId"),
                    F.explode(F.sequence(low.cast("long"), top.cast("long"))).alias("songCount"))
            .select("userId", F.col("songCount").cast("int").alias("songCount")))
