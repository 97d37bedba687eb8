"""Event-time sessions per user.

A user's session ends where the gap to the user's next event exceeds the
gap parameter (a gap of exactly the parameter continues the session). A
session reports its event count, its start (first event), its end (last
event plus the gap) and its duration (end minus start).

Scale design. Sessionising per user would put all events of a heavy user
(a shared account can hold a large share of all rows) into one task. The
events are therefore first sessionised per (user, time bucket) with Spark's
``session_window``, which spreads a heavy user over many tasks. A fragment
that lies more than one gap away from both edges of its bucket is already a
complete session. Only fragments near a bucket edge can join a fragment of
a neighbouring bucket; those few rows (at most two per user and bucket) are
merged in a second, small pass ordered by time. Extra additive measures (for
example counts per event type) are summed along the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.durations import interval_text, to_millis

DEFAULT_GAP = "20 minutes"
# Width of the time buckets that split a user's events across tasks. Only
# fragments within one gap of a bucket edge take part in the merge pass.
DEFAULT_BUCKET = "6 hours"


def session_fragments(events: DataFrame, gap_ms: int, bucket_ms: int, user: str, millis: str,
                      measures: dict[str, Column]) -> DataFrame:
    """Sessions of each (user, bucket): user, bucket, first, last, count, measures."""
    ts = F.col(millis)
    bucket = ((ts - F.pmod(ts, F.lit(bucket_ms))) / F.lit(bucket_ms)).cast("long")
    keyed = events.where(ts.isNotNull()).select(
        F.col(user).alias("_user"), bucket.alias("_bucket"), ts.alias("_ms"),
        *[m.cast("long").alias(name) for name, m in measures.items()])
    window = F.session_window(F.timestamp_millis("_ms"), interval_text(gap_ms))
    return (keyed.groupBy("_user", "_bucket", window.alias("_sw"))
            .agg(F.min("_ms").alias("_first"), F.max("_ms").alias("_last"), F.count(F.lit(1)).alias("count"),
                 *[F.sum(name).alias(name) for name in measures])
            .drop("_sw"))


def sessionize(events: DataFrame, gap=DEFAULT_GAP, user: str = "userId", millis: str = "timestamp",
               measures: dict[str, Column] | None = None, bucket=DEFAULT_BUCKET) -> DataFrame:
    """Sessions of ``events`` with epoch-millisecond event time in column ``millis``.

    Returns ``user`` (as given), ``count``, ``first_ms``, ``last_ms`` and one
    column per measure (summed). Rows with a null event time are ignored.
    """
    gap_ms, bucket_ms = to_millis(gap), to_millis(bucket)
    if bucket_ms <= 2 * gap_ms:
        raise ValueError("the bucket width must exceed twice the gap")
    measures = measures or {}
    frags = session_fragments(events, gap_ms, bucket_ms, user, millis, measures)

    lo = F.col("_bucket") * F.lit(bucket_ms)
    # Null-safe on purpose: both branches below then share one fragment plan,
    # so the event-scale shuffle runs once and is reused.
    near_edge = F.coalesce(
        ((F.col("_first") - lo) <= gap_ms) | ((lo + F.lit(bucket_ms) - F.col("_last")) <= gap_ms), F.lit(True))
    names = ["count", *measures]

    complete = frags.where(~near_edge).select("_user", "_first", "_last", *names)

    edge = frags.where(near_edge)
    by_time = Window.partitionBy("_user").orderBy("_first", "_last")
    prev_last = F.max("_last").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_last.isNull() | ((F.col("_first") - prev_last) > gap_ms), 1).otherwise(0)
    merged = (edge.withColumn("_sid", F.sum(starts).over(by_time))
              .groupBy("_user", "_sid")
              .agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                   *[F.sum(n).alias(n) for n in names])
              .drop("_sid"))

    return (complete.unionByName(merged)
            .select(F.col("_user").alias(user), F.col("count").cast("long").alias("count"),
                    F.col("_first").alias("first_ms"), F.col("_last").alias("last_ms"),
                    *[F.col(n).cast("long").alias(n) for n in measures]))


def session_stats(events: DataFrame, gap=DEFAULT_GAP, user: str = "userId", millis: str = "timestamp",
                  bucket=DEFAULT_BUCKET, measures: dict[str, Column] | None = None) -> DataFrame:
    """Session statistics: userId (long), count, start, end, duration (ms), plus measures."""
    gap_ms = to_millis(gap)
    sessions = sessionize(events, gap_ms, user, millis, measures, bucket)
    end_ms = F.col("last_ms") + F.lit(gap_ms)
    return sessions.select(
        F.col(user).cast("long").alias("userId"), "count",
        F.timestamp_millis("first_ms").alias("start"), F.timestamp_millis(end_ms).alias("end"),
        (end_ms - F.col("first_ms")).alias("duration"),
        *list(measures or {}))


def type_measures(type_col: str = "type") -> dict[str, Column]:
    """Per-session counts of plays, pauses and skips."""
    t = F.col(type_col)
    return {"plays": (t == "PLAY").cast("int"), "pauses": (t == "PAUSE").cast("int"),
            "skips": (t == "SKIP").cast("int")}


def user_session_summary(stats: DataFrame) -> DataFrame:
    """Per-user totals over session statistics."""
    return stats.groupBy("userId").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("count").cast("long").alias("events"),
        F.sum("duration").cast("long").alias("total_duration"), F.min("start").alias("first_start"),
        F.max("end").alias("last_end"))


def duration_quantiles(stats: DataFrame, probabilities=(0.5, 0.9, 0.99), relative_error: float = 0.001) -> DataFrame:
    """Approximate quantiles of session duration, one row per probability.

    ``percentile_approx`` is a mergeable sketch aggregate: each task builds a
    partial sketch and only the sketches are combined, so no task ever holds
    all durations.
    """
    accuracy = int(round(1.0 / relative_error))
    qs = stats.agg(F.percentile_approx("duration", list(probabilities), accuracy).alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("d"))
    return (qs.select(F.explode(pairs).alias("pq"))
            .select(F.col("pq.p").alias("p"), F.col("pq.d").cast("long").alias("duration")))
