"""Replay ordering and lateness of event feeds.

The listening source emits events in event-time order, but odd users'
events arrive five minutes late. ``arrival_order`` reproduces that order for
replay; ``late_arrivals`` finds rows that arrived behind a bounded
out-of-orderness watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.durations import to_millis
from soundtrail.operators.ordering import sequence_by

DEFAULT_DELAY = "5 minutes"
# Width of the arrival-time buckets numbered independently by sequence_by.
SEQUENCE_BUCKET_MS = 60_000


def with_arrival(events: DataFrame, delay=DEFAULT_DELAY) -> DataFrame:
    """Add ``arrival``: event time plus ``delay`` for users whose id is odd."""
    delay_ms = to_millis(delay)
    late = F.pmod(F.col("userId"), F.lit(2)) != 0
    arrival_ms = F.col("timestamp") + F.when(late, F.lit(delay_ms)).otherwise(F.lit(0))
    return events.withColumn("_arrival_ms", arrival_ms).withColumn("arrival", F.timestamp_millis("_arrival_ms"))


def arrival_order(events: DataFrame, delay=DEFAULT_DELAY, tie_break: tuple[str, ...] = ()) -> DataFrame:
    """Events with ``arrival`` and ``seq`` (1..N by arrival, userId, timestamp, songId, type, tie_break)."""
    with_arr = with_arrival(events, delay)
    bucket = F.floor(F.col("_arrival_ms") / F.lit(SEQUENCE_BUCKET_MS))
    order = [F.col(c) for c in ("_arrival_ms", "userId", "timestamp", "songId", "type", *tie_break)]
    return sequence_by(with_arr, bucket, order).drop("_arrival_ms")


def late_arrivals(events: DataFrame, delay=DEFAULT_DELAY, bucket_ms: int = 60_000) -> DataFrame:
    """Rows whose event time is behind the watermark at their arrival.

    The watermark seen by a row is the largest event time among rows that
    arrived strictly earlier (by ``ingest_ts``), minus ``delay``. A row whose
    event time is later than its own arrival (clock skew) never raises it.

    The running maximum over arrival order is computed in two levels: per
    arrival bucket (one task per bucket) and a prefix over the small table
    of bucket maxima, so no task sees more than one bucket of rows.
    """
    delay_ms = to_millis(delay)
    ingest_us = F.unix_micros("ingest_ts")
    raises = F.when(F.col("timestamp") * 1000 <= ingest_us, F.col("timestamp"))
    keyed = (events.withColumn("_ingest_us", ingest_us)
             .withColumn("_bucket", F.floor(F.col("_ingest_us") / F.lit(bucket_ms * 1000)))
             .withColumn("_raises", raises))
    per_bucket = keyed.groupBy("_bucket").agg(F.max("_raises").alias("_bucket_max"))
    before = per_bucket.select(
        "_bucket",
        F.max("_bucket_max").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_prior_max"))
    earlier_in_bucket = (Window.partitionBy("_bucket").orderBy("_ingest_us")
                         .rangeBetween(Window.unboundedPreceding, -1))
    local = keyed.withColumn("_local_max", F.max("_raises").over(earlier_in_bucket))
    joined = local.join(before, "_bucket")
    mark = F.greatest(F.col("_prior_max"), F.col("_local_max")) - F.lit(delay_ms)
    return (joined.withColumn("_wm", mark)
            .where(F.col("timestamp") < F.col("_wm"))
            .select("songId", "timestamp", "type", "userId", "ingest_ts",
                    F.timestamp_millis("_wm").alias("watermark"),
                    (F.col("_wm") - F.col("timestamp")).alias("lateness_ms")))
