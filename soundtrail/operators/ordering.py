"""Consecutive sequence numbers over a total order, without a single-task sort.

A global ``row_number()`` would move every row into one task. Instead rows
are grouped into coarse, order-preserving buckets of the leading sort key
(for example one minute of arrival time). Each bucket is numbered in its own
task, and a bucket's offset is the number of rows in all earlier buckets,
computed on the small per-bucket count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_by(df: DataFrame, bucket: Column, order: list[Column], name: str = "seq",
                within: list[str] | None = None) -> DataFrame:
    """Add ``name``: positions 1..N following ``order``.

    ``bucket`` must be a non-decreasing function of the first key of
    ``order`` (rows of a lower bucket come first). Rows equal in every key of
    ``order`` take consecutive positions in some order. Columns ``within``,
    never null, give each of their values positions of its own.
    """
    keys = ["_seq_bucket", *(within or [])]
    keyed = df.withColumn("_seq_bucket", bucket)
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_seq_n"))
    # One row per occupied bucket: bounded by the time span, not the row count.
    offsets = counts.select(
        *keys,
        (F.sum("_seq_n").over(Window.partitionBy(*keys[1:]).orderBy("_seq_bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_seq_offset"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    numbered = keyed.withColumn("_seq_local", local)
    return (numbered.join(offsets, keys)
            .withColumn(name, (F.coalesce(F.col("_seq_offset"), F.lit(0)) + F.col("_seq_local")).cast("long"))
            .drop("_seq_bucket", "_seq_local", "_seq_offset"))
