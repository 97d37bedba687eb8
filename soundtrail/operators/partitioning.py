"""Partitioning helpers for CPU-heavy per-row work."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that a task can sort several times over in a few hundred MB.
ROWS_PER_TASK = 400_000


def tasks_for(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Number of tasks for the rows of ``df``, which are counted.

    The planner sizes tasks by their shuffled bytes. Sorted events compress to a few bytes a row there but take
    hundreds in a window's buffers, so jobs with several windows ask for a number of tasks that follows the rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, 1 + df.count() // rows_per_task)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the cluster's parallelism).

    Per-row work such as payload encoding is bound by CPU. A large input
    already arrives in many splits and is returned unchanged, with no
    shuffle; only an input that yields fewer partitions than there are task
    slots (one unsplittable file, for example) is redistributed round-robin.
    Apply it to a scan (optionally filtered or projected): asking a plan
    that contains a shuffle for its partition count would run that shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df
    current = df.rdd.getNumPartitions()
    return df if current >= target else df.repartition(target)
