from soundtrail.operators import listening, runs
from soundtrail.operators.partitioning import tasks_for
from pyspark.sql import functions as F


def some_events(spark):
    return spark.range(1000).select(
        (F.col("id") % 7).alias("songId"), (F.col("id") * 1000).alias("timestamp"), F.lit("PLAY").alias("type"),
        (F.col("id") % 50).cast("int").alias("userId"))


def test_the_number_of_tasks_follows_the_rows(spark):
    assert tasks_for(spark.range(1000), rows_per_task=10) == 101


def test_song_transitions_sort_a_bounded_number_of_rows_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(listening, "tasks_for", lambda rows: tasks_for(rows, 10))
    assert listening._by_user_and_time(some_events(spark), 10_000).rdd.getNumPartitions() == 101


def test_repeated_runs_sort_a_bounded_number_of_rows_in_a_task(spark):
    rows = runs._chunk_rows(some_events(spark), "userId", "songId", [F.col("timestamp")], "timestamp",
                            F.floor(F.col("timestamp") / 10_000), 101)
    assert rows.rdd.getNumPartitions() == 101
