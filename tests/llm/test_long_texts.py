"""Very long texts take time and memory in proportion to their length."""

import time

import numpy as np
from pyspark.sql import functions as F

from soundtrail.llm import secrets


def test_many_candidates_take_time_in_proportion(spark):
    """Credentials are made up from a checksum."""
    forest, seconds = secrets.train_forest(secrets.labelled_findings(spark)), []
    for count in (500, 500, 5000):
        text = spark.range(count).select(F.concat(F.lit("password="), F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20)).alias("t"))
        frame = text.agg(F.concat_ws(" and ", F.collect_list("t")).alias("text")).cache()
        start = time.time()
        found = secrets.with_secrets(frame, forest).select(F.size("secrets")).first()[0]
        seconds.append(time.time() - start)
        assert found > 0.9 * count
    assert seconds[2] < 30 * seconds[1] + 5
