"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.runtime import work_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_least(links: DataFrame) -> DataFrame:
    """Links with ``least``, the smallest of ``a`` and everything it links to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least.select(F.col("a").alias("_a"), F.least("a", "least").alias("least")), F.col("a") == F.col("_a"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round turns every node's neighbourhood into a star around its smallest
    member, first among larger neighbours, then among smaller ones. Links never
    grow in number, and chains shorten exponentially. Checkpoints in the shared
    folder keep each round's plan short and survive the loss of an executor.
    """
    work_dir(links.sparkSession)  # makes sure that a checkpoint folder is set
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    while True:
        large = (_with_least(_both_ways(links)).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = _with_least(large)
        stars = (small.select("a", F.col("least").alias("b"))
                 .unionAll(small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct().checkpoint())
        # Links (a, b) always have a > b. When no b is an a, each a hangs on its root.
        settled = stars.join(stars.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() \
            and stars.groupBy("a").count().where("count > 1").isEmpty()
        links = stars
        if settled:
            break
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
