"""Topics: records with the columns of a broker (key, value, topic, partition, offset,
timestamp, timestampType).

They are read from and written to a folder of topics (see ``topic_log``) or, given
its address and Spark's connector on the cluster, a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtrail.sources.topic_log import append_to_topic_log, read_topic_log

BROKER = "kafka://"
POSITION = ("topic", "partition", "offset")


def distinct_positions(records: DataFrame) -> DataFrame:
    """Each topic position once.

    Rows landed twice at one position are identical copies, so removing
    identical rows keeps every position exactly once. Whole-row ``distinct``
    is a hash aggregate that combines copies map-side; dropping duplicates
    by position would need a sort-based ``first`` over the binary payload.
    """
    return records.distinct()


def read_topic(spark: SparkSession, topic: str, address: str, streaming: bool = False,
               starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topic`` at ``address``, a folder of topics or ``kafka://`` and the servers of a broker."""
    if not address.startswith(BROKER):
        return read_topic_log(spark, f"{address}/{topic}", streaming, starting_offsets)
    reader = (spark.readStream if streaming else spark.read).format("kafka").option("startingOffsets", starting_offsets)
    return reader.option("kafka.bootstrap.servers", address.removeprefix(BROKER)).option("subscribe", topic).load()


def write_topic(records: DataFrame, topic: str, address: str, writer: str | None = None, batch: int = 0) -> None:
    """Append ``records`` (a binary ``value``; optional ``key``, ``timestamp``) to ``topic`` at ``address``.

    In a folder of topics, the same ``batch`` of a ``writer`` adds nothing a second
    time; a broker has no such memory.
    """
    if address.startswith(BROKER):
        columns = [c for c in ("key", "value") if c in records.columns]
        (records.select(*columns).write.format("kafka").option("kafka.bootstrap.servers", address.removeprefix(BROKER))
         .option("topic", topic).save())
    else:
        append_to_topic_log(records, f"{address}/{topic}", topic, writer, batch)
