"""Fixed schemas of the tables, streams and records the jobs exchange.

Schemas are declared, never inferred, so a stream and a table of the same
data plan identically and a malformed file fails fast.
"""

from pyspark.sql.types import (BinaryType, BooleanType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

SONG = StructType([
    StructField("id", LongType()),
    StructField("length", IntegerType()),
    StructField("name", StringType()),
    StructField("author", StringType()),
])

# Raw listening event as landed: the wire record plus its arrival time.
LANDED_EVENT = StructType([
    StructField("songId", LongType()),
    StructField("timestamp", LongType()),
    StructField("type", StringType()),
    StructField("userId", IntegerType()),
    StructField("ingest_ts", TimestampType()),
])

RAW_EVENT = StructType(LANDED_EVENT.fields[:4])

ENRICHED_EVENT = StructType([
    StructField("song", SONG),
    StructField("timestamp", LongType()),
    StructField("type", StringType()),
    StructField("userId", IntegerType()),
])

LISTEN = StructType([
    StructField("userid", IntegerType()),
    StructField("song", StringType()),
    StructField("listeningid", LongType()),
    StructField("ts", TimestampType()),
])

# A topic record as landed from the broker.
TOPIC_RECORD = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

SCHEMA_REGISTRY = StructType([
    StructField("id", LongType()),
    StructField("subject", StringType()),
    StructField("version", IntegerType()),
    StructField("schema", StringType()),
])

SESSION_STATS = StructType([
    StructField("userId", LongType()),
    StructField("count", LongType()),
    StructField("start", TimestampType()),
    StructField("end", TimestampType()),
    StructField("duration", LongType()),
])

STREAK = StructType([
    StructField("userId", IntegerType()),
    StructField("songCount", IntegerType()),
])

RUN_MATCH = StructType([
    StructField("userid", IntegerType()),
    StructField("song", StringType()),
    StructField("fli", LongType()),
    StructField("lli", LongType()),
])

MATCHED_FLAG = StructField("matched", BooleanType())

TABLE_SCHEMAS = {
    "songs": SONG,
    "song_events": LANDED_EVENT,
    "enriched_events": ENRICHED_EVENT,
    "listens": LISTEN,
    "avro_topic": TOPIC_RECORD,
    "json_topic": TOPIC_RECORD,
    "schema_registry": SCHEMA_REGISTRY,
}
