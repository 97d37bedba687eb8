"""Topic jobs: decode and parse landed topics, publish events and statistics
as framed Avro or JSON, and the topic-to-topic session and SQL jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.functions import avro as A
from soundtrail.functions.jsoncodec import event_json_bytes, with_parsed_events
from soundtrail.functions.time import millis_to_utc_wallclock, utc_wallclock_to_millis
from soundtrail.operators import sessions as S
from soundtrail.operators.ordering import sequence_by
from soundtrail.operators.replay import arrival_order
from soundtrail.operators.validation import EVENT_TYPES, quarantine_events
from soundtrail.plans.common import catalog, landed_valid_events, raw_events
from soundtrail.plans.sessions import raw_log_sessions
from soundtrail.runtime import new_run_dir, table_path
from soundtrail.sources.tables import (read_avro_topic, read_enriched_events, read_json_topic,
                                       read_schema_registry, read_song_events)
from soundtrail.sources.topics import POSITION, distinct_positions, write_topic
from soundtrail.operators.partitioning import spread

SONG_EVENT_SUBJECT = "SongEventAvro"

# Each landed position once.
TOPIC_DEDUP_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM avro_topic
"""

# Landing progress per topic partition over both landed topics.
TOPIC_PARTITION_PROGRESS_SQL = """
WITH p AS (
  SELECT topic, "partition", "offset", min("timestamp") AS ts FROM avro_topic GROUP BY ALL
  UNION ALL
  SELECT topic, "partition", "offset", min("timestamp") AS ts FROM json_topic GROUP BY ALL
)
SELECT topic, "partition", CAST(count(*) AS BIGINT) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, CAST(max("offset") - min("offset") + 1 - count(*) AS BIGINT) AS missing,
       min(ts) AS first_time, max(ts) AS last_time
FROM p GROUP BY topic, "partition"
"""

# Valid events published as compact JSON bytes.
PUBLISH_EVENTS_JSON_SQL = """
SELECT songId, "timestamp", type, userId,
       encode('{"songId":' || songId || ',"timestamp":' || "timestamp" || ',"type":"' || type || '","userId":'
              || userId || '}') AS value
FROM song_events
WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
"""


def _duck_varint_hex(x: str) -> str:
    """DuckDB hex text of the zig-zag varint of integer expression ``x``."""
    z = f"(CASE WHEN ({x}) < 0 THEN -2 * ({x})::HUGEINT - 1 ELSE 2 * ({x})::HUGEINT END)"
    nbytes = "(1 + " + " + ".join(f"CASE WHEN ({z} >> {7 * k}) > 0 THEN 1 ELSE 0 END" for k in range(1, 10)) + ")"
    group = f"lpad(hex((({z} >> (7 * k)) & 127) | CASE WHEN k < {nbytes} - 1 THEN 128 ELSE 0 END), 2, '0')"
    return f"array_to_string([{group} FOR k IN range(0, {nbytes})], '')"


def _duck_string_hex(s: str) -> str:
    return f"{_duck_varint_hex(f'octet_length(encode({s}))')} || hex(encode({s}))"


# Valid raw events with their framed Avro value (schema id 1), built on DuckDB.
PUBLISH_EVENTS_AVRO_SQL = f"""
SELECT songId, "timestamp", type, userId,
       unhex('0000000001' || {_duck_varint_hex('songId')} || {_duck_varint_hex('"timestamp"')} ||
             {_duck_string_hex('type')} || {_duck_varint_hex('userId')}) AS value
FROM song_events
WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
"""

# Publishable enriched events projected to the wire record and framed (schema id 1).
PUBLISH_ENRICHED_AVRO_SQL = f"""
WITH e AS (
  SELECT song.id AS songId, "timestamp", type, userId FROM enriched_events
  WHERE song.id IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
)
SELECT songId, "timestamp", type, userId,
       unhex('0000000001' || {_duck_varint_hex('songId')} || {_duck_varint_hex('"timestamp"')} ||
             {_duck_string_hex('type')} || {_duck_varint_hex('userId')}) AS value
FROM e
"""

# Enriched events that cannot be published as raw wire records.
PUBLISH_QUARANTINE_SQL = """
SELECT * FROM enriched_events
WHERE NOT coalesce(song.id IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL
                   AND type IN ('PLAY', 'PAUSE', 'SKIP'), false)
"""

# Raw events framed (schema id 1) with the fields decoded back: equal to the source fields.
AVRO_EVENTS_ROUNDTRIP_SQL = f"""
SELECT value, songId, "timestamp", type, userId FROM ({PUBLISH_EVENTS_AVRO_SQL})
"""


def _duck_nullable(expr: str, body: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN '00' ELSE '02' || {body} END"


def _stats_roundtrip_sql() -> str:
    from soundtrail.plans.sessions import _RAW_SOURCE, _sessions_sql
    value = ("unhex('0000000002' || " + " || ".join(_duck_varint_hex(c) for c in
                                                    ("userId", '"count"', "start_ms", "end_ms", "duration")) + ")")
    return f"""
SELECT {value} AS value, userId, "count", start, "end", duration FROM ({_sessions_sql(_RAW_SOURCE)})
"""


# Raw-log session statistics framed (schema id 2) and decoded back.
AVRO_STATS_ROUNDTRIP_SQL = _stats_roundtrip_sql()

# SQL-enriched rows framed (schema id 4, nullable looked-up fields) and decoded back.
AVRO_ENRICHED_ROUNDTRIP_SQL = f"""
WITH v AS (
  SELECT * FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
), d AS (SELECT DISTINCT id, length, name, author FROM songs),
cat AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
j AS (
  SELECT v.songId, v."timestamp" AS ms, v.type, v.userId, cat.name AS title, cat.author, cat.length
  FROM v LEFT JOIN cat ON v.songId = cat.id
)
SELECT unhex('0000000004' || {_duck_varint_hex('songId')} || {_duck_varint_hex('ms')} || {_duck_string_hex('type')} ||
             {_duck_varint_hex('userId')} || {_duck_nullable('title', _duck_string_hex('title'))} ||
             {_duck_nullable('author', _duck_string_hex('author'))} ||
             {_duck_nullable('length', _duck_varint_hex('length'))}) AS value,
       songId, CAST(make_timestamp(ms * 1000) AS TIMESTAMP) AS "timestamp", type, userId, title, author, length
FROM j
"""

def _duck_varint_at(pos: str, limit: int) -> tuple[str, str]:
    """DuckDB (value, bytes) of the varint at hex offset ``pos`` of ``body``; nulls when malformed."""
    byte = f"('0x' || substr(body, 2 * (({pos}) + k) + 1, 2))::HUGEINT"
    ends = (f"list_position([CASE WHEN 2 * (({pos}) + k) < length(body) THEN {byte} < 128 END "
            f"FOR k IN range(0, {limit})], true)")
    z = f"list_sum([({byte} & 127) << (7 * k) FOR k IN range(0, {ends})])"
    value = f"CASE WHEN ({z}) % 2 = 0 THEN ({z}) // 2 ELSE -(({z}) // 2) - 1 END"
    return value, ends


def _duck_decode_steps(fields, start: str) -> tuple[list[str], str]:
    """CTE bodies that walk ``fields`` from relation ``start``; each adds one field and moves ``p``."""
    steps, prev = [], start
    for i, (name, kind, nullable) in enumerate(fields):
        limit = 5 if kind == "int" else 10
        if nullable:
            branch, blen = _duck_varint_at("p", 5)
            steps.append(f"SELECT *, {branch} AS br_{i}, CAST(p + {blen} AS BIGINT) AS p_b{i} FROM {prev} "
                         f"WHERE {blen} IS NOT NULL")
            steps[-1] = f"x{i}b AS ({steps[-1]})"
            prev_b = f"x{i}b"
            value, vlen = _duck_varint_at(f"p_b{i}", limit)
            if kind == "string":
                body = (f"SELECT * EXCLUDE (p), CASE WHEN br_{i} = 0 THEN NULL ELSE "
                        f"decode(unhex(substr(body, 2 * (p_b{i} + {vlen}) + 1, TRY_CAST(2 * ({value}) AS BIGINT)))) END AS {name}, "
                        f"CAST(CASE WHEN br_{i} = 0 THEN p_b{i} ELSE p_b{i} + {vlen} + ({value}) END AS BIGINT) AS p "
                        f"FROM {prev_b} WHERE br_{i} = 0 OR (br_{i} = 1 AND {vlen} IS NOT NULL AND ({value}) >= 0 "
                        f"AND 2 * (p_b{i} + {vlen} + ({value})) <= length(body))")
            else:
                body = (f"SELECT * EXCLUDE (p), CASE WHEN br_{i} = 0 THEN NULL ELSE {value} END AS {name}, "
                        f"CAST(CASE WHEN br_{i} = 0 THEN p_b{i} ELSE p_b{i} + {vlen} END AS BIGINT) AS p "
                        f"FROM {prev_b} WHERE br_{i} = 0 OR (br_{i} = 1 AND {vlen} IS NOT NULL)")
        else:
            value, vlen = _duck_varint_at("p", limit)
            if kind == "string":
                body = (f"SELECT * EXCLUDE (p), decode(unhex(substr(body, 2 * (p + {vlen}) + 1, "
                        f"TRY_CAST(2 * ({value}) AS BIGINT)))) "
                        f"AS {name}, CAST(p + {vlen} + ({value}) AS BIGINT) AS p FROM {prev} WHERE {vlen} IS NOT NULL "
                        f"AND ({value}) >= 0 AND 2 * (p + {vlen} + ({value})) <= length(body)")
            else:
                body = (f"SELECT * EXCLUDE (p), {value} AS {name}, CAST(p + {vlen} AS BIGINT) AS p FROM {prev} "
                        f"WHERE {vlen} IS NOT NULL")
        steps.append(f"x{i} AS ({body})")
        prev = f"x{i}"
    return steps, prev


def _duck_decoded_events_sql() -> str:
    """Decoded SongEventAvro records of the landed topic (ids 1 and 3, as registered), on DuckDB."""
    v1 = [("songId", "long", False), ("timestamp", "long", False), ("type", "string", False),
          ("userId", "int", False)]
    layouts = {1: v1, 3: v1 + [("device", "string", True)]}
    parts = []
    for sid, fields in layouts.items():
        steps, last = _duck_decode_steps(fields, f"s{sid}")
        cols = ", ".join(f'"{n}"' if n == "timestamp" else n for n, _, _ in fields)
        device = "" if sid == 3 else ", NULL::VARCHAR AS device"
        start = f"s{sid} AS (SELECT *, 0 AS p FROM framed WHERE sid = {sid})"
        parts.append((start, steps, last, cols, device, sid))
    ctes = ["rec AS (SELECT DISTINCT topic, \"partition\", \"offset\", value FROM avro_topic)",
            "framed AS (SELECT \"partition\", \"offset\", ('0x' || substr(hex(value), 3, 8))::BIGINT AS sid, "
            "substr(hex(value), 11) AS body FROM rec WHERE value IS NOT NULL AND octet_length(value) >= 5 "
            "AND substr(hex(value), 1, 2) = '00')"]
    selects = []
    for start, steps, last, cols, device, sid in parts:
        ctes.append(start)
        ctes.extend(s.replace("x", f"s{sid}_x", 1).replace(f"FROM x", f"FROM s{sid}_x") for s in steps)
        fix = last.replace("x", f"s{sid}_x", 1)
        selects.append(f"SELECT \"partition\", \"offset\", CAST(sid AS INTEGER) AS schema_id, {cols}{device} "
                       f"FROM {fix} WHERE 2 * p = length(body) AND userId BETWEEN -2147483648 AND 2147483647 "
                       f"AND songId BETWEEN -9223372036854775808 AND 9223372036854775807 "
                       f"AND \"timestamp\" BETWEEN -9223372036854775808 AND 9223372036854775807")
    return ("WITH " + ",\n".join(ctes) + "\nSELECT \"partition\", \"offset\", schema_id, CAST(songId AS BIGINT) AS songId, "
            "CAST(\"timestamp\" AS BIGINT) AS \"timestamp\", type, CAST(userId AS INTEGER) AS userId, device FROM (\n"
            + "\nUNION ALL\n".join(selects) + ")")


# Landed Avro records decoded by walking each body field by field on DuckDB.
DECODE_AVRO_EVENTS_SQL = _duck_decoded_events_sql()

def _topic_sessions_sql() -> str:
    from soundtrail.plans.sessions import _sessions_sql
    source = f'SELECT userId, "timestamp" AS ms, type FROM ({DECODE_AVRO_EVENTS_SQL})'
    value = ("unhex('0000000002' || " + " || ".join(_duck_varint_hex(c) for c in
                                                    ("userId", '"count"', "start_ms", "end_ms", "duration")) + ")")
    return f"""
SELECT userId, "count", start, "end", duration, {value} AS value FROM ({_sessions_sql(source)})
"""


# Sessions of the decoded Avro landing, each framed as a statistics record (schema id 2).
TOPIC_SESSIONS_SQL = _topic_sessions_sql()

# Decoded Avro events left-joined to the clean catalog; matched rows framed (schema id 4).
TOPIC_SQL_ENRICHMENT_SQL = f"""
WITH v AS ({DECODE_AVRO_EVENTS_SQL}),
d AS (SELECT DISTINCT id, length, name, author FROM songs),
cat AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
j AS (
  SELECT v.songId, v."timestamp" AS ms, v.type, v.userId, cat.name AS title, cat.author, cat.length
  FROM v LEFT JOIN cat ON v.songId = cat.id WHERE cat.name IS NOT NULL
)
SELECT songId, CAST(make_timestamp(ms * 1000) AS TIMESTAMP) AS "timestamp", type, userId, title, author, length,
       unhex('0000000004' || {_duck_varint_hex('songId')} || {_duck_varint_hex('ms')} || {_duck_string_hex('type')} ||
             {_duck_varint_hex('userId')} || {_duck_nullable('title', _duck_string_hex('title'))} ||
             {_duck_nullable('author', _duck_string_hex('author'))} ||
             {_duck_nullable('length', _duck_varint_hex('length'))}) AS value
FROM j
"""

# Landed Avro positions whose value does not decode, each once.
AVRO_TOPIC_QUARANTINE_SQL = f"""
SELECT DISTINCT r.topic, r."partition", r."offset", r.value FROM avro_topic r
WHERE NOT EXISTS (SELECT 1 FROM ({DECODE_AVRO_EVENTS_SQL}) d
                  WHERE d."partition" = r."partition" AND d."offset" = r."offset")
"""

# Landed JSON records that parse strictly: one UTF-8 object without a byte-order mark,
# integer songId, timestamp and userId (userId within INT), type exactly a wire value.
INGEST_JSON_EVENTS_SQL = """
WITH rec AS (SELECT DISTINCT topic, "partition", "offset", value FROM json_topic WHERE value IS NOT NULL),
t AS (SELECT topic, "partition", "offset", value, TRY(decode(value)) AS txt FROM rec),
o AS (
  SELECT * FROM t
  WHERE txt IS NOT NULL AND NOT starts_with(txt, chr(65279)) AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_type(txt, '$.songId') IN ('UBIGINT', 'BIGINT') AND json_type(txt, '$.timestamp') IN ('UBIGINT', 'BIGINT')
    AND json_type(txt, '$.userId') IN ('UBIGINT', 'BIGINT') AND json_type(txt, '$.type') = 'VARCHAR'
), p AS (
  SELECT topic, "partition", "offset", value, CAST(json_extract(txt, '$.songId') AS BIGINT) AS songId,
         CAST(json_extract(txt, '$.timestamp') AS BIGINT) AS "timestamp", json_extract_string(txt, '$.type') AS type,
         TRY_CAST(json_extract(txt, '$.userId') AS INTEGER) AS userId
  FROM o
)
SELECT "partition", "offset", songId, "timestamp", type, userId FROM p
WHERE userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
"""

# Landed JSON positions that do not parse, each once with the raw value.
JSON_TOPIC_QUARANTINE_SQL = f"""
SELECT DISTINCT r.topic, r."partition", r."offset", r.value FROM json_topic r
WHERE NOT EXISTS (SELECT 1 FROM ({INGEST_JSON_EVENTS_SQL}) e
                  WHERE e."partition" = r."partition" AND e."offset" = r."offset")
"""


def _json_sessions_sql() -> str:
    from soundtrail.plans.sessions import _sessions_sql
    source = f'SELECT userId, "timestamp" AS ms, type FROM ({INGEST_JSON_EVENTS_SQL})'
    return f'SELECT userId, "count", start, "end", duration FROM ({_sessions_sql(source)})'


# Sessions over the parsed JSON landing.
JSON_TOPIC_SESSIONS_SQL = _json_sessions_sql()

# The raw log, the decoded Avro landing and the parsed JSON landing as one replay-ordered feed.
MERGED_FEEDS_SQL = f"""
WITH f AS (
  SELECT 'log' AS source, songId, "timestamp", type, userId FROM song_events
  WHERE songId IS NOT NULL AND "timestamp" IS NOT NULL AND userId IS NOT NULL AND type IN ('PLAY', 'PAUSE', 'SKIP')
  UNION ALL SELECT 'avro', songId, "timestamp", type, userId FROM ({DECODE_AVRO_EVENTS_SQL})
  UNION ALL SELECT 'json', songId, "timestamp", type, userId FROM ({INGEST_JSON_EVENTS_SQL})
), a AS (SELECT *, "timestamp" + CASE WHEN userId % 2 <> 0 THEN 300000 ELSE 0 END AS arrival_ms FROM f)
SELECT source, songId, "timestamp", type, userId, make_timestamp(arrival_ms * 1000) AS arrival,
       row_number() OVER (ORDER BY arrival_ms, userId, "timestamp", songId, type, source) AS seq
FROM a
"""

def _song_event_schemas(spark: SparkSession, tables_dir: str) -> dict[int, list[A.AvroField]]:
    return A.registry_schemas(read_schema_registry(spark, tables_dir), SONG_EVENT_SUBJECT)


def _decode_song_events(spark: SparkSession, tables_dir: str, records: DataFrame, keep: str = "all") -> DataFrame:
    """Records with ``schema_id``, ``decoded`` and the event fields (device null under schema 1)."""
    schemas = _song_event_schemas(spark, tables_dir)
    out = A.decode_frames(records, "value", schemas, keep=keep)
    if "device" not in out.columns:
        out = out.withColumn("device", F.lit(None).cast("string"))
    return out


def decoded_avro_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed Avro position once, decoded with the writer schema its frame names.

    Decoding runs in the scan stage, record by record; copies of a position
    are identical, so they decode identically and are removed afterwards on
    the compact typed rows. Records that do not decode are left out (see
    ``undecodable_avro_records``).
    """
    records = spread(read_avro_topic(spark, tables_dir).select(*POSITION, "value"))
    out = _decode_song_events(spark, tables_dir, records, keep="decoded")
    return out.select("partition", "offset", F.col("schema_id").cast("int").alias("schema_id"),
                      "songId", "timestamp", "type", "userId", "device", "topic").distinct().drop("topic")


def undecodable_avro_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the Avro landing: positions whose value does not decode, with their bytes."""
    records = spread(read_avro_topic(spark, tables_dir).select(*POSITION, "value"))
    out = _decode_song_events(spark, tables_dir, records, keep="undecoded")
    return out.select("topic", "partition", "offset", "value").distinct()


def parsed_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed JSON position once, parsed strictly into typed events."""
    records = spread(read_json_topic(spark, tables_dir).select(*POSITION, "value"))
    parsed = with_parsed_events(records, "value", "_event")
    return (parsed.where(F.col("_event").isNotNull()).select("topic", "partition", "offset", "_event.*")
            .distinct().drop("topic"))


def unparsable_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of the JSON landing: positions whose value does not parse, with the raw value."""
    records = spread(read_json_topic(spark, tables_dir).select(*POSITION, "value"))
    parsed = with_parsed_events(records, "value", "_event")
    return parsed.where(F.col("_event").isNull()).select("topic", "partition", "offset", "value").distinct()


def json_topic_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Sessions over events parsed from the JSON landing, event time from the payload."""
    return S.session_stats(parsed_json_events(spark, tables_dir), gap)


def deduplicated_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro landing with each topic position once; producer retries stay."""
    return distinct_positions(read_avro_topic(spark, tables_dir))


def partition_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing positions and broker time range."""
    cols = [*POSITION, "timestamp"]
    both = read_avro_topic(spark, tables_dir).select(*cols).unionByName(read_json_topic(spark, tables_dir).select(*cols))
    per_position = both.groupBy(*POSITION).agg(F.min("timestamp").alias("ts"))
    return (per_position.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.min("ts").alias("first_time"),
                 F.max("ts").alias("last_time"))
            .select("topic", "partition", "records", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                    "first_time", "last_time"))


def avro_event_records(events: DataFrame) -> DataFrame:
    """Raw events with ``value``: the event framed as Avro schema 1."""
    values = {f.name: F.col(f.name) for f in A.SONG_EVENT_V1}
    return A.with_frame(events, "value", A.SONG_EVENT_SCHEMA_ID, A.SONG_EVENT_V1, values)


def published_avro_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events with their framed Avro value (schema 1)."""
    return avro_event_records(spread(raw_events(spark, tables_dir))).select("songId", "timestamp", "type", "userId", "value")


def published_json_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw events with their compact JSON value."""
    ev = raw_events(spark, tables_dir)
    return ev.select("songId", "timestamp", "type", "userId", event_json_bytes().alias("value"))


def publish_log(spark: SparkSession, tables_dir: str, topic: str, address: str, as_json: bool = False,
                writer: str | None = None) -> None:
    """Append the valid raw log to ``topic`` in order of arrival: framed Avro or JSON values, keys null.

    Each partition of the topic gets stretches of the log one after another. A
    second call with the same ``writer`` publishes nothing.
    """
    ordered = landed_valid_events(spark, tables_dir).repartitionByRange("ingest_ts").sortWithinPartitions("ingest_ts")
    records = ordered.withColumn("value", event_json_bytes()) if as_json else avro_event_records(ordered)
    write_topic(records.select("value", F.col("ingest_ts").alias("timestamp")), topic, address, writer)


def publish_log_as_avro(spark: SparkSession, tables_dir: str, topic: str = "input-avro",
                        output_dir: str | None = None) -> DataFrame:
    """Publish the log to an Avro topic and set its invalid rows aside; returns the records with their events."""
    folder = output_dir or new_run_dir(spark, "publish_log")
    publish_log(spark, tables_dir, topic, f"{folder}/topics")
    quarantine_events(read_song_events(spark, tables_dir)).write.mode("append").parquet(f"{folder}/quarantine")
    return published_avro_events(spark, tables_dir)


def publish_log_as_json(spark: SparkSession, tables_dir: str, topic: str = "input",
                        output_dir: str | None = None) -> DataFrame:
    """Publish the log to a JSON topic and set its invalid rows aside; returns the records with their events."""
    folder = output_dir or new_run_dir(spark, "publish_log")
    publish_log(spark, tables_dir, topic, f"{folder}/topics", as_json=True)
    quarantine_events(read_song_events(spark, tables_dir)).write.mode("append").parquet(f"{folder}/quarantine")
    return published_json_events(spark, tables_dir)


def publish_enriched_log(spark: SparkSession, tables_dir: str, topic: str = "input-avro",
                         output_dir: str | None = None) -> DataFrame:
    """Publish enriched events as raw wire records and set those that can't be aside; returns the records."""
    folder = output_dir or new_run_dir(spark, "publish_enriched_log")
    records = publishable_enriched_events(spark, tables_dir)
    write_topic(records.select("value"), topic, f"{folder}/topics")
    unpublishable_enriched_events(spark, tables_dir).write.mode("append").parquet(f"{folder}/quarantine")
    return records


def event_topic_records(landed: DataFrame, topic: str = "input-avro", partitions: int = 10) -> DataFrame:
    """Valid landed events as records of a topic: framed Avro values with partition, offset and broker time.

    Offsets count from zero without gaps in each partition, in order of arrival.
    """
    placed = landed.withColumn("partition", F.pmod(F.xxhash64("songId", "timestamp", "userId", "ingest_ts"),
                                                   F.lit(partitions)).cast("int"))
    numbered = sequence_by(placed, F.date_trunc("minute", "ingest_ts"), [F.col("ingest_ts")], within=["partition"])
    return avro_event_records(numbered).select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), "partition",
        (F.col("seq") - 1).alias("offset"), F.col("ingest_ts").alias("timestamp"), F.lit(0).alias("timestampType"))


def landed_event_topic(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Land the valid raw log as table ``avro_topic`` of a new folder, invalid rows as ``quarantine``; read it back."""
    folder = output_dir or new_run_dir(spark, "event_topic")
    event_topic_records(landed_valid_events(spark, tables_dir)).write.parquet(table_path(folder, "avro_topic"))
    quarantine_events(read_song_events(spark, tables_dir)).write.parquet(table_path(folder, "quarantine"))
    return read_avro_topic(spark, folder)


def publishable_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events projected to the raw wire record and framed as Avro schema 1.

    Rows without a song id, event time, user or valid type are not
    publishable (see ``unpublishable_enriched_events``).
    """
    ev = read_enriched_events(spark, tables_dir)
    raw = ev.select(F.col("song.id").alias("songId"), "timestamp", "type", "userId")
    ok = (F.col("songId").isNotNull() & F.col("timestamp").isNotNull() & F.col("userId").isNotNull()
          & F.col("type").isin(*EVENT_TYPES))
    return avro_event_records(raw.where(ok))


def unpublishable_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched events that cannot be published as raw wire records."""
    ev = read_enriched_events(spark, tables_dir)
    ok = (F.col("song.id").isNotNull() & F.col("timestamp").isNotNull() & F.col("userId").isNotNull()
          & F.col("type").isin(*EVENT_TYPES))
    return ev.where(~F.coalesce(ok, F.lit(False)))


def avro_events_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events encoded as framed Avro and decoded back from the bytes."""
    enc = published_avro_events(spark, tables_dir).select("value")
    dec = A.decode_frames(enc, "value", {A.SONG_EVENT_SCHEMA_ID: A.SONG_EVENT_V1})
    return dec.select("value", "songId", "timestamp", "type", "userId")


def statistics_records(stats: DataFrame) -> DataFrame:
    """Session statistics with ``value``: the record framed as Avro schema 2 (bounds in epoch ms)."""
    values = {"userId": F.col("userId"), "count": F.col("count"), "start": F.unix_millis("start"),
              "end": F.unix_millis("end"), "duration": F.col("duration")}
    return A.with_frame(stats, "value", A.USER_STATISTICS_SCHEMA_ID, A.USER_STATISTICS, values)


def _decode_statistics(records: DataFrame) -> DataFrame:
    dec = A.decode_frames(records.select("value"), "value", {A.USER_STATISTICS_SCHEMA_ID: A.USER_STATISTICS},
                          prefix="d_")
    return dec.select("value", F.col("d_userId").alias("userId"), F.col("d_count").alias("count"),
                      F.timestamp_millis("d_start").alias("start"), F.timestamp_millis("d_end").alias("end"),
                      F.col("d_duration").alias("duration"))


def avro_stats_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-log sessions encoded as framed Avro statistics and decoded back."""
    return _decode_statistics(statistics_records(raw_log_sessions(spark, tables_dir)))


def enriched_records(rows: DataFrame) -> DataFrame:
    """Flat enriched rows with ``value``: framed Avro schema 4 with nullable looked-up fields."""
    values = {"songId": F.col("songId"), "timestamp": utc_wallclock_to_millis(F.col("timestamp")),
              "type": F.col("type"), "userId": F.col("userId"), "title": F.col("title"),
              "author": F.col("author"), "length": F.col("length")}
    return A.with_frame(rows, "value", A.ENRICHED_SONG_EVENT_SCHEMA_ID, A.ENRICHED_SONG_EVENT, values)


def avro_enriched_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL-enriched rows encoded as framed Avro schema 4 and decoded back."""
    from soundtrail.plans.sql_enrichment import ENRICHED_VIEW, register_enrichment
    register_enrichment(spark, spread(raw_events(spark, tables_dir)), catalog(spark, tables_dir))
    enc = enriched_records(spark.table(ENRICHED_VIEW)).select("value")
    dec = A.decode_frames(enc, "value", {A.ENRICHED_SONG_EVENT_SCHEMA_ID: A.ENRICHED_SONG_EVENT})
    return dec.select("value", "songId", millis_to_utc_wallclock(F.col("timestamp")).alias("timestamp"), "type",
                      "userId", "title", "author", "length")


def topic_sessions(spark: SparkSession, tables_dir: str, gap=S.DEFAULT_GAP) -> DataFrame:
    """Topic to topic: decoded Avro events, 20-minute sessions, each framed as a statistics record."""
    events = decoded_avro_events(spark, tables_dir)
    stats = S.session_stats(events, gap)
    return statistics_records(stats)


def topic_sql_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL over decoded topic events: left-join to the catalog, matched rows framed as Avro schema 4."""
    from soundtrail.plans.sql_enrichment import MATCHED_SQL, register_enrichment
    events = decoded_avro_events(spark, tables_dir).select("songId", "timestamp", "type", "userId")
    register_enrichment(spark, events, catalog(spark, tables_dir))
    return enriched_records(spark.sql(MATCHED_SQL))


def merged_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw log, the decoded Avro landing and the parsed JSON landing as one replay-ordered feed."""
    fields = ["songId", "timestamp", "type", "userId"]
    log = raw_events(spark, tables_dir).select(F.lit("log").alias("source"), *fields)
    avro = decoded_avro_events(spark, tables_dir).select(F.lit("avro").alias("source"), *fields)
    json = parsed_json_events(spark, tables_dir).select(F.lit("json").alias("source"), *fields)
    merged = log.unionByName(avro).unionByName(json)
    return arrival_order(merged, tie_break=("source",)).select("source", *fields, "arrival", "seq")
