"""JSON payloads of listening events.

Encoding is ``to_json`` over a struct, which keeps field order and writes no
white space. Decoding is strict: a payload parses only when it is one UTF-8
JSON object whose ``songId``, ``timestamp`` and ``userId`` are JSON integers
and whose ``type`` is exactly a wire value. Parsing goes through the
VARIANT type, which keeps the JSON type of each field, so ``"12"`` (a string)
and ``12.0`` (a decimal) are told apart from ``12``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.validation import EVENT_TYPES

EVENT_FIELDS = ("songId", "timestamp", "type", "userId")

# A whole text that is one object: optional JSON white space around {...}.
_ONE_OBJECT = r"^[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*$"


def event_json(song_id: str = "songId", timestamp: str = "timestamp", type_: str = "type",
               user_id: str = "userId") -> Column:
    """Compact JSON object text with fields songId, timestamp, type, userId in that order."""
    return F.to_json(F.struct(F.col(song_id).alias("songId"), F.col(timestamp).alias("timestamp"),
                              F.col(type_).alias("type"), F.col(user_id).alias("userId")))


def event_json_bytes(**names) -> Column:
    """The JSON object as UTF-8 bytes, the topic value."""
    return F.encode(event_json(**names), "UTF-8")


def _integer_field(v: Column, name: str, cast_to: str) -> Column:
    field = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(v, f"$.{name}", cast_to))


def _event_from_variant(value: Column, text: Column, v: Column) -> Column:
    song_id = _integer_field(v, "songId", "bigint")
    ts = _integer_field(v, "timestamp", "bigint")
    user_id = _integer_field(v, "userId", "int")
    type_field = F.variant_get(v, "$.type", "variant")
    type_text = F.when(F.schema_of_variant(type_field) == "STRING", F.try_variant_get(v, "$.type", "string"))
    ok = (value.isNotNull() & (F.encode(text, "UTF-8") == value) & text.rlike(_ONE_OBJECT) & v.isNotNull()
          & F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
          & song_id.isNotNull() & ts.isNotNull() & user_id.isNotNull() & type_text.isin(*EVENT_TYPES))
    parsed = F.struct(song_id.alias("songId"), ts.alias("timestamp"), type_text.alias("type"),
                      user_id.alias("userId"))
    return F.when(F.coalesce(ok, F.lit(False)), parsed)


def parse_event_json(value: Column) -> Column:
    """Struct (songId, timestamp, type, userId) of a JSON payload, or null when it does not parse.

    ``value`` is the raw payload (BINARY). Invalid UTF-8, a byte-order mark,
    text around the object, a non-object, duplicate keys, non-integer
    numbers, numbers given as strings, missing or null fields and other type
    spellings all give null. For whole tables prefer :func:`with_parsed_events`,
    which parses each payload once.
    """
    text = F.try_validate_utf8(value.cast("string"))
    return _event_from_variant(value, text, F.try_parse_json(text))


def with_parsed_events(df: DataFrame, value: str = "value", name: str = "event") -> DataFrame:
    """Add ``name``: the parsed event struct of column ``value``, or null.

    The text and its VARIANT are produced once per row by a one-row
    generator; the field checks then read the generated columns, so the
    optimizer can neither re-parse per reference nor push a later filter
    on the result down into the parsing.
    """
    text = F.try_validate_utf8(F.col(value).cast("string"))
    staged = df.select("*", F.inline(F.array(F.struct(F.col(value).alias("_json_raw"), text.alias("_json_text"),
                                                      F.try_parse_json(text).alias("_json_v")))))
    parsed = _event_from_variant(F.col("_json_raw"), F.col("_json_text"), F.col("_json_v"))
    return staged.withColumn(name, parsed).drop("_json_raw", "_json_text", "_json_v")
