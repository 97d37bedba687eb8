"""Topic decoding checked against independent pure-Python decoders on the small and odd tables."""

import json

import pyarrow.parquet as pq
import pytest

from soundtrail.plans import topics

EVENT_TYPES = {"PLAY", "PAUSE", "SKIP"}


def _varint(buf, pos, max_bytes):
    result, shift = 0, 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            return None, pos
        b = buf[pos + i]
        result |= (b & 0x7F) << shift
        shift += 7
        if b < 0x80:
            z = result
            return (z >> 1) ^ -(z & 1), pos + i + 1
    return None, pos


def decode_song_event(value, schemas):
    """Independent decoder: (schema_id, songId, timestamp, type, userId, device) or None."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in schemas:
        return None
    body, pos, out = value[5:], 0, []
    for name, kind, nullable in schemas[sid]:
        if nullable:
            branch, pos = _varint(body, pos, 5)
            if branch not in (0, 1):
                return None
            if branch == 0:
                out.append(None)
                continue
        if kind == "string":
            n, pos = _varint(body, pos, 10)
            if n is None or n < 0 or pos + n > len(body):
                return None
            out.append(body[pos:pos + n].decode("utf-8", errors="replace"))
            pos += n
        else:
            v, pos = _varint(body, pos, 5 if kind == "int" else 10)
            if v is None or (kind == "int" and not -2 ** 31 <= v < 2 ** 31):
                return None
            out.append(v)
    if pos != len(body):
        return None
    fields = dict(zip([f[0] for f in schemas[sid]], out))
    return (sid, fields["songId"], fields["timestamp"], fields["type"], fields["userId"], fields.get("device"))


def _registry(tables):
    rows = pq.read_table(f"{tables}/schema_registry.parquet").to_pylist()
    schemas = {}
    for r in rows:
        if r["subject"] != "SongEventAvro":
            continue
        fields = []
        for f in json.loads(r["schema"])["fields"]:
            t = f["type"]
            nullable = isinstance(t, list)
            base = [b for b in t if b != "null"][0] if nullable else t
            base = base["type"] if isinstance(base, dict) else base
            fields.append((f["name"], base, nullable))
        schemas[r["id"]] = fields
    return schemas


@pytest.mark.parametrize("which", ["small", "odd"])
def test_avro_decoding_matches_python_decoder(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    schemas = _registry(tables)
    expected = set()
    for r in pq.read_table(f"{tables}/avro_topic.parquet").to_pylist():
        got = decode_song_event(r["value"], schemas)
        if got is not None:
            expected.add((r["partition"], r["offset"], *got))
    actual = topics.decoded_avro_events(spark, tables).collect()
    assert len(actual) == len(expected)
    assert {tuple(r) for r in actual} == expected


def parse_song_event(value):
    """Independent strict JSON parse: (songId, timestamp, type, userId) or None."""
    if value is None:
        return None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith("﻿"):
        return None

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=no_duplicates, parse_constant=lambda c: float("nan"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None

    def integer(v, bits):
        ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** (bits - 1) <= v < 2 ** (bits - 1)
        return v if ok else None

    song, ts, user = integer(obj.get("songId"), 64), integer(obj.get("timestamp"), 64), integer(obj.get("userId"), 32)
    kind = obj.get("type")
    if song is None or ts is None or user is None or not isinstance(kind, str) or kind not in EVENT_TYPES:
        return None
    return song, ts, kind, user


@pytest.mark.parametrize("which", ["small", "odd"])
def test_json_parsing_matches_python_parser(spark, small_tables, odd_tables, which):
    tables = small_tables if which == "small" else odd_tables
    expected = set()
    for r in pq.read_table(f"{tables}/json_topic.parquet").to_pylist():
        got = parse_song_event(r["value"])
        if got is not None:
            expected.add((r["partition"], r["offset"], *got))
    actual = topics.parsed_json_events(spark, tables).collect()
    assert len(actual) == len(expected)
    assert {tuple(r) for r in actual} == expected


def _frame(body):
    return bytes(1) + (1).to_bytes(4, "big") + body


def test_malformed_payloads_do_not_decode_and_do_not_fail(spark, small_tables):
    """Payloads deliberately corrupted for the test: invalid UTF-8, an absurd string length, random bytes."""
    import random

    from soundtrail.functions.avro import decode_frames, registry_schemas
    from soundtrail.functions.jsoncodec import with_parsed_events
    from soundtrail.sources.tables import read_schema_registry

    noise = random.Random(3)
    huge = b"\xfe" + b"\xff" * 8 + b"\x01"  # zig-zag for a length of 2**63 - 1
    bodies = [b"\x02\x02" + b"\x02\xff" + b"\x02", b"\x02\x02" + huge + b"PLAY\x02"]
    bodies += [noise.randbytes(noise.randrange(40)) for _ in range(300)]
    rows = spark.createDataFrame([(bytearray(_frame(b)),) for b in bodies], "value binary")
    schemas = registry_schemas(read_schema_registry(spark, small_tables), "SongEventAvro")
    decoded = decode_frames(rows, "value", schemas).collect()
    assert len(decoded) == len(bodies)
    assert not decoded[0].decoded and not decoded[1].decoded
    texts = spark.createDataFrame([(bytearray(b'{"songId":1,"timestamp":2,"type":"PLAY\xff","userId":3}'),),
                                   (bytearray(b"\xc3\x28"),)], "value binary")
    assert [r.event for r in with_parsed_events(texts).collect()] == [None, None]
