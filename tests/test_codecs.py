import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from soundtrail.functions import avro as A
from soundtrail.functions.jsoncodec import event_json, parse_event_json
from soundtrail.functions.render import hms_duration, iso_instant


def test_song_event_frame_golden_bytes(spark):
    df = spark.createDataFrame([(1, 1000, "PLAY", 10)], "songId long, timestamp long, type string, userId int")
    framed = A.with_frame(df, "value", 1, A.SONG_EVENT_V1, {f.name: F.col(f.name) for f in A.SONG_EVENT_V1})
    assert bytes(framed.collect()[0]["value"]).hex().upper() == "00000000010" + "2D00F08504C415914"


def test_avro_roundtrip_extremes_and_unicode(spark):
    rnd = random.Random(3)
    rows = [(-(2 ** 63), 2 ** 63 - 1, "", -(2 ** 31)), (0, 0, "PLAY", 0), (2 ** 63 - 1, -1, "Пёс 🎵", 2 ** 31 - 1)]
    rows += [(rnd.randrange(-2 ** 63, 2 ** 63), rnd.randrange(-2 ** 40, 2 ** 40), "x" * rnd.randrange(0, 300),
              rnd.randrange(-2 ** 31, 2 ** 31)) for _ in range(200)]
    df = spark.createDataFrame(rows, "songId long, timestamp long, type string, userId int")
    framed = A.with_frame(df, "value", 1, A.SONG_EVENT_V1, {f.name: F.col(f.name) for f in A.SONG_EVENT_V1})
    dec = A.decode_frames(framed.select("value"), "value", {1: A.SONG_EVENT_V1})
    got = sorted(tuple(r) for r in dec.select("songId", "timestamp", "type", "userId").collect())
    assert got == sorted(rows)
    assert dec.where(~F.col("decoded")).count() == 0


def test_nullable_union_fields_roundtrip(spark):
    rows = [(1, 5, "PLAY", 2, None, None, None), (1, 5, "SKIP", 2, "Title", "Artist", 180000),
            (7, -5, "PAUSE", 3, "", None, -1)]
    schema = "songId long, timestamp long, type string, userId int, title string, author string, length int"
    df = spark.createDataFrame(rows, schema)
    fields = A.ENRICHED_SONG_EVENT
    framed = A.with_frame(df, "value", 4, fields, {f.name: F.col(f.name) for f in fields})
    dec = A.decode_frames(framed.select("value"), "value", {4: fields})
    assert sorted(tuple(r) for r in dec.select(*df.columns).collect()) == sorted(rows)


def test_malformed_frames_do_not_decode(spark):
    good = bytes.fromhex("00000000010" + "2D00F08504C415914")
    # Made-up damaged payloads for the test.
    bad = [None, b"", good[:-1], good + b"\x00", b"\x01" + good[1:], bytes.fromhex("0000000007") + good[5:],
           b'{"songId":1}', good[:5], bytes.fromhex("0000000001") + b"\xff" * 12]
    df = spark.createDataFrame([(v,) for v in [good, *bad]], "value binary")
    dec = A.decode_frames(df, "value", {1: A.SONG_EVENT_V1}, keep="decoded")
    assert dec.count() == 1
    assert dec.collect()[0]["type"] == "PLAY"
    assert A.decode_frames(df, "value", {1: A.SONG_EVENT_V1}, keep="undecoded").count() == len(bad)


def test_json_encoding_is_compact_and_ordered(spark):
    df = spark.createDataFrame([(1, 1000, "PLAY", 10)], "songId long, timestamp long, type string, userId int")
    assert df.select(event_json()).collect()[0][0] == '{"songId":1,"timestamp":1000,"type":"PLAY","userId":10}'


@pytest.mark.parametrize("text,ok", [
    ('{"songId":1,"timestamp":1000,"type":"PLAY","userId":10}', True),
    ('  {\n "userId": 10, "type": "SKIP", "timestamp": 5, "songId": 2, "device": "tv"}\n', True),
    ('{"songId":"1","timestamp":1000,"type":"PLAY","userId":10}', False),
    ('{"songId":1.0,"timestamp":1000,"type":"PLAY","userId":10}', False),
    ('{"songId":1,"type":"PLAY","userId":10}', False),
    ('{"songId":1,"timestamp":1000,"type":null,"userId":10}', False),
    ('{"songId":1,"timestamp":1000,"type":"play","userId":10}', False),
    ('﻿{"songId":1,"timestamp":1000,"type":"PLAY","userId":10}', False),
    ('{"songId":1,"timestamp":1000,"type":"PLAY","userId":10} x', False),
    ('{"songId":1,"timestamp":1000,"type":"PLAY","userId":99999999999}', False),
    ('{"songId":1,"timestamp":1000,"type":"PL', False),
    ("ping", False),
])
def test_strict_json_parsing(spark, text, ok):
    df = spark.createDataFrame([(text.encode("utf-8"),)], "value binary")
    parsed = df.select(parse_event_json(F.col("value")).alias("e")).collect()[0]["e"]
    assert (parsed is not None) == ok


@pytest.mark.parametrize("millis,text", [(0, "0:00:00"), (-500, "-0:00:00"), (1380000, "0:23:00"),
                                         (90061999, "25:01:01")])
def test_duration_text(spark, millis, text):
    assert spark.range(1).select(hms_duration(F.lit(millis).cast("long"))).collect()[0][0] == text


@pytest.mark.parametrize("millis,text", [(1772446530000, "2026-03-02T10:15:30Z"),
                                         (1772446530123, "2026-03-02T10:15:30.123Z"),
                                         (1000, "1970-01-01T00:00:01Z")])
def test_instant_text(spark, millis, text):
    assert spark.range(1).select(iso_instant(F.lit(millis).cast("long"))).collect()[0][0] == text


def test_a_batch_of_nullable_records_is_framed_and_read_at_once():
    fields = [A.AvroField("id", "long", False), A.AvroField("title", "string", True)]
    frames = A._encoder(4, fields)(pa.array([1, -2, 300]), pa.array([b"\xc3\xa9t\xc3\xa9", None, b""]))
    assert [f.hex() for f in frames.to_pylist()] == ["0000000004" + x for x in ("02020ac3a974c3a9", "0300", "d8040200")]
    data, starts, lengths = A._contents(frames)
    columns, good = A._read_records(data, starts + 5, starts + lengths, fields)
    assert good.all() and [c.to_pylist() for c in columns] == [[1, -2, 300], ["été", None, ""]]


def test_numbers_of_every_length_share_a_batch():
    edges = [sign * 2 ** bits + more for bits in range(63) for sign in (1, -1) for more in (-1, 0)]
    numbers = np.array([*edges, 2 ** 63 - 1, -2 ** 63], np.int64)
    data, lengths = A._write_varints(numbers, np.ones(len(numbers), bool))
    ends = np.cumsum(lengths)
    read, size, done = A._read_varints(data, ends - lengths, ends, 10)
    assert done.all() and (read == numbers).all() and (size == lengths).all() and set(lengths) == set(range(1, 11))


def test_a_missing_required_value_leaves_the_rest_of_its_batch():
    encode = A._encoder(1, [A.AvroField("id", "long", False)])
    assert encode(pa.array([1, None, 2])).to_pylist() == [bytes.fromhex("000000000102"), None, bytes.fromhex("000000000104")]


def test_damaged_text_spoils_its_own_record_only():
    # Made-up damaged text for the test.
    bodies = pa.array([b"\x04ab", b"\x04\xff\xfe", b"\x06ab", b"\x02c"], pa.binary())
    data, starts, lengths = A._contents(bodies)
    (column,), good = A._read_records(data, starts, starts + lengths, [A.AvroField("type", "string", False)])
    assert column.to_pylist() == ["ab", None, None, "c"] and good.tolist() == [True, False, False, True]
