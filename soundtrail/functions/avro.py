"""Registry-framed Avro payloads.

A frame is one zero byte, the writer schema id as four big-endian bytes,
then one Avro binary record. The codec covers flat records of ``int``,
``long`` (including ``timestamp-millis``), ``string`` and nullable unions
``["null", T]`` of those, which are the listening-event, session-statistics
and enriched-event records. Rows pass through in Arrow batches, and each
step handles one field of all rows of a batch.

Avro writes ``int`` and ``long`` as zig-zag variable-length integers: seven
bits per byte, least significant group first, the high bit set on every
byte but the last. Strings are a length followed by UTF-8 bytes. A union
writes its branch index, then the value.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

MAGIC_BYTE = 0
HEADER_BYTES = 5
# Longest varint: ten bytes for a long, five for an int.
_MAX_VARINT_BYTES = {"long": 10, "int": 5}
_SPARK_TYPES = {"long": LongType(), "int": IntegerType(), "string": StringType()}
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str          # "long", "int" or "string"
    nullable: bool     # written as the union ["null", kind]


def parse_record_schema(schema_json: str) -> list[AvroField]:
    """Fields of a flat Avro record schema given as JSON text."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    return [_field(f["name"], f["type"]) for f in schema["fields"]]


def _field(name: str, t) -> AvroField:
    if isinstance(t, list):
        branches = [b for b in t if b != "null"]
        if len(t) != 2 or t[0] != "null" or len(branches) != 1:
            raise ValueError(f"field {name}: only unions of null and one type are supported")
        return AvroField(name, _primitive(name, branches[0]), True)
    return AvroField(name, _primitive(name, t), False)


def _primitive(name: str, t) -> str:
    if isinstance(t, dict):
        t = t.get("type")
    if t not in ("int", "long", "string"):
        raise ValueError(f"field {name}: type {t!r} is not supported")
    return t


def _contents(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each row starts and how long it is. Nulls are empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(0, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds[:-1], np.diff(bounds)


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of all bytes of stretches, one stretch after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """A binary column of rows that follow each other in ``data``."""
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


# ---------------------------------------------------------------- encoding

def _write_varints(numbers: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Varints of the ``wanted`` numbers, one after another, and the length of each; others have none."""
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    groups = -(-int(zigzag.max(initial=1)).bit_length() // 7)  # of the longest number
    lengths = np.ones(len(zigzag), np.int64)
    for k in range(1, groups):
        lengths += zigzag >= np.uint64(1 << 7 * k)
    lengths *= wanted
    ends = np.cumsum(lengths)
    written, starts = np.empty(ends[-1] if len(ends) else 0, np.uint8), ends - lengths
    for k in range(groups):
        rows = np.flatnonzero(lengths > k)
        group = (zigzag[rows] >> np.uint64(7 * k)).astype(np.uint8) & 127
        written[starts[rows] + k] = group | (lengths[rows] > k + 1).astype(np.uint8) << 7
    return written, lengths


def _encoder(schema_id: int, fields: list[AvroField]) -> Callable[..., pa.Array]:
    """A function that frames columns with the values of ``fields``, strings as UTF-8 bytes."""
    header = np.frombuffer(bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big"), np.uint8)

    def encode(*columns: pa.Array) -> pa.Array:
        rows = len(columns[0])
        parts, complete = [(np.tile(header, rows), np.full(rows, HEADER_BYTES))], np.ones(rows, bool)
        for field, column in zip(fields, columns):
            present = column.is_valid().to_numpy(zero_copy_only=False)
            if field.nullable:
                parts.append((present.astype(np.uint8) * 2, np.ones(rows, np.int64)))
            else:
                complete &= present
            if field.kind == "string":
                data, starts, lengths = _contents(column)
                parts += [_write_varints(lengths, present), (data[_positions(starts, lengths)], lengths)]
            else:
                parts.append(_write_varints(column.fill_null(0).to_numpy(), present))
        sizes = np.sum([lengths for _, lengths in parts], axis=0)
        frames, at = np.empty(sizes.sum(), np.uint8), np.cumsum(sizes) - sizes
        for data, lengths in parts:
            frames[_positions(at, lengths)] = data
            at = at + lengths
        whole = _binary(frames, sizes)
        return whole if complete.all() else pa.array(whole.to_pylist(), pa.binary(), mask=~complete)
    return encode


def with_frame(df: DataFrame, name: str, schema_id: int, fields: list[AvroField],
               values: dict[str, Column]) -> DataFrame:
    """Add column ``name``: the values framed as one Avro record of ``schema_id``.

    A null in a non-nullable field gives a null frame.
    """
    encode = F.arrow_udf(_encoder(schema_id, fields), "binary")
    return df.withColumn(name, encode(*[
        F.encode(values[f.name], "UTF-8") if f.kind == "string" else values[f.name].cast("long") for f in fields]))


# ---------------------------------------------------------------- decoding

def _read_varints(data: np.ndarray, at: np.ndarray, ends: np.ndarray, limit: int) -> tuple[np.ndarray, ...]:
    """The numbers written at positions ``at``, their lengths, and whether they end within the row and ``limit``."""
    zigzag, lengths, done = np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    for k in range(limit):
        rows = np.flatnonzero(~done & (at + k < ends))
        if not len(rows):
            break
        byte = data[at[rows] + k]
        zigzag[rows] |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
        lengths[rows], done[rows] = k + 1, byte < 128
    return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(np.int64), lengths, done


def _is_text(value: bytes) -> bool:
    try:
        value.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def _read_strings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Strings of the given stretches, and whether each is valid UTF-8; those that are not are null."""
    found = _binary(data[_positions(starts, lengths)], lengths)
    try:
        return found.cast(pa.string()), np.ones(len(found), bool)
    except pa.ArrowInvalid:
        valid = np.array([_is_text(v) for v in found.to_pylist()])
        return pa.array(found.to_pylist(), pa.binary(), mask=~valid).cast(pa.string()), valid


def _read_records(data: np.ndarray, at: np.ndarray, ends: np.ndarray,
                  fields: list[AvroField]) -> tuple[list[pa.Array], np.ndarray]:
    """A column for each field of the records between ``at`` and ``ends``, and whether each record is well formed."""
    good, columns = np.ones(len(at), bool), []
    for field in fields:
        present = np.ones(len(at), bool)
        if field.nullable:
            branch, lengths, done = _read_varints(data, at, ends, _MAX_VARINT_BYTES["int"])
            good &= done & ((branch == 0) | (branch == 1))
            present, at = branch == 1, at + lengths
        numbers, lengths, done = _read_varints(data, at, ends, _MAX_VARINT_BYTES["long"])
        good &= done | ~present
        at = at + lengths * present
        if field.kind == "string":
            good &= ((numbers >= 0) & (numbers <= ends - at)) | ~present
            lengths = np.where(good & present, numbers, 0)
            column, valid = _read_strings(data, at, lengths)
            good &= valid
            at = at + lengths
        else:
            if field.kind == "int":
                fits = (lengths <= _MAX_VARINT_BYTES["int"]) & (numbers == numbers.astype(np.int32))
                good &= fits | ~present
            column = pa.array(numbers)
        columns.append((column, present))
    good &= at == ends
    rows = np.arange(len(at))
    return [column.take(pa.array(rows, mask=~(good & present))) for column, present in columns], good


def _decoder(value: str, schemas: dict[int, list[AvroField]], kinds: dict[str, str], passed: list[str], names: list[str],
             keep: str):
    """A function that adds to batches of rows what their frames in column ``value`` say."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts, lengths = _contents(batch[value])
            framed = lengths >= HEADER_BYTES
            framed[framed] = data[starts[framed]] == MAGIC_BYTE
            ids = np.zeros(len(starts), np.int64)
            for k in range(1, HEADER_BYTES):
                ids[framed] = ids[framed] << 8 | data[starts[framed] + k]
            decoded, found = np.zeros(len(starts), bool), {name: [] for name in kinds}
            place = {name: np.full(len(starts), -1) for name in kinds}  # of a row's value among those found
            for schema_id, fields in schemas.items():
                rows = np.flatnonzero(framed & (ids == schema_id))
                columns, decoded[rows] = _read_records(data, starts[rows] + HEADER_BYTES, (starts + lengths)[rows], fields)
                for field, column in zip(fields, columns):
                    place[field.name][rows] = np.arange(len(rows)) + sum(map(len, found[field.name]))
                    found[field.name].append(column.cast(_ARROW_TYPES[kinds[field.name]]))
            out = pa.RecordBatch.from_arrays(
                [*(batch[name] for name in passed), pa.array(ids, mask=~framed), pa.array(decoded),
                 *(pa.concat_arrays(found[name]).take(pa.array(place[name], mask=place[name] < 0)) for name in kinds)], names)
            yield out if keep == "all" else out.filter(pa.array(decoded == (keep == "decoded")))
    return decode


def decode_frames(df: DataFrame, value: str, schemas: dict[int, list[AvroField]],
                  prefix: str = "", keep: str = "all") -> DataFrame:
    """Decode framed records in column ``value`` with the writer schema named by each frame.

    Adds ``schema_id`` (from the frame header, or null), ``decoded`` (true
    when the frame is well formed, names one of ``schemas`` and holds exactly
    one record of it, with no bytes left over) and one column per field of
    any schema (null where absent or undecodable), each name preceded by
    ``prefix``.

    ``keep`` selects rows: ``"all"``, ``"decoded"`` or ``"undecoded"``.
    """
    if keep not in ("all", "decoded", "undecoded"):
        raise ValueError(f"keep is {keep!r}")
    kinds: dict[str, str] = {}
    for fields in schemas.values():
        for f in fields:
            kinds.setdefault(f.name, f.kind)
    added = [StructField(f"{prefix}schema_id", LongType()), StructField(f"{prefix}decoded", BooleanType()),
             *(StructField(prefix + name, _SPARK_TYPES[kind]) for name, kind in kinds.items())]
    passed = [f for f in df.schema.fields if f.name not in {a.name for a in added}]
    result = StructType([*passed, *added])
    return df.mapInArrow(_decoder(value, schemas, kinds, [f.name for f in passed], result.names, keep), result)


def registry_schemas(registry: DataFrame, subject: str) -> dict[int, list[AvroField]]:
    """Writer schemas of ``subject`` from a schema-registry table, by id.

    The registry holds one row per schema version, a bounded amount of
    metadata, so it is read once when the job is planned.
    """
    rows = registry.where(F.col("subject") == subject).select("id", "schema").collect()
    return {int(r["id"]): parse_record_schema(r["schema"]) for r in rows}


def registry_schema(registry: DataFrame, schema_id: int) -> list[AvroField]:
    """Fields of the schema with ``schema_id`` from a schema-registry table."""
    rows = registry.where(F.col("id") == schema_id).select("schema").collect()
    if not rows:
        raise KeyError(f"schema id {schema_id} is not registered")
    return parse_record_schema(rows[0]["schema"])


# Record layouts of the three published subjects, written by the jobs when
# no registry table is at hand (ids as registered: 1, 2 and 4).
SONG_EVENT_V1 = [AvroField("songId", "long", False), AvroField("timestamp", "long", False),
                 AvroField("type", "string", False), AvroField("userId", "int", False)]
USER_STATISTICS = [AvroField("userId", "long", False), AvroField("count", "long", False),
                   AvroField("start", "long", False), AvroField("end", "long", False),
                   AvroField("duration", "long", False)]
ENRICHED_SONG_EVENT = [AvroField("songId", "long", False), AvroField("timestamp", "long", False),
                       AvroField("type", "string", False), AvroField("userId", "int", False),
                       AvroField("title", "string", True), AvroField("author", "string", True),
                       AvroField("length", "int", True)]
SONG_EVENT_SCHEMA_ID = 1
USER_STATISTICS_SCHEMA_ID = 2
ENRICHED_SONG_EVENT_SCHEMA_ID = 4
