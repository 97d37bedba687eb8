"""Compare a query's rows with DuckDB SQL run over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("songs", "song_events", "enriched_events", "listens", "avro_topic", "json_topic", "schema_registry")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def assert_same(df, con, sql):
    got = rows(df.collect())
    expected = rows(con.execute(sql).fetchall())
    assert len(got) == len(expected)
    assert got == expected
