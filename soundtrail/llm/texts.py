"""Shared handling of document tables and their texts.

Operators read two columns of a document table, its id and its text, under
names they take as arguments; other columns never take part, so tables may
carry any extra columns. Texts travel to Arrow functions as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.runtime import table_path

# Bytes of text a worker handles at once, whatever the size of an Arrow batch.
SLICE_BYTES = 2 << 20


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def text_bytes(column: str | Column) -> Column:
    """UTF-8 bytes of a text column; null becomes the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def slices(sizes: list[int], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Split rows of the given byte sizes into runs ``(start, end)`` of about ``limit`` bytes.

    A row larger than ``limit`` forms a run of its own, so every text stays whole.
    """
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > limit:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def text_function(returns: str, make: Callable[[], Callable[[list[bytes]], pa.Array]],
                  slice_bytes: int = SLICE_BYTES) -> Callable[[Column], Column]:
    """An Arrow function over a binary text column.

    ``make`` runs once in each task and returns the function from a list of
    texts to an Arrow array of the Spark type ``returns``. Results leave the
    worker after every ``slice_bytes`` of text, so that it never holds those of
    a whole Arrow batch.
    """
    @F.arrow_udf(returns)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for batch in batches:
            if isinstance(batch, pa.ChunkedArray):
                batch = batch.combine_chunks()
            for a, b in slices(compute.binary_length(batch).to_pylist(), slice_bytes):
                yield function(batch.slice(a, b - a).to_pylist())
    return apply
