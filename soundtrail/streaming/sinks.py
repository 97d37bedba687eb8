"""Idempotent micro-batch sinks for ``foreachBatch`` jobs.

Each micro-batch writes its outputs into folders named after the batch id.
A batch whose folder is complete (it holds the ``_SUCCESS`` marker) is not
written again; an incomplete folder can only be this sink's own unfinished
attempt at that batch, and is replaced. Spark replays a batch with exactly
the same input after a failure, so every row lands exactly once, also
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _complete(spark: SparkSession, folder: str) -> bool:
    """True when ``folder`` holds a finished write (its ``_SUCCESS`` marker can be read)."""
    try:
        spark.read.text(f"{folder}/_SUCCESS")
        return True
    except Exception:
        return False


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows of a table once, replacing only an unfinished attempt."""
    folder = f"{table_path}/batch_id={batch_id}"
    if _complete(df.sparkSession, folder):
        return
    df.write.mode("overwrite").parquet(folder)


def read_table_of_batches(spark: SparkSession, table_path: str, schema=None) -> DataFrame:
    """All rows written by ``write_batch`` to a table, without the batch id."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(table_path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id") if "batch_id" in df.columns else df
