"""Running streaming jobs over landed input until it is drained.

A streaming job here reads a landed table as a file stream, keeps its state
in a checkpoint folder and writes an output table. ``run_until_drained``
processes everything available (``availableNow``) and stops; calling it
again after a stop resumes from the checkpoint, so nothing is lost or
written twice.

Append-mode event-time aggregations hold back their last, still open
groups until the watermark passes them. A replay that must close everything
(``close=True``) then drops one end-of-input marker row into a control
folder that is part of the stream; its far-future event time advances the
watermark past every real event, and the marker's own group never closes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from soundtrail.runtime import new_run_dir

# Event time of the end-of-input marker: 9999-12-31T23:59:59Z in epoch ms.
END_OF_INPUT_MS = 253_402_300_799_000


@dataclass
class StreamRun:
    """Folders of one streaming job run: checkpoints, outputs and the control input."""
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "StreamRun":
        return cls(new_run_dir(spark, job))

    def checkpoint(self, name: str = "query") -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/out/{name}"

    @property
    def control(self) -> str:
        return f"{self.root}/control"


def control_stream(spark: SparkSession, run: StreamRun, schema: StructType) -> DataFrame:
    """The run's control input as a stream of ``schema`` rows (empty until a marker is written)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(run.control)
    return spark.readStream.schema(schema).parquet(run.control)


def end_marker(spark: SparkSession, schema: StructType) -> DataFrame:
    """An event of the far future, by a user that does not exist."""
    values = {"timestamp": END_OF_INPUT_MS, "type": "PLAY", "userId": -2 ** 31}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)


def write_end_marker(spark: SparkSession, run: StreamRun, marker: DataFrame) -> None:
    """Append the end-of-input marker row(s) to the run's control input."""
    marker.write.mode("append").parquet(run.control)


def refuse_closed(spark: SparkSession, run: StreamRun) -> None:
    """Raise an error when an end-of-input marker has closed the run."""
    try:
        closed = not spark.read.parquet(run.control).isEmpty()
    except AnalysisException:  # a new run has no control input yet
        return
    if closed:
        raise ValueError(f"the run in {run.root} was closed; start a new one to read more input")


def run_until_drained(start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a query built with ``trigger(availableNow=True)`` and wait until it has drained its input."""
    query = start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
