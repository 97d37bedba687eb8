"""Topics kept as files, with offsets for each topic partition.

Spark reads and writes them as data source ``topic_log``, in batches and in
streams, so topic-to-topic jobs run without a broker and look the same with one.

A topic is a folder. ``records`` holds Parquet files, each a stretch of one topic
partition. ``commits`` holds a numbered file for each write, with the offsets that
its files got, where every partition goes on, and the last batch of every writer.
Offsets are given at the commit: they have no gaps, follow the order of the written
rows, and a batch that is written again after a crash adds nothing. Readers see
committed files only. They keep an offset for each partition and go on at the next
one, whenever and in whatever order files have appeared.

One job writes to a topic at a time. The folder may lie in any store that PyArrow
opens by its address (a shared disk, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, DataSourceStreamArrowWriter,
                                    DataSourceStreamReader, InputPartition, WriterCommitMessage)
from pyspark.sql.streaming import DataStreamWriter

from soundtrail.schemas import TOPIC_RECORD

TASK_RECORDS = 1_000_000  # records that one task reads at most, unless a single file has more
CREATE_TIME, APPEND_TIME = 0, 1
STORED = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("timestamp", pa.timestamp("us", "UTC"))])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address, and the path in it."""
    address = re.sub("^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(address) if "://" in address else (fs.LocalFileSystem(), address)


@dataclass
class Commit:
    """One write: its files, and the state of the topic after it."""
    number: int = 0
    next_offsets: dict[str, int] = field(default_factory=dict)
    writers: dict[str, int] = field(default_factory=dict)
    files: list[dict] = field(default_factory=list)


class TopicFolder:
    """Files of one topic."""

    def __init__(self, path: str):
        self.files, self.path = _open(path.rstrip("/"))

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:012d}.json"

    def commit(self, number: int) -> Commit:
        with self.files.open_input_stream(self._commit_path(number)) as file:
            return Commit(**json.loads(file.read()))

    def latest(self) -> Commit:
        found = self.files.get_file_info(fs.FileSelector(f"{self.path}/commits", allow_not_found=True))
        numbers = [int(f.base_name[:-5]) for f in found if f.base_name.endswith(".json")]
        return self.commit(max(numbers)) if numbers else Commit()

    def add(self, written: list[dict], topic: str, writer: str | None, batch: int) -> None:
        """Give offsets to the written files and make them part of the topic, once for each batch of a writer."""
        last = self.latest()
        if writer is not None and last.writers.get(writer, -1) >= batch:
            self.discard(written)
            return
        offsets, writers = dict(last.next_offsets), dict(last.writers)
        if writer is not None:
            writers[writer] = batch
        files = []
        for file in written:
            first = offsets.get(str(file["partition"]), 0)
            offsets[str(file["partition"])] = first + file["count"]
            files.append(file | {"first": first, "topic": topic})
        commit = Commit(last.number + 1, offsets, writers, files)
        self.files.create_dir(f"{self.path}/commits")
        hidden = f"{self.path}/commits/.{uuid.uuid4().hex}"
        with self.files.open_output_stream(hidden) as out:
            out.write(json.dumps(commit.__dict__).encode())
        self.files.move(hidden, self._commit_path(commit.number))

    def discard(self, written: list[dict]) -> None:
        """Remove files that this write has made and that no commit names."""
        for file in written:
            self.files.delete_file(f"{self.path}/records/{file['name']}")

    def write(self, batches: Iterator[pa.RecordBatch], partitions: int) -> list[dict]:
        """Write the records of a task, one file for each topic partition that it has records of."""
        task, now, writers, counts, kind = TaskContext.get().partitionId(), int(time.time() * 1_000_000), {}, {}, None
        self.files.create_dir(f"{self.path}/records")
        try:
            for batch in batches:
                table, size = pa.table(batch), batch.num_rows
                given = table.column_names
                kind = CREATE_TIME if "timestamp" in given else APPEND_TIME
                stored = pa.table({
                    "key": table["key"] if "key" in given else pa.nulls(size, pa.binary()), "value": table["value"],
                    "timestamp": table["timestamp"] if "timestamp" in given else pa.repeat(now, size).cast(STORED.field(2).type)},
                ).cast(STORED)
                places = table["partition"] if "partition" in given else pa.repeat(task % partitions, size)
                for place in pc.unique(places).to_pylist():
                    if place not in writers:
                        name = f"{uuid.uuid4().hex}.parquet"
                        out = self.files.open_output_stream(f"{self.path}/records/{name}")
                        writers[place] = name, pq.ParquetWriter(out, STORED, compression="zstd"), out
                    rows = stored if len(pc.unique(places)) == 1 else stored.filter(pc.equal(places, place))
                    writers[place][1].write_table(rows)
                    counts[place] = counts.get(place, 0) + rows.num_rows
        finally:
            for _, writer, out in writers.values():
                writer.close()
                out.close()
        return [{"name": writers[p][0], "partition": p, "count": n, "time": kind} for p, n in sorted(counts.items())]


@dataclass
class Stretch(InputPartition):
    """Parts of files that a task reads: ``(file of a commit, records to skip, records to read)``."""
    parts: list[tuple[dict, int, int]]


@dataclass
class Written(WriterCommitMessage):
    files: list[dict]


class _Records:
    """Reads stretches of offsets."""

    def __init__(self, path: str):
        self.path = path

    def between(self, start: dict, end: dict) -> list[Stretch]:
        """The records from the offsets of ``start`` up to those of ``end``, which are not read."""
        folder, tasks, held = TopicFolder(self.path), [], 0
        for number in range(start["commits"] + 1, end["commits"] + 1):
            for file in folder.commit(number).files:
                skip = max(0, start["offsets"].get(str(file["partition"]), 0) - file["first"])
                count = file["count"] - skip
                if count > 0:
                    if not tasks or held + count > TASK_RECORDS:
                        tasks.append(Stretch([]))
                        held = 0
                    tasks[-1].parts.append((file, skip, count))
                    held += count
        return tasks

    def read(self, partition: Stretch) -> Iterator[pa.RecordBatch]:
        folder = TopicFolder(self.path)
        for file, skip, _ in partition.parts:
            at = 0
            with folder.files.open_input_file(f"{folder.path}/records/{file['name']}") as source:
                for batch in pq.ParquetFile(source).iter_batches(batch_size=10_000):
                    left, size = max(0, skip - at), batch.num_rows
                    if left < size:
                        count, first = size - left, file["first"] + at + left
                        rows = batch.slice(left)
                        yield pa.RecordBatch.from_arrays(
                            [rows["key"], rows["value"], pa.repeat(file["topic"], count),
                             pa.repeat(pa.scalar(file["partition"], pa.int32()), count),
                             pa.array(range(first, first + count), pa.int64()), rows["timestamp"],
                             pa.repeat(pa.scalar(file["time"], pa.int32()), count)], names=TOPIC_RECORD.fieldNames())
                    at += size


class _BatchReader(_Records, DataSourceReader):
    def partitions(self) -> list[Stretch]:
        last = TopicFolder(self.path).latest()
        return self.between({"commits": 0, "offsets": {}}, {"commits": last.number}) or [Stretch([])]


class _StreamReader(_Records, DataSourceStreamReader):
    def __init__(self, path: str, starting_offsets: str):
        super().__init__(path)
        self.starting_offsets = starting_offsets

    def initialOffset(self) -> dict:
        if self.starting_offsets == "latest":
            return self.latestOffset()
        given = {} if self.starting_offsets == "earliest" else json.loads(self.starting_offsets)
        return {"commits": 0, "offsets": given}

    def latestOffset(self) -> dict:
        last = TopicFolder(self.path).latest()
        return {"commits": last.number, "offsets": last.next_offsets}

    def partitions(self, start: dict, end: dict) -> list[Stretch]:
        return self.between(start, end)


class _Writer:
    """Writes files in tasks and commits them together."""

    def __init__(self, path: str, topic: str, partitions: int, writer: str | None, batch: int):
        self.path, self.topic, self.partitions, self.writer, self.batch = path, topic, partitions, writer, batch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        return Written(TopicFolder(self.path).write(iterator, self.partitions))

    def commit(self, messages: list[Written | None], batch: int | None = None) -> None:
        TopicFolder(self.path).add([file for m in messages if m for file in m.files], self.topic, self.writer,
                                   self.batch if batch is None else batch)

    def abort(self, messages: list[Written | None], batch: int | None = None) -> None:
        TopicFolder(self.path).discard([file for m in messages if m for file in m.files])


class _BatchWriter(_Writer, DataSourceArrowWriter):
    pass


class _StreamWriter(_Writer, DataSourceStreamArrowWriter):
    pass


class TopicLog(DataSource):
    """Data source ``topic_log``.

    Options: ``path``; for reading in streams ``startingOffsets`` (``earliest``,
    ``latest`` or JSON like ``{"0": 17}``); for writing ``topic``, the name that
    readers see, ``partitions`` (10) and ``writer``, the name under which each
    numbered ``batch`` counts once. Written rows need a binary ``value`` and may have ``key``,
    ``timestamp`` and ``partition``; without the last, each task fills one partition.
    """

    @classmethod
    def name(cls) -> str:
        return "topic_log"

    def schema(self):
        return TOPIC_RECORD

    def reader(self, schema) -> DataSourceReader:
        return _BatchReader(self.options["path"])

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _StreamReader(self.options["path"], self.options.get("startingoffsets", "earliest"))

    def _writer_arguments(self) -> tuple:
        path = self.options["path"]
        return (path, self.options.get("topic") or path.rstrip("/").rsplit("/", 1)[-1],
                int(self.options.get("partitions", 10)), self.options.get("writer"), int(self.options.get("batch", 0)))

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        return _BatchWriter(*self._writer_arguments())

    def streamWriter(self, schema, overwrite: bool) -> DataSourceStreamArrowWriter:
        return _StreamWriter(*self._writer_arguments())


def read_topic_log(spark: SparkSession, path: str, streaming: bool = False, starting_offsets: str = "earliest") -> DataFrame:
    """Records of the topic in ``path`` with their positions, from ``starting_offsets`` on if streamed."""
    spark.dataSource.register(TopicLog)
    reader = spark.readStream.option("startingOffsets", starting_offsets) if streaming else spark.read
    return reader.format("topic_log").option("path", path).load()


def append_to_topic_log(records: DataFrame, path: str, topic: str, writer: str | None = None, batch: int = 0) -> None:
    """Append records to the topic in ``path``. The same ``batch`` of a ``writer`` adds nothing a second time."""
    records.sparkSession.dataSource.register(TopicLog)
    out = records.write.format("topic_log").mode("append").option("path", path).option("topic", topic)
    (out.option("writer", writer).option("batch", batch) if writer else out).save()


def stream_to_topic_log(records: DataFrame, path: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """A stream writer that appends each batch of records to the topic in ``path`` once."""
    records.sparkSession.dataSource.register(TopicLog)
    return (records.writeStream.format("topic_log").outputMode("append").option("path", path).option("topic", topic)
            .option("writer", checkpoint).option("checkpointLocation", checkpoint))
