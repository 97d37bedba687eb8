"""Open sessions as state of a stream.

A user's open sessions are kept as intervals: first event, last event, number of
events. New events merge into them, and an event between two sessions joins both. A
session closes once the watermark has reached its last event plus the gap. An event
is late only if the session that it would join has closed by then; a windowed
aggregation would drop it as soon as a session of its own would have, even if the
session around it is still open. Late events are returned, not lost.

A call of the state function costs some milliseconds however little it does, so users
share their state in a fixed number of groups, and all users of a group are handled at
once. Events pass through in frames and are reduced at once, so that a group's state
stays small however many events a batch brings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# A stream finds its state by the number of a user's group, so this must stay as it is while streams go on.
USER_GROUPS = 512
NO_USER = -2 ** 63  # stands for a missing user id
SESSION_STATE = "users array<bigint>, firsts array<bigint>, lasts array<bigint>, counts array<bigint>"
OUTPUT = "late boolean, userId int, songId bigint, timestamp bigint, type string, count bigint, first_ms bigint, last_ms bigint"
OUTPUT_KINDS = {"late": "boolean", "userId": "Int32", "songId": "Int64", "timestamp": "Int64", "type": "string", "count": "Int64",
                "first_ms": "Int64", "last_ms": "Int64"}
EVENT_FIELDS = ("songId", "timestamp", "type", "userId")
PACKET_TYPES = pa.schema([("songId", pa.int64()), ("timestamp", pa.int64()), ("type", pa.string()), ("userId", pa.int64())])
OUTPUT_TYPES = pa.schema([("late", pa.bool_()), ("userId", pa.int32()), ("songId", pa.int64()), ("timestamp", pa.int64()),
                          ("type", pa.string()), ("count", pa.int64()), ("first_ms", pa.int64()), ("last_ms", pa.int64())])
PACKET_EVENTS = 500  # at most; a frame has up to 10,000 packets
SORTED_EVENTS = 200_000  # events that are dealt out to their groups at once


def merge_intervals(users: np.ndarray, firsts: np.ndarray, lasts: np.ndarray, counts: np.ndarray, gap_ms: int):
    """Join intervals of one user no more than ``gap_ms`` apart; also returns the joined interval of each given one."""
    order = np.lexsort((firsts, users))
    users, firsts, lasts, counts = (column[order] for column in (users, firsts, lasts, counts))
    reached = pd.Series(lasts).groupby(users).cummax().to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], (users[1:] != users[:-1]) | (firsts[1:] - reached[:-1] > gap_ms)]))
    member = np.empty(len(order), np.int64)
    member[order] = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(order))))
    return users[begins], firsts[begins], np.maximum.reduceat(lasts, begins), np.add.reduceat(counts, begins), member


def _output(rows: int, **values) -> pd.DataFrame:
    """Output rows with the given columns, each an array or one value for all; the others are null."""
    def column(name, kind):
        value = values.get(name)
        return pd.array(value if isinstance(value, (np.ndarray, pd.Series)) else [value] * rows, dtype=kind)
    return pd.DataFrame({name: column(name, kind) for name, kind in OUTPUT_KINDS.items()})


def _take_closed(sessions: list[np.ndarray], gap_ms: int, watermark: int) -> tuple[list[np.ndarray], pd.DataFrame | None]:
    """Take the sessions that the watermark has passed out of the open ones."""
    closed = sessions[2] + gap_ms <= watermark
    if not closed.any():
        return sessions, None
    users, firsts, lasts, counts = (column[closed] for column in sessions)
    user = pd.Series(users, dtype="Int64").mask(users == NO_USER)
    return ([column[~closed] for column in sessions],
            _output(len(firsts), late=False, userId=user, count=counts, first_ms=firsts, last_ms=lasts))


def _add_events(sessions: list[np.ndarray], events: pd.DataFrame, gap_ms: int,
                watermark: int) -> tuple[list[np.ndarray], pd.DataFrame]:
    """Merge events into the open sessions; returns those whose session would be closed already."""
    times, users = events["timestamp"].to_numpy(np.int64), events["userId"].fillna(NO_USER).to_numpy(np.int64)
    alone = [users, times, times, np.ones(len(times), np.int64)]
    *joined, member = merge_intervals(*[np.concatenate(pair) for pair in zip(sessions, alone)], gap_ms)
    passed = joined[2] + gap_ms <= watermark
    return [column[~passed] for column in joined], events[passed[member[len(sessions[0]):]]]


def session_keeper(gap_ms: int):
    """The state function of a group of users: returns each session once it has closed, and late events."""
    def keep(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        sessions = [np.array(column, np.int64) for column in (state.get if state.exists else ([], [], [], []))]
        sessions, closed = _take_closed(sessions, gap_ms, watermark)
        held = []
        for events in () if state.hasTimedOut else frames:
            if len(events):
                sessions, late = _add_events(sessions, events, gap_ms, watermark)
                if len(late):
                    held.append(late)
        if held:
            # Events that came too early in the batch may belong to a session that others of the batch keep open.
            sessions, late = _add_events(sessions, pd.concat(held), gap_ms, watermark)
            if len(late):
                yield _output(len(late), late=True, **{name: late[name] for name in EVENT_FIELDS})
        if len(sessions[0]):
            state.update(tuple(column.tolist() for column in sessions))
            state.setTimeoutTimestamp(int(sessions[2].min()) + gap_ms)  # when the first of them may close
        elif state.exists:
            state.remove()
        if closed is not None:
            yield closed
    return keep


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            yield pa.Table.from_batches(held)
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held)


def pack_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packets of events, each of one group."""
    for table in _gathered(batches, SORTED_EVENTS):
        order = np.argsort(table["_group"].to_numpy(), kind="stable")
        table = table.take(order).combine_chunks()
        groups, events = table["_group"].to_numpy(), table.select(PACKET_TYPES.names).cast(PACKET_TYPES).to_batches()[0]
        begins = np.flatnonzero(np.diff(groups, prepend=-1))
        within = np.arange(len(groups)) - np.repeat(begins, np.diff(np.append(begins, len(groups))))
        cuts = np.flatnonzero(within % PACKET_EVENTS == 0)
        packets = [events.slice(a, b - a).serialize().to_pybytes() for a, b in zip(cuts.tolist(), cuts[1:].tolist() + [len(groups)])]
        yield pa.record_batch([pa.array(groups[cuts], pa.int32()), pa.array(packets, pa.binary())], names=["_group", "events"])


def unpack_events(packets: pd.Series) -> pd.DataFrame:
    """The events of packets."""
    table = pa.Table.from_batches([pa.ipc.read_record_batch(pa.py_buffer(p), PACKET_TYPES) for p in packets], PACKET_TYPES)
    return table.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def unpack_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sessions and late events in packets of results."""
    for batch in batches:
        for packet in batch["rows"]:
            yield pa.ipc.read_record_batch(packet.as_buffer(), OUTPUT_TYPES)


def keep_sessions(timed: DataFrame, gap_ms: int) -> DataFrame:
    """Closed sessions and late events of a stream of events that has a watermark.

    Spark drops rows behind the watermark before they reach a state with timeouts.
    Their sessions may still be open, so the state gets an empty column, which is
    never behind it, in place of the event time.
    """
    never_late = F.lit(None).cast("timestamp").alias("_ts", metadata={"spark.watermarkDelayMs": 0})
    group = F.pmod(F.xxhash64("userId"), F.lit(USER_GROUPS)).cast("int").alias("_group")
    keep_events = session_keeper(gap_ms)

    def keep(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        for out in keep_events(key, (unpack_events(frame["events"]) for frame in frames), state):
            rows = pa.RecordBatch.from_pandas(out, OUTPUT_TYPES, preserve_index=False)
            yield pd.DataFrame({"rows": [rows.serialize().to_pybytes()]})
    return (timed.select(*EVENT_FIELDS, group).mapInArrow(pack_events, "_group int, events binary")
            .select("_group", "events", never_late).groupBy("_group")
            .applyInPandasWithState(keep, "rows binary", SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout)
            .mapInArrow(unpack_output, OUTPUT))


def session_rows(kept: DataFrame, gap_ms: int) -> DataFrame:
    """Session statistics in the result of :func:`keep_sessions`."""
    end = F.col("last_ms") + gap_ms
    return kept.where("not late").select(F.col("userId").cast("long").alias("userId"), "count",
                                         F.timestamp_millis("first_ms").alias("start"), F.timestamp_millis(end).alias("end"),
                                         (end - F.col("first_ms")).alias("duration"))
