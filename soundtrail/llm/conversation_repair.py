"""Repair of conversations whose turns no longer alternate.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Damaged ones get there by the cheapest edits: keep a
turn, give it another role, delete it, or insert an empty one. Every path of
edits has one weight, a big integer: its high digits are the cost, its low digits
the letters of the edits, each at the digit of its place and zeros after the
last. The least weight in a graph of turns and roles is therefore the cheapest
repair and, among equals, the one whose letters come first.

Turns are read as a sorted stream, in blocks. Only the best path into each role
crosses from one block to the next, so a conversation of any length needs no
more memory than one letter a turn and path.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.runtime import work_dir

BLOCK_TURNS = 64
SPACE = " \t\n\x0b\f\r"
LETTERS = "DIKR"  # delete, insert, keep, rerole; alphabetical, as their digits must be
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# What a path has written so far, and where a turn of each role leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

REPAIR_SCHEMA = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
                 "cost bigint, audit string")
CHECKSUM_SCHEMA = "conv_id bigint, repaired_sha256 string"
TURN_SCHEMA = "conv_id bigint, position bigint, edit string, role string, text string"


@lru_cache(1 << 16)
def _repair_block(entries: tuple[tuple[int, int], ...], turns: str, last: bool) -> list[tuple[int, int, int, str]]:
    """Best paths through a block as ``(role reached, cost, entry, letters)``, in the order of their letters.

    ``entries`` are the paths that lead here, in the order of their letters: the
    role each has reached and its cost. ``turns`` has a letter for each turn: the
    initial of its role, upper case if it is truncated, or ``x`` if it must go.
    """
    places = 3 * len(turns) + 2
    order = 3 * places  # digits of the letters; those of the entry lie above, and the cost above both

    def edit(paths, role, weight, length, letter, cost):
        weight += (cost << order + 2) + (LETTERS.index(letter) + 1 << 3 * (places - 1 - length))
        if role not in paths or weight < paths[role][0]:
            paths[role] = weight, length + 1

    def with_inserts(paths):
        best, new = dict(paths), paths
        for _ in range(2):  # a third insert would only lead back to the role before the first
            more = {}
            for role, (weight, length) in new.items():
                for target in {NEXT[r].get(role) for r in "ua"} - {None}:
                    edit(more, target, weight, length, "I", INSERT)
            best, new = {r: min(p[r] for p in (best, more) if r in p) for r in best | more}, more
        return best

    paths = {role: ((cost << order + 2) + (i << order), 0) for i, (role, cost) in enumerate(entries)}
    for turn in turns:
        kept = {}
        for role, (weight, length) in with_inserts(paths).items():
            edit(kept, role, weight, length, "D", DELETE)
            if turn != "x":
                extra = TRUNCATED * turn.isupper()
                if role in NEXT.get(turn.lower(), {}):
                    edit(kept, NEXT[turn.lower()][role], weight, length, "K", extra)
                for target in {NEXT[r].get(role) for r in "ua"} - {None}:
                    edit(kept, target, weight, length, "R", REROLE + extra)
        paths = kept
    if last:
        ends = with_inserts(paths)
        role = min((START, ASSISTANT), key=lambda r: ends.get(r, (float("inf"),)))
        paths = {role: ends[role]}
    found = []
    for role, (weight, length) in paths.items():
        letters = "".join(LETTERS[(weight >> 3 * (places - 1 - i) & 7) - 1] for i in range(length))
        found.append((weight & (1 << order + 2) - 1, (role, weight >> order + 2, weight >> order & 3, letters)))
    return [path for _, path in sorted(found)]


def cheapest_repair(turns: Iterator[str], block: int = BLOCK_TURNS) -> tuple[int, str]:
    """Cost and letters of the cheapest repair; ``turns`` as in :func:`_repair_block`."""
    paths, base, held = [(START, 0, None)], 0, []

    def advance(last):
        nonlocal paths, base
        steps = _repair_block(tuple((role, cost) for role, cost, _ in paths), "".join(held), last)
        least = min(cost for _, cost, _, _ in steps)
        paths, base = [(role, cost - least, (paths[i][2], letters)) for role, cost, i, letters in steps], base + least
        held.clear()
    for turn in turns:
        if len(held) == block:
            advance(False)
        held.append(turn)
    advance(True)
    parts, chain = [], paths[0][2]
    while chain:
        chain, letters = chain
        parts.append(letters)
    return base, "".join(reversed(parts))


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with the columns that give them their order; a null role or text is one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                                F.left(text, F.lit(64)).alias("head"), F.md5(text).alias("digest"), text.alias("text"))


ORDER = ("turn", "role", "head", "digest")  # by turn; turns of equal number by role and text


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
        counts, numbers = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}, [None, None, 0]

        def marked():
            before = None
            for _, number, initial, fault in turns:
                if number is not None and number != numbers[1]:
                    numbers[:] = [number if numbers[0] is None else numbers[0], number, numbers[2] + 1]
                if fault:
                    counts[fault] += 1
                if before is not None:
                    counts["illegal"] += before + initial not in ("su", "ua", "au")
                before = initial
                known = initial if initial and initial in "sua" else "o"
                yield "x" if fault in ("blank", "duplicate") else known.upper() if fault else known
        cost, audit = cheapest_repair(marked())
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers[2] else 0
        rows.append((conversation, gaps, *counts.values(), cost, audit))
        if len(rows) == 10_000:
            yield _batch(rows, REPAIR_SCHEMA)
            rows = []
    yield _batch(rows, REPAIR_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if kind == "bigint" else pa.string()) for column, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``conversations(conv_id, turn, role, text)``.

    Each turn counts for its first fault: ``blank`` (no visible character),
    ``duplicate`` (role and text of an earlier turn) or ``truncated`` (ends without
    a full stop, question or exclamation mark). ``gaps`` counts missing turn
    numbers, ``illegal`` neighbouring turns that may not follow each other, and
    ``audit`` has a letter for each edit. Turns without a number come first, rows
    without a ``conv_id`` form one conversation, and other columns don't matter.
    """
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(again, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    turns = _ordered_turns(conversations).select("conv_id", *ORDER, last.alias("last")).repartition("conv_id")
    return (turns.withColumn("fault", fault).sortWithinPartitions("conv_id", *ORDER)
            .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault").mapInArrow(_plan, REPAIR_SCHEMA))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
        audit = next(turns)[1]
        position, reached = 0, START
        for letter in audit:
            role, text = (None, "") if letter == "I" else next(turns)[2:]
            if letter == "D":
                continue
            if letter == "K":
                reached = NEXT[role[0]][reached]
            else:
                reached = USER if reached != USER else ASSISTANT
                role = ROLES[reached]
            rows.append((conversation, position, letter, role, text))
            position, held = position + 1, held + len(text)
            if held > 1 << 22 or len(rows) == 10_000:
                yield _batch(rows, TURN_SCHEMA)
                rows, held = [], 0
    yield _batch(rows, TURN_SCHEMA)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``(conv_id, position, edit, role, text)``.

    ``plans`` is the result of :func:`repair_plans` for the same rows. Each
    conversation lies in one partition, its turns in order.
    """
    turns = _ordered_turns(conversations).select("conv_id", F.lit(None).cast("string").alias("audit"), "role", "text", *ORDER[:1],
                                                 *ORDER[2:], F.lit(1).alias("part"))
    first = plans.select("conv_id", "audit", *[F.lit(None).cast(turns.schema[c].dataType).alias(c)
                                               for c in ("role", "text", "turn", "head", "digest")], F.lit(0).alias("part"))
    return (first.unionByName(turns).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)
            .select("conv_id", "audit", "role", "text").mapInArrow(_apply, TURN_SCHEMA))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of all conversations, computed once, and the repaired turns."""
    work_dir(conversations.sparkSession)  # makes sure that a checkpoint folder is set
    plans = repair_plans(conversations).checkpoint()
    return plans, repaired_turns(conversations, plans)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conversation, turns in groupby(_rows(batches), key=lambda row: row[0]):
        digest, between = sha256(), b""
        for _, role, text in turns:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        rows.append((conversation, digest.hexdigest()))
    yield _batch(rows, CHECKSUM_SCHEMA)


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, for turns as :func:`repaired_turns` leaves them."""
    return turns.select("conv_id", "role", "text").mapInArrow(_checksums, CHECKSUM_SCHEMA)
