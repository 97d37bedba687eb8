"""Find the passages of documents that also start in an earlier document.

Shared machinery of passage deduplication over any unit of text (bytes or
words). A window is ``length`` consecutive units of one document; a document
loses every unit covered by a window that also starts in a document with a
smaller id. Four steps keep every task small:

1. Each window is filed under its minimiser, the smallest hash among the short
   runs of units inside it. Equal windows have equal minimisers, so a window
   whose minimiser occurs in one document only cannot repeat.
2. Around the other minimisers, consecutive windows with a common minimiser
   travel as one packed string to the minimiser's bucket.
3. Each bucket finds its equal windows exactly. How is up to the caller.
4. The covered stretches return to their documents.

Copies inside one group of documents are settled before anything travels: only
the copy with the smallest id goes on, so a passage that fills a third of all
documents reaches its bucket once for each group, not once for each document.
Where such a passage ends, every document goes on differently, and all those
strings share its minimisers. Windows of minimisers that would fill a bucket
therefore travel one by one, each to the bucket of its own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.llm.texts import slices, text_bytes
from soundtrail.runtime import work_dir

SLICE_BYTES = 4 << 20
NO_ID = (1 << 63) - 1  # stands for a missing id, which counts as larger than every other


@dataclass(frozen=True)
class Units:
    """The units of several texts in a row.

    Unit ``u`` starts at byte ``starts[u]`` of ``joined``, and ``gap`` bytes
    lie between units. Text ``i`` has the units ``bounds[i]`` to ``bounds[i + 1]``.
    """

    joined: bytes
    starts: np.ndarray
    gap: int
    hashes: np.ndarray
    bounds: np.ndarray

    def string(self, first: int, end: int) -> bytes:
        return self.joined[self.starts[first]:self.starts[end] - self.gap]


@dataclass(frozen=True)
class Windows:
    """What counts as a repeated passage.

    ``split`` turns texts into units. ``equal_windows`` gets distinct strings
    (as the units of ``split``) and returns a number for every unit: equal for
    the starts of equal windows. ``rare`` and ``common`` are the units in a
    minimiser of step 1 and of step 2: longer ones repeat less by chance,
    shorter ones let more windows travel together. ``glue`` joins strings so
    that their units stay apart.
    """

    length: int
    rare: int
    common: int
    glue: bytes
    split: Callable[[list[bytes]], Units]
    equal_windows: Callable[[Units, int], np.ndarray]


def _run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` units, put together from runs of half the length."""
    result, have = hashes, 1
    while have < size:
        step = min(have, size - have)
        result = result[:-step] * np.uint64(0x9E3779B97F4A7C15) + result[step:] * np.uint64(0xC2B2AE3D27D4EB4F)
        result ^= result >> np.uint64(29)
        have += step
    return result * np.uint64(0xD6E8FEB86659FD93)


def _least_of(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest of every ``size`` consecutive values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def window_runs(units: Units, length: int, size: int, wanted: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one minimiser: text, first window, number of windows, minimiser."""
    n = len(units.hashes) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64))
    least = _least_of(_run_hashes(units.hashes, size), length - size + 1)
    text = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))[:n]
    inside = np.arange(n) + length <= units.bounds[text + 1]
    if wanted is not None:
        inside &= wanted[:n]
    new = np.ones(n, dtype=bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    first, count = first[inside[first]], count[inside[first]]
    return text[first], first, count, least[first]


def _packed(**columns) -> dict:
    """A row of arrays, each as the bytes of its numbers: all first bytes, then all second bytes, and so on.

    The upper bytes of small numbers are then long stretches of zeros, which shuffles compress to nothing.
    """
    def planes(array: np.ndarray) -> bytes:
        return np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T.tobytes()
    return {name: planes(c) if isinstance(c, np.ndarray) else c for name, c in columns.items()}


def _by(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of every distinct value."""
    if len(values):
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1
        for part in np.split(order, cuts):
            yield int(values[part[0]]), part


def _arrays(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    """The array in each row of a column."""
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(v, np.uint8).reshape(size, -1).T).view(kind).reshape(-1) for v in column.to_pylist()]


def _numbers(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *_arrays(column, kind)])


_KEYS = "place int, known boolean, homes binary, keys binary"
_KEY_TYPES = pa.schema([("place", pa.int32()), ("known", pa.bool_()), ("homes", pa.binary()), ("keys", pa.binary())])


def _short_keys(keys: np.ndarray) -> np.ndarray:
    """Minimisers as 32-bit numbers.

    They are only compared inside a bucket or a group of documents, whose size does not grow with the table, so 32
    bits tell them apart. Two that should happen to agree cost an exact comparison later on and nothing else.
    """
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)


def _home(rows: np.ndarray, groups: int) -> np.ndarray:
    """Group of documents that a row belongs to."""
    return rows % groups


def _minimisers(windows: Windows, groups: int):
    """Step 1, at the documents: their minimisers, one entry for each slice of documents and minimiser.

    An entry names the group of its document, not the document: the answer goes to the whole group. Minimisers that
    several documents of a slice share are known to repeat, so their groups hear of it at once.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            homes = _home(np.asarray(batch["row"]), groups)
            texts = batch["text"].to_pylist()
            for a, b in slices([len(t) for t in texts], SLICE_BYTES):
                text, _, _, key = window_runs(windows.split(texts[a:b]), windows.length, windows.rare)
                order = np.argsort(key, kind="stable")  # texts stay in order under each minimiser
                text, key = text[order], key[order]
                # One entry for each document and minimiser.
                first = np.ones(len(key), dtype=bool)
                first[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                home, key = homes[a:b][text[first]], key[first]
                alone = np.ones(len(key), dtype=bool)
                alone[1:] = key[1:] != key[:-1]
                shared = ~alone
                shared[:-1] |= ~alone[1:]
                out = [_packed(place=p, known=True, homes=b"", keys=np.unique(_short_keys(key[shared][i])))
                       for p, i in _by(home[shared])]
                order = np.argsort(home[alone], kind="stable")
                home, key = home[alone][order], key[alone][order]
                out += [_packed(place=p, known=False, homes=np.diff(home[i], prepend=0).astype(np.int32), keys=_short_keys(key[i]))
                        for p, i in _by((key % np.uint64(groups)).astype(np.int64))]
                yield pa.RecordBatch.from_pylist(out, schema=_KEY_TYPES)
    return find


def _repeated_minimisers(groups: int):
    """Step 1, at the buckets: tell every group of documents which of its minimisers occur elsewhere."""
    def find(table: pa.Table) -> pa.Table:
        if table["known"][0].as_py():
            return table
        homes = np.concatenate([np.cumsum(steps, dtype=np.int64) for steps in _arrays(table["homes"], np.int32)])
        keys = _numbers(table["keys"], np.uint32)
        order = np.argsort(keys, kind="stable")
        same = keys[order[1:]] == keys[order[:-1]]
        shared = np.zeros(len(keys), dtype=bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        homes, keys = homes[shared], keys[shared]
        return pa.Table.from_pylist([_packed(place=p, known=True, homes=b"", keys=np.unique(keys[i]))
                                     for p, i in _by(homes)], schema=_KEY_TYPES)
    return find


def _document_numbers(documents: pa.Table) -> np.ndarray:
    """Number of each document in its group, the same in every step."""
    return np.unique(np.asarray(documents["row"]), return_inverse=True)[1]


_STRINGS = "place int, done boolean, home int, ids binary, members binary, firsts binary, counts binary, strings binary"
_STRING_TYPES = pa.schema([("place", pa.int32()), ("done", pa.bool_()), ("home", pa.int32())] + [
    (c, pa.binary()) for c in ("ids", "members", "firsts", "counts", "strings")])


def _settle_copies(strings: list[bytes], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each string among the distinct ones, and the smallest id of each distinct string."""
    numbers: dict[bytes, int] = {}
    which = np.array([numbers.setdefault(s, len(numbers)) for s in strings], dtype=np.int64)
    least = np.full(len(numbers), NO_ID, dtype=np.int64)
    np.minimum.at(least, which, ids)
    return which, least


def _travelling(windows: Windows, documents: pa.Table, keys: pa.Table, heavy: np.ndarray) -> tuple | None:
    """Strings of windows that may repeat: document, first unit, number of windows, key, string.

    The key is the minimiser, or under a ``heavy`` minimiser the hash of the one window in the string.
    """
    if not documents.num_rows or not keys.num_rows:
        return None
    repeated, texts = np.unique(_numbers(keys["keys"], np.uint32)), documents["text"].to_pylist()
    found = []
    for a, b in slices([len(t) for t in texts], SLICE_BYTES):
        units = windows.split(texts[a:b])
        text, first, count, key = window_runs(units, windows.length, windows.rare)
        repeats = np.isin(_short_keys(key), repeated)
        chosen = np.unique(text[repeats])
        if not len(chosen):
            continue
        # Only documents with such windows go on.
        at, sizes = np.cumsum(np.bincount(chosen, minlength=b - a)) - 1, np.diff(units.bounds)
        moved = np.concatenate([[0], np.cumsum(sizes[chosen])])
        first = first[repeats] - units.bounds[text[repeats]] + moved[at[text[repeats]]]
        units = windows.split([texts[a + i] for i in chosen.tolist()])
        marks = np.zeros(len(units.hashes) + 1, dtype=np.int64)
        marks[first] += 1
        marks[first + count[repeats]] -= 1
        text, first, count, key = window_runs(units, windows.length, windows.common, np.cumsum(marks[:-1]) > 0)
        split = np.isin(key, heavy)
        if split.any():
            times = np.where(split, count, 1)
            run = np.repeat(np.arange(len(key)), times)
            first = first[run] + np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
            text, split = text[run], split[run]
            count, key = np.where(split, 1, count[run]), key[run]
            key[split] = _run_hashes(units.hashes, windows.length)[first[split]]
        strings = [units.string(f, f + n + windows.length - 1) for f, n in zip(first.tolist(), count.tolist())]
        found.append((a + chosen[text], first - units.bounds[text], count, key, strings))
    if not found:
        return None
    return *(np.concatenate(c) for c in list(zip(*found))[:4]), [s for part in found for s in part[4]]


_SIZE_TYPES = pa.schema([("key", pa.int64()), ("size", pa.int64())])


def _string_sizes(windows: Windows):
    """Bytes that a group of documents would send under each minimiser."""
    def find(documents: pa.Table, keys: pa.Table) -> pa.Table:
        found = _travelling(windows, documents, keys, np.zeros(0, dtype=np.uint64))
        if found is None:
            return pa.Table.from_pylist([], schema=_SIZE_TYPES)
        at, _, _, key, strings = found
        ids = np.asarray(documents["id"])[at]
        which, least = _settle_copies(strings, ids)
        sent = ids == least[which]
        distinct, number = np.unique(key[sent], return_inverse=True)
        sizes = np.bincount(number, np.array([len(s) for s in strings])[sent], len(distinct))
        return pa.table([distinct.view(np.int64), sizes.astype(np.int64)], schema=_SIZE_TYPES)
    return find


def heavy_minimisers(placed: DataFrame, keys: DataFrame, windows: Windows, groups: int, limit: int) -> np.ndarray:
    """Minimisers with more than about ``limit`` bytes of strings, judged by one in 64 groups of documents.

    The choice only settles where windows meet, never whether, so an estimate will do.
    """
    if groups == 1:
        return np.zeros(0, dtype=np.uint64)
    looked_at = len(range(0, groups, 64))
    some = [t.where(F.col("place") % 64 == 0).groupBy("place") for t in (placed, keys)]
    sizes = some[0].cogroup(some[1]).applyInArrow(_string_sizes(windows), "key bigint, size bigint")
    heavy = sizes.groupBy("key").agg(F.sum("size").alias("size")).where(F.col("size") > limit * looked_at / groups)
    return np.array([r.key for r in heavy.select("key").collect()], dtype=np.int64).view(np.uint64)


def _window_strings(windows: Windows, groups: int, heavy: np.ndarray):
    """Step 2: strings of windows that may repeat, to their buckets; settled copies, back to their documents."""
    def find(documents: pa.Table, keys: pa.Table) -> pa.Table:
        found = _travelling(windows, documents, keys, heavy)
        if found is None:
            return pa.Table.from_pylist([], schema=_STRING_TYPES)
        at, first, count, key, strings = found
        ids, members = np.asarray(documents["id"]), _document_numbers(documents).astype(np.int32)
        home = documents["place"][0].as_py()
        which, least = _settle_copies(strings, ids[at])
        compress = zstandard.ZstdCompressor(level=1).compress
        done = ids[at] > least[which]
        out = []
        for settled in (False, True):
            own = np.flatnonzero(done == settled)
            size = count[own] + (windows.length - 1) * settled
            if settled and len(own):
                # Stretches of one document that touch become one.
                new = np.ones(len(own), dtype=bool)
                new[1:] = (at[own[1:]] != at[own[:-1]]) | (first[own[1:]] > first[own[:-1]] + size[:-1])
                last = np.append(np.flatnonzero(new)[1:], len(own)) - 1
                size = first[own[last]] + size[last] - first[own[new]]
                own = own[new]
            place = np.full(len(own), home) if settled else (key[own] % np.uint64(groups)).astype(np.int64)
            for p, k in _by(place):
                i = own[k]
                parts = b"" if settled else compress(windows.glue.join([strings[s] for s in i]))
                out.append(_packed(place=p, done=settled, home=home, ids=b"" if settled else ids[at[i]], members=members[at[i]],
                                   firsts=first[i].astype(np.int32), counts=size[k].astype(np.int32), strings=parts))
        return pa.Table.from_pylist(out, schema=_STRING_TYPES)
    return find


_SPANS = "place int, members binary, firsts binary, counts binary"
_SPAN_TYPES = pa.schema([("place", pa.int32())] + [(c, pa.binary()) for c in ("members", "firsts", "counts")])


def _repeated_windows(windows: Windows):
    """Step 3: stretches covered by windows that also start in a document with a smaller id."""
    def find(table: pa.Table) -> pa.Table:
        if table["done"][0].as_py():
            return table.select(_SPAN_TYPES.names)
        ids, sent = _numbers(table["ids"], np.int64), _arrays(table["members"], np.int32)
        members, homes = np.concatenate(sent), np.repeat(np.asarray(table["home"]), [len(m) for m in sent])
        firsts, counts = (_numbers(table[c], np.int32).astype(np.int64) for c in ("firsts", "counts"))
        expand = zstandard.ZstdDecompressor().decompress
        units = windows.split([windows.glue.join(map(expand, table["strings"].to_pylist()))])
        ends = np.cumsum(counts + windows.length - 1)
        strings = [units.string(a, b) for a, b in zip([0] + ends.tolist(), ends.tolist())]
        which, least = _settle_copies(strings, ids)
        distinct = [b""] * len(least)
        for number, string in zip(which.tolist(), strings):
            distinct[number] = string
        units = windows.split(distinct)
        same = windows.equal_windows(units, windows.length)
        # Every window of a distinct string counts for the string's smallest document.
        sizes = np.diff(units.bounds) - windows.length + 1
        starts = np.arange(sizes.sum()) + np.repeat(units.bounds[:-1] - (np.cumsum(sizes) - sizes), sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        earliest = np.full(len(units.hashes) + 1, NO_ID, dtype=np.int64)
        np.minimum.at(earliest, same[starts], least[owner])
        covered = np.zeros(len(units.hashes) + 1, dtype=np.int8)
        covered[starts] = earliest[same[starts]] < least[owner]
        edges = np.diff(np.concatenate([[0], covered]))
        run_first = np.flatnonzero(edges == 1)
        run_end = np.flatnonzero(edges == -1)
        # A string ends in units that start no window, so runs never join two strings.
        run_owner = np.searchsorted(units.bounds, run_first, side="right") - 1
        # Copies of a string in later documents are covered as a whole, those in its smallest one run by run.
        later, holders = np.flatnonzero(ids > least[which]), np.flatnonzero(ids == least[which])
        holders = holders[np.argsort(which[holders], kind="stable")]
        low = np.searchsorted(which[holders], run_owner, side="left")
        many = np.searchsorted(which[holders], run_owner, side="right") - low
        run = np.repeat(np.arange(len(run_first)), many)
        held = holders[np.repeat(low, many) + np.arange(len(run)) - np.repeat(np.cumsum(many) - many, many)]
        entry = np.concatenate([later, held])
        first = np.concatenate([firsts[later], firsts[held] + run_first[run] - units.bounds[run_owner[run]]])
        count = np.concatenate([counts[later], run_end[run] - run_first[run]]) + windows.length - 1
        return pa.Table.from_pylist(
            [_packed(place=p, members=members[entry[i]], firsts=first[i].astype(np.int32), counts=count[i].astype(np.int32))
             for p, i in _by(homes[entry])], schema=_SPAN_TYPES)
    return find


def _finish(windows: Windows, finish: Callable[[bytes, Units, np.ndarray], dict], types: pa.Schema):
    """Step 4: apply ``finish`` to each document, its units and the mask of the repeated ones."""
    def apply(documents: pa.Table, spans: pa.Table) -> pa.Table:
        members, firsts, counts = (_numbers(spans[c], np.int32) for c in ("members", "firsts", "counts"))
        covered = dict(_by(members))
        out = []
        for doc_id, member, text in zip(documents["doc_id"].to_pylist(), _document_numbers(documents).tolist(),
                                        documents["text"].to_pylist()):
            units = windows.split([text])
            edges = np.zeros(len(units.hashes) + 1, dtype=np.int32)
            at = covered.get(member)
            if at is not None:
                np.add.at(edges, firsts[at], 1)
                np.add.at(edges, firsts[at] + counts[at], -1)
            out.append({"doc_id": doc_id} | finish(text, units, np.cumsum(edges[:-1]) > 0))
        return pa.Table.from_pylist(out, schema=types)
    return apply


def without_repeats(documents: DataFrame, windows: Windows, finish: Callable[[bytes, Units, np.ndarray], dict],
                    returns: str, types: pa.Schema, id_column: str = "doc_id", text_column: str = "text",
                    group_bytes: int = 8 << 20) -> DataFrame:
    """One row for every row of ``documents``: its id and what ``finish`` makes of its repeated units.

    Null texts count as empty. A row without an id counts as the last one.
    Rows with equal ids do not take passages from each other.
    """
    texts = documents.select(documents[id_column].cast("long").alias("doc_id"), text_bytes(documents[text_column]).alias("text"))
    # Groups of documents, and buckets of windows, hold about `group_bytes` of text at any size of the table.
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + total // group_bytes
    texts = texts.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("doc_id", "text").alias("row"), "text")
    placed = texts.withColumn("place", F.pmod("row", F.lit(groups)).cast("int"))
    keys = (texts.select("row", "text").mapInArrow(_minimisers(windows, groups), _KEYS)
            .groupBy("known", "place").applyInArrow(_repeated_minimisers(groups), _KEYS))
    if groups > 1:
        work_dir(documents.sparkSession)  # makes sure that a checkpoint folder is set
        keys = keys.checkpoint()
    heavy = heavy_minimisers(placed, keys, windows, groups, group_bytes // 4)
    strings = placed.groupBy("place").cogroup(keys.groupBy("place")).applyInArrow(
        _window_strings(windows, groups, heavy), _STRINGS)
    spans = strings.groupBy("done", "place").applyInArrow(_repeated_windows(windows), _SPANS)
    return placed.groupBy("place").cogroup(spans.groupBy("place")).applyInArrow(
        _finish(windows, finish, types), f"doc_id bigint, {returns}")
