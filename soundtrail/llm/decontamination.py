"""Benchmark decontamination: find benchmark passages in documents.

Every run of ten consecutive words of a benchmark item (the whole item when it
is shorter) is a search string. A Wu-Manber search finds all of them at once:
a table of shifts by the block of characters under the window's end says how
far no string can end, a hash of that block selects the strings that may end
where the shift is zero, and a direct comparison confirms them. Many stretches
of text advance together as NumPy arrays.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents, slices, text_bytes, text_function
from soundtrail.runtime import table_path

# Bytes of words after lower-casing: digits, letters and everything outside ASCII. All others separate words.
WORD_BYTES = frozenset([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
_TO_WORDS = bytes(b if b in WORD_BYTES else 0x20 for b in bytes(range(256)).lower())

BLOCK = 8  # longest block of characters that the shift table looks at
TABLE_BITS = 20
STRETCH = 2048  # bytes of text that one position walks through
# Benchmark bytes searched for at once; more items are searched in several passes over each batch.
ITEM_BYTES = 16 << 20


def normalised_words(text: bytes) -> list[bytes]:
    """Lower-cased words of a text."""
    return text.translate(_TO_WORDS).split()


def _block_hash(values: np.ndarray) -> np.ndarray:
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _blocks(data: np.ndarray, ends: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes that end before each position of ``ends``."""
    value = np.zeros(len(ends), dtype=np.uint64)
    for k in range(1, width + 1):
        value = value << np.uint64(8) | data[ends - k]
    return _block_hash(value)


class StringSearch:
    """All occurrences of a set of byte strings in a text."""

    def __init__(self, strings: list[bytes]):
        # Strings of similar length share tables, so that a short string does not shorten the shifts of long ones.
        by_length = defaultdict(list)
        for string in set(strings) - {b""}:
            by_length[min(5, len(string).bit_length())].append(string)
        self.groups = [self._tables(group) for group in by_length.values()]

    @staticmethod
    def _tables(strings: list[bytes]):
        least = min(map(len, strings))
        width = min(BLOCK, max(1, least // 2))
        heads = np.frombuffer(b"".join(s[:least] for s in strings), dtype=np.uint8)
        starts = np.arange(len(strings)) * least
        shift = np.full(1 << TABLE_BITS, least - width + 1, dtype=np.int32)
        buckets = defaultdict(list)
        for end in range(width, least + 1):
            at = _blocks(heads, starts + end, width)
            np.minimum.at(shift, at, least - end)
            if end == least:
                for slot, string in zip(at.tolist(), strings):
                    buckets[slot].append(string)
        return least, width, shift, dict(buckets)

    def find(self, text: bytes) -> list[tuple[int, bytes]]:
        """``(start, string)`` of every occurrence, in no particular order."""
        data, found = np.frombuffer(text, dtype=np.uint8), []
        for least, width, shift, buckets in self.groups:
            # Each walker looks for heads that end in its own stretch of the text.
            at = np.arange(least, len(text) + 1, STRETCH)
            stop = np.minimum(at + STRETCH, len(text) + 1)
            while len(at):
                slots = _blocks(data, at, width)
                step = shift[slots]
                for end, slot in zip(at[step == 0].tolist(), slots[step == 0].tolist()):
                    start = end - least
                    found += [(start, s) for s in buckets.get(slot, ()) if text.startswith(s, start)]
                at = at + np.maximum(step, 1)
                going = at < stop
                at, stop = at[going], stop[going]
        return found


@dataclass(frozen=True)
class Passages:
    """Search strings of a set of benchmark items: every window of words, and the items it occurs in."""

    search: StringSearch
    items: dict[bytes, list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], words: int) -> Passages:
        windows = defaultdict(list)
        for item, text in items:
            tokens = normalised_words(text)
            for i in range(max(1, len(tokens) - words + 1) if tokens else 0):
                windows[b" " + b" ".join(tokens[i:i + words]) + b" "].append(item)
        return cls(StringSearch(list(windows)), dict(windows))


SCHEMA = "n_words bigint, n_hit bigint, items array<string>, hits array<struct<start:int,end:int>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def benchmark_blocks(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                     limit: int = ITEM_BYTES) -> list[list[tuple[str, bytes]]]:
    """Items with a text, in blocks of at most about ``limit`` bytes. Repeated rows count once."""
    rows = (benchmark.select(benchmark[id_column].cast("string").alias("item"),
                             text_bytes(benchmark[text_column]).alias("text"))
            .where("item is not null and length(text) > 0").distinct().orderBy("item", "text"))
    items = [(r.item, bytes(r.text)) for r in rows.toLocalIterator()]
    return [items[a:b] for a, b in slices([len(t) for _, t in items], limit)]


def benchmark_hits(text: Column, blocks: list[list[tuple[str, bytes]]], spark: SparkSession,
                   words: int = 10) -> Column:
    """Struct of the benchmark passages in a text column.

    ``n_hit`` counts the words inside any occurrence, ``hits`` has their runs
    as word positions (end exclusive), ``items`` the items with an occurrence,
    sorted. A null or empty text has no words and no hits.
    """
    shared = [spark.sparkContext.broadcast(block) for block in blocks]

    def make():
        passages = [Passages.of(block.value, words) for block in shared]

        def look(texts: list[bytes]) -> pa.Array:
            tokens = [normalised_words(t) for t in texts]
            joined = [b" " + b" ".join(t) + b" " for t in tokens]
            starts = np.cumsum([0] + [len(j) for j in joined])
            whole, occurrences = b"".join(joined), defaultdict(list)
            for group in passages:
                for at, string in group.search.find(whole):
                    # Texts meet in two spaces, which no search string contains.
                    occurrences[int(np.searchsorted(starts, at, side="right")) - 1].append((at, string, group.items))
            rows = []
            for i, ts in enumerate(tokens):
                hit, items = np.zeros(len(ts) + 2, dtype=np.int8), set()
                for at, string, of in occurrences.get(i, ()):
                    first = joined[i].count(b" ", 0, at - starts[i])
                    hit[first + 1:first + string.count(b" ")] = 1
                    items.update(of[string])
                edges = np.flatnonzero(np.diff(hit)) if items else np.zeros(0, int)
                rows.append((len(ts), int(hit.sum()), sorted(items),
                             [{"start": a, "end": b} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]))
            columns = list(zip(*rows)) or [()] * 4
            types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(_SPAN)]
            return pa.StructArray.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)],
                                              names=["n_words", "n_hit", "items", "hits"])
        return look
    return text_function(f"struct<{SCHEMA.replace(' bigint', ':bigint').replace(' array', ':array')}>", make)(
        text_bytes(text))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and a digest of the items found."""
    documents = read_documents(spark, tables_dir)
    blocks = benchmark_blocks(spark.read.parquet(table_path(tables_dir, "benchmark")))
    found = documents.select("doc_id", benchmark_hits(F.col("text"), blocks, spark).alias("found"))
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.hits").alias("hits"))
