"""Near-duplicate detection by SimHash fingerprints.

A fingerprint has a bit set where most of a text's word shingles hash to a set
bit, so similar texts get fingerprints that differ in few bits. To find all
fingerprints within ``d`` bits, each is cut into ``d // 2 + 1`` segments: two
that are close enough then differ by at most one bit in some segment. Every
segment is indexed once for each of its bits with that bit deleted; close
fingerprints meet under a common key and are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from soundtrail.llm.components import connected_components
from soundtrail.llm.texts import read_documents, text_bytes, text_function
from soundtrail.runtime import work_dir

SEED = 42
BLOCK = 4096  # fingerprints under one key that a task compares with as many others at most


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle_words + 1)
    ends = list(accumulate([len(w) + 1 for w in words]))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b - 1], SEED) for a, b in zip([0] + ends, ends[last:])], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """64-bit SimHash of a text column's word shingles, ASCII letters lower-cased.

    A text with fewer words than a shingle is one shingle; a text without
    words, or a null one, has fingerprint zero.
    """
    def make():
        return lambda texts: pa.array([_fingerprint(t, shingle_words) for t in texts], type=pa.int64())
    return text_function("bigint", make)(text_bytes(text))


def deletion_masks(max_distance: int) -> list[tuple[int, int]]:
    """``(bit, mask)`` of every variant: the mask keeps a segment without that bit."""
    parts = max_distance // 2 + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            masks.append((bit, mask - (1 << 64) if mask >> 63 else mask))
    return masks


def _close_pairs(keys: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close values under equal sorted keys: each value to the least it is connected to."""
    root = np.arange(len(keys))
    left, step = np.arange(len(keys)), 1
    while True:
        left = left[left + step < len(keys)]
        left = left[(keys[left] == keys[left + step]).all(axis=1)]
        if not len(left):
            break
        a = left[np.bitwise_count((values[left] ^ values[left + step]).view(np.uint64)) <= max_distance]
        a = a[root[a] != root[a + step]]
        b = a + step
        while len(a):
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
        step += 1
    linked = np.flatnonzero(root != np.arange(len(keys)))
    return values[linked], values[root[linked]]


def _linker(max_distance: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros((0, 3), dtype=np.int64), np.zeros(0, dtype=np.int64)

        def links(a, b):
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        for batch in batches:
            columns = [np.asarray(c) for c in batch.columns]
            keys = np.concatenate([keys, np.stack(columns[:3], axis=1)])
            values = np.concatenate([values, columns[3]])
            # The last key may go on in the next batch.
            whole = len(keys) - int((keys == keys[-1]).all(axis=1)[::-1].argmin()) if (keys != keys[-1]).any() else 0
            if whole:
                yield links(*_close_pairs(keys[:whole], values[:whole], max_distance))
                keys, values = keys[whole:], values[whole:]
        yield links(*_close_pairs(keys, values, max_distance))
    return link


def _in_blocks(keyed: DataFrame, block: int) -> DataFrame:
    """``keyed`` with ``pair``, the two blocks of a key that are compared together.

    A key with up to ``block`` fingerprints is one block. In a larger one every
    block meets every other, each pair of blocks in a group of its own.
    """
    large = (keyed.groupBy("bit", "rest").count().where(F.col("count") > block)
             .select(F.col("bit").alias("_bit"), F.col("rest").alias("_rest"), F.ceil(F.col("count") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return (keyed.join(large, (F.col("bit") == F.col("_bit")) & (F.col("rest") == F.col("_rest")), "left")
            .select("bit", "rest", F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair"), "fingerprint"))


def close_fingerprints(fingerprints: DataFrame, max_distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct values of ``fingerprint`` within ``max_distance`` bits.

    A dense group gets links to its smallest members instead of all its pairs.
    """
    variants = F.array(*[F.struct(F.lit(bit).cast("long").alias("bit"), F.lit(mask).cast("long").alias("mask"))
                         for bit, mask in deletion_masks(max_distance)])
    keyed = (fingerprints.select("fingerprint", F.explode(variants).alias("v"))
             .select("v.bit", F.col("fingerprint").bitwiseAND(F.col("v.mask")).alias("rest"), "fingerprint"))
    return (_in_blocks(keyed, block).repartition("bit", "rest", "pair").sortWithinPartitions("bit", "rest", "pair")
            .mapInArrow(_linker(max_distance), "a bigint, b bigint").distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that links lead to. Equal texts
    share a fingerprint, so only distinct fingerprints are compared. Rows
    without an id belong to groups too but never name one, unless a group has
    no id at all: then its ``component_id`` is null.
    """
    work_dir(documents.sparkSession)  # makes sure that a checkpoint folder is set
    marked = documents.select(documents[id_column].alias("doc_id"),
                              fingerprint(documents[text_column], shingle_words).alias("fingerprint")).checkpoint()
    least = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_fingerprints(least, max_distance))
    rooted = least.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_fingerprint"), "least", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(groups.withColumnRenamed("root", "_root"), F.col("root") == F.col("_root"))
    return (marked.join(named, F.col("fingerprint") == F.col("_fingerprint"))
            .select("doc_id", "fingerprint", "component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as hexadecimal text."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
