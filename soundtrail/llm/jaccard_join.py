"""Exact Jaccard join of texts by their word shingles.

One minus the Jaccard similarity of two sets is a metric, so distances to a few
pivots tell which sets can be close at all. Most texts are at distance one from each
other, though, where the triangle inequality separates nothing. The first regions
therefore form around documents: the shingles of a set are dealt to one part more than
the number in which it may differ from a close one, so two close sets have an equal
part, and they meet in the region of the smallest document with that part.

A region chooses pivots among its sets. Each set belongs to its nearest pivot, and
also to every other one whose distance is greater by no more than twice the
greatest distance of a link; so of any two close sets one finds the other at home.
The parts are joined in the same way, until their sets are linked to each other or
compared with all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from soundtrail.llm.components import connected_components
from soundtrail.llm.texts import read_documents, slices, text_bytes
from soundtrail.runtime import new_run_dir

PIVOTS = 8
BAND = 1.5  # greatest size in a band of sizes over the least
BLOCK_SHINGLES = 2_000_000  # shingles of a region that a task compares with as many others at most
HANDLED_BYTES = 16 << 20  # texts handled at once


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, ASCII letters lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    found = text.lower().split()
    if len(found) < words:
        return np.array([xxh64_intdigest(b" ".join(found))] if found else [], dtype=np.uint64)
    hashes, count = np.array(list(map(xxh64_intdigest, found)), dtype=np.uint64), len(found) - words + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(words):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for start, end in slices([len(t.as_buffer()) for t in batch["text"]], HANDLED_BYTES):
            part = batch.slice(start, end - start)
            yield part, [shingle_set(t, words) for t in part["text"].to_pylist()]


def part_keys(shingles: np.ndarray, share: int) -> np.ndarray:
    """Hashes of the parts of a set, one of which it has in common with every close set.

    The number of parts depends on the band of sizes. A set that may be close to
    larger ones of the next band has keys for that band too.
    """
    size, growth, keys = len(shingles), max(BAND, 100 / share), []
    band = int(np.log(size) / np.log(growth)) if size else 0
    for low in (band - 1, band, band + 1):  # the logarithm may be off by one at an edge
        least, most = (int(np.ceil(growth ** edge)) for edge in (low, low + 1))
        if size and share * least <= 100 * size and size < most:
            parts = 2 * (most - 1) * (100 - share) // (100 + share) + 1
            part = shingles % np.uint64(parts)
            sums = np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(most)
            np.add.at(sums, part, shingles)
            keys.append(sums)
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)


def _marked(texts: DataFrame, words: int, share: int) -> DataFrame:
    """For each text the size and a digest of its set, and the keys of its parts."""
    def mark(batches):
        for batch in batches:
            for start, end in slices([len(t.as_buffer()) for t in batch["text"]], HANDLED_BYTES):
                part = batch.slice(start, end - start)
                sets = [shingle_set(t, words) for t in part["text"].to_pylist()]
                keys = [part_keys(s, share) for s in sets]
                ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))],
                    names=["doc_id", "n_shingles", "shingles", "keys"])
    return texts.mapInArrow(mark, "doc_id bigint, n_shingles bigint, shingles binary, keys array<bigint>")


def close_sets(sets: list[np.ndarray], share: int) -> list[tuple[int, int]]:
    """Links that join all of the non-empty ``sets`` of which two have ``share`` percent of their union in common.

    Sets that other links already join get none of their own.
    """
    sizes, root, links = np.array([len(s) for s in sets]), np.arange(len(sets)), []
    bands = np.floor(np.log(sizes) / (1.001 * np.log(100 / share))) if share < 100 else sizes
    regions = [np.flatnonzero((bands == b) | (bands == b + 1)) for b in np.unique(bands)]
    universe, codes = np.unique(np.concatenate(sets), return_inverse=True)
    codes = np.split(codes, np.cumsum(sizes)[:-1])
    while regions:
        members = regions.pop()
        if len(members) < 2 or (root[members] == root[members[0]]).all():
            continue
        joined, starts = np.concatenate([codes[i] for i in members]), np.cumsum(sizes[members]) - sizes[members]
        pivots = np.unique(root[members], return_index=True)[1][:PIVOTS]  # places of members of different groups
        distances = []
        for pivot in members[pivots]:
            marks = np.zeros(len(universe), bool)
            marks[codes[pivot]] = True
            common = np.add.reduceat(marks[joined], starts, dtype=np.int64)
            union = sizes[members] + sizes[pivot] - common
            for other in members[100 * common >= share * union]:
                if root[other] != root[pivot]:
                    links.append((int(pivot), int(other)))
                    low, high = sorted((root[other], root[pivot]))
                    root[root == high] = low
            distances.append(np.delete(1 - common / union, pivots))
        rest, nearest = np.delete(members, pivots), np.min(distances, axis=0)
        parts = [rest[d <= nearest + 2 * (1 - share / 100) + 1e-9] for d in distances]
        regions += parts if sum(map(len, parts)) < 1.5 * len(rest) else [rest]
    return links


def _regions(keyed: DataFrame) -> DataFrame:
    """``(region, node)``: the sets of ``keyed(node, key)`` that share a key, and the smallest node with it."""
    same = Window.partitionBy("key")
    return (keyed.select("node", F.min("node").over(same).alias("region"), F.max("node").over(same).alias("last"))
            .where("region < last").select("region", "node").distinct())


def _in_blocks(members: DataFrame, block: int) -> DataFrame:
    """``members`` by region and ``pair``, the two blocks of a region that are compared together.

    A region of up to ``block`` shingles is one block. In a larger one every block
    meets every other, each pair of blocks in a group of its own.
    """
    large = (members.groupBy("region").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > block)
             .select(F.col("region").alias("_region"), F.ceil(F.col("n") / block).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.least(own, other) * F.col("blocks") + F.greatest(own, other))
    return (members.join(large, F.col("region") == F.col("_region"), "left")
            .select(F.explode(F.coalesce(pairs, F.array(F.lit(0).cast("long")))).alias("pair"), *members.columns))


def _links(blocks: DataFrame, texts: DataFrame, words: int, share: int) -> DataFrame:
    """Links ``(a, b)`` that join all close sets of each region, whose members come in ``blocks``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for _, group in groupby(rows, key=lambda row: row[:2]):
            nodes, sets = [], []
            for _, _, node, digest, text in group:
                shingles = shingle_set(text, words)
                if xxh3_128_digest(shingles.tobytes()) == digest:  # else another text with the same id
                    nodes.append(node)
                    sets.append(shingles)
            found = close_sets(sets, share) if len(sets) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([nodes[pair[i]] for pair in found], pa.int64()) for i in (0, 1)],
                                                 names=["a", "b"])
    rows = blocks.join(texts, F.col("node") == F.col("doc_id")).select("region", "pair", "node", "shingles", "text")
    return (rows.repartition("region", "pair").sortWithinPartitions("region", "pair")
            .mapInArrow(link, "a bigint, b bigint"))


def jaccard_classes(documents: DataFrame, words: int = 3, share: int = 90, id_column: str = "doc_id",
                    text_column: str = "text", block: int = BLOCK_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents``.

    Two texts are linked when ``share`` percent of the shingles that either has are
    in both; ``component_id`` is the smallest id that links lead to. Texts without
    words, or null ones, are linked with nothing. Rows without an id have a class
    of null and link no others; texts of equal ids may share a class.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "jaccard")
    texts = documents.select(documents[id_column].cast("long").alias("doc_id"), text_bytes(documents[text_column]).alias("text"))
    _marked(texts, words, share).write.parquet(f"{folder}/marked")
    marked = spark.read.parquet(f"{folder}/marked")
    (marked.where("doc_id is not null and n_shingles > 0").groupBy("shingles", "n_shingles")
     .agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    keyed = (marked.select(F.col("doc_id").alias("node"), "shingles", "keys").join(nodes, ["node", "shingles"], "left_semi")
             .select("node", F.explode("keys").alias("key")))
    # Read back as tables, few members have a known size, and Spark can do without shuffling all texts.
    _regions(keyed).write.parquet(f"{folder}/members")
    _in_blocks(spark.read.parquet(f"{folder}/members").join(nodes, "node"), block).write.parquet(f"{folder}/blocks")
    links = _links(spark.read.parquet(f"{folder}/blocks"), texts, words, share)
    roots = connected_components(links).select(F.col("node").alias("_node"), "root")
    classes = (nodes.join(roots, F.col("node") == F.col("_node"), "left")
               .select(F.col("shingles").alias("_shingles"), F.coalesce("root", "node").alias("class")))
    return (marked.select("doc_id", "n_shingles", "shingles").join(classes, F.col("shingles") == F.col("_shingles"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id")).alias("component_id")))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share nine tenths of their three-word shingles."""
    return jaccard_classes(read_documents(spark, tables_dir))
