"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cut the same bytes. Wherever a token of each ends at the same
byte, a group of tokens that stand for each other ends too. Most groups have one
token of each, so the two lists of ends run along a diagonal: from a common end,
ever longer stretches are compared at the current shift between the lists, and a
run of one-to-one groups is passed in a few steps. Only where the ends differ are
they walked one by one, up to the next common end and a new shift.

Of two tokens that end together the shorter is a suffix of the longer. So there
are no more linked pairs than suffixes in the two vocabularies, however large the
corpus: their counts always fit in memory.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents, slices, text_bytes
from soundtrail.runtime import new_run_dir

# How byte-level tokenizers cut a text into words before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_SPACE = re.compile(r"\s{10000}")  # the faster library can't match white space of a million characters
PART_TOKENS = 1 << 19

# Lists of 32-bit integers travel and are stored as bytes; see unpack().
ALIGNED_SCHEMA = "doc_id bigint, a binary, b binary, a_sizes binary, b_sizes binary"
REPORT_SCHEMA = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                 "count_sum bigint, groups_sha256 string")


def _byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte: printable ones stand for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """Encodes texts with a byte-level tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's other cores belong to other tasks
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._slow = Tokenizer.from_str(tokenizer_json)
        self._slow.encode_special_tokens = True
        letters, special = _byte_letters(), {t["id"] for t in json.loads(tokenizer_json)["added_tokens"]}
        vocabulary = {i: t for t, i in self._slow.get_vocab().items()}
        self.a_bytes = [vocabulary[i].encode() if i in special else bytes(letters[c] for c in vocabulary[i])
                        for i in range(len(vocabulary))]
        # Ids follow the order of the merges, so they serve as ranks.
        ranks = {t: i for i, t in enumerate(self.a_bytes) if i not in special}
        self._fast = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self._pieces = SentencePieceProcessor(model_proto=piece_model)
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in ((i, self._pieces.id_to_piece(i)) for i in range(self._pieces.get_piece_size()))]
        self._a_lengths, self._b_lengths = (np.array([len(t) for t in v]) for v in (self.a_bytes, self.b_bytes))

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text in both; none if it is empty or either doesn't give its bytes back."""
        spaced, none = " " + text, np.zeros(0, np.int32)
        if not text:
            return none, none
        a = np.asarray(self._slow.encode(spaced, add_special_tokens=False).ids if LONG_SPACE.search(text)
                       else self._fast.encode_to_numpy(spaced, disallowed_special=()), np.int32)
        b = self._pieces.encode(text, num_threads=1)
        whole = spaced.encode()
        if b"".join(map(self.b_bytes.__getitem__, b)) != whole:
            return none, none
        # Byte-level tokens are stretches of the text itself: they are whole if their lengths add up.
        return (a, np.array(b, np.int32)) if self._a_lengths[a].sum() == len(whole) else (none, none)

    def align(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text in both, and how many of each make up every group."""
        a, b = self.encode(text)
        return a, b, *group_sizes(np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b]))


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ends of ``a`` and of ``b`` up to each common end; both rise and stop at the same end."""
    one = np.ones(1, "<i4").tobytes()
    packed_a, packed_b = np.asarray(a, "<i8").tobytes(), np.asarray(b, "<i8").tobytes()
    ends_a, ends_b = memoryview(packed_a).cast("q"), memoryview(packed_b).cast("q")
    i, j, count, parts_a, parts_b = 0, 0, len(ends_a), [], []
    while i < count:
        if ends_a[i] == ends_b[j]:
            # Double the stretch compared at this shift while it is equal, then halve it to find where that ends.
            x, y, step = 8 * i + 8, 8 * j + 8, 8
            while x < 8 * count and packed_a[x:x + step] == packed_b[y:y + step]:
                x, y, step = x + step, y + step, 2 * step
            while step > 8:
                step //= 2
                if packed_a[x:x + step] == packed_b[y:y + step]:
                    x, y = x + step, y + step
            passed = min(x // 8, count) - i
            parts_a.append(one * passed)
            parts_b.append(parts_a[-1])
            i, j = i + passed, j + passed
        else:
            first_a, first_b, end_a, end_b = i, j, ends_a[i], ends_b[j]
            while end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a = ends_a[i]
                else:
                    j += 1
                    end_b = ends_b[j]
            i, j = i + 1, j + 1
            parts_a.append((i - first_a).to_bytes(4, "little"))
            parts_b.append((j - first_b).to_bytes(4, "little"))
    return np.frombuffer(b"".join(parts_a), "<i4"), np.frombuffer(b"".join(parts_b), "<i4")


@lru_cache(1)
def _pair(tokenizer_json: str, piece_model: bytes) -> TokenizerPair:
    return TokenizerPair(tokenizer_json, piece_model)


def unpack(packed: bytes) -> np.ndarray:
    """The integers of a column of :func:`aligned_tokens`."""
    return np.frombuffer(packed, "<i4")


def aligned_tokens(documents: DataFrame, tokenizer_json: str, piece_model: bytes, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Ids of every text in both tokenizers (``a``, ``b``) and the sizes of its groups (``a_sizes``, ``b_sizes``).

    All four are packed integers. A text that is null or empty, or whose bytes a tokenizer does not give back, has
    none. Every row counts, also those with equal ids or without one; texts of any
    length are aligned whole.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*shared.value)
        for batch in batches:
            for start, end in slices([len(t.as_buffer()) for t in batch["text"]]):
                part = batch.slice(start, end - start)
                found = [pair.align(t.as_py().decode("utf-8", "replace")) for t in part["text"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *[pa.array([v.tobytes() for v in column], pa.binary()) for column in zip(*found)]],
                                                 names=["doc_id", "a", "b", "a_sizes", "b_sizes"])
    return documents.select(documents[id_column].cast("long").alias("doc_id"),
                            text_bytes(documents[text_column]).alias("text")).mapInArrow(align, ALIGNED_SCHEMA)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the batches, about half a million tokens at once."""
    for batch in batches:
        for start, end in slices(compute.binary_length(batch["a"]).to_pylist(), 4 * PART_TOKENS):
            yield batch.slice(start, end - start)


def _flat(batch: pa.RecordBatch) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Integers of the packed columns of a batch, and where each row's begin and the last one's end."""
    values, starts = {}, {}
    for name in ("a", "b", "a_sizes", "b_sizes"):
        column = batch[name]
        _, ends, packed = column.buffers()
        ends = np.frombuffer(ends, "<i4")[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int32)
        values[name] = np.frombuffer(packed, np.uint8)[ends[0]:ends[-1]].view("<i4") if ends[-1] else np.zeros(0, "<i4")
        starts[name] = (ends - ends[0]) // 4
    return values, starts


def _links(values: dict[str, np.ndarray]) -> np.ndarray:
    """A number for each pair of tokens that end together: those that close a group."""
    a, b = (values[n][np.cumsum(values[n + "_sizes"], dtype=np.int64) - 1].astype(np.int64) for n in "ab")
    return a << 32 | b


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of tokens is linked in all texts: ``(a, b, count)``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _parts(batches):
            new, new_counts = np.unique(_links(_flat(batch)[0]), return_counts=True)
            merged, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
            pairs, total = merged, np.zeros(len(merged), np.int64)
            np.add.at(total, place, np.concatenate([counts, new_counts]))
            counts = total
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])
    return (aligned.select("a", "b", "a_sizes", "b_sizes").mapInArrow(count, "pair bigint, n bigint")
            .groupBy("pair").agg(F.sum("n").alias("count"))
            .select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(2 ** 32 - 1).cast("int").alias("b"), "count"))


def alignment_report(aligned: DataFrame) -> DataFrame:
    """For each text: tokens, groups, links, and how usual its links are in all texts.

    ``n_best`` links are the most frequent one of their token of B; ``count_sum``
    adds up how often each link occurs. ``groups_sha256`` is the checksum of the
    groups, written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.
    """
    counts = link_counts(aligned).toArrow()  # as many rows as the vocabularies have suffixes at most
    pairs = counts["a"].to_numpy().astype(np.int64) << 32 | counts["b"].to_numpy()
    order = np.argsort(pairs)
    pairs, times = pairs[order], counts["count"].to_numpy()[order]
    most = np.zeros(int((pairs & 2 ** 32 - 1).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 2 ** 32 - 1, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pairs, times, most[pairs & 2 ** 32 - 1] == times))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        written: list[str] = []  # each id before a comma, a bar and a semicolon
        for batch in _parts(batches):
            values, starts = _flat(batch)
            (a, b), (a_sizes, b_sizes) = (values["a"], values["b"]), (values["a_sizes"], values["b_sizes"])
            highest = int(max(a.max(initial=0), b.max(initial=0)))
            written.extend(f"{i}{mark}" for i in range(len(written) // 3, highest + 1) for mark in ",|;")
            a_ends, b_ends = np.cumsum(a_sizes, dtype=np.int64), np.cumsum(b_sizes, dtype=np.int64)
            tokens = np.empty(len(a) + len(b), np.int64)
            a_marked, b_marked = 3 * a.astype(np.int64), 3 * b.astype(np.int64)
            a_marked[a_ends - 1] += 1
            b_marked[b_ends - 1] += 2
            tokens[np.arange(len(a)) + np.repeat(b_ends - b_sizes, a_sizes)] = a_marked
            tokens[np.arange(len(b)) + np.repeat(a_ends, b_sizes)] = b_marked
            edges = (starts["a"] + starts["b"]).tolist()
            texts = ["".join(map(written.__getitem__, tokens[x:y].tolist()))[:-1] for x, y in zip(edges, edges[1:])]
            place = np.searchsorted(pairs, _links(values))
            groups = np.diff(starts["a_sizes"])

            def total(of_links):
                sums = np.concatenate([[0], np.cumsum(of_links[place], dtype=np.int64)])
                return np.diff(sums[starts["a_sizes"]])
            columns = [np.diff(starts["a"]), np.diff(starts["b"]), groups, groups, total(best), total(times)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c.astype(np.int64)) for c in columns],
                 pa.array([sha256(t.encode()).hexdigest() if t else "" for t in texts], pa.string())],
                names=[field.split()[0] for field in REPORT_SCHEMA.split(", ")])
    return aligned.mapInArrow(report, REPORT_SCHEMA)


@contextmanager
def arrow_batches(spark: SparkSession, size: str) -> Iterator[None]:
    """Batches of at most ``size`` for Python while jobs run in this block: lists of tokens make long rows."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every document in a byte-level vocabulary and in a SentencePiece model."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        piece_model = file.read()
    path = new_run_dir(spark, "aligned-tokens")
    with arrow_batches(spark, "8m"):
        aligned_tokens(read_documents(spark, tables_dir), tokenizer_json, piece_model).write.option("compression", "zstd").parquet(f"{path}/tokens")
        # Read twice: for the counts and for the report.
        alignment_report(spark.read.parquet(f"{path}/tokens")).write.parquet(f"{path}/report")
    return spark.read.parquet(f"{path}/report")
