"""Token files: texts as token ids, packed into the fewest bits the vocabulary needs.

A token folder is a Parquet table of blocks. A block holds the ids of
consecutive documents (by ascending id), each id in the same number of bits,
so the id at position ``i`` sits at bit ``i * width`` and any stretch unpacks
with a few NumPy operations. Blocks also hold where each document starts.
Spark writes and reads the files, so they can lie in any store it knows.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents, text_bytes
from soundtrail.runtime import new_run_dir

BLOCK_IDS = 1 << 16  # ids after which a block ends with the document at hand
WORD_END = "</w>"  # how the vocabulary writes the end of a word
CACHED_WORDS = 1 << 20  # about 200 MB

BLOCK_SCHEMA = ("shard int, block int, first bigint, width int, n_ids bigint, "
                "doc_ids array<bigint>, doc_starts array<bigint>, ids binary")


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """Ids as consecutive big-endian numbers of ``width`` bits (32 at most)."""
    wide = np.ascontiguousarray(ids, dtype=">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return wide[:, 4 - width // 8:].tobytes()
    return np.packbits(np.unpackbits(wide, axis=1)[:, 32 - width:]).tobytes()


def unpack_ids(packed: bytes, width: int, start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of what :func:`pack_ids` returned."""
    first, last = start * width, (start + count) * width
    part = np.frombuffer(packed, dtype=np.uint8)[first // 8:(last + 7) // 8]
    wide = np.zeros((count, 4), dtype=np.uint8)
    if width % 8 == 0:
        wide[:, 4 - width // 8:] = part.reshape(count, width // 8)
    else:
        bits = np.unpackbits(part)[first % 8:first % 8 + count * width].reshape(count, width)
        wide = np.packbits(np.pad(bits, ((0, 0), (32 - width, 0))), axis=1)
    return np.ascontiguousarray(wide).view(">u4").reshape(count).astype(np.uint32)


@lru_cache(1)
def word_encoder(tokenizer_json: str) -> Callable[[bytes], np.ndarray]:
    """Function from a text to its ids, for a tokenizer that lower-cases and whose tokens never cross white space.

    Such a tokenizer encodes a text as it encodes its words one after another.
    Each word is therefore encoded once and looked up afterwards, also by later
    tasks of the same Python process.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's other cores belong to other tasks
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[bytes, bytes] = {}
    vocabulary = tokenizer.get_vocab()
    closing = np.zeros(max(vocabulary.values()) + 1, bool)
    closing[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def encoded(words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encoded_letters(words: list[str]) -> list[bytes]:
        """Ids of words of letters only, encoded as one text: each ends with the only token that closes a word."""
        ids = np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(closing[ids]) + 1
        if len(ends) != len(words):
            return encoded(words)
        packed, edges = ids.tobytes(), [0, *(4 * ends).tolist()]
        return [packed[a:b] for a, b in zip(edges, edges[1:])]

    def encode(text: bytes) -> np.ndarray:
        # Lower case first makes for fewer words. It could change a letter with a combining accent (of lead byte CC),
        # and turn other text into a special token.
        words = (text if b"\xcc" in text or b"<|" in text else text.lower()).split()
        ids = list(map(known.get, words))
        if None in ids:
            if len(known) > CACHED_WORDS:
                known.clear()
            new = {w: w.decode("utf-8", "replace") for w, i in zip(words, ids) if i is None}
            letters = [w for w, text in new.items() if text.isalpha()]
            others = [w for w, text in new.items() if not text.isalpha()]
            found = dict(zip(letters, encoded_letters([new[w] for w in letters]))) if letters else {}
            found.update(zip(others, encoded([new[w] for w in others])))
            known.update(found)
            ids = [found[w] if i is None else i for w, i in zip(words, ids)]
        return np.frombuffer(b"".join(ids), dtype=np.uint32)
    return encode


def _packer(tokenizer, end_id: int, width: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = word_encoder(tokenizer.value), TaskContext.get().partitionId()
        block, first, held, size = 0, 0, [], 0

        def close():
            ids = np.concatenate([i for _, i in held])
            sizes = np.array([len(i) for _, i in held])
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()), "first": [first],
                "width": pa.array([width], pa.int32()), "n_ids": [len(ids)],
                "doc_ids": pa.array([[d for d, _ in held]], pa.list_(pa.int64())),
                "doc_starts": [(np.cumsum(sizes) - sizes).tolist()], "ids": [pack_ids(ids, width)]})
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                held.append((doc, np.append(encode(text.as_py()), np.uint32(end_id))))
                size += len(held[-1][1])
                if size >= BLOCK_IDS:
                    yield close()
                    block, first, held, size = block + 1, first + size, [], 0
        if held:
            yield close()
    return pack


def write_token_files(documents: DataFrame, path: str, tokenizer_json: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` and write all ids to ``path`` in ascending document order.

    Null texts count as empty, so they leave the end id alone. Documents
    without an id come first; rows with equal ids follow each other by text.
    """
    from tokenizers import Tokenizer

    width = bits_for(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer_json)
    ordered = (documents.select(documents[id_column].cast("long").alias("doc_id"),
                                text_bytes(documents[text_column]).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(_packer(shared, end_id, width), BLOCK_SCHEMA).write.parquet(path)


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, first, width, n_ids, docs, starts, packed = (batch[c][row].as_py() for c in (
                "shard", "first", "width", "n_ids", "doc_ids", "doc_starts", "ids"))
            ids = unpack_ids(packed, width, 0, n_ids).astype("<u4")
            ends = starts[1:] + [n_ids]
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard] * len(docs), pa.int32()), "doc_id": pa.array(docs, pa.int64()),
                "start": pa.array([first + s for s in starts], pa.int64()),
                "n_tokens": pa.array([e - s for s, e in zip(starts, ends)], pa.int64()),
                "ids_crc32": pa.array([crc32(ids[s:e]) for s, e in zip(starts, ends)], pa.int64())})


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Position, length and checksum of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before it. ``ids_crc32`` is the
    checksum of the document's ids as little-endian 32-bit numbers.
    """
    blocks = spark.read.parquet(path)
    # One row for each file; the running total over them is what turns positions in a file into positions in all.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    offsets = totals.select(F.col("shard").alias("_shard"), (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("_before"))
    documents = blocks.mapInArrow(_unpack_documents,
                                  "shard int, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return (documents.join(offsets, F.col("shard") == F.col("_shard"))
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))


def tokenised_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the documents as token files and index them from what the files hold."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, tables_dir), path, tokenizer_json)
    return read_token_index(spark, path)
