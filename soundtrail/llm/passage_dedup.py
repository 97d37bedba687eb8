"""Remove long word sequences that an earlier document has too.

Consecutive windows that share a minimiser travel as one packed string to the
minimiser's bucket. There, sorting by word numbers, then by pairs of what was
sorted before, brings equal windows together without hashing.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.repeats import Units, Windows, without_repeats
from soundtrail.llm.texts import read_documents


def split_words(texts: list[bytes]) -> Units:
    """Every run without ASCII white space is a unit."""
    words = [t.split() for t in texts]
    every = [w for ws in words for w in ws]
    return Units(b" ".join(every) + b" ", np.cumsum([0] + [len(w) + 1 for w in every]), 1,
                 np.array([crc32(w) for w in every], dtype=np.uint64), np.cumsum([0] + [len(w) for w in words]))


def equal_sequences(words: list[bytes], length: int) -> np.ndarray:
    """A number for every word: equal where the next ``length`` words are equal."""
    numbers: dict[bytes, int] = {}
    ranks, have = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), 1
    while have < length:
        step = min(have, length - have)
        follow = np.full(len(ranks), -1, dtype=np.int64)
        follow[:max(0, len(ranks) - step)] = ranks[step:]
        ranks = np.unique(ranks * (len(ranks) + len(numbers) + 1) + follow + 1, return_inverse=True)[1]
        have += step
    return ranks


def word_windows(length: int = 50) -> Windows:
    """Windows of ``length`` words."""
    return Windows(length, rare=max(1, length // 4), common=max(1, min(3, length // 4)), glue=b" ", split=split_words,
                   equal_windows=lambda units, size: equal_sequences(units.joined.split(), size))


def _cut(text: bytes, units: Units, repeated: np.ndarray) -> dict:
    words = text.split()
    return {"n_words": len(words), "n_removed": int(repeated.sum()),
            "kept": b" ".join([w for w, gone in zip(words, repeated.tolist()) if not gone])}


def remove_repeated_passages(documents: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: the words of each text that remain, joined by single spaces.

    A word goes when a window of ``length`` words around it also starts in a
    document with a smaller id. Windows are judged on the texts as they come.
    """
    types = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])
    return without_repeats(documents, word_windows(length), _cut, "n_words bigint, n_removed bigint, kept binary", types,
                           id_column, text_column).withColumn("kept", F.col("kept").cast("string"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What 50-word windows of earlier documents leave of every document, as counts and a digest."""
    cut = remove_repeated_passages(read_documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
