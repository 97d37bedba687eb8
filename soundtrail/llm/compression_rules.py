"""Quality rules over whole texts: word statistics and compression bands.

Repetitive text compresses far better than prose of the same length, and
encoded or random text far worse. Each text, and each of its fixed-size
chunks, must therefore have a Zstandard ratio inside a band that depends on
the length of what is compressed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession

from soundtrail.llm.texts import read_documents, text_bytes, text_function

WHITE_SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# (least length in bytes, least ratio, greatest ratio) of uncompressed to compressed size.
# Below 128 bytes the frame itself dominates the size, so no ratio is out of band there.
BANDS = (
    (0, 0.0, float("inf")),
    (128, 0.0, 2.6),
    (512, 1.15, 2.8),
    (1024, 1.25, 3.0),
    (4096, 1.4, 3.6),
    (16384, 1.5, 4.5),
    (65536, 1.5, 5.5),
)


@dataclass(frozen=True)
class Rules:
    """Limits of the quality rules.

    ``max_bad_share``: share of a text's bytes that may lie in chunks outside their band.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_bytes: int = 4096
    max_bad_share: float = 0.3
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = BANDS


SCHEMA = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "ratio double, bad_share double, base_failed boolean, kept boolean")
_FIELDS = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                     ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("ratio", pa.float64()),
                     ("bad_share", pa.float64()), ("base_failed", pa.bool_()), ("kept", pa.bool_())])


def repeated_words(words: list[bytes]) -> int:
    """Number of words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) > 1 << 20:  # keeps the product below within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(ids), dtype=bool)
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        repeated[starts + k] = True
    return int(repeated.sum())


def _in_band(size: int, ratio: float, bands) -> bool:
    low, high = next((low, high) for least, low, high in reversed(bands) if size >= least)
    return low <= ratio <= high


def _judge(text: bytes, rules: Rules, compress) -> tuple:
    words = text.split()  # splits at exactly the white space of WHITE_SPACE
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat = repeated_words(words)
    base_failed = len(words) < rules.min_words or 100 * n_repeat > rules.max_repeat_percent * len(words)
    ratio = len(text) / len(compress(text)) if text else 0.0
    bad = 0
    if len(text) > rules.chunk_bytes:
        for at in range(0, len(text), rules.chunk_bytes):
            chunk = text[at:at + rules.chunk_bytes]
            if not _in_band(len(chunk), len(chunk) / len(compress(chunk)), rules.bands):
                bad += len(chunk)
    bad_share = bad / len(text) if text else 0.0
    kept = not base_failed and _in_band(len(text), ratio, rules.bands) and bad_share <= rules.max_bad_share
    return (len(words), len(text.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)), n_repeat,
            ratio, bad_share, base_failed, kept)


def quality_rules(text: Column, rules: Rules = Rules()) -> Column:
    """Struct of rule statistics and verdict for a text column.

    Words are runs without ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line. A null text counts as empty: it
    has no words, so it fails the base rules and is not kept.
    """
    def make():
        compress = zstandard.ZstdCompressor(level=rules.level).compress

        def judge(texts: list[bytes]) -> pa.Array:
            columns = list(zip(*(_judge(t, rules, compress) for t in texts))) or [()] * len(_FIELDS)
            return pa.StructArray.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, _FIELDS)], fields=list(_FIELDS))
        return judge
    return text_function(SCHEMA, make)(text_bytes(text))


def judge_documents(documents: DataFrame, rules: Rules = Rules(), id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row for each row of ``documents``: its id and the fields of :func:`quality_rules`."""
    judged = documents.select(documents[id_column].alias("doc_id"),
                              quality_rules(documents[text_column], rules).alias("rules"))
    return judged.select("doc_id", "rules.*")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by word statistics and compression bands."""
    return judge_documents(read_documents(spark, tables_dir))
