"""SentencePiece encoding and decoding of whole texts.

A text splits into marked words: the mark ``▁`` stands for a space, and no
piece has a mark after another character. The distinct new words of a batch
are sorted, which makes them the leaves of a trie in depth-first order. A
forward pass keeps, for every prefix of the word at hand, the last piece of the
prefix's best segmentation; the next word starts from the prefix it shares.

For a byte-pair model the best segmentation is the one that its merges build.
It is the only one in which every two neighbouring pieces stay apart when
merged on their own, so the forward pass needs nothing but neighbours.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents, slices, text_bytes, text_function

MARK = "▁"
CACHED_WORDS = 1 << 18
CACHED_PAIRS = 1 << 17
# Bytes of text that a worker encodes at once, and piece ids that it decodes at once.
SLICE_TEXT, SLICE_IDS = 1 << 19, 1 << 19
_UNITS = re.compile(" +[^ \n]*|[^ \n]+|\n")


def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


class PieceEncoder:
    """Encodes marked words with the vocabulary and merge order of a byte-pair model."""

    def __init__(self, model: bytes):
        processor = _processor(model)
        size = processor.get_piece_size()
        special = {i for i in range(size) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.ids = {processor.id_to_piece(i): i for i in range(size) if i not in special}
        self.scores = {p: processor.get_score(i) for p, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._apart: dict[tuple[str, str], bool] = {}
        self._same = {p: p for p in self.ids}  # one string for all pairs that a piece is in
        self._words: dict[str, bytes] = {}
        self._merges: dict[str, list[tuple[float, str, str]] | None] = {}

    def for_a_task(self) -> PieceEncoder:
        """An encoder that shares what this one knows of pieces; its words are freed with it."""
        encoder = copy(self)
        encoder._words = {}
        return encoder

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            options = [(self.scores.get(a + b), -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            options = [o for o in options if o[0] is not None]
            if not options:
                break
            at = -max(options)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stay_apart(self, before: str, piece: str) -> bool:
        key = before, piece
        apart = self._apart.get(key)
        if apart is None:
            if len(self._apart) >= CACHED_PAIRS:
                self._apart.clear()
            apart = self._merge_apart(before, piece)
            self._apart[self._same.setdefault(before, before), self._same.setdefault(piece, piece)] = apart
        return apart

    def _merges_of(self, piece: str) -> list[tuple[float, str, str]] | None:
        """Score of each merge that builds a piece, and the first and last part before it; null if others come first."""
        if piece not in self._merges:
            parts, steps = list(piece), []
            while len(parts) > 1:
                scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores)
                if best == -np.inf:
                    break
                steps.append((best, parts[0], parts[-1]))
                at = scores.index(best)
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self._merges[piece] = steps + [(-np.inf, piece, piece)] if len(parts) == 1 else None
        return self._merges[piece]

    def _merge_apart(self, before: str, piece: str) -> bool:
        """Whether merging both texts as one gives the two pieces: no merge across their border is ever the next."""
        left, right = self._merges_of(before) if before else [], self._merges_of(piece)
        if left is None or right is None:
            return False
        i = j = 0
        while i < len(left) and j < len(right):
            (score, _, last), (other, first, _) = left[i], right[j]
            across = self.scores.get(last + first)
            if across is not None and across > score and across >= other:
                return False
            if score >= other:
                i += 1
            else:
                j += 1
        return True

    def segment(self, words: list[str]) -> Iterator[list[str]]:
        """Pieces of each of the sorted ``words``."""
        ids, longest, known = self.ids, self.longest, self._apart.get
        last, previous = [""], ""  # last[i]: last piece of the segmentation of the first i characters
        for word in words:
            shared, most = 0, min(len(word), len(previous))
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            del last[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    if piece in ids or end - start == 1:
                        apart = known((last[start], piece))
                        if apart or apart is None and self._stay_apart(last[start], piece):
                            last.append(piece)
                            break
            previous, pieces, end = word, [], len(word)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield pieces[::-1]

    def _ids(self, pieces: list[str]) -> bytes:
        """Ids of pieces as 32-bit numbers; a piece that the model lacks has one for each of its bytes."""
        try:
            return array("i", map(self.ids.__getitem__, pieces)).tobytes()
        except KeyError:
            return array("i", [i for p in pieces for i in (
                [self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode("utf-8", "replace")])]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, as the model's own library returns them."""
        # Spaces turn into marks in new words only: with a mark, a string takes twice the room.
        units = [_UNITS.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
        new = {u for us in units for u in us if u not in self._words}
        if len(self._words) + len(new) > CACHED_WORDS:
            self._words.clear()
            new = {u for us in units for u in us}
        new = sorted(new)
        for unit, pieces in zip(new, self.segment([u.replace(" ", MARK) for u in new])):
            self._words[unit] = self._ids(pieces)
        return [np.frombuffer(b"".join(map(self._words.__getitem__, us)), dtype=np.int32) for us in units]


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a worker, which keeps the pairs of pieces that it has met from task to task."""
    return PieceEncoder(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """Array of piece ids of a text column. A null or empty text has none."""
    def make():
        encoder = _encoder(model).for_a_task()

        def encode(texts: list[bytes]) -> pa.Array:
            ids = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        return encode
    return text_function("array<int>", make, SLICE_TEXT)(text_bytes(text))


def decode_pieces(ids: Column, model: bytes) -> Column:
    """Text of an array of piece ids; null for a null array.

    Decoding an encoded text returns it whole, but for a literal ``▁``, which
    comes back as a space.
    """
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _processor(model)
        table = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else b"" if processor.is_control(i)
                 else p.replace(MARK, " ").encode()
                 for i, p in ((i, processor.id_to_piece(i)) for i in range(processor.get_piece_size()))]
        for batch in batches:
            for a, b in slices(compute.list_value_length(batch).fill_null(0).to_pylist(), SLICE_IDS):
                texts = (b"".join(map(table.__getitem__, i.values.to_numpy().tolist())) if i.is_valid else None
                         for i in batch.slice(a, b - a))
                yield pa.array([None if t is None else t[t.startswith(b" "):].decode("utf-8", "replace") for t in texts],
                               type=pa.string())
    return decode(ids)


def read_model(model_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """Bytes of a model file in ``model_dir``, by default the folder in TOKENIZER_DIR."""
    with open(os.path.join(model_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encoded_documents(documents: DataFrame, model: bytes, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Id, piece ids and their number for every row, and whether decoding gives the text back."""
    encoded = documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"),
                               encode_pieces(documents[text_column], model).alias("pieces"))
    plain = F.translate(F.coalesce("text", F.lit("")), MARK, " ")
    return encoded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                          (decode_pieces(F.col("pieces"), model) == plain).alias("restored"))


def document_pieces(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Encode every document into pieces and check that they decode to its text."""
    return encoded_documents(read_documents(spark, tables_dir), read_model(model_dir))
