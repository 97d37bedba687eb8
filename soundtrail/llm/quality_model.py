"""Quality classifier: logistic regression over hashed word n-grams.

Words and word pairs hash into a fixed number of weights. Training visits a
bounded sample of labelled texts one by one with follow-the-regularised-leader
updates, which keep rarely useful weights at exactly zero. A score is one
sparse dot product, so scoring is a single pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents, text_bytes, text_function
from soundtrail.runtime import table_path


@dataclass(frozen=True)
class Training:
    """Settings of the classifier.

    ``sample``: most labelled texts that training reads; the sample is chosen
    by a hash of the document id. ``bits``: the model has ``2 ** bits`` weights.
    """

    sample: int = 8000
    bits: int = 18
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.002
    l2: float = 0.01


def ngram_slots(texts: list[bytes], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Weight slots of every word and word pair, text after text, and the number of slots of each text."""
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    hashes = np.array([crc32(w) for ws in words for w in ws], dtype=np.uint64)
    shift = np.uint64(64 - bits)
    single = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> shift
    # Each word pairs with the word before it; a text's first word with the start of the text.
    before = np.concatenate([np.zeros(1, np.uint64), hashes[:-1]]) if len(hashes) else hashes
    before[(np.cumsum(counts) - counts)[counts > 0]] = 0
    pair = (before * np.uint64(0xC2B2AE3D27D4EB4F) ^ hashes * np.uint64(0x165667B19E3779F9)) \
        * np.uint64(0x9E3779B97F4A7C15) >> shift
    pair[before == hashes] = 0  # a word said twice is the same pair whatever the word
    return np.stack([single, pair], axis=1).reshape(-1).astype(np.int64), counts * 2


def train(examples: list[tuple[int, np.ndarray, np.ndarray]], settings: Training) -> np.ndarray:
    """Weights (bias last) after follow-the-regularised-leader updates over ``(label, slots, values)``."""
    size = (1 << settings.bits) + 1
    z, n, = np.zeros(size), np.zeros(size)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    order = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in order.permutation(len(examples)):
            label, slots, values = examples[i]
            w = weights(slots)
            error = 1 / (1 + np.exp(-np.clip(w @ values, -30, 30))) - label
            gradient = error * values
            root = np.sqrt(n[slots] + gradient ** 2)
            z[slots] += gradient - (root - np.sqrt(n[slots])) / settings.alpha * w
            n[slots] += gradient ** 2
    return weights(np.arange(size)).astype(np.float32)


def _trainer(settings: Training):
    bias = 1 << settings.bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            for key, label, text in zip(*(c.to_pylist() for c in batch.columns)):
                slots, counts = np.unique(ngram_slots([text], settings.bits)[0], return_counts=True)
                values = counts / np.sqrt(max(1, counts.sum()))
                examples.append((key, label, np.append(slots, bias).astype(np.int32),
                                 np.append(values, 1.0).astype(np.float32)))
        examples.sort(key=lambda e: e[0])
        yield pa.RecordBatch.from_pydict({"weights": [train([e[1:] for e in examples], settings).tobytes()]})
    return run


def fit_quality_model(documents: DataFrame, labels: DataFrame, settings: Training = Training(),
                      id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality") -> np.ndarray:
    """Train on the labelled texts and return the model's weights.

    Labels that are neither 0 nor 1 and labels without a document are left
    out. Without any example every text scores one half.
    """
    chosen = (labels.select(labels[id_column].alias("_id"), labels[label_column].alias("_label"))
              .where(F.col("_label").isin(0, 1) & F.col("_id").isNotNull())
              .withColumn("_order", F.xxhash64("_id"))
              .orderBy("_order", "_id", "_label").limit(settings.sample))
    # At most `sample` rows of three numbers, so every task can hold them.
    texts = documents.select(documents[id_column].alias("_doc"), text_bytes(documents[text_column]).alias("_text"))
    examples = (texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id"))
                .select("_order", F.col("_label").cast("int"), "_text"))
    model = examples.repartition(1).mapInArrow(_trainer(settings), "weights binary").collect()
    return np.frombuffer(model[0].weights, dtype=np.float32) if model else train([], settings)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Score between 0 and 1 for a text column: higher means label 1 is likelier.

    An empty or null text scores by the model's bias alone.
    """
    bits = (len(weights) - 1).bit_length() - 1

    def make():
        def score(texts: list[bytes]) -> pa.Array:
            slots, counts = ngram_slots(texts, bits)
            ends = np.cumsum(counts)
            sums = np.concatenate([[0.0], np.cumsum(weights[slots], dtype=np.float64)])
            dots = (sums[ends] - sums[ends - counts]) / np.sqrt(np.maximum(counts, 1))
            return pa.array(1 / (1 + np.exp(-np.clip(dots + weights[-1], -30, 30))), type=pa.float64())
        return score
    return text_function("double", make)(text_bytes(text))


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents kept out of training: one fold by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(spark: SparkSession, tables_dir: str, threshold: float = 0.3,
                    settings: Training = Training()) -> DataFrame:
    """Score every document with a model trained on the labels outside the held-out fold."""
    documents = read_documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    weights = fit_quality_model(documents, labels.where(~held_out(F.col("doc_id"))), settings)
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
