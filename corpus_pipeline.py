"""Prepare a document table for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents that the stage before it kept, and the folder of tables; its result
is written as Parquet and read back as the next stage's documents. All stages
but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.decontamination import benchmark_blocks, benchmark_hits
from soundtrail.llm.pieces import encoded_documents, read_model
from soundtrail.llm.quality_model import fit_quality_model, held_out, quality_score
from soundtrail.llm.secrets import labelled_findings, train_forest, with_secrets
from soundtrail.llm.simhash import near_duplicate_groups
from soundtrail.llm.texts import read_documents
from soundtrail.runtime import new_run_dir, table_path

LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier scores below ``LEAST_QUALITY``."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    weights = fit_quality_model(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.where(quality_score(F.col("text"), weights) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows with equal ids are one document. Rows without an id stay.
    """
    groups = near_duplicate_groups(documents, shingle_words=4, max_distance=4)
    kept = groups.where("doc_id is null or doc_id = component_id").select(F.col("doc_id").alias("_kept")).distinct()
    return documents.join(kept, documents["doc_id"].eqNullSafe(kept["_kept"]), "left_semi")


def drop_contaminated(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    blocks = benchmark_blocks(spark.read.parquet(table_path(tables_dir, "benchmark")))
    return documents.where(benchmark_hits(F.col("text"), blocks, spark)["n_hit"] == 0)


def redact_secrets(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every credential in the texts by ``[secret]`` and recount the characters."""
    redacted = with_secrets(documents, train_forest(labelled_findings(spark)), secrets_column="__secrets",
                            redacted_column="text")
    changed = F.size("__secrets") > 0
    return redacted.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).drop(
        "__secrets")


def encode_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts into the pieces of a SentencePiece model and check that they decode."""
    return encoded_documents(documents, read_model())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("pieces", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` table of ``tables_dir`` through all stages."""
    folder = new_run_dir(spark, "corpus")
    documents = read_documents(spark, tables_dir)
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, documents, tables_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
