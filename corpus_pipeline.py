"""Prepares a document table for language-model training.

Five stages run in order, each on all documents that the one before it kept: low quality
goes, one document of each group of near-duplicates stays, passages that occur earlier in
the corpus go, secrets are masked, and what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import near_texts, packing, quality, repeats, secret_scan
from martlens.session import new_work_dir

#: Documents that score lower are rejected.
QUALITY_THRESHOLD = 0.3


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    model = quality.fit(spark.read.parquet(f"{data_dir}/labels.parquet"), docs)
    scored = quality.score_quality(docs, model, score_col="_quality")
    return scored.where(F.col("_quality") >= QUALITY_THRESHOLD).drop("_quality")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return docs.join(near_texts.near_texts(docs).where("kept").select("doc_id"), "doc_id",
                     "left_semi").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the passages that occur earlier in the corpus."""
    return _sized(repeats.remove_repeats(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts with a mark in place of each secret."""
    return _sized(secret_scan.redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's pieces in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the folder's documents. Each result is written to the shared
    work folder and read again by the next stage."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
