"""Jobs that apply the corpus operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm import (filter_audit, language_id, likelihood, near_texts, near_vectors, packing,
                          personal_data, piece_codec, quality, repeats, resampling,
                          secret_scan, top_k)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(id_col: str, folds: int):
    """A row's fold: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def quality_job(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document. Fold 0 of 5 is held out of the training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    model = quality.fit(_table(spark, data_dir, "labels").where(~held_out), docs)
    scored = quality.score_quality(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score",
                         F.when(F.col("score") >= threshold, 1).otherwise(0).alias("predicted"))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. Fold 2 of 4 is held out of the training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 4) == 2
    net = language_id.fit(docs.where(~held_out))
    scored = language_id.predict_language(docs.select("doc_id", "text", held_out.alias("held_out")), net)
    return scored.select("doc_id", "held_out", "lang_pred", "score")


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return secret_scan.scan_secrets(docs).drop("text")


def piece_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_codec.round_trip(docs).drop("text")


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def likelihood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits the corpus, by a network trained on all of it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return likelihood.score_likelihood(docs, likelihood.train(docs)).drop("text")


def top_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where("vec_id % 20 = 0"))


def near_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors of equal label."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def near_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents."""
    return near_texts.near_texts(_table(spark, data_dir, "documents"))


def repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier leaves of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.repeat_report(docs).drop("text")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return personal_data.scan_personal_data(docs, personal_data.fit(docs)).drop("text")


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from the documents of each language, in every order."""
    return filter_audit.audit_text_filters(_table(spark, data_dir, "documents"),
                                           _table(spark, data_dir, "labels"))


def resampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how close their words are to the benchmark texts."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
