"""Word counts and term totals over text columns and text files.

``word_count`` explodes tokens inside the JVM and counts them with a partial
(map-side) aggregation, so frequent words such as "the" are combined before
the shuffle.  ``term_total`` filters on the grouping key, which Catalyst
pushes below the aggregation: only matching tokens are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.functions.tokens import tokens
from martlens.sources.tables import read_table


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """One row per distinct token of ``text_col``: ``word``, ``n`` occurrences.
    Null texts have no tokens; repeated rows count again."""
    return (df.select(F.explode(tokens(text_col)).alias("word"))
            .groupBy("word")
            .agg(F.count(F.lit(1)).alias("n")))


def term_total(counts: DataFrame, term: str) -> DataFrame:
    """Exactly one row, ``total``: the sum of ``n`` over words that contain
    ``term`` as a literal substring, both lower-cased; 0 when none matches."""
    match = F.lower(F.col("word")).contains(F.lower(F.lit(term)))
    return counts.where(match).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"))


def write_counts(counts: DataFrame, folder: str) -> None:
    """Store counts as UTF-8 text lines ``word<TAB>n`` in a new folder.
    Tokens never hold a tab, so a line splits back unambiguously, commas and
    quotes included."""
    (counts.select(F.concat_ws("\t", "word", F.col("n").cast("string")).alias("value"))
     .write.mode("errorifexists").text(folder))


def read_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file of a counts folder back as ``word, n``."""
    lines = spark.read.text(f"{folder.rstrip('/')}/*")
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts.getItem(0).alias("word"), parts.getItem(1).cast("bigint").alias("n"))


def term_total_file_job(spark: SparkSession, text_path: str, counts_folder: str,
                        result_path: str, term: str = "the") -> DataFrame:
    """The whole text job: count the words of text files (read as lines), store
    the counts as tab-separated text in the new folder ``counts_folder``, read
    them back by glob, and write the term total as one line of text at
    ``result_path``, replacing the result a previous run left there.  Returns
    the total read back from the result."""
    counts = word_count(spark.read.text(text_path), "value")
    write_counts(counts, counts_folder)
    total = term_total(read_counts(spark, counts_folder), term)
    (total.select(F.col("total").cast("string").alias("value"))
     .coalesce(1).write.mode("overwrite").text(result_path))
    return spark.read.text(result_path).select(F.col("value").cast("bigint").alias("total"))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over every document text."""
    return word_count(read_table(spark, data_dir, "documents"), "text")


def term_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of tokens containing "the", ignoring case, over all documents."""
    return term_total(word_count_job(spark, data_dir), "the")


def review_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over customer review messages."""
    return word_count(read_table(spark, data_dir, "order_reviews"), "review_comment_message")
