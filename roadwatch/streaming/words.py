"""Streaming word counts over a text-line stream.

Counts are kept in Spark's aggregation state and never expire.  After each
micro-batch the words whose totals changed are published (``update`` mode): as an
upsert into a counts table with one row per word, or as a changelog with one
folder per batch, replaced if the batch is delivered again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.operators.words import tokenize
from roadwatch.streaming.runner import run_each_batch
from roadwatch.streaming.tables import VersionedTable, upsert


def read_text_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the text files in a folder, and of those that arrive there later: value."""
    return spark.readStream.text(folder)


def stream_word_counts(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Running count per word; in update mode each batch yields the words it changed."""
    return tokenize(lines, text_col, keep=()).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """The current count of every word: word, cnt."""
    return VersionedTable(spark, path, "word string, cnt long", ("word",))


def publish_counts(counts: DataFrame, table: VersionedTable, checkpoint_path: str) -> None:
    """Run the counting stream to the end of its input, upserting changed counts after each batch."""
    run_each_batch(counts, lambda batch, batch_id: upsert(table, batch_id, batch), checkpoint_path, mode="update")


def publish_changes(counts: DataFrame, path: str, checkpoint_path: str) -> None:
    """Run the counting stream to the end of its input, writing the changed counts of each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    run_each_batch(counts, write, checkpoint_path, mode="update")


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """The published changelog: batch_id, word, cnt."""
    return spark.read.parquet(path).select("batch_id", "word", "cnt")
