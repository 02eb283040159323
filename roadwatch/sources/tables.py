"""Readers for the stored tables of a data folder.

Each table is one Parquet dataset named ``<table>.parquet`` below the folder.
The readers only name the table; column pruning and filters are left to
Catalyst so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

POSITION_REPORTS = "position_reports"
FEED_LINES = "feed_lines"
TEXT_LINES = "text_lines"
DOCUMENTS = "documents"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed position reports: time_s, vid, spd, xway, lane, dir, seg, pos, recv_ts."""
    return read_table(spark, tables_dir, POSITION_REPORTS)


def read_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw landed feed lines: file, line_no, line."""
    return read_table(spark, tables_dir, FEED_LINES)


def read_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of all text files below a folder, in the layout of the feed lines table.

    Lines end at a line feed only.  Large files are read by several tasks, so
    ``line_no`` is null.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.lit(None).cast("int").alias("line_no"),
                        F.col("value").alias("line"))


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator text lines: line_id, source, recv_ts, value."""
    return read_table(spark, tables_dir, TEXT_LINES)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document corpus: doc_id, text, lang, source, n_chars."""
    return read_table(spark, tables_dir, DOCUMENTS)
