"""Exact deduplication by sorting document contents.

Texts are compared after lower-casing A-Z.  Sampled splitters range-partition
the normalised texts, an external sort puts equal ones next to each other, and
a window compares each text in full with its sorted neighbours.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored
from roadwatch.sources.tables import read_documents

SAMPLE_FRACTION = 0.01
PREFIX_CHARS = 32


def normalised(text: str) -> F.Column:
    """The text with A-Z lower-cased; null counts as empty."""
    text = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays.  Null and empty texts are
    equal to each other.  Rows that repeat an id each get a row, and count in
    ``group_size``.  A null id sorts below every other; other columns are
    ignored.

    A text that makes up much of the input would overload one sorted range.
    Such texts are found in a sample, spread over several ranges, and their
    partial results merged; there are at most ``4 * partitions`` of them, which
    bounds the broadcasts.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    sample = texts.sample(SAMPLE_FRACTION, seed=7).select(F.xxhash64(normalised("text")).alias("text_hash"))
    frequent = (sample.groupBy("text_hash").count().where("count > 1").orderBy(F.desc("count")).limit(4 * ranges)
                .select("text_hash", F.lit(True).alias("frequent")))

    spread = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(ranges))).otherwise(F.lit(-1))
    keyed = (texts.select("doc_id", normalised("text").alias("text"))
             .withColumn("prefix", F.substring("text", 1, PREFIX_CHARS))
             .withColumn("text_hash", F.xxhash64("text"))
             .join(F.broadcast(frequent), "text_hash", "left")
             .withColumn("part", spread))
    equal = Window.partitionBy("prefix", "text_hash", "part", "text")
    runs = stored(
        keyed.repartitionByRange("prefix", "text_hash", "part")
        .withColumn("keep_id", F.max("doc_id").over(equal))
        .withColumn("group_size", F.count(F.lit(1)).over(equal))
        .select("doc_id", "keep_id", "group_size", "part", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")),
        "text-runs")

    merged = (runs.where("part >= 0").groupBy("text_sha256")
              .agg(F.max("doc_id").alias("merged_id"), F.count(F.lit(1)).alias("merged_size")))
    keep_id = F.coalesce("merged_id", "keep_id")
    return (runs.join(F.broadcast(merged), "text_sha256", "left")
            .select("doc_id", keep_id.alias("keep_id"), F.coalesce("merged_size", "group_size").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def deduplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_documents(spark, tables_dir))


EXACT_DUPLICATES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""
