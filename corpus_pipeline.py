"""From raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the documents that the stage before it left, as a table with
the columns of ``documents``, and the folder of tables for what else it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.decontamination import benchmark_matches
from roadwatch.llm.near_dedup import near_duplicates
from roadwatch.llm.quality_classifier import MIN_SCORE, learn_quality, score_quality
from roadwatch.llm.source_mix import repeat_to_mix
from roadwatch.llm.storage import discard, stored
from roadwatch.llm.token_counts import read_tokenizer
from roadwatch.llm.token_records import TOKENIZER_FILE, record_digests, write_token_records
from roadwatch.session import work_dir
from roadwatch.sources.tables import read_table


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` each, since ids can repeat or be null; written, so that the keys stay the same.

    These are copies of all texts, so they are packed more tightly than other tables.
    """
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents", compression="zstd")


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text the quality classifier accepts."""
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(f"score >= {MIN_SCORE}").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least id.

    Different texts that share an id are different documents.  Texts without
    words are in no group; of those that share an id one stays.
    """
    rows = with_row_keys(docs)
    groups = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "row_key")
    blank = F.col("n_shingles") == 0
    kept = (rows.select("row_key", "doc_id").join(groups, "row_key")
            .groupBy(F.when(~blank | F.col("doc_id").isNull(), F.col("component_id")), F.when(blank, F.col("doc_id")))
            .agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")))
    return rows.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = with_row_keys(docs)
    found = benchmark_matches(rows.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, tables_dir, "benchmark"))
    leaks = found.select(F.col("doc_id").alias("row_key")).distinct()
    return rows.join(leaks, "row_key", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it; those that share an id are taken each on its own."""
    rows = with_row_keys(docs).select(F.col("row_key").alias("doc_id"), "source", "text", F.struct(docs.columns).alias("document"))
    return repeat_to_mix(rows).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write token records; returns what they hold: doc_id, start, n_tokens, ids_crc32."""
    return record_digests(write_token_records(docs, read_tokenizer(TOKENIZER_FILE), work_dir(spark, "corpus-tokens")))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix),
    ("token records", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's rows are written before the next one reads them, and then deleted."""
    docs, written = read_table(spark, tables_dir, "documents"), []
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        discard(*written)
        written = [docs]
    return docs
