"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a sequence of equal blocks of words.  Block i goes to the source
whose share of the unit interval holds the fractional part of i times the
golden ratio, so every stretch of the mix has nearly the target proportions.
The k-th block of a source covers the k-th stretch of its documents, which are
laid end to end in a fixed shuffled order and repeated as often as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored
from roadwatch.llm.text import WORD_PATTERN
from roadwatch.sources.tables import read_documents

WEIGHTS = (5, 2, 1)
MAX_PASSES = 3
# Blocks are this long, or shorter where the mix would have fewer than LEAST_BLOCKS.
MAX_BLOCK_WORDS = 2048
LEAST_BLOCKS = 1 << 16
# A source with a smaller target than this many blocks gets its blocks directly.
BLOCKS_PER_SOURCE = 200
CHUNK_ROWS = 20_000
GOLDEN = 0.6180339887498949


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words to take from every source: source, source_size, target.

    Sources in code point order, null last, take the weights in turn and share
    the total size by weight.  A source stops at ``max_passes`` times its size
    and the rest share its excess by weight.  Sources fill up in the order of
    size over weight, so running sums along that order tell which ones stop.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0)))
             / F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_passes)
            .withColumn("level", level)
            .withColumn("full", F.col("cap") <= F.col("weight") * F.col("level"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size", "weight",
                    F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * F.col("level")).cast("double").alias("target")))


def running_sum(df: DataFrame, key: str, value: str, position: F.Column, rows: int) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the same key.

    ``position`` orders the rows of a key and lies in [0, 1).  It is cut into
    chunks of about ``CHUNK_ROWS`` rows each, summed first per chunk, so a key
    with most of the rows is spread over many tasks.
    """
    chunks = max(1, rows // CHUNK_ROWS)
    df = df.withColumn("position", position).withColumn("chunk", F.floor(F.col("position") * chunks))
    earlier = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.groupBy(key, "chunk").agg(F.sum(value).alias("chunk_total"))
              .select(key, "chunk", F.coalesce(F.sum("chunk_total").over(earlier), F.lit(0)).alias("chunk_before")))
    inside = Window.partitionBy(key, "chunk").orderBy("position", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .join(totals, [key, "chunk"])
            .withColumn("before", F.col("chunk_before") + F.col("inside"))
            .drop("chunk", "chunk_before", "inside", "position"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_passes: int = MAX_PASSES,
                seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Schedule a mix of all documents; returns (slices, documents).

    ``slices`` is the mix in order of ``block``: each row takes ``words`` words
    of document ``doc_id`` from word ``start`` on.  ``documents`` has a row per
    input row with size, source_size, target and ``taken``, the words that the
    mix takes of it with repeats.  No document is taken more than
    ``max_passes`` times.  Null texts and texts without words have size 0 and
    are never taken; a null source is a source of its own; repeated ids are
    separate documents.  An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    sized = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
                               .cast("long").alias("size")), "document-sizes")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_passes)
                     .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
                     .withColumn("upper", F.sum("target").over(Window.orderBy("source_no"))
                                 / F.sum("target").over(Window.partitionBy()))
                     .withColumn("lower", F.coalesce(F.lag("upper").over(Window.orderBy("source_no")), F.lit(0.0))),
                     "source-targets")
    total = int(targets.agg(F.sum("source_size")).first()[0] or 0)
    n_docs = sized.count()
    block_words = min(MAX_BLOCK_WORDS, max(1, total // LEAST_BLOCKS))
    n_blocks = -(-total // block_words)
    is_small = F.col("target") < block_words * BLOCKS_PER_SOURCE

    # Source intervals lie end to end, so the points are matched in one pass over the sources' bounds.
    point = F.pmod(F.col("id") * F.lit(GOLDEN) + F.lit(seed * GOLDEN), F.lit(1.0))
    blocks = spark.range(n_blocks).select(F.col("id").alias("doc_id"), point.alias("point"))
    cells = 1024
    cover = (targets.where("upper > lower").where(~is_small)
             .withColumn("cell", F.explode(F.sequence(F.floor(F.col("lower") * cells),
                                                      F.least(F.ceil(F.col("upper") * cells), F.lit(cells)))))
             .select("source_no", "lower", "upper", "cell"))
    placed = (blocks.withColumn("cell", F.floor(F.col("point") * cells)).join(cover, "cell")
              .where("point >= lower AND point < upper").select("doc_id", "source_no", F.lit(1).alias("one")))
    ranked = (running_sum(placed, "source_no", "one", F.col("doc_id") / F.lit(float(max(n_blocks, 1))), n_blocks)
              .select(F.col("doc_id").alias("block"), "source_no", F.col("before").alias("rank")))
    # Too few points fall to a small source; its few blocks are spread by the same rule, and end at its target.
    rank = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("target") - 1) / block_words)))
    spread = F.floor(F.pmod((F.col("rank") + F.col("source_no")) * F.lit(GOLDEN), F.lit(1.0)) * n_blocks)
    ranked = ranked.unionByName(targets.where(is_small & (F.col("target") >= 1)).select("source_no", rank.alias("rank"))
                                .select(spread.alias("block"), "source_no", "rank"))

    numbered = (sized.join(targets, sized["source"].eqNullSafe(targets["source"]))
                .select("doc_id", "size", "source_no", "source_size", "target"))
    shuffled = (F.xxhash64("doc_id", "size", F.lit(seed)) / F.lit(2.0 ** 64) + 0.5) % 1.0
    laid = stored(running_sum(numbered, "source_no", "size", shuffled, n_docs)
                  .withColumn("row_no", F.monotonically_increasing_id()), "laid-documents")

    # Cut documents and blocks at the same block borders, so both join on equal keys.
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1)))
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    pieces = (laid.where("size > 0").withColumn("pass", passes)
              .withColumn("begin", F.col("before") + F.col("pass") * F.col("source_size"))
              .withColumn("rank", F.explode(F.sequence(F.floor(begin / block_words), F.floor((end - 1) / block_words))))
              .withColumn("from", F.greatest(begin, F.col("rank") * block_words))
              .withColumn("until", F.least(end, (F.col("rank") + 1) * block_words, F.when(is_small, F.round("target").cast("long"))))
              .where("until > from").withColumn("words", F.col("until") - F.col("from"))
              .select("row_no", "doc_id", "source_no", "rank", (F.col("from") - begin).alias("start"), "words"))
    # There are many pieces to a document, which size estimates miss: without the hint, a small table's pieces are all broadcast.
    slices = (ranked.join(pieces.hint("merge"), ["source_no", "rank"])
              .select("block", "row_no", "doc_id", "start", "words"))
    taken = slices.groupBy("row_no").agg(F.sum("words").alias("taken"))
    documents = (laid.join(taken, "row_no", "left")
                 .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
    return slices.drop("row_no"), documents


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target, taken."""
    return mix_sources(read_documents(spark, tables_dir))[1]


def repeat_to_mix(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as the mix passes through it.

    Where the mix of a source ends inside a document, that document is whole.
    """
    mixed = mix_sources(docs)[1].where("taken > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(F.ceil(F.col("taken") / F.col("size"))).alias("copies"))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["mixed_id"]))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns))
