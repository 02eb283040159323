"""Approximate answers from fixed-size summaries.

Distinct counts use a HyperLogLog sketch (exact while a group holds few
values, about 0.8% relative error at lg_k 14), quantiles a Greenwald-Khanna summary and
heavy hitters a frequent-items sketch, all built into Spark as mergeable
aggregates, so each task keeps a bounded summary and only summaries are
shuffled.  Per-word counts use a count-min sketch built from plain
aggregations: each token adds one to one cell in each of ``depth`` hashed rows,
and a word's estimate is the least of its cells.  The sketch has exactly
``depth * width`` cells, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# log2 of the number of HyperLogLog registers for distinct counts.
DISTINCT_LG_K = 14


def approx_distinct(df: DataFrame, col: str, by=(), out: str = "est", lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated number of distinct ``col`` values per ``by`` group, as a double."""
    est = F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double").alias(out)
    return df.groupBy(*by).agg(est) if by else df.agg(est)


def approx_quantiles(df: DataFrame, col: str, by, quantiles=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Exact row count and approximate quantiles (values that occur) per group."""
    q = F.percentile_approx(col, list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    return (df.where(F.col(col).isNotNull()).groupBy(*by)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*by, "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]))


def approx_top_words(tokens: DataFrame, k: int = 20, tracked: int = 20000) -> DataFrame:
    """The ``k`` most frequent words from a frequent-items sketch: rank, word, est_cnt."""
    top = tokens.agg(F.expr(f"approx_top_k(word, {k}, {tracked})").alias("top"))
    return (top.select(F.posexplode("top").alias("i", "item"))
            .select((F.col("i") + 1).cast("int").alias("rank"), F.col("item.item").alias("word"),
                    F.col("item.count").cast("long").alias("est_cnt")))


def _cells(words: DataFrame, depth: int, width: int, seed: int) -> DataFrame:
    rows = words.select("word", F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row"))
    return rows.withColumn("col", F.pmod(F.xxhash64("word", "row", F.lit(seed)), F.lit(width)))


def count_min_estimates(tokens: DataFrame, depth: int = 8, width: int = 8192, seed: int = 17) -> DataFrame:
    """Per distinct word, an estimate that never undercounts: word, est_cnt.

    With total token count T the overestimate exceeds e/width * T with
    probability at most exp(-depth) per word.
    """
    sketch = _cells(tokens.select("word"), depth, width, seed).groupBy("row", "col").agg(
        F.count(F.lit(1)).alias("c"))
    words = tokens.select("word").distinct()
    probes = _cells(words, depth, width, seed)
    return (probes.join(F.broadcast(sketch), ["row", "col"])
            .groupBy("word").agg(F.min("c").cast("long").alias("est_cnt")))
