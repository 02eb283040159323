"""Traffic statistics over position reports: volumes, speeds, rankings.

All of these are grouped aggregations.  Spark computes them as a partial
aggregate in every task followed by a shuffle of the partial results, so a busy
segment or the placeholder vehicle id 0 never concentrates raw rows in one
task.  Exact percentiles are taken from per-(group, speed) counts, whose size
is bounded by the number of distinct speeds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.schema import SPEED_LIMIT


def _hour():
    return F.expr("time_s div 3600").cast("int").alias("hour")


def _minute():
    return F.expr("time_s div 60").cast("int").alias("minute")


def segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, minute): reports, distinct vehicles, mean speed."""
    return reports.groupBy("xway", "dir", "seg", _minute()).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.avg("spd").alias("avg_spd"))


def highway_hourly_volume(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Per (xway, dir, hour): reports, distinct vehicles, speeding reports."""
    return reports.groupBy("xway", "dir", _hour()).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("vid").alias("n_vehicles"),
        F.count(F.when(F.col("spd") >= limit, 1)).alias("n_speeding"))


def speed_histogram(reports: DataFrame, band: int = 10) -> DataFrame:
    """Reports per expressway and speed band of ``band`` mph."""
    return (reports.where(F.col("spd").isNotNull())
            .groupBy("xway", (F.expr(f"spd div {band}") * band).cast("int").alias("band"))
            .agg(F.count(F.lit(1)).alias("n")))


def placeholder_share(reports: DataFrame, placeholder: int = 0) -> DataFrame:
    """Per expressway, the share of reports sent under the placeholder vehicle id."""
    return (reports.groupBy("xway").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("vid") == placeholder, 1)).alias("n_placeholder"))
        .withColumn("share", F.col("n_placeholder").cast("double") / F.col("n_reports")))


def vehicle_activity(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """One profile row per vehicle id."""
    return reports.groupBy("vid").agg(
        F.min("time_s").alias("first_time"), F.max("time_s").alias("last_time"),
        F.count(F.lit(1)).alias("n_reports"), F.count_distinct("xway").alias("n_xways"),
        F.max("spd").alias("max_spd"),
        F.count(F.when(F.col("spd") >= limit, 1)).alias("n_speeding"))


def stopped_vehicle_minutes(reports: DataFrame) -> DataFrame:
    """Per (xway, dir, seg, minute): stopped reports and distinct stopped vehicles."""
    return (reports.where(F.col("spd") == 0)
            .groupBy("xway", "dir", "seg", _minute()).agg(
                F.count(F.lit(1)).alias("n_stopped_reports"),
                F.count_distinct("vid").alias("n_stopped_vehicles")))


def segment_speed_percentiles(reports: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact lower quantiles of speed per (xway, dir, seg).

    The q-quantile is the least speed s with at least q of the group's rows at
    or below s.  It is read off the cumulative counts of each distinct speed,
    so the per-group ordered step only sees one row per distinct speed.
    """
    keys = ["xway", "dir", "seg"]
    counts = (reports.where(F.col("spd").isNotNull())
              .groupBy(*keys, "spd").agg(F.count(F.lit(1)).alias("c")))
    upto = Window.partitionBy(*keys).orderBy("spd").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    cum = counts.select(*keys, "spd", F.sum("c").over(upto).alias("cum"), F.sum("c").over(whole).alias("n"))
    aggs = []
    for q in quantiles:
        frac = Fraction(q).limit_denominator(10000)
        # cum / n >= q, in exact integer arithmetic
        reached = F.col("cum") * frac.denominator >= F.col("n") * frac.numerator
        aggs.append(F.min(F.when(reached, F.col("spd"))).alias(f"p{round(q * 100)}"))
    return cum.groupBy(*keys).agg(
        F.max("n").alias("n"), F.min("spd").alias("min_spd"), F.max("spd").alias("max_spd"), *aggs)


def top_speed_reports(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fastest reports per expressway, ties broken by time, vehicle, direction, segment.

    The rank filter lets Spark keep only the top rows of each task before the
    shuffle, so only a few rows per expressway move.
    """
    order = Window.partitionBy("xway").orderBy(
        F.col("spd").desc(), "time_s", "vid", "dir", "seg")
    return (reports.where(F.col("spd").isNotNull())
            .select("xway", "time_s", "vid", "dir", "seg", "spd",
                    F.row_number().over(order).alias("rank"))
            .where(F.col("rank") <= k)
            .select("xway", F.col("rank").cast("int").alias("rank"), "time_s", "vid", "dir", "seg", "spd"))


def top_k_ranked(counts: DataFrame, k: int, order, out_cols) -> DataFrame:
    """Global top ``k`` by ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` runs as a per-task top-k followed by a merge of
    k rows per task; the rank is numbered on those k rows only.
    """
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *out_cols)
