"""Skew-safe building blocks for per-key ordered computations.

Sessions, running totals and "everything before me" maxima are usually written
as a window partitioned by the key.  A window sends all rows of a key to one
task, and a single key can hold a large share of the data (the placeholder
vehicle id 0 does).  The helpers here first collapse rows that share the key
and the ordering time into one "tick" with map-side partial aggregation, run
the ordered window over the ticks (bounded by the number of distinct times of
a key, not by its rows), and bring the result back with an equi-join on
(key, time), which spreads a hot key across all of its times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def gap_sessions(ticks: DataFrame, keys: Sequence[str], time_col: str, gap: int,
                 out: str = "session") -> DataFrame:
    """Number gap-based sessions over pre-aggregated ticks.

    Within each key, ordered by ``time_col``, a new session starts where the
    time exceeds the previous tick's by more than ``gap``.  ``out`` receives
    the start time of the tick's session, which identifies the session within
    its key.  Several ticks may share a time; they always share a session.
    """
    order = Window.partitionBy(*_cols(keys)).orderBy(F.col(time_col))
    prev = F.lag(time_col).over(order)
    start = F.when(prev.isNull() | (F.col(time_col).cast("long") - prev > gap), F.col(time_col))
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ticks.withColumn("_session_start", start)
            .withColumn(out, F.max("_session_start").over(running))
            .drop("_session_start"))


def prefix_scan(df: DataFrame, order_col: str, value_col: str, out: str, how: str = "max",
                inclusive: bool = False, num_ranges: int | None = None) -> DataFrame:
    """For each row, the max or sum of ``value_col`` over rows earlier in ``order_col``.

    Earlier means a strictly smaller ``order_col``, or smaller or equal with
    ``inclusive``; rows sharing an order value always see the same result.
    This is a prefix scan over the whole table in one global order, computed
    without sending the table to one task: rows are first collapsed per
    distinct order value, the distinct values are range-partitioned into
    contiguous ordered ranges, each range is scanned on its own, the per-range
    totals are combined in range order (one row per range), and the result is
    joined back on the order value.  Without a predecessor a max is null and a
    sum is 0.
    """
    if how not in ("max", "sum"):
        raise ValueError(f"unsupported prefix aggregate: {how}")
    agg = F.max if how == "max" else F.sum
    spark = df.sparkSession
    ticks = df.groupBy(order_col).agg(agg(value_col).alias("_tick"))
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (ticks.repartitionByRange(n, F.col(order_col))
              .withColumn("_range", F.spark_partition_id()))
    last = Window.currentRow if inclusive else -1
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, last)
    ranged = ranged.withColumn("_within", agg("_tick").over(within))
    # One row per range; its ordered prefix is tiny and needs no partitioning.
    per_range = ranged.groupBy("_range").agg(agg("_tick").alias("_range_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = per_range.select("_range", agg("_range_total").over(before).alias("_earlier"))
    if how == "max":
        combined = F.greatest("_within", "_earlier")
    else:
        combined = F.coalesce(F.col("_within"), F.lit(0)) + F.coalesce(F.col("_earlier"), F.lit(0))
    scanned = ranged.join(per_range, "_range").select(order_col, combined.alias(out))
    return df.join(scanned, order_col)


def exclusive_prefix_max(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """For each row, the greatest ``value_col`` among rows with a strictly smaller ``order_col``."""
    return prefix_scan(df, order_col, value_col, out, "max")
