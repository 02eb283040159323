"""Alert jobs over the stored position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.operators import alerts as ops
from roadwatch.sources.tables import read_reports

SPEED_FINES_SQL = """
SELECT time_s, vid, xway, seg, dir, spd
FROM position_reports
WHERE spd >= 90
"""


def speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine every report at or above 90 mph."""
    return ops.speed_fines(read_reports(spark, tables_dir))


# Running zone totals; the segment set is kept as a 5-bit mask.
_ZONE_RUNNING_CTE = """
z AS (
  SELECT vid, xway, dir, time_s, pos, spd, seg
  FROM position_reports
  WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
), r AS (
  SELECT vid, xway, dir, time_s,
         row_number() OVER w AS n,
         min(time_s) OVER w AS time1,
         max(time_s) OVER w AS time2,
         sum(spd) OVER w AS spd_sum,
         bit_or(1 << (seg - 52)) OVER w AS bits
  FROM z
  WINDOW w AS (PARTITION BY vid, xway, dir
               ORDER BY time_s, pos NULLS LAST, spd, seg
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

ZONE_RUNNING_STATS_SQL = "WITH" + _ZONE_RUNNING_CTE + """
SELECT vid, xway, dir, time_s, CAST(n AS BIGINT) AS n, time1, time2,
       CAST(spd_sum AS BIGINT) AS spd_sum,
       concat_ws(',',
         CASE WHEN bits & 1 <> 0 THEN '52' END, CASE WHEN bits & 2 <> 0 THEN '53' END,
         CASE WHEN bits & 4 <> 0 THEN '54' END, CASE WHEN bits & 8 <> 0 THEN '55' END,
         CASE WHEN bits & 16 <> 0 THEN '56' END) AS segs
FROM r
"""


def zone_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-vehicle zone totals after every zone report."""
    return ops.zone_running_stats(read_reports(spark, tables_dir)).drop("bits")


AVG_SPEED_FINES_SQL = "WITH" + _ZONE_RUNNING_CTE + """, q AS (
  SELECT *, spd_sum // n AS avg_spd FROM r WHERE bits = 31 AND spd_sum // n >= 60
), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM q WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s, n)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s, n
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
), k AS (
  SELECT *, row_number() OVER (PARTITION BY vid, xway, dir, sid ORDER BY time2 DESC, n DESC) AS rk
  FROM g
)
SELECT time1, time2, vid, xway, dir, CAST(avg_spd AS INTEGER) AS avg_spd FROM k WHERE rk = 1
"""


def avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine vehicles whose running zone average reaches 60 mph, once per session."""
    return ops.avg_speed_fines(read_reports(spark, tables_dir))


_ZONE_PASSES_CTE = """
z AS (
  SELECT vid, xway, dir, time_s, spd, seg
  FROM position_reports
  WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM z WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
), p AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n,
         sum(spd) AS spd_sum, sum(spd) // count(*) AS avg_spd,
         string_agg(DISTINCT CAST(seg AS VARCHAR), ',' ORDER BY CAST(seg AS VARCHAR)) AS segs,
         count(DISTINCT seg) = 5 AS covered
  FROM g GROUP BY vid, xway, dir, sid
)"""

TRIP_SPEED_FINES_SQL = "WITH" + _ZONE_PASSES_CTE + """
SELECT time1, time2, vid, xway, dir, CAST(avg_spd AS INTEGER) AS avg_spd
FROM p WHERE covered AND time1 < time2 AND avg_spd >= 60
"""


def trip_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fine each single zone pass covering all segments at a mean of at least 60 mph."""
    return ops.trip_speed_fines(read_reports(spark, tables_dir))


ZONE_TRIP_SUMMARY_SQL = "WITH" + _ZONE_PASSES_CTE + """
SELECT vid, xway, dir, time1, time2, CAST(n AS BIGINT) AS n, CAST(spd_sum AS BIGINT) AS spd_sum,
       CAST(avg_spd AS INTEGER) AS avg_spd, segs, covered
FROM p
"""


def zone_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pass through the zone, fined or not."""
    return ops.zone_passes(read_reports(spark, tables_dir)).drop("bits")


ZONE_FINE_RATE_SQL = "WITH" + _ZONE_PASSES_CTE + """
SELECT xway, dir, count(*) AS n_sessions,
       count(*) FILTER (WHERE covered) AS n_covered,
       count(*) FILTER (WHERE covered AND time1 < time2 AND avg_spd >= 60) AS n_fined,
       CAST(count(*) FILTER (WHERE covered AND time1 < time2 AND avg_spd >= 60) AS DOUBLE)
         / NULLIF(count(*) FILTER (WHERE covered), 0) AS fine_rate
FROM p GROUP BY xway, dir
"""


def zone_fine_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per expressway and direction: zone passes, complete passes and fined passes."""
    passes = ops.zone_passes(read_reports(spark, tables_dir))
    fined = ops.is_fined_pass()
    return (passes.groupBy("xway", "dir").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count(F.when(F.col("covered"), 1)).alias("n_covered"),
        F.count(F.when(fined, 1)).alias("n_fined"))
        .withColumn("fine_rate", F.try_divide(F.col("n_fined").cast("double"),
                                              F.nullif(F.col("n_covered"), F.lit(0)).cast("double"))))


_STOP_WINDOWS_CTE = """
s AS (
  SELECT vid, xway, dir, time_s, seg, pos FROM position_reports WHERE spd = 0 AND pos IS NOT NULL
), w AS (
  SELECT s.*, CAST(floor(time_s / 30) AS BIGINT) - i AS w FROM s, range(4) r(i)
), g AS (
  SELECT vid, xway, dir, w, count(*) AS n, min(pos) AS min_pos, max(pos) AS max_pos,
         min(time_s) AS time1, max(time_s) AS time2,
         arg_max(seg, CAST(time_s AS BIGINT) * 4294967296 + seg) AS seg
  FROM w GROUP BY vid, xway, dir, w
)"""

ACCIDENTS_SQL = "WITH" + _STOP_WINDOWS_CTE + """
SELECT time1, time2, vid, xway, seg, dir, min_pos AS pos FROM g WHERE n >= 4 AND min_pos = max_pos
"""


def accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles stopped at one position for four or more reports in a two-minute window."""
    return ops.accidents(read_reports(spark, tables_dir))


STOP_WINDOWS_SQL = "WITH" + _STOP_WINDOWS_CTE + """
SELECT vid, xway, dir, CAST(30 * w AS INTEGER) AS win_start, CAST(n AS BIGINT) AS n, min_pos, max_pos,
       time1, time2, n >= 4 AND min_pos = max_pos AS stationary
FROM g
"""


def stop_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-minute window holding stopped reports, with the accident test."""
    return ops.stop_windows(read_reports(spark, tables_dir)).drop("seg")
