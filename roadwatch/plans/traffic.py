"""Traffic statistics, rankings and episode jobs over the stored position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.operators import alerts as alert_ops
from roadwatch.operators import sketches
from roadwatch.operators.clusters import accident_clusters as clusters
from roadwatch.plans.alerts import ACCIDENTS_SQL, AVG_SPEED_FINES_SQL, SPEED_FINES_SQL
from roadwatch.operators import episodes as ep
from roadwatch.operators import traffic as ops
from roadwatch.sources.tables import read_reports

SEGMENT_MINUTE_STATS_SQL = """
SELECT xway, dir, seg, CAST(time_s // 60 AS INTEGER) AS minute, count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
FROM position_reports GROUP BY ALL
"""


def segment_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment, per-minute report count, distinct vehicles and mean speed."""
    return ops.segment_minute_stats(read_reports(spark, tables_dir))


HIGHWAY_HOURLY_VOLUME_SQL = """
SELECT xway, dir, CAST(time_s // 3600 AS INTEGER) AS hour, count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles, count(*) FILTER (WHERE spd >= 90) AS n_speeding
FROM position_reports GROUP BY ALL
"""


def highway_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly reports, distinct vehicles and speeding reports per expressway and direction."""
    return ops.highway_hourly_volume(read_reports(spark, tables_dir))


SPEED_HISTOGRAM_SQL = """
SELECT xway, CAST(10 * (spd // 10) AS INTEGER) AS band, count(*) AS n
FROM position_reports WHERE spd IS NOT NULL GROUP BY ALL
"""


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports per expressway in 10 mph speed bands."""
    return ops.speed_histogram(read_reports(spark, tables_dir))


PLACEHOLDER_SHARE_SQL = """
SELECT xway, count(*) AS n_reports, count(*) FILTER (WHERE vid = 0) AS n_placeholder,
       CAST(count(*) FILTER (WHERE vid = 0) AS DOUBLE) / count(*) AS share
FROM position_reports GROUP BY xway
"""


def placeholder_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each expressway's reports sent under the placeholder vehicle id 0."""
    return ops.placeholder_share(read_reports(spark, tables_dir))


VEHICLE_ACTIVITY_SQL = """
SELECT vid, min(time_s) AS first_time, max(time_s) AS last_time, count(*) AS n_reports,
       count(DISTINCT xway) AS n_xways, max(spd) AS max_spd,
       count(*) FILTER (WHERE spd >= 90) AS n_speeding
FROM position_reports GROUP BY vid
"""


def vehicle_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per vehicle id."""
    return ops.vehicle_activity(read_reports(spark, tables_dir))


STOPPED_VEHICLE_MINUTES_SQL = """
SELECT xway, dir, seg, CAST(time_s // 60 AS INTEGER) AS minute, count(*) AS n_stopped_reports,
       count(DISTINCT vid) AS n_stopped_vehicles
FROM position_reports WHERE spd = 0 GROUP BY ALL
"""


def stopped_vehicle_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment and minute, stopped reports and stopped vehicles."""
    return ops.stopped_vehicle_minutes(read_reports(spark, tables_dir))


SEGMENT_SPEED_PERCENTILES_SQL = """
SELECT xway, dir, seg, count(*) AS n, min(spd) AS min_spd, max(spd) AS max_spd,
       quantile_disc(spd, 0.5) AS p50, quantile_disc(spd, 0.9) AS p90
FROM position_reports WHERE spd IS NOT NULL GROUP BY xway, dir, seg
"""


def segment_speed_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile speed per expressway segment and direction."""
    return ops.segment_speed_percentiles(read_reports(spark, tables_dir))


TOP_SPEED_REPORTS_SQL = """
SELECT xway, CAST(rank AS INTEGER) AS rank, time_s, vid, dir, seg, spd FROM (
  SELECT *, row_number() OVER (PARTITION BY xway ORDER BY spd DESC, time_s, vid, dir, seg) AS rank
  FROM position_reports WHERE spd IS NOT NULL)
WHERE rank <= 10
"""


def top_speed_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fastest reports on each expressway."""
    return ops.top_speed_reports(read_reports(spark, tables_dir))


FINES_PER_VEHICLE_SQL = """
SELECT vid, count(*) AS n_fines, max(spd) AS max_spd, min(time_s) AS first_time, max(time_s) AS last_time
FROM position_reports WHERE spd >= 90 GROUP BY vid
"""


def fines_per_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-fine totals per vehicle."""
    fines = alert_ops.speed_fines(read_reports(spark, tables_dir))
    return fines.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_fines"), F.max("spd").alias("max_spd"),
        F.min("time_s").alias("first_time"), F.max("time_s").alias("last_time"))


FINES_PER_SEGMENT_HOUR_SQL = """
SELECT xway, dir, seg, CAST(time_s // 3600 AS INTEGER) AS hour, count(*) AS n_fines,
       count(DISTINCT vid) AS n_vehicles, max(spd) AS max_spd
FROM position_reports WHERE spd >= 90 GROUP BY ALL
"""


def fines_per_segment_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-fine counts per expressway, direction, segment and hour."""
    fines = alert_ops.speed_fines(read_reports(spark, tables_dir))
    return fines.groupBy("xway", "dir", "seg", F.expr("time_s div 3600").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_fines"), F.count_distinct("vid").alias("n_vehicles"),
        F.max("spd").alias("max_spd"))


TOP_FINED_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_fines DESC, vid) AS INTEGER) AS rank, vid, n_fines
FROM (SELECT vid, count(*) AS n_fines FROM position_reports WHERE spd >= 90 GROUP BY vid)
ORDER BY n_fines DESC, vid LIMIT 10
"""


def top_fined_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vehicle ids with the most speed fines."""
    counts = (alert_ops.speed_fines(read_reports(spark, tables_dir))
              .groupBy("vid").agg(F.count(F.lit(1)).alias("n_fines")))
    return ops.top_k_ranked(counts, 10, [F.col("n_fines").desc(), F.col("vid").asc()], ["vid", "n_fines"])


ACCIDENT_SEGMENT_COUNTS_SQL = """
WITH s AS (
  SELECT vid, xway, dir, time_s, seg, pos FROM position_reports WHERE spd = 0 AND pos IS NOT NULL
), w AS (
  SELECT s.*, CAST(floor(time_s / 30) AS BIGINT) - i AS w FROM s, range(4) r(i)
), a AS (
  SELECT vid, xway, dir, arg_max(seg, CAST(time_s AS BIGINT) * 4294967296 + seg) AS seg
  FROM w GROUP BY vid, xway, dir, w HAVING count(*) >= 4 AND min(pos) = max(pos)
)
SELECT xway, dir, seg, count(*) AS n_rows, count(DISTINCT vid) AS n_vehicles FROM a GROUP BY ALL
"""


def accident_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts per expressway, direction and segment."""
    acc = alert_ops.accidents(read_reports(spark, tables_dir))
    return acc.groupBy("xway", "dir", "seg").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("vid").alias("n_vehicles"))


def _alert_rows(spark: SparkSession, tables_dir: str):
    reports = read_reports(spark, tables_dir)
    speed = alert_ops.speed_fines(reports).select(
        F.lit("speedfines").alias("alert"), "vid", "xway", "dir",
        F.col("time_s").alias("time1"), F.col("time_s").alias("time2"))
    avg = alert_ops.avg_speed_fines(reports).select(
        F.lit("avgspeedfines").alias("alert"), "vid", "xway", "dir", "time1", "time2")
    acc = alert_ops.accidents(reports).select(
        F.lit("accidents").alias("alert"), "vid", "xway", "dir", "time1", "time2")
    return speed.unionByName(avg).unionByName(acc)


ALERTS_UNION_SQL = (
    "SELECT 'speedfines' AS alert, vid, xway, dir, time_s AS time1, time_s AS time2 FROM ("
    + SPEED_FINES_SQL.strip() + ")\nUNION ALL\n"
    "SELECT 'avgspeedfines', vid, xway, dir, time1, time2 FROM (" + AVG_SPEED_FINES_SQL.strip() + ")\nUNION ALL\n"
    "SELECT 'accidents', vid, xway, dir, time1, time2 FROM (" + ACCIDENTS_SQL.strip() + ")\n")

VEHICLE_ALERT_SUMMARY_SQL = (
    "SELECT vid, count(*) FILTER (WHERE alert = 'speedfines') AS n_speed_fines,\n"
    "       count(*) FILTER (WHERE alert = 'avgspeedfines') AS n_avg_speed_fines,\n"
    "       count(*) FILTER (WHERE alert = 'accidents') AS n_accidents\n"
    "FROM (" + ALERTS_UNION_SQL + ") GROUP BY vid\n")


def alerts_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three alert kinds in one table: alert, vid, xway, dir, time1, time2."""
    return _alert_rows(spark, tables_dir)


def vehicle_alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle, the number of alerts of each kind."""
    rows = _alert_rows(spark, tables_dir)
    return rows.groupBy("vid").agg(
        F.count(F.when(F.col("alert") == "speedfines", 1)).alias("n_speed_fines"),
        F.count(F.when(F.col("alert") == "avgspeedfines", 1)).alias("n_avg_speed_fines"),
        F.count(F.when(F.col("alert") == "accidents", 1)).alias("n_accidents"))


VEHICLE_TRIPS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM position_reports WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_reports,
       count(DISTINCT seg) AS n_segs, avg(spd) AS avg_spd
FROM g GROUP BY vid, xway, dir, sid
"""


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's trips, split after 31 seconds without a report."""
    return ep.vehicle_trips(read_reports(spark, tables_dir))


SPEEDING_EPISODES_SQL = """
WITH f AS (SELECT * FROM position_reports WHERE spd >= 90), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM f WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_reports, max(spd) AS max_spd
FROM g GROUP BY vid, xway, dir, sid
"""


def speeding_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per continuous speeding episode of a vehicle."""
    return ep.speeding_episodes(read_reports(spark, tables_dir))


STOP_EPISODES_SQL = """
WITH f AS (SELECT * FROM position_reports WHERE spd = 0 AND pos IS NOT NULL), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                   OR pos <> lag(pos) OVER o THEN 1 ELSE 0 END AS st
  FROM f WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s, pos)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s, pos
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT vid, xway, dir, min(pos) AS pos, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_reports
FROM g GROUP BY vid, xway, dir, sid
"""


def stop_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each continuous stop of a vehicle at one position."""
    return ep.stop_episodes(read_reports(spark, tables_dir))


ACCIDENT_INCIDENTS_SQL = """
WITH s AS (
  SELECT vid, xway, dir, time_s, seg, pos FROM position_reports WHERE spd = 0 AND pos IS NOT NULL
), w AS (
  SELECT s.*, CAST(floor(time_s / 30) AS BIGINT) - i AS w FROM s, range(4) r(i)
), a AS (
  SELECT vid, xway, dir, min(pos) AS pos, min(time_s) AS time1, max(time_s) AS time2
  FROM w GROUP BY vid, xway, dir, w HAVING count(*) >= 4 AND min(pos) = max(pos)
), o AS (
  SELECT *, max(time2) OVER (PARTITION BY vid, xway, dir, pos ORDER BY time1, time2
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM a
), g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR time1 > reach THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid, xway, dir, pos ORDER BY time1, time2
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gid
  FROM o
)
SELECT vid, xway, dir, pos, min(time1) AS time1, max(time2) AS time2, count(*) AS n_windows
FROM g GROUP BY vid, xway, dir, pos, gid
"""


def accident_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping accident rows collapsed into one incident per vehicle and position."""
    return ep.accident_incidents(alert_ops.accidents(read_reports(spark, tables_dir)))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per expressway and hour from HyperLogLog sketches."""
    reports = read_reports(spark, tables_dir).withColumn("hour", F.expr("time_s div 3600").cast("int"))
    return sketches.approx_distinct(reports, "vid", by=("xway", "hour"), out="est_vehicles")


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile speed per segment in one pass."""
    return sketches.approx_quantiles(read_reports(spark, tables_dir), "spd", by=["xway", "dir", "seg"])


def accident_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident incidents grouped transitively by place and time, such as pile-ups."""
    incidents = ep.accident_incidents(alert_ops.accidents(read_reports(spark, tables_dir)))
    return clusters(incidents)
