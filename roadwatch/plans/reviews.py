"""Reviews of fines, vehicle ids and accidents over the stored position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import reviews as ops
from roadwatch.plans.alerts import ACCIDENTS_SQL
from roadwatch.sources.tables import read_reports

ZONE_PASS_SPEEDS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER o <= 31 THEN 0 ELSE 1 END AS st
  FROM position_reports WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
  WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS sid FROM s
), p AS (
  SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(DISTINCT seg) = 5 AS covered,
         CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd,
         CAST(max(pos) - min(pos) AS BIGINT) AS feet,
         max(time_s) FILTER (WHERE pos IS NOT NULL) - min(time_s) FILTER (WHERE pos IS NOT NULL) AS seconds
  FROM g GROUP BY vid, xway, dir, sid
), d AS (
  SELECT *, CAST(3600 * feet // nullif(5280 * seconds, 0) AS BIGINT) AS dist_spd FROM p
)
SELECT vid, xway, dir, time1, time2, covered, avg_spd, dist_spd,
       covered AND time1 < time2 AND avg_spd >= 60 AS avg_fined,
       covered AND coalesce(dist_spd >= 60, false) AS dist_fined
FROM d
"""


def zone_pass_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per zone pass, the speed by distance next to the mean reported speed, and whom each rule fines."""
    return ops.zone_pass_speeds(read_reports(spark, tables_dir))


VEHICLE_ID_OVERLAPS_SQL = """
WITH s AS (
  SELECT *, CASE WHEN time_s - lag(time_s) OVER o <= 31 THEN 0 ELSE 1 END AS st
  FROM position_reports WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s) AS sid FROM s
), trips AS (
  SELECT vid, min(time_s) AS time1, max(time_s) AS time2 FROM g GROUP BY vid, xway, dir, sid
), covered AS (
  SELECT vid, t, count(*) AS n FROM (SELECT vid, unnest(range(time1, time2 + 1)) AS t FROM trips)
  GROUP BY vid, t HAVING count(*) >= 2
), runs AS (
  SELECT *, t - row_number() OVER (PARTITION BY vid ORDER BY t) AS run FROM covered
), fines AS (
  SELECT vid, time_s AS t, count(*) AS n_fines FROM position_reports WHERE spd >= 90 GROUP BY vid, time_s
)
SELECT r.vid, CAST(min(r.t) AS INTEGER) AS time1, CAST(max(r.t) AS INTEGER) AS time2, max(n) AS max_trips,
       CAST(coalesce(sum(n_fines), 0) AS BIGINT) AS n_fines
FROM runs r LEFT JOIN fines f ON r.vid IS NOT DISTINCT FROM f.vid AND r.t = f.t
GROUP BY r.vid, run
"""


def vehicle_id_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which one vehicle id drove in two places at once, the mark of a copied transponder."""
    return ops.vehicle_id_overlaps(read_reports(spark, tables_dir))


ACCIDENT_WARNINGS_SQL = """
WITH a AS (SELECT DISTINCT xway, dir, pos, time1, time2 FROM (""" + ACCIDENTS_SQL.strip().rstrip(";") + """)),
r AS (SELECT *, row_number() OVER () AS i FROM position_reports WHERE pos IS NOT NULL AND dir IN (0, 1))
SELECT r.time_s, r.vid, r.xway, r.dir, r.seg, r.pos, CAST(min(abs(a.pos - r.pos)) AS INTEGER) AS gap_ft
FROM r JOIN a ON a.xway = r.xway AND a.dir = r.dir AND r.time_s BETWEEN a.time1 AND a.time2
  AND CASE r.dir WHEN 0 THEN a.pos - r.pos ELSE r.pos - a.pos END BETWEEN 1 AND 26400
GROUP BY r.i, r.time_s, r.vid, r.xway, r.dir, r.seg, r.pos
"""


def accident_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of a vehicle heading for a standing accident within five segments."""
    return ops.accident_warnings(read_reports(spark, tables_dir))
