"""Data-quality jobs over the stored position reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import quality as ops
from roadwatch.session import work_dir
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import read_reports

DEDUP_REPORTS_SQL = """
SELECT DISTINCT time_s, vid, spd, xway, lane, dir, seg, pos, recv_ts FROM position_reports
"""


def dedup_reports_job(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the distinct reports as a Parquet table at ``output_path`` and return it."""
    write_table(ops.dedup_reports(read_reports(spark, tables_dir)), output_path)
    return spark.read.parquet(output_path)


def dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove re-sent copies, keeping one row per distinct report, as a written table."""
    return dedup_reports_job(spark, tables_dir, work_dir(spark, "dedup_reports"))


DUPLICATE_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, recv_ts, count(*) AS copies
FROM position_reports GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports that arrived more than once, with their number of copies."""
    return ops.duplicate_reports(read_reports(spark, tables_dir))


CONFLICTING_REPORTS_SQL = """
SELECT vid, time_s, count(*) AS n_versions, CAST(sum(c) AS BIGINT) AS n_rows FROM (
  SELECT vid, time_s, spd, xway, lane, dir, seg, pos, count(*) AS c
  FROM position_reports GROUP BY ALL)
GROUP BY vid, time_s HAVING count(*) >= 2
"""


def conflicting_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle ids that reported twice in one second with different contents."""
    return ops.conflicting_reports(read_reports(spark, tables_dir))


SEG_POS_MISMATCH_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, recv_ts, CAST(pos // 5280 AS INTEGER) AS expected_seg
FROM position_reports WHERE pos IS NOT NULL AND seg <> pos // 5280
"""


def seg_pos_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports whose segment differs from the segment their position lies in."""
    return ops.seg_pos_mismatch(read_reports(spark, tables_dir))


REPORT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM position_reports"
    for c in ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos", "recv_ts"))


def report_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, nulls and distinct values per column of the position reports."""
    return ops.report_quality_profile(read_reports(spark, tables_dir))


LATE_REPORTS_SQL = """
SELECT time_s, vid, spd, xway, lane, dir, seg, pos, recv_ts, CAST(m - time_s AS INTEGER) AS behind_s
FROM (
  SELECT *, max(time_s) OVER (ORDER BY recv_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                              EXCLUDE GROUP) AS m
  FROM position_reports)
WHERE m > time_s
"""


def late_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports received after a report with a later event time, and by how much."""
    return ops.late_reports(read_reports(spark, tables_dir))
