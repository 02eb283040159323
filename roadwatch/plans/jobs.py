"""The alert job: ingest feed files and write the three alert outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.operators import alerts as ops
from roadwatch.operators import feed
from roadwatch.plans import alerts as alert_plans
from roadwatch.plans import feed as feed_plans
from roadwatch.schema import ACCIDENTS_NAME, AVG_SPEED_FINES_NAME, SPEED_FINES_NAME
from roadwatch.session import ensure_checkpoint_dir, work_dir
from roadwatch.sources.sinks import write_csv
from roadwatch.sources.tables import read_feed_lines


def output_path(output_dir: str, name: str) -> str:
    return f"{output_dir.rstrip('/')}/{name}.csv"


def write_alerts(reports: DataFrame, output_dir: str, single_file: bool = True) -> None:
    """Write speed fines, average-speed fines and accidents as headerless CSV outputs."""
    write_csv(ops.speed_fines(reports), output_path(output_dir, SPEED_FINES_NAME), single_file)
    write_csv(ops.avg_speed_fines(reports), output_path(output_dir, AVG_SPEED_FINES_NAME), single_file)
    write_csv(ops.accidents(reports), output_path(output_dir, ACCIDENTS_NAME), single_file)


def read_alert_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """The written outputs as (alert, line) rows."""
    parts = [spark.read.text(output_path(output_dir, name))
             .select(F.lit(name).alias("alert"), F.col("value").alias("line"))
             for name in (SPEED_FINES_NAME, AVG_SPEED_FINES_NAME, ACCIDENTS_NAME)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_alert_job(lines: DataFrame, output_dir: str, staging_dir: str | None = None,
                  single_file: bool = True) -> DataFrame:
    """Ingest feed lines and write the three alert outputs into ``output_dir``.

    ``lines`` is a feed-lines table or what ``read_feed_files`` gives for a
    folder of CSV text files.

    Accepted reports are first written as a typed table under
    ``staging_dir`` (a fresh folder below the checkpoint root by default);
    the three alerts read that table, so the parse runs once and a lost
    executor never re-runs it.
    """
    spark = lines.sparkSession
    staging = staging_dir or work_dir(spark, "alert_job_staging")
    ensure_checkpoint_dir(spark)
    feed.ingest(lines, f"{staging}/reports", f"{staging}/quarantine")
    reports = spark.read.parquet(f"{staging}/reports")
    write_alerts(reports, output_dir, single_file)
    return read_alert_outputs(spark, output_dir)


def alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole alert job over the landed feed lines of a data folder."""
    base = work_dir(spark, "alert_job")
    return run_alert_job(read_feed_lines(spark, tables_dir), f"{base}/output", f"{base}/staging")


def _strip_trailing_semicolon(sql: str) -> str:
    return sql.strip().rstrip(";")


_PARSED_AS_REPORTS = feed_plans.PARSE_REPORT_LINES_SQL.strip().replace(
    "SELECT file, line_no,\n       CAST(parts[1]", "SELECT\n       CAST(parts[1]", 1)

# The three alerts over position_reports as (alert, line) rows.
BATCH_ALERTS_SQL = (
    "SELECT 'speedfines' AS alert, concat_ws(',', time_s, vid, xway, seg, dir, spd) AS line FROM ("
    + _strip_trailing_semicolon(alert_plans.SPEED_FINES_SQL) + ")\nUNION ALL\n"
    "SELECT 'avgspeedfines', concat_ws(',', time1, time2, vid, xway, dir, avg_spd) FROM ("
    + _strip_trailing_semicolon(alert_plans.AVG_SPEED_FINES_SQL) + ")\nUNION ALL\n"
    "SELECT 'accidents', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM ("
    + _strip_trailing_semicolon(alert_plans.ACCIDENTS_SQL) + ")\n")

ALERT_JOB_SQL = "WITH position_reports AS (" + _PARSED_AS_REPORTS + ")\n" + BATCH_ALERTS_SQL
