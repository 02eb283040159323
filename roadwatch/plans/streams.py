"""Streaming jobs replayed over the stored position reports.

Each job lands the table as a stream in receive order (see
:mod:`roadwatch.sources.replay`), runs the streaming operator to the end of
the input with its own checkpoint and exactly-once file sink, and returns the
sink's contents.  The folders live below the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import alerts as alert_plans
from roadwatch.plans import feed as feed_plans
from roadwatch.plans import quality as quality_plans
from roadwatch.plans import words as word_plans
from roadwatch.operators.alerts import alert_lines, compare_alerts
from roadwatch.plans.jobs import BATCH_ALERTS_SQL, output_path, read_alert_outputs
from roadwatch.schema import ACCIDENTS_NAME, AVG_SPEED_FINES_NAME, REPORT_SCHEMA, SPEED_FINES_NAME, STREAM_SCHEMA
from roadwatch.session import work_dir
from roadwatch.sources.replay import land_clocked_replay, land_replay, read_replay
from roadwatch.sources.tables import read_feed_lines, read_reports, read_text_lines
from roadwatch.streaming import alerts as ops
from roadwatch.streaming import totals
from roadwatch.streaming.feed import ingest_stream
from roadwatch.streaming.runner import run_available
from roadwatch.streaming.words import counts_table, publish_changes, publish_counts, read_changes, stream_word_counts

# Event time of the closing marker: far past any report of the recording.
MARKER_TIME_S = 2_000_000_000 - ops.EVENT_TIME_SHIFT_S


def land_reports(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Land the position reports below ``folder`` in receive order, each with its clock, and a closing marker."""
    reports = read_reports(spark, tables_dir).select(*REPORT_SCHEMA.fieldNames())
    land_clocked_replay(reports, folder, "recv_ts", "time_s", "clock", marker={"time_s": MARKER_TIME_S})


def _landed(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, DataFrame]:
    """A new work folder, and the position reports as a stream landed in it."""
    base = work_dir(spark, name)
    land_reports(spark, tables_dir, f"{base}/input")
    return base, read_replay(spark, f"{base}/input", STREAM_SCHEMA)


def _run(spark: SparkSession, tables_dir: str, name: str, build) -> DataFrame:
    base, reports = _landed(spark, tables_dir, name)
    run_available(build(reports), f"{base}/output", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/output")


def stream_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed fines from the live report stream."""
    return _run(spark, tables_dir, "stream_speed_fines", ops.stream_speed_fines)


def stream_accidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accident alerts from event-time sliding windows over the report stream."""
    return _run(spark, tables_dir, "stream_accidents", ops.stream_accidents)


def stream_segment_minute_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live per-segment, per-minute statistics."""
    return _run(spark, tables_dir, "stream_segment_minute_stats", ops.stream_segment_minute_stats)


def stream_dedup_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent copies removed from the report stream."""
    return _run(spark, tables_dir, "stream_dedup_reports", lambda reports: ops.stream_dedup_reports(reports.drop("clock")))


def stream_vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle trips from the report stream, closed after 31 seconds of silence."""
    return _run(spark, tables_dir, "stream_vehicle_trips", ops.stream_vehicle_trips)


def stream_trip_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-pass zone speed fines from the report stream."""
    return _run(spark, tables_dir, "stream_trip_speed_fines", ops.stream_trip_speed_fines)


# DuckDB: the greatest event time among reports received strictly earlier.
_CLOCK_CTE = """
r AS (
  SELECT *, max(time_s) OVER (ORDER BY recv_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                              EXCLUDE GROUP) AS clock
  FROM position_reports
)"""

STREAM_SPEED_FINES_SQL = alert_plans.SPEED_FINES_SQL
STREAM_DEDUP_REPORTS_SQL = quality_plans.DEDUP_REPORTS_SQL

STREAM_SEGMENT_MINUTE_STATS_SQL = "WITH" + _CLOCK_CTE + """
SELECT xway, dir, seg, CAST(time_s // 60 AS INTEGER) AS minute, count(*) AS n_reports,
       count(DISTINCT vid) AS n_vehicles, avg(spd) AS avg_spd
FROM r WHERE clock IS NULL OR clock < 60 * (time_s // 60 + 1)
GROUP BY ALL
"""

STREAM_ACCIDENTS_SQL = "WITH" + _CLOCK_CTE + """, s AS (
  SELECT vid, xway, dir, time_s, seg, pos, clock FROM r WHERE spd = 0 AND pos IS NOT NULL
), w AS (
  SELECT s.*, CAST(floor(time_s / 30) AS BIGINT) - i AS w FROM s, range(4) t(i)
), g AS (
  SELECT vid, xway, dir, w, count(*) AS n, min(pos) AS min_pos, max(pos) AS max_pos,
         min(time_s) AS time1, max(time_s) AS time2,
         arg_max(seg, CAST(time_s AS BIGINT) * 4294967296 + seg) AS seg
  FROM w WHERE clock IS NULL OR clock < 30 * w + 120
  GROUP BY vid, xway, dir, w
)
SELECT time1, time2, vid, xway, seg, dir, min_pos AS pos FROM g WHERE n >= 4 AND min_pos = max_pos
"""

_ON_TIME_SESSIONS = """, k AS (
  SELECT * FROM r WHERE clock IS NULL OR clock < time_s + 31
), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM z WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)"""

STREAM_VEHICLE_TRIPS_SQL = "WITH" + _CLOCK_CTE + _ON_TIME_SESSIONS.replace(
    "), s AS (", "), z AS (SELECT * FROM k), s AS (", 1) + """
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, count(*) AS n_reports,
       count(DISTINCT seg) AS n_segs, avg(spd) AS avg_spd
FROM g GROUP BY vid, xway, dir, sid
"""

STREAM_TRIP_SPEED_FINES_SQL = "WITH" + _CLOCK_CTE + _ON_TIME_SESSIONS.replace(
    "), s AS (", "), z AS (SELECT * FROM k WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56), s AS (", 1) + """
SELECT min(time_s) AS time1, max(time_s) AS time2, vid, xway, dir, CAST(sum(spd) // count(*) AS INTEGER) AS avg_spd
FROM g GROUP BY vid, xway, dir, sid
HAVING count(DISTINCT seg) = 5 AND min(time_s) < max(time_s) AND sum(spd) // count(*) >= 60
"""

STREAM_ZONE_RUNNING_STATS_SQL = """
WITH z AS (
  SELECT vid, xway, dir, time_s, pos, spd, seg, recv_ts
  FROM position_reports
  WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
), r AS (
  SELECT vid, xway, dir, time_s,
         row_number() OVER w AS n, min(time_s) OVER w AS time1, max(time_s) OVER w AS time2,
         sum(spd) OVER w AS spd_sum, bit_or(1 << (seg - 52)) OVER w AS bits
  FROM z
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY recv_ts, time_s, pos NULLS LAST, spd, seg
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT vid, xway, dir, time_s, CAST(n AS BIGINT) AS n, time1, time2, CAST(spd_sum AS BIGINT) AS spd_sum,
       concat_ws(',',
         CASE WHEN bits & 1 <> 0 THEN '52' END, CASE WHEN bits & 2 <> 0 THEN '53' END,
         CASE WHEN bits & 4 <> 0 THEN '54' END, CASE WHEN bits & 8 <> 0 THEN '55' END,
         CASE WHEN bits & 16 <> 0 THEN '56' END) AS segs
FROM r
"""


def stream_zone_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live running zone totals, one update per zone report in arrival order."""
    base, reports = _landed(spark, tables_dir, "stream_zone_running_stats")
    return totals.run_zone_running_stats(reports, f"{base}/totals", f"{base}/checkpoint")


STREAM_AVG_SPEED_FINES_SQL = "WITH" + _CLOCK_CTE + """, z AS (
  SELECT * FROM r WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
), u AS (
  SELECT vid, xway, dir, time_s, clock,
         row_number() OVER w AS n, min(time_s) OVER w AS time1, max(time_s) OVER w AS time2,
         sum(spd) OVER w AS spd_sum, bit_or(1 << (seg - 52)) OVER w AS bits
  FROM z
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY recv_ts, time_s, pos NULLS LAST, spd, seg
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), q AS (
  SELECT *, spd_sum // n AS avg_spd FROM u
  WHERE (clock IS NULL OR clock < time_s + 31) AND bits = 31 AND spd_sum // n >= 60
), s AS (
  SELECT *, CASE WHEN lag(time_s) OVER o IS NULL OR time_s - lag(time_s) OVER o > 31
                 THEN 1 ELSE 0 END AS st
  FROM q WINDOW o AS (PARTITION BY vid, xway, dir ORDER BY time_s, n)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY vid, xway, dir ORDER BY time_s, n
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
), k AS (
  SELECT *, row_number() OVER (PARTITION BY vid, xway, dir, sid ORDER BY time2 DESC, n DESC) AS rk FROM g
)
SELECT time1, time2, vid, xway, dir, CAST(avg_spd AS INTEGER) AS avg_spd FROM k WHERE rk = 1
"""


def stream_avg_speed_fines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average-speed fines from the report stream, with per-vehicle totals kept in a table."""
    base, reports = _landed(spark, tables_dir, "stream_avg_speed_fines")
    totals.run_avg_speed_fines(reports, f"{base}/totals", f"{base}/fines", f"{base}/checkpoint")
    return totals.read_fines(spark, f"{base}/fines")


def saved_zone_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the stopped average-speed job has saved for its restart.

    Differences from totals recomputed from the reports are written beside the
    job's tables, below ``differences``.
    """
    base, reports = _landed(spark, tables_dir, "saved_zone_totals")
    job = totals.run_avg_speed_fines(reports, f"{base}/totals", f"{base}/fines", f"{base}/checkpoint")
    saved = job.totals.saved()
    totals.saved_total_differences(saved, read_reports(spark, tables_dir)).write.parquet(f"{base}/differences")
    return saved


def stream_late_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports each streaming alert left out as late, and by how much."""
    base, reports = _landed(spark, tables_dir, "stream_late_report_audit")
    return totals.run_late_report_audit(reports, f"{base}/audit", f"{base}/checkpoint").total()


STREAM_LATE_REPORT_AUDIT_SQL = "WITH" + _CLOCK_CTE + """, z AS (
  SELECT * FROM r WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56
), u AS (
  SELECT time_s, clock, row_number() OVER w AS n, sum(spd) OVER w AS spd_sum, bit_or(1 << (seg - 52)) OVER w AS bits
  FROM z
  WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY recv_ts, time_s, pos NULLS LAST, spd, seg
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), l AS (
  SELECT 'accidents' AS alert, clock - 30 * (time_s // 30 + 1) AS late_s FROM r WHERE spd = 0 AND pos IS NOT NULL
  UNION ALL SELECT 'tripspeedfines', clock - time_s - 31 FROM z
  UNION ALL SELECT 'avgspeedfines', clock - time_s - 31 FROM u WHERE bits = 31 AND spd_sum // n >= 60
)
SELECT alert, CAST(late_s AS INTEGER) AS late_s, count(*) AS n_reports FROM l WHERE late_s >= 0 GROUP BY ALL
"""

SAVED_ZONE_TOTALS_SQL = """
SELECT vid, xway, dir, count(*) AS n, min(time_s) AS time1, max(time_s) AS time2, CAST(sum(spd) AS BIGINT) AS spd_sum,
       string_agg(DISTINCT CAST(seg AS VARCHAR), ',' ORDER BY CAST(seg AS VARCHAR)) AS segs
FROM position_reports WHERE spd IS NOT NULL AND seg BETWEEN 52 AND 56 GROUP BY vid, xway, dir
"""


def stream_alert_job_run(spark: SparkSession, stream_input: str, output_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run the three alert streams over a landed replay; each has its own checkpoint and CSV output.

    Every stream takes its event-time clock from all reports.  Returns the
    outputs as (alert, line) rows.
    """
    totals.run_avg_speed_fines(read_replay(spark, stream_input, STREAM_SCHEMA), f"{checkpoint_dir}/totals",
                               output_path(output_dir, AVG_SPEED_FINES_NAME), f"{checkpoint_dir}/{AVG_SPEED_FINES_NAME}")
    for name, op in ((SPEED_FINES_NAME, ops.stream_speed_fines), (ACCIDENTS_NAME, ops.stream_accidents)):
        stream = op(read_replay(spark, stream_input, STREAM_SCHEMA))
        run_available(stream, output_path(output_dir, name), f"{checkpoint_dir}/{name}", "append",
                      fmt="csv", options={"header": "false"})
    return read_alert_outputs(spark, output_dir)


def stream_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert job run continuously over the report stream."""
    base = work_dir(spark, "stream_alert_job")
    land_reports(spark, tables_dir, f"{base}/input")
    return stream_alert_job_run(spark, f"{base}/input", f"{base}/output", f"{base}/checkpoint")


STREAM_ALERT_JOB_SQL = (
    "SELECT 'speedfines' AS alert, concat_ws(',', time_s, vid, xway, seg, dir, spd) AS line FROM ("
    + STREAM_SPEED_FINES_SQL.strip() + ")\nUNION ALL\n"
    "SELECT 'avgspeedfines', concat_ws(',', time1, time2, vid, xway, dir, avg_spd) FROM ("
    + STREAM_AVG_SPEED_FINES_SQL.strip() + ")\nUNION ALL\n"
    "SELECT 'accidents', concat_ws(',', time1, time2, vid, xway, seg, dir, pos) FROM ("
    + STREAM_ACCIDENTS_SQL.strip() + ")\n")


def alert_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that were issued live a different number of times than a batch run over the same reports issues them."""
    return compare_alerts(stream_alert_job(spark, tables_dir), alert_lines(read_reports(spark, tables_dir)))


ALERT_RECONCILIATION_SQL = "WITH live AS (" + STREAM_ALERT_JOB_SQL + "), batch AS (" + BATCH_ALERTS_SQL + """)
SELECT alert, line, count(*) FILTER (live) AS n_live, count(*) FILTER (NOT live) AS n_batch
FROM (SELECT *, true AS live FROM live UNION ALL SELECT *, false FROM batch)
GROUP BY alert, line HAVING n_live <> n_batch
"""


def _replay_text(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    lines = read_text_lines(spark, tables_dir)
    land_replay(lines, folder, "line_id")
    return read_replay(spark, folder, lines.schema)


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts over the text stream, published as an upserted counts table."""
    base = work_dir(spark, "stream_word_count")
    counts = stream_word_counts(_replay_text(spark, tables_dir, f"{base}/input"))
    table = counts_table(spark, f"{base}/counts")
    publish_counts(counts, table, f"{base}/checkpoint")
    return table.read()


def stream_word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changelog of the live word count: batch_id, word, cnt for every changed total."""
    base = work_dir(spark, "stream_word_count_updates")
    counts = stream_word_counts(_replay_text(spark, tables_dir, f"{base}/input"))
    publish_changes(counts, f"{base}/changes", f"{base}/checkpoint")
    return read_changes(spark, f"{base}/changes")


def stream_parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files ingested as they land, whole files per micro-batch, with whole-file rejection."""
    base = work_dir(spark, "stream_parse_report_lines")
    lines = read_feed_lines(spark, tables_dir)
    land_replay(lines, f"{base}/input", "file")
    stream = read_replay(spark, f"{base}/input", lines.schema)
    ingest_stream(stream, f"{base}/reports", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/reports").drop("batch_id")


STREAM_WORD_COUNT_SQL = word_plans.WORD_COUNT_SQL
STREAM_PARSE_REPORT_LINES_SQL = feed_plans.PARSE_REPORT_LINES_SQL
