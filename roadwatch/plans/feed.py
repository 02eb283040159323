"""Feed ingest jobs: validate landed feed files and turn accepted ones into reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import feed as ops
from roadwatch.session import ensure_checkpoint_dir, work_dir
from roadwatch.sources.tables import read_feed_lines

# DuckDB: a line is valid when, without one trailing CR, it has the valid
# shape and its first eight fields fit 32-bit integers.
_CLASSIFIED_CTE = """
c AS (
  SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS clean FROM feed_lines
), f AS (
  SELECT *, string_split(clean, ',') AS parts FROM c
), v AS (
  SELECT *,
         regexp_full_match(clean, '(?s)[+-]?[0-9]+(,[+-]?[0-9]+){7}(,.*)?')
         AND TRY_CAST(parts[1] AS INTEGER) IS NOT NULL AND TRY_CAST(parts[2] AS INTEGER) IS NOT NULL
         AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL AND TRY_CAST(parts[4] AS INTEGER) IS NOT NULL
         AND TRY_CAST(parts[5] AS INTEGER) IS NOT NULL AND TRY_CAST(parts[6] AS INTEGER) IS NOT NULL
         AND TRY_CAST(parts[7] AS INTEGER) IS NOT NULL AND TRY_CAST(parts[8] AS INTEGER) IS NOT NULL
         AS valid
  FROM f
)"""

PARSE_REPORT_LINES_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT file, line_no,
       CAST(parts[1] AS INTEGER) AS time_s, CAST(parts[2] AS INTEGER) AS vid,
       CAST(parts[3] AS INTEGER) AS spd, CAST(parts[4] AS INTEGER) AS xway,
       CAST(parts[5] AS INTEGER) AS lane, CAST(parts[6] AS INTEGER) AS dir,
       CAST(parts[7] AS INTEGER) AS seg, CAST(parts[8] AS INTEGER) AS pos
FROM v WHERE file NOT IN (SELECT file FROM v WHERE NOT valid)
"""


def parse_report_lines_job(spark: SparkSession, tables_dir: str, reports_path: str,
                           quarantine_path: str) -> DataFrame:
    """Validate all feed lines, quarantine rejected files, write accepted reports; return them."""
    ensure_checkpoint_dir(spark)
    ops.ingest(read_feed_lines(spark, tables_dir), reports_path, quarantine_path)
    return spark.read.parquet(reports_path)


def parse_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed reports of every accepted feed file, written as a table."""
    base = work_dir(spark, "parse_report_lines")
    return parse_report_lines_job(spark, tables_dir, f"{base}/reports", f"{base}/quarantine")


REPORT_LINE_ERROR_LINES_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT file, line_no, line FROM v WHERE NOT valid
"""


def report_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed feed line with a reason."""
    return ops.report_line_errors(read_feed_lines(spark, tables_dir))


FEED_FILE_AUDIT_SQL = "WITH" + _CLASSIFIED_CTE + """
SELECT file, count(*) AS n_lines, count(*) FILTER (WHERE NOT valid) AS n_invalid,
       min(line_no) FILTER (WHERE NOT valid) AS first_invalid,
       count(*) FILTER (WHERE NOT valid) = 0 AS accepted
FROM v GROUP BY file
"""


def feed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed file: lines, malformed lines and whether ingest accepts it."""
    return ops.feed_file_audit(read_feed_lines(spark, tables_dir))


FEED_REPEATED_LINES_SQL = """
SELECT file, line, count(*) AS copies, min(line_no) AS first_line_no
FROM feed_lines GROUP BY file, line HAVING count(*) >= 2
"""


def feed_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-sent lines: the same text on two or more lines of one file."""
    return ops.repeated_lines(read_feed_lines(spark, tables_dir))
