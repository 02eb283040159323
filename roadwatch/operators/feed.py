"""Ingest of landed CSV feed files.

Every line is validated, including fields that no alert reads, and a file with
one malformed line is rejected whole: a partly valid file points at a broken
collector, so none of its reports are trusted.  Validation is a column expression on each line; the set of rejected
files is a grouped aggregate (partial per task, so a huge file costs one row
per task), and accepted lines are found with an anti-join against that set,
which adaptive execution broadcasts when it is measured small and otherwise
runs as a sort-merge join with skewed files split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.functions.feed import clean_line, line_fields, line_is_valid, line_problem
from roadwatch.schema import REPORT_FIELDS


def classify_lines(lines: DataFrame) -> DataFrame:
    """file, line_no, line, fields (array<int>), valid, reason (null when valid)."""
    clean = clean_line("line")
    fields = line_fields(clean)
    return lines.select("file", "line_no", "line", fields.alias("fields"),
                        line_is_valid(clean, fields).alias("valid"),
                        line_problem(clean, fields).alias("reason"))


def report_line_errors(lines: DataFrame) -> DataFrame:
    """Every malformed line with a short reason."""
    return classify_lines(lines).where(~F.col("valid")).select("file", "line_no", "line", "reason")


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files holding at least one malformed line: one row per file."""
    return report_line_errors(lines).select("file").distinct()


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per file: lines, malformed lines, first malformed line number, accepted."""
    c = classify_lines(lines)
    return (c.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("n_invalid"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_invalid"))
        .withColumn("accepted", F.col("n_invalid") == 0))


def accepted_reports(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Typed reports of every line of an accepted file: file, line_no and the eight fields.

    ``rejected`` is the result of :func:`rejected_files` when already at
    hand.  Every line of an accepted file is valid, so the lines are only
    split and cast here, not validated again.
    """
    rejected = rejected_files(lines) if rejected is None else rejected
    fields = line_fields(clean_line("line"))
    good = lines.join(rejected, "file", "left_anti")
    return good.select("file", "line_no", *[fields[i].alias(name) for i, name in enumerate(REPORT_FIELDS)])


def quarantined_lines(lines: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """All lines of rejected files, with the reason for the malformed ones."""
    rejected = rejected_files(lines) if rejected is None else rejected
    return (classify_lines(lines.join(rejected, "file", "left_semi"))
            .select("file", "line_no", "line", "reason"))


def ingest(lines: DataFrame, reports_path: str, quarantine_path: str) -> None:
    """Write accepted reports and quarantined files as Parquet tables.

    The set of rejected files is computed once and checkpointed, so the two
    writes scan the lines once each and only the rejected files' lines are
    validated a second time.
    """
    rejected = rejected_files(lines).checkpoint()
    quarantined_lines(lines, rejected).write.mode("overwrite").parquet(quarantine_path)
    accepted_reports(lines, rejected).write.mode("overwrite").parquet(reports_path)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Texts stored on two or more lines of one file: file, line, copies, first_line_no."""
    return (lines.groupBy("file", "line").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("copies") >= 2))
