"""Data-quality checks on position reports: copies, conflicts, bad segments, late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadwatch.operators.scans import exclusive_prefix_max
from roadwatch.schema import REPORT_COLUMNS, REPORT_FIELDS, SEGMENT_FEET

ALL = list(REPORT_COLUMNS)


def dedup_reports(reports: DataFrame) -> DataFrame:
    """One row per distinct report; copies agree on all nine columns, nulls included.

    ``distinct`` aggregates partially in every task, so a report re-sent many
    times collapses before the shuffle.
    """
    return reports.select(*ALL).distinct()


def duplicate_reports(reports: DataFrame) -> DataFrame:
    """Reports stored more than once, with their number of copies."""
    return (reports.groupBy(*ALL).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_reports(reports: DataFrame) -> DataFrame:
    """(vid, time_s) pairs with two or more different report contents, receive time ignored."""
    content = [c for c in REPORT_FIELDS if c not in ("vid", "time_s")]
    versions = reports.groupBy("vid", "time_s", *content).agg(F.count(F.lit(1)).alias("c"))
    return (versions.groupBy("vid", "time_s")
            .agg(F.count(F.lit(1)).alias("n_versions"), F.sum("c").cast("long").alias("n_rows"))
            .where(F.col("n_versions") >= 2))


def seg_pos_mismatch(reports: DataFrame, segment_feet: int = SEGMENT_FEET) -> DataFrame:
    """Reports whose segment is not the one their position lies in."""
    expected = F.expr(f"pos div {segment_feet}").cast("int")
    return (reports.where(F.col("pos").isNotNull() & (F.col("seg") != expected))
            .select(*ALL, expected.alias("expected_seg")))


def report_quality_profile(reports: DataFrame) -> DataFrame:
    """Per column: rows, nulls and distinct non-null values.

    The table is unpivoted to (column, value) pairs and counted per distinct
    pair with partial aggregation, then per column; one pass over the data.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      (F.unix_micros(F.col(c)) if c == "recv_ts" else F.col(c).cast("long")).alias("v"))
             for c in ALL]
    long = reports.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.v")
    per_value = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("c").cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).cast("long").alias("n_null"),
        F.count("v").alias("n_distinct"))
    return profile


def late_reports(reports: DataFrame) -> DataFrame:
    """Reports that arrived after a report with a later event time.

    ``behind_s`` is the greatest event time among reports received strictly
    earlier, minus the report's own.  The "received earlier" maximum is a
    distributed prefix scan in receive order (see
    :func:`roadwatch.operators.scans.exclusive_prefix_max`).
    """
    with_before = exclusive_prefix_max(
        reports.select(*ALL, F.unix_micros("recv_ts").alias("_recv_us")), "_recv_us", "time_s", "_before")
    return (with_before.where(F.col("_before") > F.col("time_s"))
            .select(*ALL, (F.col("_before") - F.col("time_s")).cast("int").alias("behind_s")))
