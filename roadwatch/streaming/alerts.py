"""Streaming alerts, traffic statistics and de-duplication over a report stream.

Event time is ``time_s`` shifted by one day (a multiple of every window step),
so reports at time 0 are not behind Spark's initial watermark; output times
are always taken from ``time_s``.  Predicates that drop reports are written to
reference the event-time column, which keeps Catalyst from pushing them below
the watermark: the watermark must see every report, moving or not.

Each report carries ``clock``, the greatest event time received before it.  It
misses the windows that end by then, and starts or extends no session once the
clock is a whole gap past it.  Lateness so depends on the reports alone, not on
how they fall into micro-batches; watermarks only decide when state may close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadwatch.functions.time import full_zone_mask, segment_bit, segment_set_string
from roadwatch.operators import alerts as batch
from roadwatch.schema import (
    AVG_SPEED_FINE_COLUMNS, AVG_SPEED_LIMIT, SESSION_GAP_S, SPEED_LIMIT, STOP_MIN_REPORTS,
    STOP_SLIDE_S, STOP_WINDOW_S, VEHICLE_KEY, ZONE,
)

K = list(VEHICLE_KEY)
EVENT_TIME = "ts"
# One day: a multiple of the 30 s and 60 s window steps.
EVENT_TIME_SHIFT_S = 86400


def with_event_time(reports: DataFrame, delay: str = "0 seconds") -> DataFrame:
    """Add the event-time column and a watermark taken from every report."""
    ts = F.timestamp_seconds(F.col("time_s").cast("long") + F.lit(EVENT_TIME_SHIFT_S))
    return reports.withColumn(EVENT_TIME, ts).withWatermark(EVENT_TIME, delay)


def pinned(pred: Column) -> Column:
    """``pred``, written so that it stays above the watermark."""
    return F.when(F.col(EVENT_TIME).isNotNull(), pred).otherwise(F.lit(False))


def before(end: Column) -> Column:
    """Whether no report received earlier had reached the event time ``end``, in seconds."""
    return F.coalesce(F.col("clock") < end, F.lit(True))


def in_open_windows(timed: DataFrame, size_s: int, slide_s: int) -> DataFrame:
    """One row per report and window ``w`` that was still open when the report came."""
    windows = timed.withColumn("w", F.window(EVENT_TIME, f"{size_s} seconds", f"{slide_s} seconds"))
    return windows.where(pinned(before(F.unix_seconds("w.end") - EVENT_TIME_SHIFT_S)))


def is_report() -> Column:
    """False for the closing marker row of a replay, which has no vehicle."""
    return F.col("vid").isNotNull()


def stream_speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """Speed fines as reports arrive; late reports are fined like any other."""
    return batch.speed_fines(reports, limit)


def stream_accidents(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S,
                     min_reports: int = STOP_MIN_REPORTS) -> DataFrame:
    """Accident rows, each emitted once when its window closes (append mode)."""
    timed = with_event_time(reports)
    stopped = timed.where(pinned((F.col("spd") == 0) & F.col("pos").isNotNull()))
    agg = in_open_windows(stopped, size_s, slide_s).groupBy(*K, "w").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        F.max(batch._pack_time_seg()).alias("last"))
    return (agg.where((F.col("n") >= min_reports) & (F.col("min_pos") == F.col("max_pos")))
            .select("time1", "time2", "vid", "xway", batch._unpack_seg(F.col("last")).alias("seg"),
                    "dir", F.col("min_pos").alias("pos")))


def stream_segment_minute_stats(reports: DataFrame) -> DataFrame:
    """Per-segment, per-minute statistics, emitted once when the minute closes."""
    timed = with_event_time(reports).where(pinned(is_report()))
    vehicles = in_open_windows(timed, 60, 60).groupBy("xway", "dir", "seg", "w", "vid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), F.count("spd").alias("n_spd"), F.min("time_s").alias("t"))
    agg = vehicles.groupBy("xway", "dir", "seg", "w").agg(
        F.sum("n").alias("n_reports"), F.count(F.lit(1)).alias("n_vehicles"),
        F.try_divide(F.sum("spd_sum").cast("double"), F.sum("n_spd")).alias("avg_spd"), F.min("t").alias("_t"))
    return agg.select("xway", "dir", "seg", F.expr("_t div 60").cast("int").alias("minute"),
                      "n_reports", "n_vehicles", "avg_spd")


def stream_dedup_reports(reports: DataFrame) -> DataFrame:
    """Each distinct report once, however late or out of order it arrives.

    Every distinct report stays in the state, spread over all tasks by its
    hash; for long streams use the RocksDB state store, which keeps it on disk.
    """
    return reports.where(is_report()).dropDuplicates(reports.columns)


def _sessions(reports: DataFrame, gap_s: int, pred: Column | None, aggs) -> DataFrame:
    # The delay keeps a session open while a report that is not late can still join it.
    timed = with_event_time(reports, f"{gap_s} seconds")
    keep = is_report() & before(F.col("time_s") + gap_s)
    keep = keep if pred is None else keep & pred
    session = F.session_window(EVENT_TIME, f"{gap_s} seconds")
    return timed.where(pinned(keep)).groupBy(*K, session.alias("s")).agg(*aggs)


def stream_vehicle_trips(reports: DataFrame, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Vehicle trips, each emitted once after ``gap_s`` seconds of silence."""
    out = _sessions(reports, gap_s, None, [
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        F.count(F.lit(1)).alias("n_reports"), F.size(F.collect_set("seg")).cast("long").alias("n_segs"),
        F.avg("spd").alias("avg_spd")])
    return out.select(*K, "time1", "time2", "n_reports", "n_segs", "avg_spd")


def stream_zone_passes(reports: DataFrame, zone: tuple[int, int] = ZONE, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Zone passes closed after ``gap_s`` seconds without a zone report."""
    lo, hi = zone
    pred = F.col("spd").isNotNull() & F.col("seg").between(lo, hi)
    out = _sessions(reports, gap_s, pred, [
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"),
        F.bit_or(segment_bit("seg", lo)).alias("bits")])
    return out.select(
        *K, "time1", "time2", F.col("n").cast("long").alias("n"), F.col("spd_sum").cast("long").alias("spd_sum"),
        F.expr("spd_sum div n").cast("int").alias("avg_spd"), "bits",
        segment_set_string("bits", lo, hi).alias("segs"),
        (F.col("bits") == full_zone_mask(lo, hi)).alias("covered"))


def stream_trip_speed_fines(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                            gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Per-pass zone fines, each emitted once when its pass closes."""
    return (stream_zone_passes(reports, zone, gap_s).where(batch.is_fined_pass(limit))
            .select(*AVG_SPEED_FINE_COLUMNS))
