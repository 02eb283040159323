"""The three alerts of the traffic job and their intermediates.

Speed fines are a filter and a projection.  Average-speed fines and per-pass
fines sessionise the reports of each vehicle inside the monitored zone, and
accidents look for vehicles stopped at one position in two-minute sliding
windows.  A vehicle is keyed by (vid, xway, dir) throughout.

All ordered per-vehicle work goes through the tick helpers in
:mod:`roadwatch.operators.scans`, so the shared placeholder id 0, which holds
a large share of all reports, never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.functions.time import event_time, full_zone_mask, segment_bit, segment_set_string
from roadwatch.operators.scans import gap_sessions
from roadwatch.schema import (
    ACCIDENT_COLUMNS, ACCIDENTS_NAME, AVG_SPEED_FINE_COLUMNS, AVG_SPEED_FINES_NAME, AVG_SPEED_LIMIT, SESSION_GAP_S, SPEED_FINE_COLUMNS,
    SPEED_FINES_NAME, SPEED_LIMIT, STOP_MIN_REPORTS, STOP_SLIDE_S, STOP_WINDOW_S, VEHICLE_KEY, ZONE,
)

K = list(VEHICLE_KEY)



def zone_order():
    """Order of a vehicle's zone reports within one second: pos, spd, seg; nulls last."""
    return [F.col("pos").asc_nulls_last(), F.col("spd").asc_nulls_last(), F.col("seg").asc_nulls_last()]


def speed_fines(reports: DataFrame, limit: int = SPEED_LIMIT) -> DataFrame:
    """One fine per report at or above ``limit``; nothing is deduplicated."""
    return reports.where(F.col("spd") >= limit).select(*SPEED_FINE_COLUMNS)


def zone_reports(reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Reports with a speed inside the zone's segments, with the segment's zone bit."""
    lo, hi = zone
    return (reports.where(F.col("spd").isNotNull() & F.col("seg").between(lo, hi))
            .select(*K, "time_s", "pos", "spd", "seg", segment_bit("seg", lo).alias("bit")))


def zone_running_stats(reports: DataFrame, zone: tuple[int, int] = ZONE) -> DataFrame:
    """Running per-vehicle totals after every zone report; never reset.

    Per vehicle the zone reports are ordered by (time_s, pos, spd, seg).  For
    each report r: n (1-based place), time1/time2 (least/greatest time so far),
    spd_sum and the set of segments seen, as a bit set ``bits`` and as text
    ``segs``.

    Two-level prefix: running totals inside each (vehicle, second) come from a
    window partitioned by vehicle and second; totals of all earlier seconds
    come from a window over one row per (vehicle, second).
    """
    lo, hi = zone
    z = zone_reports(reports, zone)
    inside = Window.partitionBy(*K, "time_s").orderBy(*zone_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = z.select(*K, "time_s",
                    F.count(F.lit(1)).over(inside).alias("n_in"),
                    F.sum("spd").over(inside).alias("sum_in"),
                    F.bit_or("bit").over(inside).alias("bits_in"))
    # One row per (vehicle, second), aggregated partially before its shuffle.
    ticks = z.groupBy(*K, "time_s").agg(F.count(F.lit(1)).alias("tn"), F.sum("spd").alias("ts"),
                                         F.bit_or("bit").alias("tb"))
    earlier = Window.partitionBy(*K).orderBy("time_s").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*K)
    ticks = ticks.select(
        *K, "time_s",
        F.coalesce(F.sum("tn").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("ts").over(earlier), F.lit(0)).alias("sum_before"),
        F.coalesce(F.bit_or("tb").over(earlier), F.lit(0)).alias("bits_before"),
        F.min("time_s").over(whole).alias("time1"))
    out = rows.join(ticks, [*K, "time_s"])
    bits = F.col("bits_before").bitwiseOR(F.col("bits_in"))
    return out.select(
        *K, "time_s",
        (F.col("n_before") + F.col("n_in")).cast("long").alias("n"),
        F.col("time1").cast("int").alias("time1"),
        F.col("time_s").alias("time2"),
        (F.col("sum_before") + F.col("sum_in")).cast("long").alias("spd_sum"),
        bits.alias("bits"),
        segment_set_string(bits, lo, hi).alias("segs"))


def avg_speed_fines(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                    gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Fines for vehicles whose running zone average reaches ``limit``.

    An update of :func:`zone_running_stats` qualifies when its segment set
    covers the whole zone and spd_sum div n >= limit.  Qualifying updates of a
    vehicle, taken at their report's time, form sessions split by gaps of more
    than ``gap_s`` seconds; each session yields its last update (greatest
    time2, later in fold order on ties).  Totals are never reset, so time1 may
    belong to an earlier pass.
    """
    return fines_of_updates(zone_running_stats(reports, zone), zone, limit, gap_s)


def fines_of_updates(stats: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                     gap_s: int = SESSION_GAP_S) -> DataFrame:
    """The fines of :func:`avg_speed_fines` from running totals."""
    lo, hi = zone
    avg = F.expr("spd_sum div n")
    qualifying = stats.where((F.col("bits") == full_zone_mask(lo, hi)) & (avg >= limit))
    # Per (vehicle, second) the last qualifying update.  time1 is the vehicle's
    # first zone time on every update and time2 the report's own time, so only
    # the average varies.
    ticks = qualifying.groupBy(*K, "time_s").agg(
        F.min("time1").alias("time1"), F.max_by(avg.cast("int"), "n").alias("last"))
    sessions = gap_sessions(ticks, K, "time_s", gap_s)
    # Per session the update with the greatest time2: the last second's.
    fines = sessions.groupBy(*K, "session").agg(
        F.min("time1").alias("time1"), F.max("time_s").alias("time2"),
        F.max_by("last", "time_s").alias("avg_spd"))
    return fines.select("time1", "time2", *K, "avg_spd")


def _pack(high, low):
    """(high, low) packed into one long ordered like the pair; low is a 32-bit int."""
    return high.cast("long") * F.lit(1 << 32) + (low.cast("long") + F.lit(1 << 31))


def _unpack_low(packed):
    return (packed.bitwiseAND(F.lit(0xFFFFFFFF)) - F.lit(1 << 31)).cast("int")


def zone_passes(reports: DataFrame, zone: tuple[int, int] = ZONE, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Every pass of a vehicle through the zone, fined or not.

    Zone reports of a vehicle, sorted by time, form passes split by gaps of
    more than ``gap_s`` seconds.  Columns: vid, xway, dir, time1, time2, n,
    spd_sum, avg_spd (spd_sum div n), bits and segs (segments seen) and
    covered (all zone segments seen).
    """
    lo, hi = zone
    ticks = zone_reports(reports, zone).groupBy(*K, "time_s").agg(
        F.count(F.lit(1)).alias("n"), F.sum("spd").alias("spd_sum"), F.bit_or("bit").alias("bits"))
    sessions = gap_sessions(ticks, K, "time_s", gap_s)
    passes = sessions.groupBy(*K, "session").agg(
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        F.sum("n").alias("n"), F.sum("spd_sum").alias("spd_sum"), F.bit_or("bits").alias("bits"))
    return passes.select(
        *K, "time1", "time2", F.col("n").cast("long").alias("n"),
        F.col("spd_sum").cast("long").alias("spd_sum"),
        F.expr("spd_sum div n").cast("int").alias("avg_spd"),
        "bits", segment_set_string("bits", lo, hi).alias("segs"),
        (F.col("bits") == full_zone_mask(lo, hi)).alias("covered"))


def is_fined_pass(limit: int = AVG_SPEED_LIMIT):
    """Predicate on :func:`zone_passes` rows: covered, of positive duration, fast enough."""
    return F.col("covered") & (F.col("time1") < F.col("time2")) & (F.col("avg_spd") >= limit)


def trip_speed_fines(reports: DataFrame, zone: tuple[int, int] = ZONE, limit: int = AVG_SPEED_LIMIT,
                     gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Fines for single passes that cover the zone with an average of at least ``limit``."""
    return (zone_passes(reports, zone, gap_s).where(is_fined_pass(limit))
            .select(*AVG_SPEED_FINE_COLUMNS))


def stopped_reports(reports: DataFrame) -> DataFrame:
    """Reports of vehicles standing still at a known position."""
    return reports.where((F.col("spd") == 0) & F.col("pos").isNotNull())


def _pack_time_seg(time_col: str = "time_s", seg_col: str = "seg"):
    """(time, seg) packed into one long whose order is the pair's order."""
    return _pack(F.col(time_col), F.col(seg_col))


def _unpack_seg(packed):
    return _unpack_low(packed)


def stop_windows(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S,
                 min_reports: int = STOP_MIN_REPORTS) -> DataFrame:
    """Per vehicle and sliding window, the stopped reports in it and the stationarity test.

    Windows are [slide*w, slide*w + size) seconds.  Columns: vid, xway, dir,
    win_start, n, min_pos, max_pos, time1, time2, seg (of the report with the
    greatest (time_s, seg)), stationary (n >= min_reports, one position).
    The grouping aggregates partially before the shuffle, so a busy vehicle
    spreads over its windows.
    """
    stopped = stopped_reports(reports).withColumn("ts", event_time("time_s"))
    window = F.window("ts", f"{size_s} seconds", f"{slide_s} seconds")
    agg = stopped.groupBy(*K, window.alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("min_pos"), F.max("pos").alias("max_pos"),
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2"),
        F.max(_pack_time_seg()).alias("last"))
    return agg.select(
        *K, F.unix_seconds(F.col("w.start")).cast("int").alias("win_start"),
        F.col("n").cast("long").alias("n"), "min_pos", "max_pos", "time1", "time2",
        _unpack_seg(F.col("last")).alias("seg"),
        ((F.col("n") >= min_reports) & (F.col("min_pos") == F.col("max_pos"))).alias("stationary"))


def accidents(reports: DataFrame, size_s: int = STOP_WINDOW_S, slide_s: int = STOP_SLIDE_S,
              min_reports: int = STOP_MIN_REPORTS) -> DataFrame:
    """One row per vehicle and window with at least ``min_reports`` stopped reports at one position.

    Overlapping windows are not merged: a stop of n reports 30 s apart gives
    n - 3 rows.
    """
    return (stop_windows(reports, size_s, slide_s, min_reports).where("stationary")
            .select("time1", "time2", "vid", "xway", "seg", "dir", F.col("min_pos").alias("pos")))


def alert_lines(reports: DataFrame) -> DataFrame:
    """The three alerts as rows (alert, line), the line as in the CSV outputs."""
    found = ((SPEED_FINES_NAME, speed_fines(reports), SPEED_FINE_COLUMNS), (AVG_SPEED_FINES_NAME, avg_speed_fines(reports), AVG_SPEED_FINE_COLUMNS),
             (ACCIDENTS_NAME, accidents(reports), ACCIDENT_COLUMNS))
    parts = [rows.select(F.lit(name).alias("alert"), F.concat_ws(",", *columns).alias("line")) for name, rows, columns in found]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def compare_alerts(live: DataFrame, batch: DataFrame) -> DataFrame:
    """Alerts that occur a different number of times on the two sides: alert, line, n_live, n_batch."""
    both = live.select("alert", "line", F.lit(1).alias("live")).unionByName(batch.select("alert", "line", F.lit(0).alias("live")))
    return (both.groupBy("alert", "line").agg(F.sum("live").alias("n_live"), F.sum(1 - F.col("live")).alias("n_batch"))
            .where("n_live != n_batch"))
