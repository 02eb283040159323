"""Streaming operators on small replayed inputs, cut into micro-batches by receive time."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from roadwatch.operators import alerts as batch_ops
from roadwatch.operators.scans import prefix_scan
from roadwatch.schema import REPORT_SCHEMA, STREAM_SCHEMA
from roadwatch.session import work_dir
from roadwatch.sources.replay import land_clocked_replay, land_replay, read_replay
from roadwatch.streaming import alerts as ops
from roadwatch.streaming import totals
from roadwatch.streaming.runner import run_available
from tests.builders import reports, stop, zone_trip

MARKER = {"time_s": 10_000_000}


def _landed(spark, rows, marker=True):
    df = prefix_scan(reports(spark, rows), "recv_ts", "time_s", "clock").select(*STREAM_SCHEMA.fieldNames())
    base = work_dir(spark, "stream-test")
    land_replay(df, f"{base}/in", "recv_ts", marker=MARKER if marker else None)
    return base, read_replay(spark, f"{base}/in", STREAM_SCHEMA)


def _stream(spark, rows, op, marker=True):
    base, stream = _landed(spark, rows, marker)
    run_available(op(stream), f"{base}/out", f"{base}/cp")
    return spark.read.parquet(f"{base}/out")


def _avg_speed_fines(spark, rows):
    base, stream = _landed(spark, rows)
    totals.run_avg_speed_fines(stream, f"{base}/totals", f"{base}/fines", f"{base}/cp")
    return totals.read_fines(spark, f"{base}/fines")


def _rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_moving_traffic_closes_accident_windows(spark):
    # No closing marker: only another vehicle's moving report moves event time on.
    rows = stop([0, 30, 60, 90]) + [(1000, 8, 50, 1, 1, 0, 10, 52800, 1001)]
    got = _stream(spark, rows, ops.stream_accidents, marker=False)
    assert _rows(got, "time1", "time2", "vid") == Counter({(0, 90, 3): 1})


def test_time_zero_is_not_late(spark):
    got = _stream(spark, zone_trip(range(0, 121, 30), [70] * 5), ops.stream_trip_speed_fines)
    assert _rows(got, "time1", "time2", "avg_spd") == Counter({(0, 120, 70): 1})


def test_session_across_batches(spark):
    rows = [(100, 1, 50, 0, 1, 0, 10, 52800, 101),
            (131, 2, 50, 0, 1, 0, 10, 52800, 201),
            (131, 1, 50, 0, 1, 0, 10, 52900, 301)]
    got = _stream(spark, rows, ops.stream_vehicle_trips)
    assert _rows(got, "vid", "time1", "time2", "n_reports") == Counter({(1, 100, 131, 2): 1, (2, 131, 131, 1): 1})


def test_late_reports_miss_closed_windows_but_are_fined(spark):
    rows = ([(1000, 8, 50, 1, 1, 0, 10, 52800, 1001), (1100, 8, 50, 1, 1, 0, 10, 52800, 1101)]
            + [r + (1250,) for r in stop([0, 30, 60, 90])] + [(50, 9, 120, 0, 1, 0, 1, 5280, 1250)])
    assert _stream(spark, rows, ops.stream_accidents).count() == 0
    assert _rows(_stream(spark, rows, ops.stream_speed_fines), "vid", "spd") == Counter({(9, 120): 1})


def test_stream_equals_batch_on_time_ordered_reports(spark):
    rows = (zone_trip(range(0, 181, 30), [60] * 5 + [50, 90], segs=(52, 53, 54, 55, 56, 56, 56))
            + stop([200, 230, 260, 290, 320], vid=5) + zone_trip(range(400, 521, 30), [80] * 5, vid=6))
    df = reports(spark, rows)
    cols = ("time1", "time2", "vid", "xway", "dir", "avg_spd")
    assert _rows(_stream(spark, rows, ops.stream_trip_speed_fines), *cols) == _rows(batch_ops.trip_speed_fines(df), *cols)
    assert _rows(_avg_speed_fines(spark, rows), *cols) == _rows(batch_ops.avg_speed_fines(df), *cols)
    acc = ("time1", "time2", "vid", "seg", "pos")
    assert _rows(_stream(spark, rows, ops.stream_accidents), *acc) == _rows(batch_ops.accidents(df), *acc)


def test_zone_totals_fold_in_arrival_order(spark):
    # The report of time 30 arrives after the report of time 60.
    rows = [(0, 1, 60, 0, 1, 0, 52, 100, 1), (60, 1, 80, 0, 1, 0, 54, 300, 61), (30, 1, 70, 0, 1, 0, 53, 200, 161)]
    base, stream = _landed(spark, rows)
    got = totals.run_zone_running_stats(stream, f"{base}/totals", f"{base}/cp")
    assert sorted((r.n, r.time_s, r.time1, r.time2, r.spd_sum, r.segs) for r in got.collect()) == [
        (1, 0, 0, 0, 60, "52"), (2, 60, 0, 60, 140, "52,54"), (3, 30, 0, 60, 210, "52,53,54")]


def test_restart_neither_loses_nor_repeats(spark):
    base = work_dir(spark, "restart-test")
    first = [(t, 1, 95, 0, 1, 0, 1, 5280, t + 1) for t in range(0, 300, 30)]
    later = [(t, 2, 99, 0, 1, 0, 1, 5280, t + 1) for t in range(300, 600, 30)]
    df1 = reports(spark, first)
    land_replay(df1, f"{base}/in", "recv_ts")
    run_available(ops.stream_speed_fines(read_replay(spark, f"{base}/in", REPORT_SCHEMA)), f"{base}/out", f"{base}/cp")
    # More files land after the first run stopped; the query resumes from its checkpoint.
    df2 = reports(spark, later)
    df2.write.mode("append").parquet(f"{base}/in")
    run_available(ops.stream_speed_fines(read_replay(spark, f"{base}/in", REPORT_SCHEMA)), f"{base}/out", f"{base}/cp")
    out = spark.read.parquet(f"{base}/out")
    assert _rows(out, "vid", "time_s") == Counter({(r[1], r[0]): 1 for r in first + later})


def test_dedup_stream_emits_each_report_once(spark):
    rows = [(0, 1, 50, 0, 1, 0, 1, 5280, 1)] * 3 + [(0, 1, None, 0, 1, 0, 1, None, 1)] * 2 + [(30, 1, 50, 0, 1, 0, 1, 5300, 150)]
    got = _stream(spark, rows, lambda r: ops.stream_dedup_reports(r.drop("clock")))
    assert got.count() == 3


def test_lateness_is_judged_per_report(spark):
    # The report at time 90 arrives after another vehicle's report at 125, so it
    # misses the window [0, 120) but still counts for the later windows.
    rows = ([r + (r[0] + 1,) for r in stop([0, 30, 60])] + [(125, 8, 50, 1, 1, 0, 10, 52800, 126)]
            + [r + (127,) for r in stop([90])] + [r + (r[0] + 1,) for r in stop([150], vid=9)])
    assert batch_ops.accidents(reports(spark, rows)).count() == 1
    assert _stream(spark, rows, ops.stream_accidents).count() == 0


def test_report_a_whole_gap_behind_starts_no_trip(spark):
    rows = [(131, 2, 50, 0, 1, 0, 10, 52800, 132), (100, 1, 50, 0, 1, 0, 10, 52800, 133), (101, 3, 50, 0, 1, 0, 10, 52800, 134)]
    assert _rows(_stream(spark, rows, ops.stream_vehicle_trips), "vid") == Counter({(2,): 1, (3,): 1})


def test_report_on_time_joins_its_trip_in_a_later_batch(spark):
    rows = [(1750, 1, 50, 0, 1, 0, 10, 52800, 1751), (1800, 2, 50, 0, 1, 0, 10, 52800, 1801), (1775, 1, 50, 0, 1, 0, 10, 52900, 1802)]
    got = _stream(spark, rows, ops.stream_vehicle_trips)
    assert _rows(got, "vid", "time1", "time2") == Counter({(1, 1750, 1775): 1, (2, 1800, 1800): 1})


def test_report_hours_late_enters_the_totals(spark):
    # Without the fast report of segment 54, five hours late, the zone is never covered.
    trip = zone_trip(range(0, 121, 30), [70] * 5)
    rows = ([r + (r[0] + 1,) for r in trip if r[6] != 54] + [(18000, 8, 50, 1, 1, 0, 10, 52800, 18001)]
            + [r + (18002,) for r in trip if r[6] == 54] + [(18010, 1, 70, 0, 1, 0, 56, 56 * 5280, 18011)])
    got = _avg_speed_fines(spark, rows)
    assert _rows(got, "time1", "time2", "avg_spd") == Counter({(0, 18010, 70): 1})


def test_minute_stats_count_vehicles_and_known_speeds(spark):
    rows = [(5, 1, 50, 0, 1, 0, 10, 52800), (20, 1, None, 0, 1, 0, 10, 52800), (40, 2, 60, 0, 1, 0, 10, 52800), (70, 3, None, 0, 1, 0, 10, 52800)]
    got = _stream(spark, rows, ops.stream_segment_minute_stats)
    assert _rows(got, "minute", "n_reports", "n_vehicles", "avg_spd") == Counter({(0, 3, 2, 55.0): 1, (1, 1, 1, None): 1})


def test_dedup_keeps_reports_that_arrive_out_of_order(spark):
    early, late = ((t, 4, 50, 0, 1, 0, 10, 52800, recv) for t, recv in ((10, 20), (4000, 5000)))
    folder = work_dir(spark, "dedup-test")
    for rows in ([late, late], [early], [early, late]):
        reports(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(REPORT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    run_available(ops.stream_dedup_reports(stream), f"{folder}/out", f"{folder}/cp")
    assert _rows(spark.read.parquet(f"{folder}/out"), "time_s") == Counter({(10,): 1, (4000,): 1})


def test_fines_and_totals_go_on_after_a_stop(spark):
    trip = zone_trip(range(0, 121, 30), [70] * 5) + zone_trip(range(3, 124, 30), [80] * 5, vid=2)
    base = work_dir(spark, "stop-test")
    df = prefix_scan(reports(spark, trip), "recv_ts", "time_s", "clock").select(*STREAM_SCHEMA.fieldNames())
    last = spark.createDataFrame([{**dict.fromkeys(STREAM_SCHEMA.fieldNames()), **MARKER}], STREAM_SCHEMA)
    # The job stops in the middle of both trips, and once more before their sessions have closed.
    for part in (df.where("time_s < 70"), df.where("time_s >= 70"), last):
        part.coalesce(1).write.mode("append").parquet(f"{base}/in")
        stream = spark.readStream.schema(STREAM_SCHEMA).parquet(f"{base}/in")
        job = totals.run_avg_speed_fines(stream, f"{base}/totals", f"{base}/fines", f"{base}/cp")
    assert _rows(totals.read_fines(spark, f"{base}/fines"), "vid", "time1", "time2", "avg_spd") == Counter({(1, 0, 120, 70): 1, (2, 3, 123, 80): 1})
    assert _rows(job.totals.saved(), "vid", "n", "spd_sum", "segs") == Counter({(1, 5, 350, "52,53,54,55,56"): 1, (2, 5, 400, "52,53,54,55,56"): 1})
    assert totals.saved_total_differences(job.totals.saved(), df).count() == 0
    assert totals.saved_total_differences(job.totals.saved(), df.where("time_s > 0")).count() == 1


def test_a_batch_delivered_again_counts_once(spark):
    base = work_dir(spark, "again-test")
    df = prefix_scan(reports(spark, zone_trip(range(0, 121, 30), [70] * 5)), "recv_ts", "time_s", "clock")
    kept = totals.ZoneTotals(spark, f"{base}/totals")
    for batch_id, part in ((0, df.where("time_s < 50")), (1, df.where("time_s >= 50")), (1, df.where("time_s >= 50"))):
        updates = kept.add(part, batch_id, f"{base}/updates/{batch_id}")
    assert _rows(updates, "time_s", "n", "spd_sum") == Counter({(60, 3, 210): 1, (90, 4, 280): 1, (120, 5, 350): 1})
    assert kept.saved().first().n == 5


def test_landed_reports_carry_the_clock_of_all_earlier_ones(spark):
    # Arrivals tie, run against event time and leave gaps; the last report is the latest to arrive.
    rows = [((i * 37) % 101, i, 50, 0, 1, 0, 10, 52800, i // 3) for i in range(90)] + [(5, 99, 50, 0, 1, 0, 10, 52800, 10_000)]
    df = reports(spark, rows)
    folder = work_dir(spark, "clock-test")
    land_clocked_replay(df, folder, "recv_ts", "time_s", "clock", MARKER)
    landed = spark.read.schema(STREAM_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    expected = prefix_scan(df, "recv_ts", "time_s", "clock").select(*STREAM_SCHEMA.fieldNames())
    assert Counter(landed.where("vid IS NOT NULL").collect()) == Counter(expected.collect())
    files = (landed.select("recv_ts", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_modification_time").alias("at"))
             .groupBy("file", "at").agg(F.min("recv_ts").alias("first"), F.max("recv_ts").alias("last")).orderBy("at").collect())
    assert len(files) > 2 and files[-1].first is None
    assert all(a.last < b.first for a, b in zip(files[:-2], files[1:-1]))


def test_an_empty_recording_is_landed_as_its_marker(spark):
    folder = work_dir(spark, "clock-test")
    land_clocked_replay(reports(spark, []), folder, "recv_ts", "time_s", "clock", MARKER)
    landed = spark.read.schema(STREAM_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
    assert [r.time_s for r in landed.collect()] == [MARKER["time_s"]]
