"""Alert semantics on small hand-built inputs: speeding, zone passes, stops and crashes."""

from __future__ import annotations

from collections import Counter

import pytest

from roadwatch.operators import alerts as ops
from tests.builders import reports, stop, zone_trip


def rows(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_speed_limit_is_inclusive(spark):
    df = reports(spark, [(0, 1, 89, 0, 1, 0, 10, 52800), (0, 2, 90, 0, 1, 0, 10, 52800),
                         (0, 3, None, 0, 1, 0, 10, 52800), (30, 2, 150, 1, 2, 1, 9, 50000)])
    got = ops.speed_fines(df)
    assert got.columns == ["time_s", "vid", "xway", "seg", "dir", "spd"]
    assert rows(got, "vid", "spd") == Counter({(2, 90): 1, (2, 150): 1})


def test_repeated_reports_are_fined_twice(spark):
    df = reports(spark, [(0, 1, 95, 0, 1, 0, 10, 52800)] * 2)
    assert ops.speed_fines(df).count() == 2


def test_both_directions_of_the_zone(spark):
    rising = zone_trip(range(200, 301, 25), [80, 75, 90, 85, 70], vid=21, xway=5)
    falling = zone_trip(range(500, 626, 25), [60, 65, 70, 55, 58, 62], segs=(56, 55, 54, 54, 53, 52), vid=22, xway=6, direction=1)
    df = reports(spark, rising + falling)
    expected = Counter({(200, 300, 21, 5, 0, 80): 1, (500, 625, 22, 6, 1, 61): 1})
    cols = ("time1", "time2", "vid", "xway", "dir", "avg_spd")
    assert rows(ops.avg_speed_fines(df), *cols) == expected
    assert rows(ops.trip_speed_fines(df), *cols) == expected


ZONE_CASES = [
    ("exactly the limit", zone_trip(range(0, 121, 30), [60] * 5), [(0, 120, 60)], [(0, 120, 60)]),
    ("truncation", zone_trip(range(0, 121, 30), [60, 60, 60, 60, 59]), [], []),
    ("slows at the end", zone_trip(range(0, 151, 30), [60] * 5 + [10], segs=(52, 53, 54, 55, 56, 56)),
     [(0, 120, 60)], []),
    ("dips and recovers", zone_trip(range(0, 181, 30), [60] * 5 + [50, 90], segs=(52, 53, 54, 55, 56, 56, 56)),
     [(0, 120, 60), (0, 180, 62)], [(0, 180, 62)]),
    ("comes back later", zone_trip(list(range(0, 121, 30)) + [1000], [70] * 5 + [80],
                                   segs=(52, 53, 54, 55, 56, 52)),
     [(0, 120, 70), (0, 1000, 71)], [(0, 120, 70)]),
    ("gap boundary", zone_trip(range(0, 125, 31), [70] * 5), [(0, 124, 70)], [(0, 124, 70)]),
    ("past the gap", zone_trip(range(0, 129, 32), [70] * 5), [(0, 128, 70)], []),
    ("missing segment", zone_trip(range(0, 91, 30), [70] * 4, segs=(52, 53, 55, 56)), [], []),
]


@pytest.mark.parametrize("name,trip,avg_expected,pass_expected", ZONE_CASES, ids=[c[0] for c in ZONE_CASES])
def test_zone_cases(spark, name, trip, avg_expected, pass_expected):
    df = reports(spark, trip)
    assert rows(ops.avg_speed_fines(df), "time1", "time2", "avg_spd") == Counter(avg_expected)
    assert rows(ops.trip_speed_fines(df), "time1", "time2", "avg_spd") == Counter(pass_expected)


def test_zone_running_stats_never_reset(spark):
    df = reports(spark, zone_trip([0, 30, 1000], [60, 70, 80], segs=(53, 52, 53)))
    got = sorted((r.n, r.time1, r.time2, r.spd_sum, r.segs) for r in ops.zone_running_stats(df).collect())
    assert got == [(1, 0, 0, 60, "53"), (2, 0, 30, 130, "52,53"), (3, 0, 1000, 210, "52,53")]


def test_zone_running_stats_orders_one_second_by_position(spark):
    # Two reports in the same second: the one at the smaller position is folded first.
    df = reports(spark, [(0, 1, 50, 0, 1, 0, 52, 300), (0, 1, 70, 0, 1, 0, 53, 200)])
    got = sorted((r.n, r.spd_sum, r.segs) for r in ops.zone_running_stats(df).collect())
    assert got == [(1, 70, "53"), (2, 120, "52,53")]


STOP_CASES = [
    ("too few", stop([0, 30, 60]), []),
    ("off the grid", stop([7, 37, 67, 97]), [(7, 97)]),
    ("position changes", stop([0, 30, 90]) + stop([60], pos=20006), []),
    ("window end is exclusive", stop([0, 30, 60, 120]), []),
    ("moving report is invisible", stop([0, 30, 60, 90]) + [(45, 3, 20, 0, 1, 0, 3, 20005)], [(0, 90)]),
    ("dense reports", stop([0, 1, 2, 3]), [(0, 3)] * 4),
    ("long stop", stop([0, 30, 60, 90, 120, 150]), [(0, 90), (30, 120), (60, 150)]),
]


@pytest.mark.parametrize("name,data,expected", STOP_CASES, ids=[c[0] for c in STOP_CASES])
def test_stop_cases(spark, name, data, expected):
    assert rows(ops.accidents(reports(spark, data)), "time1", "time2") == Counter(expected)


def test_only_the_vehicle_that_stays_has_an_accident(spark):
    waits = stop([10, 40, 70], vid=11, pos=42300, seg=8, xway=4, direction=1) + [(100, 11, 45, 4, 1, 1, 8, 42250)]
    stays = stop([10, 40, 70, 100, 130], vid=12, pos=42777, seg=8, xway=4, direction=1)
    got = rows(ops.accidents(reports(spark, waits + stays)), "time1", "time2", "vid", "xway", "seg", "dir", "pos")
    assert got == Counter({(10, 100, 12, 4, 8, 1, 42777): 1, (40, 130, 12, 4, 8, 1, 42777): 1})


def test_accident_takes_segment_of_latest_report(spark):
    data = stop([0, 30, 60], seg=10) + stop([90], seg=11)
    assert rows(ops.accidents(reports(spark, data)), "seg") == Counter({(11,): 1})


def test_stop_windows_match_accidents(spark):
    data = stop([0, 30, 60, 90, 120, 150]) + stop([0, 30, 60], vid=4)
    df = reports(spark, data)
    windows = ops.stop_windows(df)
    assert windows.where("stationary").count() == ops.accidents(df).count()


def test_hot_key_gives_same_running_totals_as_a_plain_fold(spark):
    # One vehicle key with many reports in the same seconds, as the placeholder id produces.
    data = [(t, 0, (t * 7 + i) % 151, 0, 1, 0, 52 + (t + i) % 5, (t * 13 + i) % 997)
            for t in range(0, 600, 3) for i in range(6)]
    got = sorted((r.n, r.spd_sum, r.segs, r.time1, r.time2) for r in ops.zone_running_stats(reports(spark, data)).collect())
    ordered = sorted(data, key=lambda r: (r[0], r[7], r[2], r[6]))
    n = s = 0
    segs = set()
    expected = []
    for r in ordered:
        n += 1
        s += r[2]
        segs.add(r[6])
        expected.append((n, s, ",".join(str(x) for x in sorted(segs)), 0, r[0]))
    assert got == sorted(expected)
