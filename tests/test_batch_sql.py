"""Every batch job with SQL beside it equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from roadwatch.plans import alerts, feed, jobs, quality, reviews, traffic, words
from tests.compare import assert_same

MODULES = (alerts, feed, jobs, quality, reviews, traffic, words)


def _jobs():
    out = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = getattr(module, name[:-4].lower(), None)
                if callable(fn):
                    out.append(pytest.param(fn, getattr(module, name), id=name[:-4].lower()))
    return out


JOBS = _jobs()


def test_every_job_is_collected():
    assert len(JOBS) >= 40


@pytest.mark.parametrize("fn,sql", JOBS)
def test_small_tables(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("fn,sql", [p for p in JOBS if p.id in {
    "avg_speed_fines", "trip_speed_fines", "accidents", "zone_running_stats", "late_reports",
    "zone_pass_speeds", "vehicle_id_overlaps", "accident_warnings", "running_word_count", "stop_episodes", "vehicle_trips", "parse_report_lines", "segment_speed_percentiles"}])
def test_medium_tables(spark, medium_dir, fn, sql):
    assert_same(fn(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("fn,sql", [p for p in JOBS if p.id in {
    "avg_speed_fines", "zone_running_stats", "late_reports", "conflicting_reports", "duplicate_reports",
    "report_quality_profile", "zone_pass_speeds", "vehicle_id_overlaps", "accident_warnings", "accidents", "stop_episodes", "line_token_counts", "word_count"}])
def test_odd_tables(spark, data_root, fn, sql):
    """The odd tables hold nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    assert_same(fn(spark, odd), odd, sql)


def test_report_line_errors_lists_exactly_the_invalid_lines(spark, data_root):
    for sf in ("sf0.001", "sf0.01"):
        d = f"{data_root}/{sf}"
        df = feed.report_line_errors(spark, d)
        assert_same(df.select("file", "line_no", "line"), d, feed.REPORT_LINE_ERROR_LINES_SQL)
        assert df.where("reason IS NULL OR reason = ''").count() == 0
