"""Physical plans: pushdown, pruning, no Python in batch jobs, partial aggregation."""

from __future__ import annotations

import contextlib
import io

import pytest

from roadwatch.plans import alerts, feed, quality, traffic, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [alerts.speed_fines, alerts.avg_speed_fines, alerts.trip_speed_fines, alerts.accidents,
              alerts.zone_running_stats, feed.report_line_errors, feed.feed_file_audit,
              quality.late_reports, quality.conflicting_reports, traffic.vehicle_trips,
              traffic.segment_speed_percentiles, traffic.top_speed_reports, words.running_word_count,
              words.word_count_by_source, words.approx_word_count]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_stay_in_the_jvm(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_speed_fines_push_filter_and_prune_columns(spark, small_dir):
    plan = _plan(alerts.speed_fines(spark, small_dir))
    assert "PushedFilters: [IsNotNull(spd), GreaterThanOrEqual(spd,90)]" in plan
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "lane" not in read_schema and "pos" not in read_schema and "recv_ts" not in read_schema


def test_accident_windows_aggregate_by_hash(spark, small_dir):
    plan = _plan(alerts.accidents(spark, small_dir))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "EqualTo(spd,0)" in plan and plan.count("hashpartitioning(") == 1


def test_top_speed_reports_limit_before_shuffle(spark, small_dir):
    df = traffic.top_speed_reports(spark, small_dir)
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


def test_word_count_aggregates_partially(spark, small_dir):
    plan = _plan(words.word_count_by_source(spark, small_dir))
    assert plan.count("HashAggregate") >= 2
