"""Small hand-built inputs for the tests; all reports are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import REPORT_SCHEMA

EPOCH = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def reports(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Position reports from (time_s, vid, spd, xway, lane, dir, seg, pos[, recv_offset_s]) tuples.

    Without a receive offset a report is received one second after its event time.
    """
    full = []
    for r in rows:
        recv = r[8] if len(r) > 8 else r[0] + 1
        full.append(tuple(r[:8]) + (EPOCH + dt.timedelta(seconds=recv),))
    return spark.createDataFrame(full, REPORT_SCHEMA)


def zone_trip(times, speeds, segs=(52, 53, 54, 55, 56), vid=1, xway=0, direction=0):
    """One vehicle's reports through the zone."""
    return [(t, vid, s, xway, 1, direction, g, g * 5280 + 10) for t, s, g in zip(times, speeds, segs)]


def stop(times, vid=3, pos=20005, seg=3, xway=0, direction=0):
    """One vehicle standing at ``pos``."""
    return [(t, vid, 0, xway, 1, direction, seg, pos) for t in times]
