"""The alert job on a folder of CSV text files; all reports are made up for the tests."""

from __future__ import annotations

from roadwatch.plans.jobs import run_alert_job
from roadwatch.session import work_dir
from roadwatch.sources.tables import read_feed_files
from tests.builders import stop, zone_trip


def _write(folder, name, rows, end="\n"):
    (folder / name).write_bytes("".join(",".join(map(str, r)) + end for r in rows).encode())


def test_text_files_to_alerts(spark, tmp_path):
    _write(tmp_path, "passes.csv", zone_trip(range(0, 121, 30), [95, 60, 60, 60, 60]), end="\r\n")
    (tmp_path / "later").mkdir()
    _write(tmp_path / "later", "stops.csv", stop([0, 30, 60, 90]))
    _write(tmp_path, "broken.csv", [(5, 7, 120, 0, 1, 0, 9, 47600), (6, 7, "fast", 0, 1, 0, 9, 47700)])
    staging = work_dir(spark, "files-staging")
    got = run_alert_job(read_feed_files(spark, str(tmp_path)), work_dir(spark, "files-alerts"), staging)
    assert sorted((r.alert, r.line) for r in got.collect()) == [
        ("accidents", "0,90,3,0,3,0,20005"), ("avgspeedfines", "0,120,1,0,0,67"), ("speedfines", "0,1,0,52,0,95")]
    assert {r.file.rsplit("/", 1)[1] for r in spark.read.parquet(f"{staging}/quarantine").collect()} == {"broken.csv"}
