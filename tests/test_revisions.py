"""Alerts over report files that land in any order; all reports are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

from roadwatch.operators import alerts
from roadwatch.schema import REPORT_FIELDS
from roadwatch.session import work_dir
from roadwatch.streaming.revisions import keep_alerts, read_landing_files
from roadwatch.streaming.tables import VersionedTable, upsert
from tests.builders import reports, stop, zone_trip


def traffic(seed: int) -> list[tuple]:
    """Trips through the zone and stops around a full hour, so that totals of an earlier hour are needed."""
    rng, rows = random.Random(seed), []
    for vid in (0, 1, 2, 3):
        for start in range(3000, 4600, 220):
            rows += zone_trip(range(start, start + 150, 30), [rng.randint(40, 95) for _ in range(5)], vid=vid)
        first = rng.randrange(3300, 3700)
        rows += stop(range(first, first + 30 * rng.randint(3, 8), 30), vid=vid)
    return rows + rng.sample(rows, 10)


def expected(spark, rows: list[tuple]) -> Counter:
    return Counter(map(tuple, alerts.alert_lines(reports(spark, rows)).collect()))


def land(spark, folder: str, rows: list[tuple], extra: tuple[str, ...] = ()) -> None:
    lines = [",".join(map(str, r[:len(REPORT_FIELDS)])) for r in rows]
    spark.createDataFrame([(line,) for line in [*lines, *extra]], "value string").coalesce(1).write.mode("append").text(folder)


def test_landing_order_and_restarts_do_not_matter(spark):
    rows, base, rng = traffic(1), work_dir(spark, "revisions"), random.Random(1)
    by_file: dict[int, list] = {}
    for row in rows:
        by_file.setdefault(row[0] // 400 * 2 + rng.randrange(2), []).append(row)
    files = list(by_file.values())
    rng.shuffle(files)
    third, landed = len(files) // 3, []
    for stretch in (files[:third], files[third:2 * third], files[2 * third:]):
        for file in stretch:
            land(spark, f"{base}/in", file)
            landed += file
        # Each run goes on from the checkpoint of the one before.
        kept = keep_alerts(read_landing_files(spark, f"{base}/in", files_per_batch=4), f"{base}/alerts", f"{base}/checkpoint")
        assert Counter(map(tuple, kept.collect())) == expected(spark, landed)
    assert {alert for alert, _ in expected(spark, rows)} == {"speedfines", "avgspeedfines", "accidents"}


def test_late_file_withdraws_and_rejected_file_does_not_count(spark):
    base = work_dir(spark, "revisions")
    trip, again = zone_trip(range(0, 121, 30), [70] * 5), [(145, 1, 70, 0, 1, 0, 56, 56 * 5280)]
    standing = stop([0, 30, 60, 90])
    for rows, extra in ((trip + standing, ()), (again + stop([45], pos=9), ()), (stop([500, 530, 560, 590]), ("not a report",))):
        land(spark, f"{base}/in", rows, extra)
        kept = keep_alerts(read_landing_files(spark, f"{base}/in"), f"{base}/alerts", f"{base}/checkpoint").collect()
        if rows[0] == trip[0]:
            assert sorted(map(tuple, kept)) == [("accidents", "0,90,3,0,3,0,20005"), ("avgspeedfines", "0,120,1,0,0,70")]
    assert [tuple(r) for r in kept] == [("avgspeedfines", "0,145,1,0,0,70")]


def test_versioned_table(spark):
    table = VersionedTable(spark, work_dir(spark, "table"), "word string, cnt long", ("word",), buckets=4)
    assert table.read().count() == 0

    def put(batch_id: int, **counts: int) -> dict:
        upsert(table, batch_id, spark.createDataFrame(list(counts.items()), "word string, cnt long"))
        return {r.word: r.cnt for r in table.read().collect()}

    assert put(0, a=1, b=1, c=1, d=1, e=1) == {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1}
    assert put(1, a=2) == {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1}
    # The same batch once more, as after a restart.
    assert put(1, a=2) == {"a": 2, "b": 1, "c": 1, "d": 1, "e": 1}
    assert put(2, b=7, f=1) == put(3, b=7) == {"a": 2, "b": 7, "c": 1, "d": 1, "e": 1, "f": 1}
    table.update(4, spark.createDataFrame([("a",)], "word string"), lambda old: old.where("word != 'a'"))
    assert {r.word for r in table.read().collect()} == set("bcdef")
