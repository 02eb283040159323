"""Validation of raw feed lines and whole-file rejection."""

from __future__ import annotations

import pytest

from roadwatch.operators import feed

# Feed lines made up for the test; those in BAD are deliberately malformed.
GOOD = [
    "0,1,2,3,1,0,4,5",
    "0,1,2,3,1,0,4,5\r",
    "+7,-1,2,3,1,0,4,5,extra words",
    "7,1,2,3,1,0,4,5,",
    "2147483647,-2147483648,0,0,0,0,0,0",
    "7,1,2,3,1,0,4,5,tail with a\rcarriage return",
]
BAD = [
    "",
    "\r",
    "0,1,2,3,1,0,4",
    "0,1,,3,1,0,4,5",
    " 0,1,2,3,1,0,4,5",
    '"0",1,2,3,1,0,4,5',
    "0,1,2,3,x,0,4,5",
    "0,1,2,3,2147483648,0,4,5",
    "0.5,1,2,3,1,0,4,5",
    "0,1,2,3,1,0,4,5\r\r",
]


def _lines(spark, texts, file="f.csv"):
    return spark.createDataFrame([(file, i + 1, t) for i, t in enumerate(texts)], "file string, line_no long, line string")


@pytest.mark.parametrize("text", GOOD)
def test_valid_lines(spark, text):
    out = feed.classify_lines(_lines(spark, [text])).first()
    assert out.valid and out.reason is None


@pytest.mark.parametrize("text", BAD)
def test_invalid_lines(spark, text):
    out = feed.classify_lines(_lines(spark, [text])).first()
    assert not out.valid and out.reason


def test_one_bad_line_rejects_the_whole_file(spark):
    good = _lines(spark, ["1,2,3,4,5,6,7,8", "9,10,11,12,13,14,15,16"], "a.csv")
    mixed = _lines(spark, ["1,2,3,4,5,6,7,8", "1,2,3,4,x,6,7,8"], "b.csv")
    lines = good.unionByName(mixed)
    reports = feed.accepted_reports(lines)
    assert sorted(r.file for r in reports.collect()) == ["a.csv", "a.csv"]
    first = reports.where("line_no = 1").first()
    assert (first.time_s, first.vid, first.spd, first.xway, first.lane, first.dir, first.seg, first.pos) == \
        (1, 2, 3, 4, 5, 6, 7, 8)
    audit = {r.file: r for r in feed.feed_file_audit(lines).collect()}
    assert audit["a.csv"].accepted and audit["a.csv"].first_invalid is None
    assert not audit["b.csv"].accepted and audit["b.csv"].first_invalid == 2 and audit["b.csv"].n_invalid == 1
    assert {(r.file, r.line_no) for r in feed.quarantined_lines(lines).collect()} == {("b.csv", 1), ("b.csv", 2)}


def test_repeated_lines_compare_text_exactly(spark):
    lines = _lines(spark, ["1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,8\r", "1,2,3,4,5,6,7,8", ""])
    got = {(r.line, r.copies, r.first_line_no) for r in feed.repeated_lines(lines).collect()}
    assert got == {("1,2,3,4,5,6,7,8", 2, 1)}
