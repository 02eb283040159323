"""Approximate queries stay inside their stated error bounds on the medium tables."""

from __future__ import annotations

import duckdb

from roadwatch.plans import traffic, words


def _exact_words(spark, d):
    return {r.word: r.cnt for r in words.word_count(spark, d).collect()}


def test_count_min_word_counts(spark, medium_dir):
    exact = _exact_words(spark, medium_dir)
    total = sum(exact.values())
    est = {r.word: r.est_cnt for r in words.approx_word_count(spark, medium_dir).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= c for w, c in exact.items())
    within = sum(1 for w, c in exact.items() if est[w] <= c + 0.001 * total)
    assert within >= 0.99 * len(exact)


def test_top_words(spark, medium_dir):
    exact = _exact_words(spark, medium_dir)
    total = sum(exact.values())
    top = words.approx_top_words(spark, medium_dir).collect()
    c20 = sorted(exact.values(), reverse=True)[19]
    assert [r.rank for r in top] == list(range(1, 21))
    for r in top:
        assert abs(r.est_cnt - exact[r.word]) <= 0.001 * total
        assert exact[r.word] >= c20 - 0.002 * total
    must = {w for w, c in exact.items() if c >= c20 + 0.002 * total}
    assert must <= {r.word for r in top}


def test_distinct_words(spark, medium_dir):
    exact = len(_exact_words(spark, medium_dir))
    est = words.approx_distinct_words(spark, medium_dir).first().est_words
    assert abs(est - exact) <= 0.05 * exact


def test_distinct_vehicles(spark, medium_dir):
    con = duckdb.connect()
    exact = {(x, h): n for x, h, n in con.execute(
        f"SELECT xway, time_s // 3600, count(DISTINCT vid) FROM '{medium_dir}/position_reports.parquet' "
        "GROUP BY ALL").fetchall()}
    got = traffic.approx_distinct_vehicles(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        assert abs(r.est_vehicles - exact[(r.xway, r.hour)]) <= 0.05 * exact[(r.xway, r.hour)]


def test_speed_quantiles(spark, medium_dir):
    con = duckdb.connect()
    groups = {(a, b, c): s for a, b, c, s in con.execute(
        f"SELECT xway, dir, seg, list(spd) FROM '{medium_dir}/position_reports.parquet' "
        "WHERE spd IS NOT NULL GROUP BY ALL").fetchall()}
    got = traffic.approx_speed_quantiles(spark, medium_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        speeds = groups[(r.xway, r.dir, r.seg)]
        n = len(speeds)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in speeds
            assert sum(x < v for x in speeds) <= q * n + 0.01 * n
            assert sum(x <= v for x in speeds) >= q * n - 0.01 * n
