"""Tokenisation and word counts on small hand-built lines."""

from __future__ import annotations

from collections import Counter

from roadwatch.operators import sketches
from roadwatch.operators import words as ops

# Made-up radio log: 17 tokens, 12 distinct.
RADIO_LOG = [
    "Tow truck sent to exit 14; lane 2 closed.",
    "Lane 2 open again -- truck left exit 14",
]


def _lines(spark, texts):
    return spark.createDataFrame([(i + 1, "console", t) for i, t in enumerate(texts)],
                                 "line_id long, source string, value string")


def test_counts_over_all_lines(spark):
    counts = {r.word: r.cnt for r in ops.word_count(ops.tokenize(_lines(spark, RADIO_LOG))).collect()}
    assert sum(counts.values()) == 17 and len(counts) == 12
    assert {w for w, n in counts.items() if n == 2} == {"truck", "exit", "14", "lane", "2"}


def test_non_ascii_and_apostrophes_split_words(spark):
    toks = [(r.token_pos, r.word) for r in
            ops.tokenize(_lines(spark, ["Straße it's  Café über_2\tΣΑΣ"])).orderBy("token_pos").collect()]
    assert toks == [(0, "stra"), (1, "e"), (2, "it"), (3, "s"), (4, "caf"), (5, "ber_2")]


def test_token_positions_count_a_leading_empty_piece(spark):
    toks = [(r.token_pos, r.word) for r in ops.tokenize(_lines(spark, [", a b"])).collect()]
    assert sorted(toks) == [(1, "a"), (2, "b")]


def test_null_empty_and_blank_lines(spark):
    lines = _lines(spark, [None, "", "   \t ", "x"])
    assert ops.tokenize(lines).count() == 1
    sizes = {r.line_id: (r.n_tokens, r.n_distinct) for r in ops.line_token_counts(lines).collect()}
    assert sizes == {1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (1, 1)}


def test_ascii_case_does_not_matter(spark):
    a = {tuple(r) for r in ops.word_count(ops.tokenize(_lines(spark, ["Lane CLOSED lane"]))).collect()}
    b = {tuple(r) for r in ops.word_count(ops.tokenize(_lines(spark, ["lane closed LANE"]))).collect()}
    assert a == b == {("lane", 2), ("closed", 1)}


def test_running_count_crosses_blocks(spark):
    texts = ["a b a", "b", "a", "c a"]
    tokens = ops.tokenize(_lines(spark, texts))
    got = sorted((r.line_id, r.token_pos, r.word, r.cnt) for r in ops.running_word_count(tokens, block=2).collect())
    assert got == [(1, 0, "a", 1), (1, 1, "b", 1), (1, 2, "a", 2), (2, 0, "b", 2), (3, 0, "a", 3),
                   (4, 0, "c", 1), (4, 1, "a", 4)]


def test_word_line_frequency_and_first_seen(spark):
    lines = _lines(spark, ["a a b", "b", "a"])
    assert {tuple(r) for r in ops.word_line_frequency(lines).collect()} == {("a", 2), ("b", 2)}


def test_count_min_never_undercounts(spark):
    texts = [" ".join(f"w{i % 97}" for i in range(j, j + 50)) for j in range(200)]
    tokens = ops.tokenize(_lines(spark, texts))
    exact = Counter({r.word: r.cnt for r in ops.word_count(tokens).collect()})
    est = {r.word: r.est_cnt for r in sketches.count_min_estimates(tokens, depth=4, width=64).collect()}
    assert set(est) == set(exact)
    assert all(est[w] >= exact[w] for w in exact)
