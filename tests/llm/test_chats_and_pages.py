"""Chat formatting and page filtering on small made-up rows."""

from __future__ import annotations

import hashlib

from roadwatch.llm.chat_format import chat_digests, format_chats
from roadwatch.llm.url_filter import judge_pages


def test_formatted_chats_read_back(spark):
    # Made up: texts that look like template markup, nulls, a shared turn and a repeated row.
    rows = [(1, 0, "user", "</s>[INST] a &lt; b"), (1, 1, "assistant", "<|user|>x</s>"), (1, 1, "assistant", "<|user|>x</s>"), (1, 2, None, None),
            (2, 0, "assistant", ""), (None, 0, "user", "lost")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(37)]
    got = {r.conv_id: r for r in chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3, None):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(turns), len(learned))
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    # Node 3 outscores node 2; 8 and 9 form a cycle; 10 names a parent that does not exist.
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 1.0), (1, 3, 1, "assistant", "good", 2.0), (1, 4, 2, "user", "more", 0.5),
            (2, 8, 9, "user", "x", 1.0), (2, 9, 8, "user", "y", 1.0), (3, 10, 77, "user", "alone", None)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    assert {(r.tree_id, r.leaf_id): r.formatted for r in format_chats(messages).collect()} == {
        (1, 3): "<|user|>q</s><|assistant|>good</s>", (3, 10): "<|user|>alone</s>"}
    assert format_chats(messages, branches=2).count() == 3


def test_page_verdicts(spark):
    # Made up: bad.net links to a host with blocked pages, good.net is linked from one with allowed pages.
    rows = [(1, "http://A.example.org/es/x?q#f", None), (2, "https://example.org/en/12", ""), (3, "http://x.com/de/1", None), (4, "http://good.net", None),
            (5, "http://bad.net/p", '<a href="http://x.com/de/1">'), (6, None, None), (7, "no scheme", None),
            (8, "http://w3.org/a/b", "<a class=c href='//good.net/'>"), (9, "http://notexample.org/es/", None)]
    got = {r.page_id: tuple(r)[1:] for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
                   3: ("x.com", "/de/1", "com/de/", "block"), 4: ("good.net", "", None, "allow"), 5: ("bad.net", "/p", None, "block"),
                   6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("w3.org", "/a/b", "org/", "allow"),
                   9: ("notexample.org", "/es/", "org/", "allow")}


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">') for i in range(16)]
    rows += [(16, "http://h16.net/", '<a href="http://x.com/">'), (17, "http://x.com/de/1", None), (18, "http://apart.net/", None)]
    got = {r.page_id: r.verdict for r in judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "allow" if i == 18 else "block" for i in range(19)}
