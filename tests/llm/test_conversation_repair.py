"""Conversation repair; all chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
from functools import cache

from roadwatch.llm.conversation_repair import ordered_rows, repair_plans, repair_report, repaired_rows, row_faults
from roadwatch.llm.role_grammar import cheapest_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost int"


def plain_repair(rows: str) -> tuple[int, str]:
    """The best way to turn the rows into any valid sequence of up to four pairs."""
    @cache
    def best(i: int, roles: str) -> tuple[float, str]:
        ways = [(0, "")] if i == len(rows) and not roles else []
        if i < len(rows):
            ways.append((2, "D", i + 1, roles))
            if roles and rows[i] != "-":
                cut = 5 * rows[i].isupper()
                ways += [(cut, "K", i + 1, roles[1:])] * (rows[i].lower() == roles[0])
                ways += [(cut + 1, "R", i + 1, roles[1:])] * (roles[0] != "s")
        if roles and roles[0] != "s":
            ways.append((5, "I", i, roles[1:]))
        done = [way if len(way) == 2 else (way[0] + best(*way[2:])[0], way[1] + best(*way[2:])[1]) for way in ways]
        return min(done, default=(float("inf"), ""))

    return min(best(0, roles) for roles in ["", *(s + "ua" * n for s in ("", "s") for n in range(1, 5))])


def test_cheapest_repair_of_all_short_conversations():
    for length in range(5):
        for rows in map("".join, itertools.product("suaxUA-", repeat=length)):
            cost, audit, roles = cheapest_repair(rows)
            assert (cost, audit) == plain_repair(rows), rows
            assert len(audit) == len(roles)


def test_faults_edits_and_hashes(spark):
    rows = [
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi there.", 0), (1, 1, "user", "Hi there.", 0), (1, 3, "assistant", "Hello!", 0),
        (2, 5, "user", "Is this cut", 0), (2, 6, "assistant", " \t", 0),
        (3, None, None, None, 0),
        (4, 0, "user", "long " * 50_000 + ".", 0), (4, 1, "user", "Yes.", 0),
        (None, 0, "user", "No number.", 0), (None, 1, "assistant", "None.", 0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    wanted = df.select("conv_id").unionAll(spark.createDataFrame([(9,)], "conv_id long"))
    report = {r.conv_id: tuple(r)[1:] for r in repair_report(df, wanted).collect()}

    def sha(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert report == {
        1: (1, 0, 1, 0, 1, 2, "KKDK", sha("system:Be kind.", "user:Hi there.", "assistant:Hello!")),
        2: (0, 1, 0, 1, 0, 4, "DD", sha("")),
        3: (0, 1, 0, 0, 0, 2, "D", sha("")),
        4: (0, 0, 0, 0, 1, 1, "KR", sha("user:" + "long " * 50_000 + ".", "assistant:Yes.")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No number.", "assistant:None.")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
    }


def test_inserted_turn_is_a_row(spark):
    turns = [(1, i, role, f"Number {i}.", 0) for i, role in enumerate(["user", "assistant"] * 3)]
    rows = ordered_rows(spark.createDataFrame([*turns, (1, 9, "user", "Last.", 0)], SCHEMA))
    plans = repair_plans(row_faults(rows))
    assert plans.first().audit == "KKKKKKD"
    fixed = repaired_rows(rows, plans.withColumn("audit", plans.audit.substr(1, 6)).selectExpr(
        "* EXCEPT (audit, roles)", "audit || 'KI' AS audit", "'uauauaua' AS roles"))
    assert [(r.role, r.text, r.edit) for r in fixed.orderBy("step").collect()][-2:] == [("user", "Last.", "K"), ("assistant", "", "I")]


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert repair_report(df, df).count() == 0
