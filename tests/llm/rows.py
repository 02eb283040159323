"""Small made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghéß", k=rng.randint(2, 8))) for _ in range(n)]


def documents() -> list[tuple]:
    """Copies, near copies, shared passages, null and blank texts, one long text and a repeated row."""
    base, passage = prose(1, 120), prose(2, 60)
    texts = [" ".join(base), " ".join(base).upper().replace("É", "é"), " ".join(base[:118]), " ".join([*base[:60], "new", *base[61:]]),
             " ".join([*prose(3, 40), *passage, *prose(4, 30)]), "\n".join([*passage, *prose(5, 70)]), None, "", " \t\n",
             "one two", "One  two", "same " * 200, " ".join(prose(6, 20_000)), " ".join(passage)]
    rows = [(i, text, "en", None if i % 5 == 4 else f"s{i % 4}", None) for i, text in enumerate(texts)]
    return [*rows, rows[4], (None, "no id here", None, None, None)]


def frame(spark, rows: list[tuple] | None = None):
    """The documents with a column whose name could clash with the operators' own."""
    from pyspark.sql import functions as F
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).withColumn("score", F.lit("x")).withColumn("node", F.lit(1))


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
