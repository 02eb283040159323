"""Word counting over text lines and documents.

Tokenisation is a ``posexplode`` of a regex split, so it stays inside the JVM.
Counts per word use a partial aggregate before the shuffle, which is what
keeps very frequent words from overloading one task.  The running count per
word (a changelog) is a prefix count computed in two levels, per block of
lines and within a block, for the same reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from roadwatch.functions.tokens import token_pieces, tokens_of


def tokenize(lines: DataFrame, text_col: str = "value", keep=("line_id",)) -> DataFrame:
    """One row per token: the ``keep`` columns, token_pos (index among the split pieces) and word."""
    return (lines.select(*keep, F.posexplode(token_pieces(text_col)).alias("token_pos", "word"))
            .where(F.col("word") != ""))


def word_count(tokens: DataFrame, by=()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): word, cnt."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def running_word_count(tokens: DataFrame, order_col: str = "line_id", pos_col: str = "token_pos",
                       block: int = 1024) -> DataFrame:
    """After every token, the word's count so far in (order_col, pos_col) order.

    Tokens are grouped into blocks of ``block`` consecutive ``order_col``
    values.  Counts of all earlier blocks come from a per-word window over one
    row per (word, block); the count inside the block comes from a window per
    (word, block).  Neither window ever holds more than one block of a word's
    occurrences or one row per block.
    """
    blocked = tokens.withColumn("_block", F.expr(f"{order_col} div {block}"))
    inside = Window.partitionBy("word", "_block").orderBy(order_col, pos_col)
    blocked = blocked.withColumn("_n_in", F.row_number().over(inside))
    per_block = blocked.groupBy("word", "_block").agg(F.max("_n_in").alias("_c"))
    earlier = Window.partitionBy("word").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select("word", "_block", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_before"))
    return (blocked.join(per_block, ["word", "_block"])
            .select(order_col, pos_col, "word", (F.col("_before") + F.col("_n_in")).cast("long").alias("cnt")))


def line_token_counts(lines: DataFrame, text_col: str = "value", keep=("line_id", "source")) -> DataFrame:
    """Tokens and distinct tokens of every line; no shuffle."""
    toks = tokens_of(text_col)
    return lines.select(*keep, F.size(toks).cast("long").alias("n_tokens"),
                        F.size(F.array_distinct(toks)).cast("long").alias("n_distinct"))


def distinct_words_per_line(lines: DataFrame, text_col: str = "value", keep=("line_id",)) -> DataFrame:
    """One row per line and word in it, deduplicated inside the line without a shuffle."""
    return lines.select(*keep, F.explode(F.array_distinct(tokens_of(text_col))).alias("word"))


def word_line_frequency(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Number of lines containing each word; lines are unique by line_id."""
    return (distinct_words_per_line(lines, text_col).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_lines")))


def word_first_seen(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """First line id and its receive time for each word."""
    return (distinct_words_per_line(lines, text_col, keep=("line_id", "recv_ts")).groupBy("word")
            .agg(F.min("line_id").alias("first_line_id"),
                 F.min_by("recv_ts", "line_id").alias("first_recv_ts")))


def vocabulary_size(counts: DataFrame) -> DataFrame:
    """One row: distinct words and total tokens from a word count."""
    return counts.agg(F.count(F.lit(1)).alias("n_words"),
                      F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("n_tokens"))
