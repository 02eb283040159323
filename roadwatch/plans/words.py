"""Word-count jobs over the operator text lines and the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from roadwatch.operators import sketches
from roadwatch.operators import traffic
from roadwatch.operators import words as ops
from roadwatch.session import work_dir
from roadwatch.sources.sinks import write_table
from roadwatch.sources.tables import read_documents, read_text_lines

# DuckDB tokens: lower-case, split at runs of non-word characters, keep the
# piece index, drop empty pieces.
_TOKENS_CTE = """
pieces AS (
  SELECT line_id, source, recv_ts, regexp_split_to_array(lower(value), '[^a-z0-9_]+') AS arr
  FROM text_lines WHERE value IS NOT NULL
), tokens AS (
  SELECT line_id, source, recv_ts, CAST(i - 1 AS INTEGER) AS token_pos, arr[i] AS word
  FROM pieces, generate_series(1, len(arr)) g(i)
  WHERE arr[i] <> ''
)"""

TOKENIZE_LINES_SQL = "WITH" + _TOKENS_CTE + """
SELECT line_id, token_pos, word FROM tokens
"""


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every text line with its position."""
    return ops.tokenize(read_text_lines(spark, tables_dir))


WORD_COUNT_SQL = "WITH" + _TOKENS_CTE + """
SELECT word, count(*) AS cnt FROM tokens GROUP BY word
"""


def word_count_job(spark: SparkSession, tables_dir: str, output_path: str) -> DataFrame:
    """Write the final word counts as a Parquet table at ``output_path`` and return it."""
    write_table(ops.word_count(ops.tokenize(read_text_lines(spark, tables_dir))), output_path)
    return spark.read.parquet(output_path)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word across all text lines, written as a table."""
    return word_count_job(spark, tables_dir, work_dir(spark, "word_count"))


RUNNING_WORD_COUNT_SQL = "WITH" + _TOKENS_CTE + """
SELECT line_id, token_pos, word,
       count(*) OVER (PARTITION BY word ORDER BY line_id, token_pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM tokens
"""


def running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each token occurrence, the word's count so far in line order."""
    return ops.running_word_count(ops.tokenize(read_text_lines(spark, tables_dir)))


WORD_COUNT_BY_SOURCE_SQL = "WITH" + _TOKENS_CTE + """
SELECT source, word, count(*) AS cnt FROM tokens GROUP BY source, word
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per text channel."""
    tokens = ops.tokenize(read_text_lines(spark, tables_dir), keep=("line_id", "source"))
    return ops.word_count(tokens, by=("source",))


TOP_WORDS_SQL = "WITH" + _TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
ORDER BY cnt DESC, word LIMIT 20
"""


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    counts = ops.word_count(ops.tokenize(read_text_lines(spark, tables_dir)))
    return traffic.top_k_ranked(counts, 20, [F.col("cnt").desc(), F.col("word").asc()], ["word", "cnt"])


LINE_TOKEN_COUNTS_SQL = "WITH" + _TOKENS_CTE + """
SELECT l.line_id, l.source, count(t.word) AS n_tokens, count(DISTINCT t.word) AS n_distinct
FROM text_lines l LEFT JOIN tokens t USING (line_id)
GROUP BY l.line_id, l.source
"""


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token and distinct-token counts of every line, empty lines included."""
    return ops.line_token_counts(read_text_lines(spark, tables_dir))


WORD_LINE_FREQUENCY_SQL = "WITH" + _TOKENS_CTE + """
SELECT word, count(DISTINCT line_id) AS n_lines FROM tokens GROUP BY word
"""


def word_line_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each word, the number of lines containing it."""
    return ops.word_line_frequency(read_text_lines(spark, tables_dir))


DISTINCT_WORD_COUNT_SQL = "WITH" + _TOKENS_CTE + """
SELECT count(DISTINCT word) AS n_words, count(word) AS n_tokens FROM tokens
"""


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary size and total token count."""
    return ops.vocabulary_size(ops.word_count(ops.tokenize(read_text_lines(spark, tables_dir))))


WORD_FIRST_SEEN_SQL = "WITH" + _TOKENS_CTE + """
SELECT word, min(line_id) AS first_line_id, arg_min(recv_ts, line_id) AS first_recv_ts
FROM tokens GROUP BY word
"""


def word_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First line and receive time of each word."""
    return ops.word_first_seen(read_text_lines(spark, tables_dir))


DOCUMENT_WORD_COUNT_SQL = """
WITH pieces AS (
  SELECT regexp_split_to_array(lower(text), '[^a-z0-9_]+') AS arr FROM documents WHERE text IS NOT NULL
)
SELECT w AS word, count(*) AS cnt FROM (SELECT unnest(arr) AS w FROM pieces) WHERE w <> '' GROUP BY w
"""


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the document corpus."""
    docs = read_documents(spark, tables_dir)
    return ops.word_count(ops.tokenize(docs, text_col="text", keep=("doc_id",)))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated vocabulary size from a HyperLogLog sketch."""
    tokens = ops.tokenize(read_text_lines(spark, tables_dir))
    return sketches.approx_distinct(tokens, "word", out="est_words")


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate twenty most frequent words from a frequent-items sketch."""
    return sketches.approx_top_words(ops.tokenize(read_text_lines(spark, tables_dir)), 20)


def approx_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count-min estimates for every distinct word."""
    return sketches.count_min_estimates(ops.tokenize(read_text_lines(spark, tables_dir)))
