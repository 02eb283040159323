"""Token counts by byte-pair merging, without making token ids.

A text is cut into pieces by the tokenizer's split pattern.  In each piece the
adjacent pair of lowest rank is merged again and again; the count is the number
of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.sources.tables import read_documents

TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies split text into pieces.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKEN_LIMIT = 1024
CACHE_ENTRIES = 900_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Memo(dict):
    """A dict that computes missing values and starts anew when full."""

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class MergeCounter:
    """Counts the tokens of texts for the byte-level vocabulary in a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.symbols = byte_symbols()
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self.pieces = regex.compile(PIECE_PATTERN)
        self.blank_then_space = regex.compile(r"\s ")
        self.of_piece = Memo(self.count_piece, CACHE_ENTRIES)
        self.of_chunk = Memo(self.count_run, CACHE_ENTRIES)

    def count_piece(self, piece: str) -> int:
        """Bytes minus merges: a heap yields the lowest pair, linked lists hold the neighbours."""
        symbols = [self.symbols[b] for b in piece.encode()]
        n, rank_of = len(symbols), self.ranks.get
        heap = [(rank, i) for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:]))) if rank is not None]
        if not heap:
            return n
        heapq.heapify(heap)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = 0
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if j >= n or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has been merged meanwhile
            merged = symbols[i] = symbols[i] + symbols[j]
            symbols[j] = None
            merges += 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (new := rank_of((merged, symbols[k]))) is not None:
                    heapq.heappush(heap, (new, i))
            h = before[i]
            if h >= 0 and (new := rank_of((symbols[h], merged))) is not None:
                heapq.heappush(heap, (new, h))
        return n - merges

    def count_run(self, text: str) -> int:
        return sum(map(self.of_piece.__getitem__, self.pieces.findall(text)))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text.  Strings of special tokens count one each."""
        if not text:
            return 0
        if self.special and (found := len(self.special.findall(text))):
            return found + sum(map(self.count, self.special.split(text)))
        if self.blank_then_space.search(text):
            return self.count_run(text)
        # A single space always starts a piece, so what lies between spaces can be counted, and remembered, alone.
        first, *rest = text.split(" ")
        return self.of_chunk[first] + sum(map(self.of_chunk.__getitem__, [" " + chunk for chunk in rest]))


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_json`` is the content of the tokenizer's file.  Null and empty
    texts have no tokens; every row gives a row, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


_COUNTERS: dict[int, MergeCounter] = {}


def _counter(tokenizer_json: str) -> MergeCounter:
    """One counter per Python worker, so that its memory lasts from task to task."""
    key = hash(tokenizer_json)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = MergeCounter(tokenizer_json)
    return _COUNTERS[key]


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents."""
    return token_counts(read_documents(spark, tables_dir), read_tokenizer(TOKENIZER_FILE, tokenizer_dir))
