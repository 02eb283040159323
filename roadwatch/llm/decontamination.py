"""Finding benchmark items inside documents.

Each window of a document that is as long as an item and shares a run of words
with any item gets a SimHash fingerprint of its words.  Fingerprints are cut
into one more block than the largest distance allowed, so two within that
distance agree in at least one block, and a table per block finds every such
item.  The bags of five-word runs of window and item then decide.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.text import hash_runs, hash_words, text_blocks
from roadwatch.sources.tables import read_documents, read_table

RUN_WORDS = 5
MIN_SIMILARITY = 0.75
# Windows that similar differ in up to a seventh of their words, or about 11 of 64 bits, and seldom in over 20.
RADIUS = 20
BLOCK_BITS = 3
# Items are searched in blocks of this much text; each block is one pass over the documents.
ITEM_BLOCK_BYTES = 8 << 20
MATCH_SCHEMA = "doc_id long, item_id long, start long, n_words long, similarity double"


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of hashes."""
    x, nx = np.unique(a, return_counts=True)
    y, ny = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = np.minimum(nx[i], ny[j]).sum()
    return float(shared / (len(a) + len(b) - shared))


class Items:
    """Items of one length, with a table of fingerprints for each block of bits."""

    def __init__(self, n_words: int, ids: list[int], hashes: list[np.ndarray]):
        self.n_words = n_words
        self.run = min(RUN_WORDS, n_words)
        self.ids = ids
        self.runs = [hash_runs(h, self.run) for h in hashes]
        self.known = np.unique(np.concatenate(self.runs))
        self.prints = np.array([fingerprints(votes(h), np.array([0]), np.array([n_words]))[0] for h in hashes], np.uint64)
        self.tables = []
        for shift in range(0, 64, BLOCK_BITS):
            value = (self.prints >> np.uint64(shift)) & np.uint64(2 ** BLOCK_BITS - 1)
            self.tables.append(np.arange(2 ** BLOCK_BITS, dtype=np.uint64)[:, None] == value)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) within the radius."""
        step = max(1, (1 << 22) // len(self.ids))
        found = [np.zeros((0, 2), np.int64)]
        for start in range(0, len(prints), step):
            part = prints[start:start + step]
            same = np.zeros((len(part), len(self.ids)), bool)
            for i, table in enumerate(self.tables):
                same |= table[((part >> np.uint64(i * BLOCK_BITS)) & np.uint64(2 ** BLOCK_BITS - 1)).astype(np.int64)]
            w, i = np.nonzero(same)
            close = np.bitwise_count(part[w] ^ self.prints[i]) <= RADIUS
            found.append(np.stack([w[close] + start, i[close]], 1))
        return tuple(np.concatenate(found).T)


def votes(hashes: np.ndarray) -> np.ndarray:
    """Running sums over words of one vote per bit."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.packbits(sums[ends] > sums[starts], axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Finds the items of one block in documents."""

    def __init__(self, rows: list[tuple[int, str]]):
        by_length = defaultdict(list)
        words = hash_words(pa.array([text for _, text in rows], pa.string()), fold_case=True)
        for i, (item_id, _) in enumerate(rows):
            if (h := words.hashes[words.bounds[i]:words.bounds[i + 1]]).size:
                by_length[len(h)].append((item_id, h))
        self.groups = [Items(n, [i for i, _ in found], [h for _, h in found]) for n, found in sorted(by_length.items())]
        self.known = {run: np.unique(np.concatenate([r for g in self.groups if g.run == run for r in g.runs]))
                      for run in {g.run for g in self.groups}}

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, float]]:
        """(text number, item id, first word, words, similarity) of the best window of each item found."""
        words = hash_words(texts, fold_case=True)
        shared = {}
        for run, known in self.known.items():
            runs = hash_runs(words.hashes, run)
            place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            at = np.flatnonzero(known[place] == runs)
            shared[run] = at, runs[at]
        touched = np.unique(np.searchsorted(words.bounds, np.concatenate([*(at for at, _ in shared.values()), np.zeros(0, np.int64)]), "right") - 1)
        for text in touched:
            first, last = words.bounds[text], words.bounds[text + 1]
            hashes = words.hashes[first:last]
            sums = None
            for group in self.groups:
                at, runs = shared[group.run]
                here = slice(np.searchsorted(at, first), np.searchsorted(at, last - group.run, "right"))
                hits = at[here][np.isin(runs[here], group.known)] - first
                if len(hits):
                    sums = votes(hashes) if sums is None else sums
                    yield from ((int(text), *m) for m in self.best_windows(group, hashes, sums, hits))

    @staticmethod
    def best_windows(group: Items, hashes: np.ndarray, sums: np.ndarray, hits: np.ndarray) -> Iterator[tuple]:
        """A text shorter than the item is one window."""
        size = min(group.n_words, len(hashes))
        change = np.zeros(len(hashes) + 2, np.int64)
        np.add.at(change, np.maximum(hits + group.run - size, 0), 1)
        np.add.at(change, hits + 1, -1)
        starts = np.flatnonzero(np.cumsum(change)[:len(hashes) - size + 1] > 0)
        best = {}
        for window, item in zip(*group.near(fingerprints(sums, starts, starts + size))):
            start = int(starts[window])
            score = similarity(hash_runs(hashes[start:start + size], group.run), group.runs[item])
            if score >= MIN_SIMILARITY and score > best.get(item, (0.0, 0))[0]:
                best[item] = (score, start)
        for item, (score, start) in best.items():
            yield group.ids[item], start, size, score


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items with text in blocks of bounded size."""
    block, size = [], 0
    for row in items.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Where documents contain items: doc_id, item_id, start, n_words, similarity.

    One row per document and item, for the most similar window, counted in
    words from ``start``; A-Z are lower-cased.  Texts of fewer than five words
    compare as a whole.  Null and empty texts match nothing; repeated rows give
    repeated matches; an empty table gives none.
    """
    spark = docs.sparkSession
    found = spark.createDataFrame([], MATCH_SCHEMA)
    for rows in item_blocks(items):
        shared = spark.sparkContext.broadcast(rows)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                for block in text_blocks(batch):
                    ids = block["doc_id"].to_pylist()
                    matches = [(ids[i], *rest) for i, *rest in index.matches(block["text"])]
                    if matches:
                        yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "item_id", "start", "n_words", "similarity"), map(list, zip(*matches)))))

        found = found.unionAll(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, MATCH_SCHEMA))
    return found


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return benchmark_matches(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
