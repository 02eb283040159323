"""Removing passages that an earlier document already has.

A window is 50 consecutive words.  Each window is known by its anchor, the
smallest hash among its 25-word runs, so equal windows have equal anchors, and
neighbouring windows mostly share theirs.  A stretch is a row of windows with
one anchor.  Stretches with one anchor go to one shard.  Each shard has a
compressed full-text index of its different stretches, which is searched for
the earliest document that holds each window.  An anchor with very many
different stretches would outgrow a shard; its windows are compared one by one,
by their hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.fm_index import FmIndex
from roadwatch.llm.storage import stored
from roadwatch.llm.text import Words, hash_runs, hash_words, mix, text_blocks
from roadwatch.sources.tables import read_documents

WINDOW_WORDS = 50
ANCHOR_WORDS = 25
# Anchors with more different stretches than this are compared window by window.
SHARD_STRETCHES = 2000
# A task starts a new shard after about this much text.
SHARD_BYTES = 4 << 20
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_sha256 string"
STRETCHES = "array<struct<anchor:long,stretch:long,start:int,size:int>>"
PIECE_SCHEMA = "anchor long, stretch long, doc_id long, words string"
MATCH_SCHEMA = "anchor long, stretch long, matches array<struct<start:int,size:int,first:long>>"


def window_anchors(hashes: np.ndarray) -> np.ndarray:
    """For each window the smallest hash of the ``ANCHOR_WORDS``-word runs inside it."""
    least, width, needed = hash_runs(hashes, ANCHOR_WORDS), 1, WINDOW_WORDS - ANCHOR_WORDS + 1
    while width < needed:
        step = min(width, needed - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    return least


def stretches(words: Words) -> tuple[np.ndarray, ...]:
    """All stretches of a block: document number, anchor, hash of the stretch, first window, number of windows."""
    windows, anchors = hash_runs(words.hashes, WINDOW_WORDS), window_anchors(words.hashes)
    counts = np.maximum(words.counts - WINDOW_WORDS + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = words.bounds[text] + within
    first = (within == 0) | np.append(True, anchors[at[1:]] != anchors[at[:-1]])[:len(at)]
    begins = np.flatnonzero(first)
    # First and last window cover a whole stretch only up to this size.
    longest = WINDOW_WORDS - ANCHOR_WORDS + 1
    place = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    begins = np.flatnonzero(place % longest == 0)
    sizes = np.diff(np.append(begins, len(at)))
    hashes = mix(mix(windows[at[begins]] + sizes.astype(np.uint64)) + windows[at[begins + sizes - 1]])
    return text[begins], anchors[at[begins]], hashes, within[begins], sizes


def kept_digest(words: Words, text: int, removed: np.ndarray) -> str:
    """SHA-256 of a text's words that are not removed, joined by one space."""
    own = slice(words.bounds[text], words.bounds[text + 1])
    starts, ends = words.starts[own][~removed], words.ends[own][~removed]
    if not len(starts):
        return hashlib.sha256(b"").hexdigest()
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    source = np.arange(sizes.sum()) + np.repeat(starts - offsets, sizes)
    joined = words.data[np.minimum(source, len(words.data) - 1)]
    joined[offsets + sizes - 1] = 32
    return hashlib.sha256(joined[:-1].tobytes()).hexdigest()


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            words = hash_words(block["text"])
            text, anchors, hashes, starts, sizes = stretches(words)
            items = pa.StructArray.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(hashes.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(sizes.astype(np.int32))],
                ["anchor", "stretch", "start", "size"])
            lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32), items)
            digests = [kept_digest(words, i, np.zeros(n, bool)) for i, n in enumerate(words.counts)]
            yield pa.RecordBatch.from_arrays([block["doc_id"], block["text_key"], pa.array(words.counts), pa.array(digests), lists],
                                             ["doc_id", "text_key", "n_words", "kept_sha256", "stretches"])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that each document stands for."""
    for batch in batches:
        for block in text_blocks(batch):
            words = hash_words(block["text"])
            found = pc.list_flatten(block["found"])
            first = words.bounds[pc.list_parent_indices(block["found"]).to_numpy()] + found.field("start").to_numpy()
            last = first + found.field("size").to_numpy() + WINDOW_WORDS - 2
            texts = [words.data[a:b].tobytes() for a, b in zip(words.starts[first], words.ends[last])]
            doc_ids = block["doc_id"].take(pc.list_parent_indices(block["found"]))
            yield pa.RecordBatch.from_arrays([found.field("anchor"), found.field("stretch"), doc_ids, pa.array(texts, pa.binary()).cast(pa.string())],
                                             ["anchor", "stretch", "doc_id", "words"])


def match_stretches(pieces: pa.Table) -> pa.RecordBatch:
    """For each stretch of a shard, its runs of windows with the same earliest document."""
    words = hash_words(pieces["words"].combine_chunks())
    symbols = np.unique(words.hashes, return_inverse=True)[1] + 1
    index = FmIndex(symbols, words.counts, pieces["doc_id"].to_numpy(), WINDOW_WORDS)
    piece, start, first = index.window_labels()
    begins = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (first[1:] != first[:-1])))
    sizes = np.diff(np.append(begins, len(piece)))
    runs = pa.StructArray.from_arrays([pa.array(start[begins].astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(first[begins])],
                                      ["start", "size", "first"])
    lists = pa.ListArray.from_arrays(np.searchsorted(piece[begins], np.arange(len(pieces) + 1)).astype(np.int32), runs)
    return pa.RecordBatch.from_arrays([pieces["anchor"].combine_chunks(), pieces["stretch"].combine_chunks(), lists], ["anchor", "stretch", "matches"])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut pieces sorted by anchor into shards of whole anchors and search each."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SHARD_BYTES:
            pieces = pa.Table.from_batches(held)
            cut = int(np.searchsorted(pieces["anchor"].to_numpy(), batch["anchor"][-1].as_py()))
            if cut:
                yield match_stretches(pieces.slice(0, cut))
            held = pieces.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if sum(map(len, held)):
        yield match_stretches(pa.Table.from_batches(held))


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The single windows of stretches whose anchor has too many for a shard."""
    for batch in batches:
        for block in text_blocks(batch):
            windows, bounds = _windows(block)
            for i, (doc_id, key, found) in enumerate(zip(*(block[c].to_pylist() for c in ("doc_id", "text_key", "open")))):
                if found:
                    at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["size"]) for s in found]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(at), v)) for v in (doc_id, key)] + [pa.array(windows[bounds[i] + at].view(np.int64)), pa.array(at)],
                        ["doc_id", "text_key", "window", "start"])


def _windows(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(block["text"])
    return hash_runs(words.hashes, WINDOW_WORDS), words.bounds


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            words = hash_words(block["text"])
            rows = []
            for i, (doc_id, whole, single) in enumerate(zip(*(block[c].to_pylist() for c in ("doc_id", "repeated", "windows")))):
                change = np.zeros(words.counts[i] + 1, np.int64)
                for start, size in [(s["start"], s["size"]) for s in whole or []] + [(s, 1) for s in single or []]:
                    change[start] += 1
                    change[start + size - 1 + WINDOW_WORDS] -= 1
                removed = np.cumsum(change)[:-1] > 0
                rows.append((doc_id, len(removed), int(removed.sum()), kept_digest(words, i, removed)))
            yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "n_words", "n_removed", "kept_sha256"), map(list, zip(*rows)))))


def remove_repeats(docs: DataFrame, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256.

    A word is removed if a window over it also starts in a document with a
    smaller id; windows are judged on the input.  ``kept_sha256`` digests the
    other words, joined by one space.  Null and empty texts have no words.
    Documents without an id stay whole; rows that repeat an id don't remove
    each other's words.  Anchors with over ``shard_stretches`` different
    stretches are compared window by window, with the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    survey = stored(docs.select("doc_id", "text_key", "text")
                    .mapInArrow(_survey, f"doc_id long, text_key long, n_words long, kept_sha256 string, stretches {STRETCHES}"), "text-survey")
    found = survey.where("doc_id IS NOT NULL").select("doc_id", "text_key", F.explode("stretches").alias("s")).select("doc_id", "text_key", "s.*")

    equal = found.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    anchors = (equal.groupBy("anchor").agg(F.min("first").alias("lowest"), F.max("last").alias("highest"), F.count(F.lit(1)).alias("forms"))
               .where("lowest < highest").select("anchor", "forms"))
    shared = found.join(anchors, "anchor").select("doc_id", "text_key", "anchor", "stretch", "start", "size", "forms")
    shared = stored(shared, "shared-stretches")
    place, in_shard = F.struct("start", "size"), F.col("forms") <= shard_stretches
    # Equal stretches are searched once, for the first document that has them.
    sources = (shared.where(in_shard).groupBy("anchor", "stretch").agg(F.min(F.struct("doc_id", "text_key", "start", "size")).alias("s"))
               .groupBy("s.doc_id", "s.text_key").agg(F.collect_list(F.struct("anchor", "stretch", "s.start", "s.size")).alias("found")))
    pieces = docs.dropDuplicates(["doc_id", "text_key"]).join(sources, ["doc_id", "text_key"]).select("doc_id", "text", "found").mapInArrow(_pieces, PIECE_SCHEMA)
    matches = stored(pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_shards, MATCH_SCHEMA), "stretch-matches")
    earlier = F.expr("transform(filter(matches, m -> m.first < doc_id), m -> struct(start + m.start AS start, m.size AS size))")
    marked = (shared.where(in_shard).join(matches, ["anchor", "stretch"]).select("doc_id", "text_key", earlier.alias("repeated"), F.lit(None).alias("open"))
              .where("size(repeated) > 0")
              .unionByName(shared.where(~in_shard).select("doc_id", "text_key", F.lit(None).alias("repeated"), place.alias("open")))
              .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("repeated")).alias("repeated"), F.collect_set("open").alias("open")))
    affected = stored(docs.join(marked, ["doc_id", "text_key"]), "affected-documents")

    windows = stored(affected.where("size(open) > 0").select("doc_id", "text_key", "text", "open")
                     .mapInArrow(_open_windows, "doc_id long, text_key long, window long, start long"), "open-windows")
    lowest = windows.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    single = (windows.join(lowest, "window").where("first < doc_id").groupBy("doc_id", "text_key").agg(F.collect_set("start").alias("windows")))
    changed = (affected.join(single, ["doc_id", "text_key"], "left").select("doc_id", "text", "repeated", "windows")
               .mapInArrow(_remove, RESULT_SCHEMA))
    whole = (survey.join(affected.select("doc_id", "text_key").distinct(), ["doc_id", "text_key"], "left_anti")
             .select("doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256"))
    return whole.unionAll(changed)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages removed from all documents."""
    return remove_repeats(read_documents(spark, tables_dir))
