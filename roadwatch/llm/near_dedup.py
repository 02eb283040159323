"""Near-duplicate documents by MinHash, banding and exact confirmation.

A document's set holds its distinct runs of five words.  Two documents are
linked where their sets' Jaccard similarity is 0.75 or more; a component is
everything reachable over links.

1. Documents with equal sets become one node.  Every node gets ``BANDS * ROWS``
   hash minima.  Nodes that agree on all minima of a band share a bucket; linked
   ones do in at least one band but for one link in a million.
2. In each bucket all nodes are compared with its first and its last node, and
   components are formed from the links found.
3. In buckets that still hold several components, the nodes outside the first
   node's component are compared with all nodes of other components, block by
   block: first on their minima, then, only for nodes whose minima come close to
   another's, in full.

Rows are only made for links, never for all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.components import connected_components
from roadwatch.llm.storage import discard, stored
from roadwatch.llm.text import hash_runs, hash_words, mix, text_blocks
from roadwatch.sources.tables import read_documents

RUN_WORDS = 5
SIMILAR_PERCENT = 75
ROWS, BANDS = 6, 72
# Estimates from the minima stray by 0.021 at the threshold; this is over four times as much below it.
MIN_ESTIMATE = 0.66
BLOCK_NODES = 64

_RANDOM = np.random.default_rng(75)
_FACTORS = _RANDOM.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, ROWS * BANDS, dtype=np.uint32)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct five-word runs; of a shorter text, of all its words as one."""
    words = hash_words(texts, fold_case=True)
    runs = hash_runs(words.hashes, RUN_WORDS)
    sets = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        if last - first >= RUN_WORDS:
            sets.append(np.unique(runs[first:last - RUN_WORDS + 1]))
        else:
            whole = hash_runs(words.hashes[first:last], int(last - first)) if last > first else np.zeros(0, np.uint64)
            sets.append(mix(whole + np.uint64(last - first)))
    return sets


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value per row of a two-dimensional array."""
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            sets = shingle_sets(block["text"])
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            minima = np.zeros((len(sets), ROWS * BANDS), np.uint32)
            keys = np.zeros((len(sets), 2), np.uint64)
            if len(full):
                values = np.concatenate(sets)
                starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                keys[full, 0] = np.add.reduceat(values, starts)
                keys[full, 1] = np.bitwise_xor.reduceat(mix(values), starts)
                values = (values >> np.uint64(32)).astype(np.uint32)
                for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                    minima[full, i] = np.minimum.reduceat(values * factor + shift, starts)
            buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
            for row in range(ROWS):
                buckets = mix(buckets + minima[:, row::ROWS])
            lists = pa.ListArray.from_arrays(np.arange(0, buckets.size + 1, BANDS, dtype=np.int32), buckets.view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], pa.array(sizes, pa.int64()), _binary(keys), lists, _binary(minima.astype(np.uint8))],
                ["doc_id", "n_shingles", "set_key", "buckets", "minima"])


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch):
            sets = pa.array([s.tobytes() for s in shingle_sets(block["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays([block["doc_id"], sets], ["node", "shingles"])


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets are similar enough."""
    if min(len(a), len(b)) * 100 < SIMILAR_PERCENT * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [linked(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64))
                 for a, b in zip(batch["a_set"], batch["b_set"])]
        yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))


def _close(ours: list[dict], theirs: list[dict]) -> Iterator[tuple[int, int]]:
    """The pairs of two blocks whose minima come close to the threshold.

    A pair that shares several buckets is only given in the first of them, which
    is the one where the nodes' buckets of earlier bands all differ.
    """
    x, y = (np.frombuffer(b"".join(n["minima"] for n in side), np.uint8).reshape(-1, ROWS * BANDS) for side in (ours, theirs))
    our_buckets, their_buckets = (np.array([n["earlier"] for n in side], np.int64) for side in (ours, theirs))
    components = np.array([n["component"] for n in theirs])
    for i, node in enumerate(ours):
        close = np.flatnonzero(((x[i] == y).mean(axis=1) >= MIN_ESTIMATE) & (components != node["component"]))
        for j in close[~(our_buckets[i] == their_buckets[close]).any(axis=1)]:
            yield i, int(j)


def _open_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of two blocks of a bucket that are close to one of the other block."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            pairs = list(_close(row["ours"], row["theirs"]))
            nodes = sorted({row["ours"][a]["node"] for a, _ in pairs} | {row["theirs"][b]["node"] for _, b in pairs})
            yield pa.RecordBatch.from_pydict({"bucket": pa.array([row["bucket"]] * len(nodes), pa.int64()), "node": pa.array(nodes, pa.int64())})


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between two blocks of a bucket."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            x, y = ([np.frombuffer(n["shingles"], np.uint64) for n in row[side]] for side in ("ours", "theirs"))
            found = [(row["ours"][a]["node"], row["theirs"][b]["node"]) for a, b in _close(row["ours"], row["theirs"]) if linked(x[a], y[b])]
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct()
    return (pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
            .select("a", "b", "a_set", "b_set").mapInArrow(_confirm, "a long, b long"))


def _block_pairs(nodes: DataFrame, *columns: str) -> DataFrame:
    """Every block of a bucket's nodes outside its main component beside every block of all its nodes.

    A block is a list of about ``BLOCK_NODES`` nodes.
    """
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_NODES))

    def packed(side: DataFrame, name: str) -> DataFrame:
        members = F.collect_list(F.struct("node", "component", "earlier", "minima", *columns))
        return side.groupBy("bucket", "band", block.alias("block")).agg(members.alias(name)).drop("block")

    return packed(nodes.where("component != main"), "ours").join(packed(nodes, "theirs"), ["bucket", "band"])


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id reachable over links.  A-Z are
    lower-cased.  Null, empty and blank texts have no shingles and are linked
    with nothing.  Documents without an id are in components of their own with
    a null ``component_id`` unless an equal set has one; rows that repeat an id
    are one node.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_key binary, buckets array<long>, minima binary"),
                      "sketches")
    nodes = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node")))
    known = stored(sketches.select("doc_id", "n_shingles", "set_key").join(nodes, "set_key", "left")
                   .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")).alias("node")),
                   "nodes")
    placed = (sketches.where("n_shingles > 0")
              .join(known.where("doc_id = node").select("doc_id", "node").distinct(), "doc_id", "left_semi")
              .select(F.col("doc_id").alias("node"), F.posexplode("buckets").alias("band", "bucket")))
    shared = (placed.groupBy("bucket").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("size"))
              .where("first != last"))
    members = stored(placed.join(shared, "bucket"), "buckets")
    candidates = members.select("node").distinct()
    sets = stored(docs.join(candidates, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(_read_sets, "node long, shingles binary"),
                  "shingle-sets")

    firsts = members.select(F.col("first").alias("a"), F.col("node").alias("b"))
    lasts = members.select(F.col("last").alias("a"), F.col("node").alias("b"))
    links = stored(_links(firsts.unionAll(lasts), sets), "links")
    components = connected_components(links)

    labelled = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"),
                  F.max(F.when(F.col("node") == F.col("first"), F.col("component"))).alias("main"))
             .where("least != most").select("bucket", "main"))
    minima = sketches.select(F.col("doc_id").alias("node"), "buckets", "minima").dropDuplicates(["node"])
    unsettled = stored(labelled.select("bucket", "band", "node", "component", "size").join(mixed, "bucket")
                       .join(minima, "node").withColumn("earlier", F.slice("buckets", F.lit(1), F.col("band"))).drop("buckets"), "unsettled")
    open_nodes = stored(_block_pairs(unsettled).mapInArrow(_open_nodes, "bucket long, node long").distinct(), "open-nodes")
    unsure = unsettled.join(open_nodes, ["bucket", "node"]).join(sets.dropDuplicates(["node"]), "node")
    more = stored(_block_pairs(unsure, "shingles").mapInArrow(_compare_blocks, "a long, b long"), "links")
    discard(sketches, members, sets, unsettled, open_nodes)
    components = connected_components(links.unionAll(more))

    return (known.join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
