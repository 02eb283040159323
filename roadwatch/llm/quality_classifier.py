"""Quality classifier on subword embeddings.

Words, pairs of neighbouring words and runs of four bytes are hashed into one table of vectors.  A document
is the mean of its vectors; a softmax over two classes on top of it gives the
probability of good quality.  Vectors and output weights are learned together
by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.text import hash_runs, hash_words, text_blocks, text_bytes
from roadwatch.sources.tables import read_documents, read_table

# Training uses at most this many labelled documents, taken by a hash of their ids.
TRAINING_ROWS = 3000
BUCKET_BITS = 17
DIMENSIONS = 12
EPOCHS = 6
LEARNING_RATE = 0.5
GRAM_BYTES = 4
MIN_SCORE = 0.3


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a block of texts: (buckets, bounds); text i owns bounds[i]:bounds[i + 1]."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = hash_words(texts)
    word_ids = (words.hashes >> shift).astype(np.int32)
    pair_ids = (hash_runs(words.hashes, 2) >> shift).astype(np.int32)
    pairs = np.maximum(words.counts - 1, 0)
    data, offsets = text_bytes(texts)
    gram = np.zeros(max(0, len(data) - GRAM_BYTES + 1), np.uint32)
    for i in range(GRAM_BYTES):
        gram |= data[i:i + len(gram)].astype(np.uint32) << np.uint32(8 * i)
    gram = ((gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32)
    sizes = np.diff(offsets)
    grams = np.maximum(sizes - GRAM_BYTES + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(grams + words.counts + pairs)])
    out = np.empty(bounds[-1], np.int32)
    for i in range(len(sizes)):
        middle, first = bounds[i] + grams[i], words.bounds[i]
        out[bounds[i]:middle] = gram[offsets[i]:offsets[i] + grams[i]]
        out[middle:middle + words.counts[i]] = word_ids[first:words.bounds[i + 1]]
        out[middle + words.counts[i]:bounds[i + 1]] = pair_ids[first:first + pairs[i]]
    return out, bounds


@dataclass
class QualityModel:
    """Feature vectors and, for good quality against bad, the output layer's weights."""

    vectors: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality of each text; a text without features gets that of the bias."""
        buckets, bounds = features(texts)
        counts = np.diff(bounds)
        # The output layer is linear, so its value per vector can be averaged in place of the vectors.
        values = np.append((self.vectors @ self.weights)[buckets], np.float32(0))
        sums = np.add.reduceat(values, np.minimum(bounds[:-1], len(buckets)), dtype=np.float64)
        means = np.where(counts > 0, sums / np.maximum(counts, 1), 0.0)
        return 1 / (1 + np.exp(-(means + self.bias)))


def train_quality(texts: list[str], labels: list[int], seed: int = 0) -> QualityModel:
    """Fit the model; labels are 1 for good quality and 0 for bad."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights, bias = np.zeros(DIMENSIONS, np.float32), 0.0
    counted = []
    for text in texts:
        buckets, counts = np.unique(features(pa.array([text], pa.string()))[0], return_counts=True)
        counted.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    steps = EPOCHS * len(texts)
    for step, i in enumerate(np.concatenate([rng.permutation(len(texts)) for _ in range(EPOCHS)]) if texts else []):
        rate = LEARNING_RATE * (1 - step / steps)
        buckets, share = counted[i]
        mean = share @ vectors[buckets]
        # With two classes the softmax depends only on the difference of their outputs.
        error = labels[i] - 1 / (1 + np.exp(-(float(mean @ weights) + bias)))
        vectors[buckets] += (rate * error * len(buckets) ** 0.5) * share[:, None] * weights
        weights += np.float32(rate * error) * mean
        bias += rate * error * 0.1
    return QualityModel(vectors, weights, bias)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on up to ``rows`` labelled documents that are not held out.

    Rows without text or label are skipped.  Without any left every text scores
    one half.
    """
    # The ids are chosen first, so that no text is shuffled.
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", "quality").where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    found = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending"), ("text", "ascending")]).slice(0, rows))
    return train_quality(found["text"].to_pylist(), found["quality"].to_pylist())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of good quality, to every document.

    Scores depend on the whole text alone; null counts as empty.  A column named
    score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Texts stay in Arrow's memory: as Python strings, a batch takes several times its size.
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            blocks = text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]))
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(b["text"]) for b in blocks)]))

    return docs.withColumn("score", score("text"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted."""
    docs = read_documents(spark, tables_dir)
    model = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return (score_quality(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")))
