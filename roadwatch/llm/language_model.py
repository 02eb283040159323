"""Log-probabilities of whole documents by a recurrent and by a word-count model.

Both learn from all documents that are not held out.  Words are counted by Spark;
words that make up more than a 2^20th of all tokens, so at most 2^20 of them, are
sent to every task, and all others are joined.  The recurrent model
(:mod:`roadwatch.llm.recurrent_model`) knows the ``WORDS`` most frequent words;
any other has the probability of a rare word here, times that of the word among
the rare ones by its count.

Training takes the documents in ``ROUNDS`` disjoint parts.  In each round every
task goes on from the shared network with the documents it reads, and the tasks'
networks are averaged by the tokens they saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.recurrent_model import RARE, WORDS, Network, Trainer, first_network, learn, text_scores
from roadwatch.llm.storage import stored
from roadwatch.llm.text import hash_words, text_blocks
from roadwatch.sources.tables import read_documents

END = 0  # in place of a word's hash, the end of a text
LISTED_SHARE = 1 << 20
ROUNDS = 4
# Texts are read side by side, so blocks are larger than for other work.
BLOCK_BYTES = 8 << 20


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and its end, and where each text begins."""
    words = hash_words(texts, fold_case=True)
    return np.insert(words.hashes.view(np.int64), words.bounds[1:], END), words.bounds + np.arange(len(words.bounds))


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often each word and the end of a text occur: token (a hash), n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                tokens, counts = np.unique(_tokens(block["text"])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(counts)], ["token", "n"])

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class WordList:
    """The frequent tokens in ascending order, their counts and their numbers in the network."""

    tokens: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray

    @staticmethod
    def of(tokens: np.ndarray, counts: np.ndarray) -> WordList:
        """The most frequent come first in the network; of equally frequent ones, those with the lesser hash."""
        numbers = np.full(len(tokens), RARE, np.int32)
        numbers[np.lexsort((tokens, -counts))[:WORDS]] = np.arange(min(WORDS, len(tokens)))
        order = np.argsort(tokens)
        return WordList(tokens[order], counts[order], numbers[order])

    def known(self) -> WordList:
        """Only the words that the network knows."""
        inside = self.numbers != RARE
        return WordList(self.tokens[inside], self.counts[inside], self.numbers[inside])

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """The place of each token in the list, or -1."""
        if not len(self.tokens):
            return np.full(len(tokens), -1)
        places = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        return np.where(self.tokens[places] == tokens, places, -1)

    def numbers_of(self, places: np.ndarray) -> np.ndarray:
        return np.append(self.numbers, np.int32(RARE))[places]


def _pieces(trainer: Trainer, seen: int) -> pa.RecordBatch:
    arrays = trainer.network.arrays() + trainer.squares.arrays()
    values = [(array.ravel().astype(np.float64) * seen).tobytes() for array in arrays]
    return pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array([seen] * len(values), pa.int64()),
                                       pa.array(values, pa.binary())], ["piece", "seen", "total"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for batch in batches:
        for piece, seen, total in zip(*(batch[name].to_pylist() for name in ("piece", "seen", "total"))):
            so_far = sums.setdefault(piece, [0, 0.0])
            so_far[0] += seen
            so_far[1] = so_far[1] + np.frombuffer(total)
    for piece, (seen, total) in sums.items():
        yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()), "seen": [seen], "total": [total.tobytes()]})


def train_network(docs: DataFrame, words: WordList, network: Network, rounds: int = ROUNDS) -> Network:
    """The network after reading every document once."""
    context, known = docs.sparkSession.sparkContext, words.known()
    part = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(rounds))
    squares = network.like(1e-6)
    for round_no in range(rounds):
        shared = context.broadcast((known, network, squares))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, network, squares = shared.value
            trainer, seen = Trainer(network.copy(), squares.copy()), 0
            for batch in batches:
                for block in text_blocks(batch, limit=BLOCK_BYTES):
                    tokens, bounds = _tokens(block["text"])
                    learn(trainer, known.numbers_of(known.find(tokens)), bounds)
                    seen += len(tokens)
            if seen:
                yield _pieces(trainer, seen)

        schema = "piece int, seen long, total binary"
        # Sums of a task's networks come first, so a piece's task reads one row per task at most.
        learned = (docs.where(part == round_no).select("text").mapInArrow(train, schema)
                   .repartition("piece").mapInArrow(_add_up, schema).collect())
        means = {row.piece: np.frombuffer(row.total) / row.seen for row in learned}
        if means:
            arrays = [means[i].astype(np.float32).reshape(array.shape) for i, array in enumerate(network.arrays() + squares.arrays())]
            network, squares = Network(*arrays[:len(arrays) // 2]), Network(*arrays[len(arrays) // 2:])
    return network


SCORED = ("doc_id long, n_tokens long, n_listed long, n_rare long, listed_score double, rare_score double, "
          "network_score double, others array<long>")


def _score_texts(docs: DataFrame, words: WordList, network: Network) -> DataFrame:
    """Per document what the list and the network say, and the tokens that have to be joined."""
    shared = docs.sparkSession.sparkContext.broadcast((words, network))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, network = shared.value
        logs = np.append(np.log10(words.counts + 1.0), 0.0)
        for batch in batches:
            for block in text_blocks(batch, limit=BLOCK_BYTES):
                tokens, bounds = _tokens(block["text"])
                places = words.find(tokens)
                numbers = words.numbers_of(places)

                def sums(values: np.ndarray) -> np.ndarray:
                    return np.add.reduceat(values, bounds[:-1]) if len(values) else values

                others = np.append(0, np.cumsum(places < 0, dtype=np.int32))[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    block["doc_id"], pa.array(np.diff(bounds)), pa.array(sums((places >= 0).astype(np.int64))),
                    pa.array(sums((numbers == RARE).astype(np.int64))), pa.array(sums(logs[places])),
                    pa.array(sums(np.where(numbers == RARE, logs[places], 0.0))),
                    pa.array(text_scores(network, numbers, bounds) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[places < 0]))], SCORED_NAMES)

    return docs.select("doc_id", "text").mapInArrow(score, SCORED)


SCORED_NAMES = [column.split()[0] for column in SCORED.split(", ")]


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a seventh of all ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_language(docs: DataFrame, learn_from: DataFrame) -> DataFrame:
    """How likely each document is: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    A text's tokens are its words, with A-Z lower-cased, and its end; a null
    text has only the end.  ``n_known`` of them occur among the ``train_tokens``
    tokens of ``learn_from``.  ``base_score`` is the decimal logarithm of the
    text's probability by word counts, one added to each; ``score`` is that of
    the recurrent model.  Texts of any length are scored whole and rows that
    repeat an id each get a row.  Without anything to learn from, every token is
    unknown and both scores are zero.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = stored(count_tokens(learn_from), "token-counts")
    n_all, n_distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count(F.lit(1))).first())
    is_listed = F.col("n") >= n_all / LISTED_SHARE
    listed = counts.where(is_listed).toArrow()
    words = WordList.of(listed["token"].to_numpy(), listed["n"].to_numpy())
    known = words.known()
    # One more for a word that never occurred, here and among the rare ones.
    all_mass, rare_mass = n_all + n_distinct + 1, n_all - int(known.counts.sum()) + n_distinct - len(known.tokens) + 1
    network = train_network(learn_from, words, first_network(np.sort(known.counts)[::-1] + 1.0, rare_mass))

    scored = stored(_score_texts(docs, words, network), "text-scores").withColumn("row_key", F.monotonically_increasing_id())
    joined = (scored.select("row_key", F.explode("others").alias("token")).join(counts.where(~is_listed), "token")
              .groupBy("row_key").agg(F.count(F.lit(1)).alias("n_joined"), F.sum(F.log10(F.col("n") + 1)).alias("joined_score")))
    more = F.coalesce("joined_score", F.lit(0.0))
    # A network that learned nothing is certain but for rounding.
    network_score = F.col("network_score") if n_all else F.lit(0.0)
    return (scored.drop("others").join(joined, "row_key", "left")
            .select("doc_id", "n_tokens", (F.col("n_listed") + F.coalesce("n_joined", F.lit(0))).alias("n_known"),
                    F.lit(n_all).cast("long").alias("train_tokens"),
                    (F.col("listed_score") + more - F.col("n_tokens") * F.log10(F.lit(float(all_mass)))).alias("base_score"),
                    (network_score + F.col("rare_score") + more
                     - F.col("n_rare") * F.log10(F.lit(float(rare_mass)))).alias("score")))


def score_stored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, learned from those that are not held out."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return score_language(docs, docs.where(~held_out())).withColumn("held_out", held_out())
