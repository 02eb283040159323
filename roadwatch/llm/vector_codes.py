"""Short codes for vectors by product quantisation.

Every vector is cut into equal parts, and each part is replaced by the index of
the nearest entry of its position's codebook.  The codebooks are learned by
Lloyd's algorithm with resident members: the rows, one per part, live in
partitions by (position, entry, salt).  In each round

1. the owners sum up their members, and the sums give the new codebooks, which
   are small (entries x vector length) and sent to all tasks;
2. every member looks for its nearest new entry where it is, and only the parts
   that change their entry move in the next shuffle.

The salt spreads the members of a popular entry over many partitions.  All
arithmetic is on whole numbers, so results do not depend on the partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadwatch.llm.storage import stored
from roadwatch.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Squared distances between parts stay below 2^63 up to this size of a scaled component.
MAX_COMPONENT = 1 << 28

MEMBER = "row_key long, position int, entry int, part array<long>"


@dataclass
class Codebooks:
    """Entries by (position, entry, place within the part)."""

    entries: np.ndarray

    def nearest(self, positions: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of, and squared distance to, the nearest entry of each part; the lower index wins a tie."""
        index, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for position in np.unique(positions):
            rows = positions == position
            distances = np.stack([((parts[rows] - entry) ** 2).sum(axis=1) for entry in self.entries[position]])
            index[rows] = distances.argmin(axis=0)
            error[rows] = distances.min(axis=0)
        return index, error

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _parts(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column("part")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _settle(members: DataFrame, books: Codebooks, moved: bool) -> DataFrame:
    """The members that change their entry under new codebooks, or those that stay."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, _ = books.nearest(batch["position"].to_numpy(), _parts(batch))
                chosen = (index != batch["entry"].to_numpy()) == moved
                batch = batch.set_column(2, "entry", pa.array(index.astype(np.int32)))
                yield batch.filter(pa.array(chosen))

    return members.mapInArrow(settle, MEMBER)


def _member_sums(members: DataFrame, books: Codebooks) -> Codebooks:
    """New codebooks from the members of each entry; an entry without members stays."""
    shape = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            where = batch["position"].to_numpy(), batch["entry"].to_numpy()
            np.add.at(sums, where, _parts(batch) if batch.num_rows else 0)
            np.add.at(counts, where, 1)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(sums.ravel()[cells]), pa.array(counts.ravel()[cells])],
                                         ["cell", "total", "n"])

    cells = (members.mapInArrow(add_up, "cell long, total long, n long").groupBy("cell")
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    entries = books.entries.copy().ravel()
    entries[cells["cell"].to_numpy()] = cells["total"].to_numpy() // cells["n"].to_numpy()
    return Codebooks(entries.reshape(shape))


def _scaled_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a usable vector, its components as whole numbers, and a key of their own."""
    usable = F.col(column).isNotNull() & F.forall(
        column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    vectors = vectors.where(usable).select("vec_id", "label", F.transform(
        column, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    return stored(vectors.withColumn("row_key", F.monotonically_increasing_id()), "scaled-vectors")


def _first_codebooks(vectors: DataFrame, length: int, parts: int, entries: int) -> Codebooks:
    """The parts of the vectors with the least ids."""
    first = vectors.orderBy("vec_id", "vector", "label").select("vector").limit(entries).collect()
    whole = np.zeros((len(first), length), np.int64)
    for i, row in enumerate(first):
        whole[i, :len(row.vector)] = row.vector
    return Codebooks(whole.reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy())


def vector_codes(vectors: DataFrame, column: str = "embedding", parts: int = PARTS, entries: int = ENTRIES,
                 rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """Codes of all usable vectors, and the codebooks that decode them.

    ``vectors`` has vec_id, label and the vector column; other columns are
    ignored.  Rows are vec_id, label, code (an array with one entry index per
    part) and error (squared distance to the decoded vector, in steps of
    1/4096).  Rows whose vector is null or holds a null or non-finite component
    are left out.  Repeated rows and ids keep a row each.  Vectors shorter than
    the longest, or than a multiple of ``parts``, count as if zeros followed.
    With fewer vectors than ``entries`` the codebooks are smaller; without any
    the result is empty.  Components of 65,536 or more are refused, since their
    squared distances would not fit.
    """
    spark = vectors.sparkSession
    vectors = _scaled_vectors(vectors, column)
    longest, largest = vectors.agg(F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    if (largest or 0) >= MAX_COMPONENT:
        raise ValueError(f"vector components have to be below {MAX_COMPONENT // SCALE}")
    length = max(1, -(-(longest or 0) // parts)) * parts
    size = length // parts
    books = _first_codebooks(vectors, length, parts, entries)

    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    cut = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: F.slice(padded, p * size + 1, F.lit(size)))
    members = (vectors.select("row_key", F.posexplode(cut).alias("position", "part"))
               .select("row_key", "position", F.lit(-1).alias("entry"), "part"))
    homes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owner = ["position", "entry", F.pmod(F.xxhash64("row_key"), F.lit(homes))]

    members = _settle(members, books, moved=True).repartition(homes, *owner).persist(StorageLevel.MEMORY_AND_DISK)
    for round_no in range(rounds):
        books = _member_sums(members, books)
        if round_no < rounds - 1:
            arrived = _settle(members, books, moved=True).repartition(homes, *owner)
            # Joining each home with its arrivals moves no row.
            settled = _settle(members, books, moved=False).unionAll(arrived).coalesce(homes).persist(StorageLevel.MEMORY_AND_DISK)
            settled.count()
            members.unpersist()
            members = settled

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                index, error = books.nearest(batch["position"].to_numpy(), _parts(batch))
                yield pa.RecordBatch.from_arrays([batch["row_key"], batch["position"], pa.array(index.astype(np.int32)), pa.array(error)],
                                                 ["row_key", "position", "entry", "error"])

    # A vector has a fixed number of parts, so these groups are small.
    codes = (members.mapInArrow(encode, "row_key long, position int, entry int, error long").groupBy("row_key")
             .agg(F.transform(F.array_sort(F.collect_list(F.struct("position", "entry"))), lambda p: p["entry"]).alias("code"),
                  F.sum("error").alias("error")))
    coded = stored(vectors.select("row_key", "vec_id", "label").join(codes, "row_key").drop("row_key"), "vector-codes")
    members.unpersist()
    return coded, books


def encode_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings as codes: vec_id, code (hex), error, label_error, codebooks_sha256."""
    coded, books = vector_codes(read_table(spark, tables_dir, "embeddings"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    digits = F.array_join(F.transform("code", lambda i: F.lower(F.lpad(F.hex(i), 2, "0"))), "")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", digits.alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")))
