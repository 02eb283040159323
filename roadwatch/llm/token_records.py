"""Token ids in files of length-delimited binary records.

A record is the payload's length (8 bytes), a masked checksum of the length (4),
the payload, and a masked checksum of the payload (4), all little-endian.  The
payload is the document's id (8 bytes) followed by its token ids, 2 bytes each
where the vocabulary allows and 4 otherwise.  Beside every ``.records`` file an
``.index`` file lists (doc_id, offset, length) of each record, 8 bytes each, for
reads in any order.  Checksums are CRC-32, rotated and offset so that a checksum
stored inside checked data stays distinct.
"""

from __future__ import annotations

import os
import struct
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadwatch.llm.storage import stored
from roadwatch.llm.token_counts import Memo, byte_symbols, read_tokenizer
from roadwatch.session import work_dir
from roadwatch.sources.tables import read_documents

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CACHE_ENTRIES = 700_000
SHARD_SCHEMA = "shard long, path string, n_records long, n_tokens long"
READ_BYTES = 4 << 20
# One word and what follows it; a capital sigma has two lower-case forms and is left to the tokenizer.
WORD_AND_MARKS = regex.compile(r"((?:(?!Σ)\p{L})+)([^\s\p{L}\p{N}]*)")


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload, struct.pack("<I", masked_checksum(payload))))


class Encoder:
    """Whole texts to token ids as bytes, remembering what stands between two spaces.

    The tokenizer never joins text across white space and drops the white space
    itself, so a text's ids are those of its space-separated chunks in order.
    It also never joins letters to anything else, so a chunk that is one word,
    perhaps with punctuation after it, needs only the tokenizer's merges; all
    others take its full path.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.byte_table = dict(enumerate(byte_symbols()))
        self.of_chunk = Memo(self.encode_chunk, CACHE_ENTRIES)
        self.of_word = Memo(self.encode_word, CACHE_ENTRIES)

    def as_bytes(self, ids: list[int]) -> bytes:
        return array(self.dtype.char, ids).tobytes()

    def encode_word(self, word: str) -> bytes:
        symbols = word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_table)
        return self.as_bytes([token.id for token in self.tokenizer.model.tokenize(symbols)])

    def encode_chunk(self, chunk: str) -> bytes:
        found = WORD_AND_MARKS.fullmatch(chunk)
        if found and unicodedata.is_normalized("NFC", chunk):
            word, marks = found.groups()
            return self.of_word[word.lower()] + (self.of_word[marks] if marks else b"")
        return self.as_bytes(self.tokenizer.encode(chunk, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.of_chunk.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[int, Encoder] = {}


def _encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker, so that its memory lasts from task to task."""
    key = hash(tokenizer_json)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokenizer_json)
    return _ENCODERS[key]


def write_token_records(docs: DataFrame, tokenizer_json: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text and write the records in ascending doc_id order.

    ``path`` names a folder that all executors share.  Returns one row per
    file: shard, path, n_records, n_tokens.  Each document ends with
    ``end_id``; null texts are empty and hold only that.  Null ids come first
    and are written as -1; rows with the same id follow each other by text.
    A task writes its file under a name of its own and renames it when complete,
    so a task that runs again leaves one whole file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        encoder = _encoder(shared.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        fs, folder = pa.fs.FileSystem.from_uri(path)
        fs.create_dir(folder, recursive=True)
        name = f"{folder}/part-{task.partitionId():06d}"
        own = f"{name}.{task.taskAttemptId()}"
        index, offset, tokens = [], 0, 0
        with fs.open_output_stream(f"{own}.records.tmp") as out:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    payload = struct.pack("<q", doc_id) + encoder.encode(text.as_py()) + end
                    record = frame(payload)
                    out.write(record)
                    index.append((doc_id, offset, len(record)))
                    offset += len(record)
                    tokens += (len(payload) - 8) // encoder.dtype.itemsize
        with fs.open_output_stream(f"{own}.index.tmp") as out:
            out.write(np.array(index, "<i8").tobytes())
        for kind in ("index", "records"):
            fs.move(f"{own}.{kind}.tmp", f"{name}.{kind}")
        if index:
            yield pa.RecordBatch.from_pydict({"shard": [task.partitionId()], "path": [f"{path}/part-{task.partitionId():06d}"],
                                              "n_records": [len(index)], "n_tokens": [tokens]})

    texts = docs.select(F.coalesce("doc_id", F.lit(-1)).cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return stored(texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARD_SCHEMA),
                  "token-shards")


def read_records(path: str) -> Iterator[bytes]:
    """The payloads of one records file, each checked against its checksums."""
    fs, name = pa.fs.FileSystem.from_uri(path)
    with fs.open_input_stream(name, buffer_size=READ_BYTES) as file:
        while head := file.read(12):
            length, check = struct.unpack("<QI", head)
            payload = file.read(length)
            if check != masked_checksum(head[:8]) or struct.unpack("<I", file.read(4))[0] != masked_checksum(payload):
                raise ValueError(f"damaged record in {path}")
            yield payload


def read_record_at(path: str, number: int) -> bytes:
    """The payload of record ``number`` of a shard, found through its index."""
    fs, name = pa.fs.FileSystem.from_uri(path)
    with fs.open_input_file(f"{name}.index") as file:
        _, offset, length = np.frombuffer(file.read_at(24, 24 * number), "<i8")
    with fs.open_input_file(f"{name}.records") as file:
        return file.read_at(int(length), int(offset))[12:-4]


def record_digests(shards: DataFrame, wide: bool = False) -> DataFrame:
    """Read the files back: doc_id, start, n_tokens, ids_crc32 of every record.

    ``start`` counts the ids of all records before it; ``ids_crc32`` is the
    CRC-32 of the ids as unsigned 32-bit integers.  ``wide`` is for 4-byte ids.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    dtype = "<u4" if wide else "<u2"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows = []
                for payload in read_records(f"{path}.records"):
                    ids = np.frombuffer(payload, dtype, offset=8)
                    rows.append((struct.unpack_from("<q", payload)[0], start, len(ids), zlib.crc32(ids.astype("<u4"))))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_shards = max(1, shards.count())
    return (placed.select("shard", "path", "start").repartitionByRange(n_shards, "shard")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenize_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token records and digest what the files hold."""
    shards = write_token_records(read_documents(spark, tables_dir), read_tokenizer(TOKENIZER_FILE, tokenizer_dir),
                                 work_dir(spark, "token-records"))
    return record_digests(shards)
