"""Vector codes against plain Python; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

from roadwatch.llm.vector_codes import encode_embeddings, vector_codes

SCHEMA = "vec_id long, label int, embedding array<float>, entry int"


def made_up_vectors(n: int = 90, size: int = 16) -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, rng.choice([0, 1, None]), [rng.choice([-0.5, 0.25, 0.5]) + rng.randint(-40, 40) / 4096 for _ in range(size)], 0)
            for i in range(100, 100 + n)]
    copies = [(i, 2, rows[0][2], 0) for i in range(200, 240)]
    odd = [(1, 0, None, 0), (2, 0, [None] * size, 0), (3, 0, [math.nan] + [0.0] * (size - 1), 0), (4, 0, [math.inf] * size, 0)]
    return rows + copies + odd


def plain_codes(vectors: dict[int, list], parts: int = 8, entries: int = 16, rounds: int = 6):
    size = len(next(iter(vectors.values()))) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * size:(p + 1) * size]] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for parts_of in cut.values():
                members[nearest(parts_of[p], book)[1]].append(parts_of[p])
            books[p] = [[sum(x) // len(of) for x in zip(*of)] if of else entry for entry, of in zip(book, members)]
    found = {i: [nearest(part, book) for part, book in zip(parts_of, books)] for i, parts_of in cut.items()}
    return {i: ([e for _, e in f], sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_equal_plain_python(spark):
    rows = made_up_vectors()
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, plain_books = plain_codes({i: v for i, _, v, _ in rows if i >= 100})
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected
    assert books.entries.tolist() == plain_books


def test_query_over_stored_vectors(spark, small_dir):
    rows = {r.vec_id: r for r in encode_embeddings(spark, small_dir).collect()}
    stored = spark.read.parquet(f"{small_dir}/embeddings.parquet").where("embedding IS NOT NULL").collect()
    labels = {r.vec_id: r.label for r in stored}
    expected, books = plain_codes({r.vec_id: r.embedding for r in stored})
    by_label: dict = {}
    for i, (_, error) in expected.items():
        by_label[labels[i]] = by_label.get(labels[i], 0) + error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {i: tuple(r)[1:] for i, r in rows.items()} == {
        i: ("".join(f"{e:02x}" for e in code), error, by_label[labels[i]], digest) for i, (code, error) in expected.items()}


def test_repeated_short_few_and_no_vectors(spark):
    rows = [(7, None, [0.5, 0.25, 0.125], 0), (7, None, [0.5, 0.25, 0.125], 0), (None, 1, [], 0), (9, 1, [1.0] * 9, 0)]
    coded, books = vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert books.entries.shape == (8, 4, 2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (7, 0), (7, 0), (9, 0)]
    assert vector_codes(spark.createDataFrame([], SCHEMA))[0].count() == 0
