"""Document operators against plain Python on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import sys
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from roadwatch.llm import token_records as records
from roadwatch.llm.decontamination import benchmark_matches
from roadwatch.llm.exact_dedup import exact_duplicates
from roadwatch.llm.fm_index import FmIndex
from roadwatch.llm.near_dedup import near_duplicates
from roadwatch.llm.quality_classifier import held_out, learn_quality, score_quality, train_quality
from roadwatch.llm.source_mix import mix_sources, repeat_to_mix
from roadwatch.llm.substring_dedup import remove_repeats
from roadwatch.llm.token_counts import MergeCounter, read_tokenizer, token_counts
from roadwatch.session import work_dir
from tests.llm.rows import WORD, documents, frame, lowered, prose

# Made up: white space, letters with two lower-case forms, joined marks, digits and control strings.
ODD_TEXTS = ["", " ", "  ", "a  b", " lead", "trail ", "a\n b \n\n c\t d   e", "\r\n 　 a", "don't I'LL", "σΣ ΟΔΟΣ Σ.", "é ́x",
             "x <|endoftext|> y<|endoftext|>", "<|startoftext|>q", "½ ١٢ 漢字 한국 👍🏽 a_b!!", "x" * 3000, "a\x1cb \x85c"]


def test_exact_duplicates(spark):
    groups = defaultdict(list)
    for doc_id, text, *_ in documents():
        groups[lowered(text)].append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert Counter(map(tuple, exact_duplicates(frame(spark)).collect())) == Counter(expected)


def test_near_duplicates(spark):
    sets = defaultdict(set)
    for doc_id, text, *_ in documents():
        words = WORD.findall(lowered(text))
        sets[doc_id] |= {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets if i is not None}
    for a in sorted(component):
        for b in component:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {i: new if c == old else c for i, c in component.items()}
    found = {r.doc_id: r for r in near_duplicates(frame(spark)).collect()}
    assert {i: found[i].component_id for i in component} == component
    assert all(found[i].n_shingles == len(sets[i]) and found[i].kept == (i == component[i]) for i in component)


def test_near_duplicates_chain_in_one_group(spark):
    """Copies that each differ a little from the next form one component, though its ends differ much."""
    words = prose(7, 300)
    other = prose(9, 96)
    rows = [(i, " ".join([*other[:12 * i], *words[12 * i:]]), None, None, None) for i in range(8)]
    assert {r.component_id for r in near_duplicates(frame(spark, rows)).collect()} == {0}


def test_near_duplicates_among_long_similar_texts(spark):
    """Texts of 200 list entries out of 250: each has a near-duplicate that differs in 20, and resembles all others, but not enough."""
    rows = []
    for i in range(0, 160, 2):
        rng = random.Random(i)
        order = rng.sample(range(250), 250)
        for doc_id, entries in ((i, order[:200]), (i + 1, order[20:220])):
            rows.append((doc_id, " ".join(f"entry{e} - - - -" for e in entries), None, None, None))
    found = {r.doc_id: r.component_id for r in near_duplicates(frame(spark, rows)).collect()}
    assert found == {i: i - i % 2 for i in range(160)}


def test_index_finds_the_least_label_of_each_window():
    rng = np.random.default_rng(3)
    for window in (2, 3, 5, 8):
        lengths = rng.integers(window, 30, 40)
        symbols, labels = np.unique(rng.integers(0, 3, lengths.sum()), return_inverse=True)[1] + 1, rng.integers(0, 1000, 40)
        sequences = [tuple(part) for part in np.split(symbols, np.cumsum(lengths)[:-1])]
        least, expected = {}, []
        for sequence, label in zip(sequences, labels):
            for i in range(len(sequence) - window + 1):
                least[sequence[i:i + window]] = min(label, least.get(sequence[i:i + window], label))
        for number, sequence in enumerate(sequences):
            expected += [(number, i, least[sequence[i:i + window]]) for i in range(len(sequence) - window + 1)]
        assert list(zip(*FmIndex(symbols, lengths, labels, window).window_labels())) == expected


@pytest.mark.parametrize("shard_stretches", [2000, 1, 0])
def test_repeated_passages(spark, shard_stretches):
    first = {}
    for doc_id, text, *_ in documents():
        words = WORD.findall(text or "")
        for i in range(len(words) - 49):
            if doc_id is not None:
                first[tuple(words[i:i + 50])] = min(doc_id, first.get(tuple(words[i:i + 50]), doc_id))
    expected = []
    for doc_id, text, *_ in documents():
        words = WORD.findall(text or "")
        gone = {j for i in range(len(words) - 49) if doc_id is not None and first[tuple(words[i:i + 50])] < doc_id for j in range(i, i + 50)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    assert Counter(map(tuple, remove_repeats(frame(spark), shard_stretches).collect())) == Counter(expected)


def test_benchmark_matches(spark):
    item = prose(2, 60)
    items = spark.createDataFrame([(1, " ".join(item[5:45])), (2, " ".join(prose(50, 30))), (3, None), (4, ""), (5, "two one"), (6, "one two")],
                                  "item_id long, text string")
    found = benchmark_matches(frame(spark), items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(4, 1), (5, 1), (13, 1), (9, 6), (10, 6)}
    assert {(r.doc_id, r.start, r.n_words, r.similarity) for r in found if r.doc_id == 4} == {(4, 45, 40, 1.0)}


def test_source_mix(spark):
    mixed = mix_sources(frame(spark))[1].collect()
    assert len(mixed) == len(documents()) and all(r.taken <= 3 * r.size for r in mixed)
    total = sum(len(WORD.findall(text or "")) for _, text, *_ in documents())
    targets = {(r.source_size, r.target) for r in mixed}
    assert sum(r.size for r in mixed) == total == pytest.approx(sum(t for _, t in targets))
    taken = Counter()
    for r in mixed:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(taken[k] - k[1]) <= 0.05 * k[1] + 20 for k in targets)
    assert sorted(mixed, key=str) == sorted(mix_sources(frame(spark))[1].collect(), key=str)
    assert repeat_to_mix(frame(spark)).columns == frame(spark).columns


def test_a_tiny_source_does_not_cut_the_mix_into_words(spark):
    texts = [(i, " ".join(prose(i, 9_000)), None, "big", None) for i in range(20)] + [(99, "only five words in here", None, "tiny", None)]
    slices, mixed = mix_sources(frame(spark, texts))
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    assert taken[99] == 15 and 0.97 * 180_000 < sum(taken.values()) < 1.03 * 180_000
    assert slices.agg({"words": "max"}).first()[0] == 2


def test_pieces_of_documents_are_not_broadcast(spark, capsys):
    slices, _ = mix_sources(frame(spark))
    slices.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [source_no" in line and ", rank" in line]
    assert len(joins) == 1 and "SortMergeJoin" in joins[0]


def test_token_counts(spark):
    text = read_tokenizer("byte_bpe_50k.json")
    library, counter = Tokenizer.from_str(text), MergeCounter(text)
    for sample in [*ODD_TEXTS, *(t for _, t, *_ in documents() if t)]:
        assert counter.count(sample) == len(library.encode(sample, add_special_tokens=False).ids), sample[:40]
    rows = token_counts(frame(spark), text).collect()
    assert len(rows) == len(documents()) and {(r.n_bytes, r.n_tokens) for r in rows if r.doc_id in (6, 7)} == {(0, 0)}


def test_token_records(spark):
    text = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    rows = [(i, t, None, None, None) for i, t in enumerate([*ODD_TEXTS, None, " ".join(prose(8, 5000))])]
    shards = records.write_token_records(frame(spark, rows), text, work_dir(spark, "records-test"))
    start = 0
    for (doc_id, sample, *_), got in zip(rows, sorted(records.record_digests(shards).collect())):
        ids = [*library.encode(sample or "", add_special_tokens=False).ids, 1]
        assert tuple(got) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    shard = shards.first()
    assert records.read_record_at(shard.path, 0) == next(records.read_records(f"{shard.path}.records"))


def test_damaged_record_is_noticed(tmp_path):
    data = bytearray(records.frame(b"payload"))
    data[14] ^= 1
    (tmp_path / "x.records").write_bytes(data)
    with pytest.raises(ValueError, match="damaged"):
        list(records.read_records(os.fspath(tmp_path / "x.records")))


def test_quality_of_held_out_texts(spark):
    good = [" ".join(prose(i, 80)) for i in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in prose(i, 80)) for i in range(100, 160)]
    model = train_quality(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    assert (model.scores(pa.array(good[40:])) > 0.5).all() and (model.scores(pa.array(bad[40:])) < 0.5).all()
    scored = score_quality(frame(spark), model).collect()
    assert len(scored) == len(documents()) and all(0 <= r.score <= 1 for r in scored)


def test_quality_learns_from_known_labels_only(spark):
    texts = {i: " ".join(w + "!!" * (i % 2) for w in prose(i, 40)) for i in range(120)}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    # Labels of held-out documents are wrong on purpose: they must not be learned.
    labels = spark.createDataFrame([(i, (i + (zlib.crc32(str(i).encode()) % 5 == 0)) % 2, 0) for i in texts], "doc_id long, quality int, toxic int")
    model, right = learn_quality(docs, labels), learn_quality(docs, labels.where(~held_out()))
    assert (model.vectors == right.vectors).all() and model.scores(pa.array([texts[1]]))[0] > 0.5
    beside = model.scores(pa.array([texts[3], texts[2], texts[3]]))
    assert beside[1] == pytest.approx(model.scores(pa.array([texts[2]]))[0])
    assert (learn_quality(docs, labels.where("false")).scores(pa.array(["any text", ""])) == 0.5).all()


class CountingModel:
    """In place of a quality model: a text's score is the number of memory blocks that Python objects take."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), sys.getallocatedblocks(), float)


def test_quality_makes_no_python_string_of_a_text(spark):
    size = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    docs = spark.range(0, size + 1, 1, 1).selectExpr("id AS doc_id", "concat('some text ', id) AS text")
    first, *_, last = (r.score for r in score_quality(docs, CountingModel()).orderBy("doc_id").collect())
    assert abs(first - last) < size / 2


def test_empty_tables(spark):
    empty = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_duplicates(empty), near_duplicates(empty), remove_repeats(empty), benchmark_matches(empty, items),
                  benchmark_matches(frame(spark), items), mix_sources(empty)[1], token_counts(empty, read_tokenizer("byte_bpe_50k.json")),
                  records.record_digests(records.write_token_records(empty, read_tokenizer("word_bpe_49k.json"), work_dir(spark, "empty")))):
        assert found.count() == 0
