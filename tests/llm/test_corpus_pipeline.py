"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import corpus_pipeline
from roadwatch.llm.storage import stored
from tests.llm.rows import frame, prose


def test_different_texts_with_one_id_are_different_documents(spark):
    first, second, third, fourth = (" ".join(prose(seed, 50)) for seed in (1, 2, 3, 4))
    rows = [(1, first), (2, first), (2, second), (2, second), (3, third), (None, third), (None, fourth), (4, ""), (4, ""), (5, None), (None, "")]
    docs = frame(spark, [(*row, None, None, None) for row in rows])
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(1, first), (2, second), (3, third), (None, fourth), (4, ""), (5, None), (None, "")])


def test_benchmark_items_go_with_or_without_an_id(spark, tmp_path):
    item, other = " ".join(prose(1, 40)), " ".join(prose(2, 40))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = frame(spark, [(*row, None, None, None) for row in [(1, item), (None, f"so {item}"), (1, other), (None, other), (2, None)]])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, other), (None, other), (2, None)])


def test_texts_with_one_id_are_mixed_each_on_its_own(spark):
    docs = frame(spark, [(1, " ".join(prose(seed, 60)), None, "a", None) for seed in range(3)] + [(None, "", None, "a", None)])
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    # One source alone is taken once, cut at most in one document.
    assert sorted(Counter(r.text for r in mixed.collect()).values()) in ([1, 1, 1], [1, 1, 2])


def _bytes(table):
    return sum(r.size for r in table.select("_metadata.file_path", "_metadata.file_size").distinct().toDF("path", "size").collect())


def test_keyed_copies_are_packed_tightly(spark):
    docs = frame(spark, [(seed, " ".join(prose(seed, 500)), None, "a", None) for seed in range(50)]).coalesce(1)
    assert _bytes(corpus_pipeline.with_row_keys(docs)) < 0.9 * _bytes(stored(docs, "plain"))


def test_a_run_keeps_only_the_last_stage(spark, tmp_path, monkeypatch):
    frame(spark, [(i, "some words", None, "a", None) for i in range(4)]).write.parquet(f"{tmp_path}/documents.parquet")
    read = []

    def keep_later(spark, docs, tables_dir):
        read.extend(docs.inputFiles())
        return docs.where("doc_id > 0")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", keep_later), ("second", keep_later)])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 3
    there = [Path(file.removeprefix("file:")).exists() for file in read]
    assert there[0] and not there[-1]
