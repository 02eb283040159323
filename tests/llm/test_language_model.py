"""Language model scores; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm.language_model import held_out, score_language
from roadwatch.llm.recurrent_model import RARE, Trainer, first_network, learn, text_scores

SCHEMA = "doc_id long, text string, token string"
WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts(n: int) -> list[str]:
    """Texts in which every word tells the next one's group."""
    rng = random.Random(5)
    return [" ".join(f"{'abc'[i % 3]}{rng.randint(0, 4)}" for i in range(rng.randint(1, 60))) for _ in range(n)]


def test_scores_against_plain_counts(spark):
    texts = [*made_up_texts(900), None, "", " \t\n", "A0 a0 Never-Seen never-seen É", "a0 " * 30_000]
    df = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)] + [(None, "a0", ""), (3, "b1", "")], SCHEMA)
    learned = df.where(~held_out()).where("doc_id < 900")
    rows = score_language(df, learned).collect()

    def tokens(text: str | None) -> list:
        return [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(WORD, text or "")] + [None]

    counts = Counter(token for row in learned.collect() for token in tokens(row.text))
    total, base_score = sum(counts.values()), {}
    for row in df.collect():
        found = tokens(row.text)
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        base_score.setdefault((row.doc_id, len(found)), []).append((sum(counts[t] > 0 for t in found), base))
    assert len(rows) == df.count()
    for row in rows:
        assert row.train_tokens == total
        assert (row.n_known, pytest.approx(row.base_score)) in base_score[row.doc_id, row.n_tokens]
    unseen = [r for r in rows if r.doc_id is not None and r.doc_id < 900 and r.doc_id not in {x.doc_id for x in learned.collect()}]
    assert len(unseen) > 100
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_order_of_words_is_learned():
    rng = np.random.default_rng(2)
    tokens, bounds = (np.arange(400_000) % 4 * 5 + rng.integers(0, 5, 400_000)).astype(np.int32), np.arange(0, 400_001, 80)
    first = first_network(np.full(20, 9.0), 1.0)
    trainer = Trainer(first.copy(), first.like(1e-6))
    learn(trainer, tokens, bounds)
    counted, learned = (text_scores(n, tokens[:800], bounds[:11]).sum() / 800 for n in (first, trainer.network))
    assert counted < math.log(1 / 20) and learned > math.log(1 / 8)


def test_a_window_updates_each_array_once(monkeypatch):
    """However many classes its words belong to."""
    updated, step = [], Trainer._step

    def counted(self, which, *rest):
        updated.append(which)
        step(self, which, *rest)

    monkeypatch.setattr(Trainer, "_step", counted)
    first = first_network(np.ones(RARE), 1.0)
    learn(Trainer(first.copy(), first.like(1e-6)), np.arange(RARE + 1, dtype=np.int32), np.arange(0, RARE + 2, 3))
    windows = updated.count(0)
    assert windows and sorted(updated) == sorted(list(range(7)) * windows)


def test_probabilities_sum_to_one_after_any_text():
    rng = np.random.default_rng(1)
    tokens, bounds = rng.integers(0, 5, 4000).astype(np.int32), np.arange(0, 4001, 40)
    first = first_network(np.array([50.0, 40, 30, 20, 10]), 7.0)
    trainer = Trainer(first.copy(), first.like(1e-6))
    learn(trainer, tokens, bounds)
    for start in ([], [0, 3], [RARE] * 20):
        texts = [[*start, token] for token in [0, 1, 2, 3, 4, RARE]]
        ends = np.arange(7) * len(texts[0])
        whole = text_scores(trainer.network, np.concatenate(texts).astype(np.int32), ends)
        before = text_scores(trainer.network, np.array(start or [0], np.int32), np.array([0, len(start)]))[0]
        assert np.exp(whole - before).sum() == pytest.approx(1, abs=1e-3)


def test_a_text_scores_the_same_beside_others():
    network = first_network(np.array([3.0, 2, 1]), 1.0)
    network.classes += 0.1
    tokens, bounds = np.tile([0, 1, 2, RARE, 0], 300).astype(np.int32), np.array([0, 5, 5, 700, 1500])
    whole = text_scores(network, tokens, bounds)
    alone = [text_scores(network, tokens[a:b], np.array([0, b - a]))[0] for a, b in zip(bounds, bounds[1:])]
    assert whole == pytest.approx(alone, rel=1e-5)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "some words", "")], SCHEMA)
    row = score_language(df, df.where("false")).first()
    assert tuple(row) == (1, 3, 0, 0, 0.0, 0.0)
    assert score_language(df.where("false"), df).count() == 0
