"""Language-model scores: word counts against brute force, the attention model against its definition.

All texts are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from accesslens.llm import attention, lm_score

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_tokens int, score string"


def prose(rng: random.Random, n: int) -> str:
    parts = ["in", "ter", "an", "tion", "al", "re", "mo", "The", "é"]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


@pytest.mark.parametrize("most, frequent", [(1 << 18, 1 << 18), (10, 5)])
def test_scores(spark, monkeypatch, most, frequent):
    monkeypatch.setattr(lm_score, "MOST_WORDS", most)
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm_score, "LEAST_WINDOWS", 4000)
    rng = random.Random(1)
    texts = [None, "", " \n", "日本 語", "Word " * 3000, "x" * 70 + " y\xa0z", *(prose(rng, rng.randint(1, 200)) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in enumerate([*texts, texts[-1]])], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in lm_score.model_scores(docs, F.when(F.col("doc_id") > 5, F.col("doc_id") % 4 == 1)).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)) + [None] for i, t in enumerate(texts)}
    counts = Counter(w for i in got for w in words.get(i, words[len(texts) - 1]) if not got[i]["held_out"])
    total, value = counts.total(), lambda w: math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1))
    assert len(got) == len(texts) + 1
    for i, w in words.items():
        row = got[i]
        assert row["held_out"] == (i > 5 and i % 4 == 1)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(w), sum(counts[x] > 0 for x in w), total)
        assert row["base_score"] == pytest.approx(sum(map(value, w)))
        assert row["score"] < 0
    held = [r for i, r in got.items() if r["held_out"]]
    assert sum(r["score"] for r in held) > 1.1 * sum(r["base_score"] for r in held)


def test_no_training_documents(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = lm_score.model_scores(docs, F.lit(True)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0.0)
    assert lm_score.model_scores(docs.limit(0), F.lit(True)).count() == 0


def test_every_subword_of_a_long_text_is_learnt():
    path = os.path.join(os.environ["TOKENIZER_DIR"], lm_score.VOCABULARY)
    known, rng = lm_score.Subwords(path), random.Random(6)
    texts = ["", "a", *(prose(rng, n) for n in (30, 500, 3000))]
    lines = [np.array([known.end, *ids, known.end]) for ids in known.tokens.encode(texts)]
    expected = Counter(pair for line in lines for pair in zip(line[:-1].tolist(), line[1:].tolist()))
    batch = pa.record_batch([pa.array([t or None for t in texts])], names=["text"])
    passages = list(lm_score._passages(path)(iter([batch])))
    counted = Counter()
    for part in lm_score._adjoining(iter(passages)):
        for row in part.to_pylist():
            counted[row["before"], row["id"]] += row["n"]
    assert counted == expected
    rows = [row for part in passages for row in part.column("ids").to_pylist()]
    windows, real = lm_score.training_windows(rows, np.arange(known.size))
    learnt = Counter(pair for w, n in zip(windows.tolist(), real) for pair in list(zip(w[:-1], w[1:]))[: n - 1])
    assert learnt == expected


def test_gradient_follows_the_loss():
    rng = np.random.default_rng(2)
    flat = attention.fresh(np.ones(attention.UNITS)) + rng.normal(0, 0.1, attention.N_PARAMETERS).astype(np.float32)
    units = rng.integers(0, attention.UNITS, (4, attention.CONTEXT + 1))
    weight = rng.random((4, attention.CONTEXT)) < 0.7

    def loss(x):
        p = attention.views(x)
        z = attention.forward(p, units[:, :-1])["z"]
        return -attention.log_shares(p, z[weight].astype(np.float64), units[:, 1:][weight]).mean()

    g = attention.gradient(attention.views(flat), units[:, :-1], units[:, 1:], weight)
    for _ in range(5):
        way = rng.normal(0, 1, len(flat)) * (rng.random(len(flat)) < 0.3)
        way *= 1e-3 / np.linalg.norm(way)
        assert loss(flat + way) - loss(flat - way) == pytest.approx(2 * g @ way, rel=0.05, abs=1e-6)


def test_every_subword_is_scored_once_and_shares_add_up():
    rng = np.random.default_rng(4)
    known = lm_score.Subwords(os.path.join(os.environ["TOKENIZER_DIR"], lm_score.VOCABULARY))
    counts = rng.integers(0, 3, known.size)
    units = lm_score.grouped_units(counts, rng.random((known.size, 8)))
    overall = (1 / np.bincount(units, minlength=attention.UNITS))[units]
    shares = np.log10(np.tile(overall, (attention.UNITS, 1)))
    model = attention.views(attention.fresh(np.bincount(units, counts, attention.UNITS)))
    texts = [rng.integers(0, known.size - 2, n) for n in (0, 1, 31, 32, 33, 55, 56, 57, 500)]
    got = lm_score.subword_scores(model, units, shares, known, texts)
    for text, score in zip(texts, got):
        line, total = np.array([known.end, *text, known.end]), 0.0
        for i in range(1, len(line)):
            block = max(0, -(-(i - attention.CONTEXT) // (attention.CONTEXT - lm_score.OVERLAP)))
            begin = block * (attention.CONTEXT - lm_score.OVERLAP)
            z = attention.forward(model, units[line[begin:i]][None])["z"][0, -1:]
            parts = attention.log_shares(model, np.repeat(z, attention.UNITS, 0), np.arange(attention.UNITS))
            assert np.exp(parts).sum() == pytest.approx(1, abs=1e-4)
            total += parts[units[line[i]]] / np.log(10) + shares[0, line[i]]
        assert score == pytest.approx(total, rel=1e-4)
