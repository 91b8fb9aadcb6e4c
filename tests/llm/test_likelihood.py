"""Text scores against plain word counts, and what the attention model learns."""

import math
import re
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from ledgerloom.llm import attention, likelihood
from ledgerloom.llm.bpe import tokenizer_definition
from ledgerloom.llm.likelihood import text_scores


def test_gradients_match_differences():
    rng = np.random.default_rng(4)
    counts = np.sort(rng.integers(0, 900, 5000))[::-1].astype(float)
    weights, rare = attention.new_weights(counts), attention.rare_chances(counts)
    inputs, targets = attention.windows(rng.integers(0, 5000, 100).astype(np.int32))
    _, grads = attention.log_chances(weights, rare, inputs, targets, gradient=True)
    loss = lambda w: -attention.log_chances(w, rare, inputs, targets)[0].sum(dtype=float) / 100
    for name in weights:
        way = rng.standard_normal(weights[name].shape).astype(np.float32)
        step = lambda size: loss(weights | {name: weights[name] + np.float32(size) * way})
        assert (step(0.01) - step(-0.01)) / 0.02 == pytest.approx(float((grads[name] * way).sum()), abs=5e-3)


def test_chances_of_the_next_token_sum_to_one_and_ignore_later_ones():
    counts = np.arange(4200)[::-1].astype(float)
    weights, rare = attention.new_weights(counts, seed=2), attention.rare_chances(counts)
    start = np.random.default_rng(1).integers(0, 4200, 37)
    last = np.concatenate([np.exp(attention.log_chances(weights, rare, *attention.windows(np.append(start, t)))[0][-1, len(start) % 16]) for t in np.arange(4200)[:, None]], axis=None)
    assert last.sum() == pytest.approx(1, abs=1e-3)
    whole = attention.log_chances(weights, rare, *attention.windows(start))[0].ravel()[:37]
    part = attention.log_chances(weights, rare, *attention.windows(start[:20]))[0].ravel()[:20]
    assert np.allclose(whole[:20], part, atol=1e-5)


@pytest.mark.parametrize("texts", [3, 900])
def test_the_model_learns_from_every_window(monkeypatch, texts):
    monkeypatch.setattr(likelihood, "SHUFFLED", 5000)
    monkeypatch.setattr(likelihood, "LEAST_STEPS", 1)
    rng = np.random.default_rng(5)
    # Made-up token ids, all different, so that each window can be told from the others.
    ends = np.cumsum(rng.integers(1, 900, texts))
    ids = np.split(np.arange(ends[-1], dtype=np.int32), ends[:-1])
    ranks = SimpleNamespace(windows=attention.windows)
    rounds = [likelihood.training_batches(likelihood.share_of_windows(ids, ranks, turn, 2), rng) for turn in range(2)]
    targets = np.concatenate([targets.ravel() for batches in rounds for _, targets in batches])
    assert np.array_equal(np.sort(targets[targets >= 0]), np.arange(ends[-1]))


def counted(rows):
    words = [re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for _, text, _ in rows]
    held = [doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, *_ in rows]
    known = Counter(w for own, out in zip(words, held) if not out for w in own)
    total = sum(known.values())
    score = lambda w: math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1)))
    return [(i, out, len(own), sum(w in known for w in own), total, round(sum(map(score, own)), 6)) for (i, *_), out, own in zip(rows, held, words)]


@pytest.mark.parametrize("frequent", [1 << 22, 20])
def test_word_scores_equal_plain_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(likelihood, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(likelihood, "COUNTED_WORDS", 100)
    monkeypatch.setattr(likelihood, "ROUNDS", 1)
    rows = [(i, f"The word{i % 7} THE\x0bcat sat\non é{i} {'mat ' * (i % 4)}", "own column") for i in range(60)]
    # Made-up odd rows: nulls, repeats, blanks, and one long text.
    rows += [(None, "the cat", None), (None, None, None), (1, "", None), rows[3], rows[3], (900, " \n ", None), (901, "long text " * 5000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(3)
    got = text_scores(docs, tokenizer_definition()).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[2])
    assert sorted([(*r[:5], round(r[5], 6)) for r in got], key=key) == sorted(counted(rows), key=key)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)
    assert text_scores(docs.limit(0), tokenizer_definition()).count() == 0


def test_the_model_beats_word_counts_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/../sf0.1/documents.parquet")
    held = text_scores(docs, tokenizer_definition()).filter("held_out").toPandas()
    assert held["score"].sum() > held["base_score"].sum()
