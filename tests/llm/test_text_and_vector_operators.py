"""Toxicity, whitening and periodic runs on small rows against plain Python, with nulls, empty and long texts, ties and no rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from partlog.llm import queries, repetition, toxicity, whitening


def _runs(words):
    """Every run and the words that are left, by looking at all periods in turn."""
    n, found = len(words), {}
    for period in range(1, n // 2 + 1):
        i = 0
        while i < n - period:
            start = i
            while i < n - period and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    runs = sorted((a, b - a, p) for (a, b), p in found.items())
    gone = {i for a, length, p in runs for i in range(a + p, a + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def _repetitive(r, n, letters):
    words = [r.choice("abcdefghijklmnopqrst"[:letters]) for _ in range(n)]
    if r.random() < 0.6 and n > 12:
        a = r.randrange(n)
        p = 1 + r.randrange(max(1, (n - a) // 3))
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


@pytest.mark.parametrize("at_once", [1 << 18, 20])
def test_runs_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(repetition, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(repetition, "PLACES_AT_ONCE", at_once)
    r = random.Random(7)
    texts = [" ".join(_repetitive(r, r.choice([1, 11, 12, 40, 150]), r.choice([1, 2, 3, 20]))) for _ in range(400)]
    texts += ["A a " * 6, "é " * 13, "\n a\tb ", "", " "]
    runs, left = repetition._read([None, *texts])
    assert runs[0] == [] and left[0] == ""
    for text, found, kept in zip(texts, runs[1:], left[1:]):
        expected, collapsed = _runs(text.split())
        assert [(x["start"], x["length"], x["period"]) for x in found] == expected and kept == collapsed


def test_agreement_is_exact_in_both_directions():
    r = random.Random(3)
    word = np.array([-1, *(r.randrange(2) for _ in range(300)), -2])
    levels, top = repetition.recompress(word)
    i, j = np.array([(a, b) for a in range(1, 60) for b in range(a + 1, 300, 7)]).T
    ahead = repetition.agreement(levels, top, i, j)
    for a, b, n in zip(i, j, ahead):
        assert (word[a : a + n] == word[b : b + n]).all() and word[a + n] != word[b + n]
    last = len(word) - 1
    behind = repetition.agreement([level.mirrored() for level in levels], top[::-1], last - i, last - j)
    for a, b, n in zip(i, j, behind):
        assert (word[a - n + 1 : a + 1] == word[b - n + 1 : b + 1]).all() and word[a - n] != word[b - n]


def test_a_very_long_text_collapses_to_one_period(spark):
    rows = [(1, "w1 w2 w3 " * 200_000, "x"), (None, None, "y"), (1, "a", "z"), (1, "a", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {(r.doc_id, r.collapsed): r.runs for r in repetition.collapse_runs(docs).collect()}
    assert [tuple(x) for x in got[1, "w1 w2 w3"]] == [(0, 600_000, 3)] and got[None, ""] == [] and len(got) == 3
    digests = {r.doc_id: r for r in queries.report_runs(docs.where("runs <> 'z'")).collect()}
    assert digests[1].exponent_milli == 200_000_000 and digests[None].n_runs == 0 and digests[None].start is None
    assert queries.report_runs(docs.limit(0)).count() == 0


def _whitened(spark, vectors, components=4):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = whitening.whole_vectors(rows)
    model = whitening.learn(queries.stored(whole.select("x").distinct(), "test"), components)
    return model, {(r.vec_id, r.component): r for r in whitening.whiten(whole, model).collect()}


def test_whitening_equals_the_eigenvectors_of_the_covariance(spark):
    r = np.random.default_rng(2)
    vectors = r.standard_normal((400, 6)) * [9, 5, 3, 2, 1, 1] + 1000
    vectors[7] = vectors[8]
    odd = [None, [], [1.0], [float("nan")] * 6, [None] * 6, [float("inf")] + [0.0] * 5]
    model, got = _whitened(spark, [*vectors.tolist(), *odd])
    x = np.floor(vectors * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == 399 and model.identity_error < 1e-9 and len(got) == 1600
    for k in range(4):
        expected = (x - sums / n) @ directions[:, -1 - k] / values[-1 - k] ** 0.5
        found = np.array([got[i, k + 1].whitened for i in range(400)])
        assert np.abs(found - expected * np.sign(found[0] * expected[0])).max() < 1e-7
        assert model.explained[k] == pytest.approx(values[-1 - k] / values.sum())
    assert all(got[i, 1].deviation == ((n * x[i] - sums) ** 2).sum() for i in range(400))


def test_dependent_dimensions_and_huge_numbers_are_whitened(spark):
    r = np.random.default_rng(4)
    two = r.standard_normal((60, 2))
    model, _ = _whitened(spark, np.column_stack([two, two * 2, np.ones(60), two[:, :1] - two[:, 1:]]).tolist(), components=2)
    assert len(model.variances) == 2 and model.identity_error < 1e-6
    model, got = _whitened(spark, (two * 1e30).tolist())
    assert len(model.variances) == 2 and got[0, 1].deviation is None
    for few in ([[1.0, 2.0]] * 3, [None], []):
        assert _whitened(spark, few)[1] == {}


def _sentence(r, n, more=()):
    words = ["".join(r.choice(["ka", "lo", "mi", "tu", "re", "son", "da"]) for _ in range(r.randrange(1, 5))) for _ in range(n)]
    return " ".join(r.choice(more) if more and r.random() < 0.06 else w for w in words)


def test_toxic_words_are_recognised_in_texts_not_seen_before(spark):
    # Words made up for the test stand for insults.
    r = random.Random(6)
    insults = ["grumbold", "snarvik", "Blegfuss"]
    rows = [(i, _sentence(r, r.randrange(60, 300), insults if i % 3 == 0 else ()), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 700] + [(5, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    scored = {x.doc_id: x.score for x in toxicity.score(docs.where("doc_id >= 700"), model, name="score").collect()}
    assert np.mean([(scored[i] >= 0.5) == bool(y) for i, _, y in rows[700:]]) > 0.95
    odd = spark.createDataFrame([(1, None, "a"), (1, "", "b"), (2, "word " * 100_000 + "snarvik", "c")], "doc_id long, text string, score string")
    got = toxicity.score(odd, model, name="score").collect()
    assert len(got) == 3 and got[0].score == got[1].score < 0.5 and 0 <= got[2].score <= 1


def test_labels_of_one_class_or_none_give_its_share(spark):
    docs = spark.createDataFrame([(i, f"word {i}") for i in range(9)], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(i, 0) for i in range(9)], 1 / 11)):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(docs, model).agg(F.max("toxicity_score")).first()[0] == pytest.approx(share)
    assert toxicity.score(docs.limit(0), model).count() == 0
    assert b"".join(w[:48] for w in toxicity.windows(b"x" * 208)) == b"x" * 192
