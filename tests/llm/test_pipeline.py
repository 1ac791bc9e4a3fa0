"""Each step of the corpus pipeline on small rows: what it drops, what it keeps, and that columns come through unchanged."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as C


def _words(seed, n=40):
    r = random.Random(seed)
    return " ".join(r.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(r.randrange(40)) for _ in range(n))


SCHEMA = "doc_id long, text string, source string, n_words string, hit_spans string"


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(7, _words("b"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    labels = [(i, i % 2) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_different_texts_with_one_id_both_stay(spark, folder):
    x, y, z = _words("x"), _words("y"), _words("z")
    rows = [(1, x), (1, y), (2, x), (3, z), (3, z), (None, None), (None, ""), (4, x + " more"), (None, y + " more")]
    docs = spark.createDataFrame([(i, t, "s", "mine", None) for i, t in rows], SCHEMA)
    kept = C.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    texts = [r.text for r in kept.collect()]
    groups = [[x, x + " more"], [y, y + " more"], [z], [None, ""]]
    assert [sum(t in g for t in texts) for g in groups[:3]] == [1, 1, 1] and len(texts) in (4, 5)
    assert C.drop_near_copies(spark, docs.limit(0), folder).count() == 0


def test_contaminated_documents_go_and_columns_stay(spark, folder):
    docs = spark.createDataFrame([(1, _words("b") + " end", "s", "mine", "x"), (2, _words("c"), None, "mine", "x"), (3, None, "s", "mine", "x")], SCHEMA)
    kept = C.drop_contaminated(spark, docs, folder)
    assert kept.schema == docs.schema and sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in docs.where("doc_id > 1").collect())


def test_every_row_gets_one_place_in_the_mixture(spark, folder):
    rows = [(i % 50, _words(i % 60, 3), None if i % 7 == 0 else "s%d" % (i % 3), "mine", None) for i in range(300)] + [(5, "same", "s1", "", "")] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = C.mix_sources(spark, docs, folder).collect()
    assert sorted(r[C.PLACE] for r in mixed) == list(range(304))
    assert sorted(map(str, (tuple(r)[:5] for r in mixed))) == sorted(map(str, rows))


def test_bad_texts_go(spark, folder):
    good = [(i, _words(i) if i % 2 else "!! ".join(_words(i).upper().split()), "s", "mine", None) for i in range(200)]
    kept = C.reject_low_quality(spark, spark.createDataFrame(good, SCHEMA), folder)
    ids = {r.doc_id for r in kept.collect()}
    assert sum(i % 2 for i in ids) >= 98 and sum(1 - i % 2 for i in ids) <= 5 and kept.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")


def test_all_steps_run_on_no_documents(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(folder + "/documents.parquet")
    assert C.run(spark, folder).count() == 0 and [len(s) for s in C.STAGES] == [2] * 5
