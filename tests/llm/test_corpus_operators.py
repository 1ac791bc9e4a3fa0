"""Corpus operators on small rows against plain Python, with nulls, empty and long texts, ties, repeated and no rows."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partlog.llm import chat, decontamination, language_model, mixing, neighbours, pages, quality, queries, sharding, similarity, tally, urls, words
from partlog.llm.components import connected


def _store(df):
    return queries.stored(df, "test")


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def _text(r, n):
    return " ".join(r.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(r.randrange(40)) for _ in range(n))


def test_words_do_not_depend_on_windows(monkeypatch):
    texts = pa.array(["One  two\n", None, "", "ONE two three", "x" * 300 + " two", " \t"])
    whole, ends = words.hashed_words(texts, words.SPACED)
    monkeypatch.setattr(words, "WINDOW", 16)
    parts, again = words.hashed_words(texts, words.SPACED)
    assert ends.tolist() == again.tolist() == [0, 2, 2, 2, 5, 7, 7]
    assert whole.tolist() == parts.tolist() and whole[0] == whole[2] and whole[1] == whole[3] == whole[6]


def test_packed_numbers_come_back():
    numbers = np.array([0, 1, 255, 256, 2**64 - 1], np.uint64)
    assert tally.unpack(tally.pack(numbers)).tolist() == numbers.tolist()
    assert tally.unpack_sorted(tally.pack_sorted(numbers)).tolist() == numbers.tolist()
    assert len(tally.unpack(tally.pack(numbers[:0]))) == 0


def test_contamination_finds_all_benchmark_spans(spark):
    r = random.Random(3)
    items = [_text(r, 30), _text(r, 5), _text(r, 13), None, ""]
    docs = [_text(r, 50) + " " + items[0][: len(items[0]) // 2] + " " + _text(r, 9), items[1].upper(), items[2] + ", " + items[2], None, "", _text(r, 40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(docs + docs[:1])], "doc_id long, text string, n_hit int")
    spans = {}
    for i, item in enumerate(items):
        w = (item or "").lower().split()
        for j in range(len(w) - min(13, len(w)) + 1 if w else 0):
            spans.setdefault(tuple(w[j : j + 13]), set()).add(str(i))
    for block in (1 << 20, 10):
        got = decontamination.mark_contamination(rows, benchmark, block_bytes=block).orderBy("doc_id").collect()
        for doc, row in zip(docs + docs[:1], got):
            w, hit, found = (doc or "").lower().replace(",", "").split(), set(), set()
            for span, ids in spans.items():
                for j in range(len(w) - len(span) + 1):
                    if tuple(w[j : j + len(span)]) == span:
                        hit.update(range(j, j + len(span)))
                        found |= ids
            assert (row.n_words, row.n_hit, row.item_ids) == (len(w), len(hit), sorted(found))
    assert decontamination.mark_contamination(rows.limit(0), benchmark).count() == 0
    assert decontamination.mark_contamination(rows, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_similar_groups_equal_brute_force(spark):
    r = random.Random(5)
    base = [_text(r, 60) for _ in range(4)]
    texts = [None, "", "one two", "ONE  two", "one", *base, base[0]]
    for text in base * 12:
        w = text.split()
        for _ in range(r.randrange(4)):
            w[r.randrange(len(w))] = _text(r, 1)
        texts.append(" ".join(w[r.randrange(6) :]))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    top = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                top[a] = top[b] = min(top[a], top[b])
    got = similarity.similar_groups(_docs(spark, list(enumerate(texts))), _store).collect()
    assert {(x.id, x.n_shingles, x.component) for x in got} == {(i, len(s), top[i]) for i, s in enumerate(sets)}
    assert similarity.similar_groups(_docs(spark, []), _store).count() == 0


def test_blocks_of_a_large_hub_lose_no_link(spark):
    # Each text shares most shingles with its neighbours only, so few are similar to the hub that all of them meet at.
    line = [f"w{i}" for i in range(400)]
    texts = [" ".join(line[i * 4 : i * 4 + 100]) for i in range(60)]
    sets = _store(similarity.prefixes(_docs(spark, list(enumerate(texts))))).where("same IS NOT NULL")
    for block in (512, 5):
        links = similarity.find_links(sets, _store, block=block)
        groups = connected(links, _store).groupBy("component").count().collect()
        assert [(g["component"], g["count"]) for g in groups] == [(0, 60)]


def test_probabilities_after_any_history_add_up_to_one(spark):
    # Each candidate next word ends a text of its own, so that differences of scores give its probability.
    train = ["a b a c", "a b d", "c a b", "d d d a"]
    seen = ["a", "b", "c", "d", "unknown"]
    rows = [(i, t, True) for i, t in enumerate(train)] + [(100 + i, w, None) for i, w in enumerate(seen)] + [(200, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    one = {x.id: x for x in language_model.score_texts(docs, "train", order=1).collect()}
    end = one[200].score
    assert sum(10 ** (one[100 + i].score - end) for i in range(5)) + 10**end == pytest.approx(1)
    assert one[0].train_tokens == 4 + 3 + 3 + 4 + 4 and one[104].n_known == 1
    two = {x.id: x.score for x in language_model.score_texts(docs, "train", order=2).collect()}
    assert all(score < 0 for score in two.values()) and two[1] > one[1].score
    assert language_model.score_texts(docs.limit(0), "train").count() == 0


def test_language_scores_use_two_words_of_context(spark, tmp_path):
    docs = _docs(spark, [(i, "a b c" if i % 2 else "x b d") for i in range(60)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pairs = language_model.score_texts(docs.withColumn("train", ~queries.held_out(7, 2)), "train", order=2)
    short = {r.id: r.score for r in pairs.collect()}
    assert all(r.score > short[r.doc_id] + 0.1 for r in queries.score_language(spark, str(tmp_path)).collect())


def _katz(train, texts, order):
    """log10 of the probability of each text after the definition of the model, one n-gram at a time."""
    counts, after = [Counter() for _ in range(order)], [defaultdict(dict) for _ in range(order)]
    grams = lambda words, i, n: tuple((["<start>"] + words)[max(0, i + 1 - n) : i + 1]) if n else ()
    for text in train:
        words = text.split() + ["<end>"]
        for i, word in enumerate(words):
            for n in range(order):
                counts[n][grams(words, i, n), word] += 1
    for n in range(order):
        for (history, word), count in counts[n].items():
            after[n][history][word] = count
    kept = [language_model.discounts(np.array([list(c.values()).count(r) for r in range(1, 7)])) for c in counts]

    def chance(history, word, n):
        followers = after[n].get(history)
        if not followers:
            return chance(history[1:] if len(history) == n else history, word, n - 1)
        total = sum(followers.values())
        rest = sum((1 - kept[n][c - 1]) * c for c in followers.values() if c <= 5) / total
        total, rest = (total, rest) if rest > 0 else (total + 1, 1 / (total + 1))
        if word in followers:
            count = followers[word]
            return (kept[n][count - 1] if count <= 5 else 1) * count / total
        if n == 0:
            return rest
        shorter = history[1:] if len(history) == n else history
        return rest * chance(shorter, word, n - 1) / (1 - sum(chance(shorter, w, n - 1) for w in followers))

    split = [text.split() + ["<end>"] for text in texts]
    return [sum(np.log10(chance(grams(words, i, order - 1), word, order - 1)) for i, word in enumerate(words)) for words in split]


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_language_scores_equal_the_definition(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(language_model, "PART_BYTES", part_bytes)
    r = random.Random(4)
    texts = [" ".join(r.choice("abcdefgh") * r.choice([1, 1, 2]) for _ in range(r.randrange(25))) for _ in range(150)]
    texts += texts[:20] + ["only here and only here again", "x" * 5000 + " a b"]
    rows = [(i, text, i % 5 != 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = {x.id: x.score for x in language_model.score_texts(docs, "train", order=3).collect()}
    assert [found[i] for i in range(len(rows))] == pytest.approx(_katz([t for _, t, known in rows if known], texts, 3), rel=1e-9)


def test_language_scores_with_longer_histories_and_a_very_common_pair(spark, monkeypatch):
    # With small parts, the words of the common pair have more than a bucket's share, so that several buckets add up their counts.
    monkeypatch.setattr(language_model, "PART_BYTES", 400)
    r = random.Random(7)
    texts = [" ".join(r.choice(["of the", "of the", "a", "b", "c", f"w{r.randrange(60)}"]) for _ in range(r.randrange(14))) for _ in range(120)]
    rows = [(i, text, i % 4 != 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    for order in (1, 2, 4):
        found = {x.id: x.score for x in language_model.score_texts(docs, "train", order=order).collect()}
        assert [found[i] for i in range(len(rows))] == pytest.approx(_katz([t for _, t, known in rows if known], texts, order), rel=1e-9)


def test_language_scores_shuffle_no_texts(spark, capsys):
    # Tasks that count and score hold numbers only; whole texts would take much of their memory.
    docs = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, train boolean")
    language_model.score_texts(docs, "train", order=3).explain("formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert shuffled and not any("text#" in columns for columns in shuffled)


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    x = r.standard_normal((300, 16)).astype(np.float32)
    x[7] = x[8]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    rows.append(rows[40])
    vectors = neighbours.usable(spark.createDataFrame(rows[:-1], "vec_id long, embedding array<float>"))
    again = neighbours.usable(spark.createDataFrame(rows[-1:] * 2, "vec_id long, embedding array<float>"))
    repeated = neighbours.search(neighbours.encode(vectors), again, k=5).collect()
    assert [g.rank for g in repeated] == [1, 2, 3, 4, 5] and len({g.vec_id for g in repeated}) == 5
    got = neighbours.search(neighbours.encode(vectors), vectors.where("vec_id % 20 = 0"), k=5, block=4).collect()
    exact = x.astype(float) @ x.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    best = {(q, int(v)) for q in range(0, 300, 20) for v in np.lexsort((np.arange(300), -exact[q]))[:5]}
    assert len(got) == 75 and len(best & {(g.query_id, g.vec_id) for g in got}) >= 0.9 * 75
    assert all(g.score == pytest.approx(exact[g.query_id, g.vec_id]) for g in got)


def test_mixture_stays_within_one_block_of_its_weights(spark):
    rows = [(i, s) for i, s in enumerate(["x"] * 60 + ["y"] * 30 + [None] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = spark.createDataFrame([("x", 0.5), ("y", 0.3), (None, 0.2)], "source string, weight double")
    order = mixing.mix(docs, _store(mixing.schedule(docs, weights))).orderBy("position").collect()
    assert [x.position for x in order] == list(range(100)) and {x.doc_id for x in order} == set(range(100))
    for n in range(1, 51):  # until the null source has run out
        taken = [x.source for x in order[:n]]
        assert all(abs(taken.count(s) - w * n) < 1 for s, w in (("x", 0.5), ("y", 0.3), (None, 0.2)))
    assert mixing.mix(docs.limit(0), _store(mixing.schedule(docs.limit(0), weights))).count() == 0


def test_a_larger_corpus_is_mixed_as_finely(spark):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0)], "source string, weight double")
    order = [r.source for r in mixing.mix(docs, _store(mixing.schedule(docs, weights))).orderBy("position").select("source").collect()]
    taken = np.cumsum([s == "a" for s in order])
    assert len(order) == 20000 and np.abs(taken - np.arange(1, 20001) / 4).max() < 3


def test_shards_are_even_and_growing_moves_slots_only_to_the_new_shard(spark, tmp_path):
    docs = sharding.with_slots(_docs(spark, [(i, "é" * (i % 50)) for i in range(3000)] + [(None, None)]))
    loads = sharding.slot_bytes(docs)
    first = sharding.store_map(sharding.assign_slots(loads, 8), str(tmp_path), 1)
    placed = sharding.place(docs, first)
    sizes = [r["s"] for r in placed.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert max(sizes) - min(sizes) < 200 and placed.where("doc_id IS NULL").first()["size"] == 16
    for row in placed.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row.slots == list(range(len(row.slots)))
    sharding.store_map(sharding.rebalance(first, loads, 9), str(tmp_path), 2)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (first, sharding.stored_map(spark, str(tmp_path))))
    moved = [s for s in before if before[s] != after[s]]
    assert len(after) == sharding.SLOTS and len(moved) < len(before) / 4 and sum(after[s] == 8 for s in moved) > 0.8 * len([s for s in moved])


def test_shards_keep_the_order_of_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SPAN", 64)
    docs = spark.createDataFrame([(i, "word", "big" if i % 10 else "small", -i) for i in range(600)], "doc_id long, text string, source string, position long")
    mixed = _store(corpus_pipeline.mix_sources(spark, docs, ""))
    place = {r.doc_id: r[corpus_pipeline.PLACE] for r in mixed.collect()}
    shards = defaultdict(list)
    for row in corpus_pipeline.assign_shards(spark, mixed, "").orderBy("shard", "slot").collect():
        assert row.position == -row.doc_id and row.slot == len(shards[row.shard])
        shards[row.shard].append(place[row.doc_id])
    assert sorted(place.values()) == list(range(600)) and len(shards) > 1
    assert all(places == sorted(places) for places in shards.values())


def test_url_statistics_tell_hosts_apart(spark):
    rows = [(f"http://good{i}.example.org/{i}", True) for i in range(200)] + [(f"http://bad{i}.example.net/x", False) for i in range(200)] + [(None, True), ("", None)]
    model = urls.learn(spark.createDataFrame(rows, "url string, accepted boolean"))
    score = model.score(pa.array(["http://good999.example.org/1", "http://bad999.example.net/x", "", None]))
    assert score[0] > model.threshold > score[1] and score[2] == score[3] == 0
    assert not urls.learn(spark.createDataFrame(rows[:5], "url string, accepted boolean")).ratio.any()


def test_templates_fold_and_mark_what_to_learn():
    # The conversation is made up for the test.
    render = chat.compile_template("{% if 'a' == 'b' %}no{% else %}{{ 'x' + 'y' }}-{% endif %}{% for m in messages %}{% generation %}{{ m.text | upper }}{% endgeneration %};{% endfor %}")
    assert render([{"text": "hi"}, {"text": "é"}]) == ("xy-HI;É;", [[3, 5], [6, 7]])
    assert chat.fold(chat.parse("a{{ 'b' }}c")) == [("write", ("constant", "abc"))]
    for text in ("<|im_end|>", "<\\|x", "<\\\\|<|", "a<"):
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    for wrong in ("{{ a b }}", "{% for x in %}", "{% if a %}", "{{ a | open }}", "{% import os %}"):
        with pytest.raises(chat.TemplateError):
            chat.parse(wrong)


def test_page_text_leaves_out_what_surrounds_the_article(spark):
    frame = "<html><body><nav><a>Menu</a></nav><article><h1>{}</h1>{}</article><div class='comments'><p>Me too</p></div><footer>&copy;</footer></body></html>"
    html = [frame.format("A &amp; b", "<p>One\n two</p><script>var x='<p>';</script><p>Three"), frame.format("C", "<p>D</p>" * 3), None, "", "<p>Alone</p><aside>Not"]
    rows = spark.createDataFrame([(i, "h", t, "old") for i, t in enumerate(html)], "page_id long, host string, html string, text string")
    got = [r.text for r in pages.extract(rows, pages.infer_wrappers(rows)).orderBy("page_id").collect()]
    assert got == ["A & b\nOne two\nThree", "C\nD\nD\nD", "", "", "Alone"]
    assert "+" in pages.infer_wrappers(rows).first()["wrapper"]


def _page_texts(spark, html):
    rows = spark.createDataFrame([(i, "h", t) for i, t in enumerate(html)], "page_id long, host string, html string")
    return [r.text for r in pages.extract(rows, pages.infer_wrappers(rows)).orderBy("page_id").collect()]


def test_text_that_a_host_repeats_is_no_page_text(spark):
    # Pages made up for the test: a notice and a menu without names, and a label that differs between pages.
    notice = "<div>We have moved to a new address.</div><div><ul><li>Home</li><li>Shop</li></ul></div>"
    label = ["News", "News", "News", "Sport"]
    html = [f"<body>{notice}<div><h2>{label[i]}</h2>" + "".join(f"<p>Story {i}, part {j}.</p>" for j in range(i + 1)) + "</div></body>" for i in range(4)]
    assert _page_texts(spark, html) == ["\n".join([label[i], *(f"Story {i}, part {j}." for j in range(i + 1))]) for i in range(4)]
    assert _page_texts(spark, html[:1] * 3)[0].endswith("Story 0, part 0.")


def test_headings_that_all_articles_repeat_are_kept(spark):
    page = "<body><div>Cookies help us.</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><p>{0} eggs</p><h2>Method</h2><p>Boil {0} times.</p></article></body>"
    assert _page_texts(spark, [page.format(i) for i in range(4)]) == [f"Dish {i}\nIngredients\n{i} eggs\nMethod\nBoil {i} times." for i in range(4)]


def test_a_form_around_the_page_does_not_hide_it(spark):
    page = "<body><form action='/'><div><p>Story {0} is long enough to be one.</p></div></form></body>"
    assert _page_texts(spark, [page.format(i) for i in range(4)]) == [f"Story {i} is long enough to be one." for i in range(4)]
    beside = "<body><div><p>Story {0} is long enough to be one.</p></div><form><p>Sign up {0}</p></form></body>"
    assert _page_texts(spark, [beside.format(i) for i in range(4)]) == [f"Story {i} is long enough to be one." for i in range(4)]


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><p>{}</p></body>', '<body><main class="with-sidebar"><p>{}</p></main></body>',
    '<body><article class="has-comments"><p>{}</p></article><div class="comments"><article><p>Nice</p></article></div></body>',
    '<body><p>{:.3}</p><div class="page has-sidebar"><p>{}</p><div class="sidebar"><p>More</p></div></div></body>'])
def test_a_class_does_not_hide_the_article(spark, page):
    texts = [f"{i} is what this article is about, at some length." for i in range(4)]
    got = _page_texts(spark, [page.replace("{:.3}", str(i)).format(t) for i, t in enumerate(texts)])
    assert [t.split("\n")[-1] for t in got] == texts


def test_classifier_learns_and_handles_odd_rows(spark):
    r = random.Random(2)
    texts = [(_text(r, 60), 1) if i % 2 else (_text(r, 60).upper().replace(" ", "!! "), 0) for i in range(120)]
    network = quality.fit([t for t, _ in texts[:80]], [y for _, y in texts[:80]], epochs=6)
    scores = network.score(pa.array([t for t, _ in texts[80:]]))
    assert np.mean((scores > 0.5) == [y == 1 for _, y in texts[80:]]) > 0.95
    odd = quality.score(_docs(spark, [(1, None), (1, None), (2, ""), (3, "long " * 50000)]), network).collect()
    assert len(odd) == 4 and all(0 <= x.quality_score <= 1 for x in odd) and odd[0].quality_score == odd[2].quality_score
    assert quality.learn(_docs(spark, []), spark.createDataFrame([], "doc_id long, quality int")).score(pa.array(["x"]))[0] == 0.5
