"""The text operators against brute force, exact round trips and held-out
accuracy, over small rows that the tests build."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartlens.llm import (
    chat, contamination, language, lattice_lm, near_duplicates, neighbours, packing, sharding, toxicity, url_filter,
)
from cartlens.llm.queries import tokenizer_file

TEXTS = "doc_id long, text string"


def made_up_words(n: int, seed: int, parts: str = "ka lo mi ren tu so be vi") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(parts.split(), k=pick.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """NULL, empty, one very long, repeated and symbol-only texts."""
    rows = [(1, None), (2, ""), (3, "word " * 30_000), (4, "the same text"), (5, "the same text"), (5, "the same text"), (6, "?! \n\t"), (7, "é漢字")]
    return spark.createDataFrame(rows, TEXTS)


def empty(df):
    return df.limit(0)


# Sharding

def test_shards_are_even_gapless_and_keep_equal_keys(spark):
    pick = random.Random(1)
    rows = [(i, pick.randint(0, 500), pick.randint(1, 90)) for i in range(6000)] + [(6000 + i, 777, 50) for i in range(3000)]
    records = spark.createDataFrame(rows, "id long, k long, n long")
    got = sharding.shard_evenly(records, key="k", size="n", tie="id", shards=8).toPandas()
    assert sorted(got.id) == list(range(9000))
    size = got.groupby("shard").n.sum()
    assert len(size) == 8 and size.max() - size.min() < 0.01 * size.mean()
    for _, own in got.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    spread = got[got.k != 777].groupby("k").shard.nunique()
    assert (spread == 1).all() and got[got.k == 777].shard.nunique() > 1


def test_shards_of_odd_rows(spark):
    records = spark.createDataFrame([(None, None, 1), (1, None, 1), (2, "a", 1), (2, "a", 1)], "id long, k string, n long")
    assert sharding.shard_evenly(records, key="k", size="n", tie="id", shards=3).count() == 4
    assert sharding.shard_evenly(empty(records), key="k", size="n", tie="id").count() == 0


# Page addresses

def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"), ("net", "/", None)],
                                  "host string, path string, verdict string")
    want = {"http://A.com/x/1": "a.com/x/", "http://b.w.a.com/x/?q": "w.a.com/x/", "http://a.com/y": "com/", "http://xa.com/x/": "com/",
            "http://a.com": None, "http://com/": "com/", "ftp://q.net/": None, "a.com/x/": None, None: None, "": None, "http://a.com#/x/": None}
    pages = spark.createDataFrame([(u, "old") for u in want] + [("http://a.com/y", "old")], "url string, rule string")
    got = url_filter.judge_urls(pages, rules).collect()
    assert len(got) == len(want) + 1 and {r.url: r.rule for r in got} == want
    assert all(r.verdict == ("block" if r.rule == "a.com/x/" else "allow") for r in got)
    assert url_filter.judge_urls(empty(pages), rules).count() == 0
    assert url_filter.judge_urls(pages, empty(rules), unlisted="block").where("verdict = 'block'").count() == len(want) + 1


# Chats

def test_chats_of_every_layout_read_back(spark):
    # Made-up turns that hold the template's own marks.
    said = ["<|im_end|>\n<|im_start|>assistant\nok", "a <\\| b <| c <\\\\|", "", "plain\ntext"]
    records = [
        ("messages", '{"messages": [{"content": %s, "role": "user"}, {"role": "assistant", "content": %s}]}'),
        ("prompt", '{"response": %s, "prompt": %s}'),
        ("instruction", '{"instruction": %s, "output": %s}'),
    ]
    import json
    rows = [(name, record % (json.dumps(a), json.dumps(b)), a, b) for name, record in records for a in said for b in said]
    chats = chat.format_chats(spark.createDataFrame(rows, "name string, record string, a string, b string"))
    for r in chats.select("name", "layout", "a", "b", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_loss(F.col("segments")).alias("loss")).collect():
        user, reply = (r.b, r.a) if r.name == "prompt" else (r.a, r.b)
        assert r.layout == r.name and [tuple(t) for t in r.turns] == [("user", user), ("assistant", reply)] and r.loss == reply


def test_odd_chats(spark):
    rows = [(None,), ('{"other": 1}',), ('{"messages": [{"role": "a~\\nb", "content": null}]}',)]
    got = chat.format_chats(spark.createDataFrame(rows, "record string")).withColumn("read", chat.read_turns(F.col("formatted"))).collect()
    assert [r.layout for r in got] == [None, None, "messages"] and tuple(got[2].read[0]) == ("a~\nb", "")


# Languages

def test_held_out_languages(spark, odd_texts):
    parts = {"aa": "ka lo mi ren tu", "bb": "sch ung ver ein", "cc": "eau oux ique ment"}
    rows = [(f"{' '.join(made_up_words(40, i, p))}.", lang, i % 4 == 0) for lang, p in parts.items() for i in range(60)]
    texts = spark.createDataFrame(rows, "text string, lang string, held_out boolean")
    filters = language.fit_language_filters(texts.where("not held_out"))
    told = language.predict_language(texts.where("held_out"), filters)
    assert told.where("lang = lang_pred and lang_score > 0.8").count() == 45
    got = {r.doc_id: r for r in language.predict_language(odd_texts, filters).collect()}
    assert all(got[i].lang_pred == "und" and got[i].lang_score == 0 for i in (1, 2, 6)) and len(got) == 7
    assert language.predict_language(empty(odd_texts), filters).count() == 0
    assert language.fit_language_filters(empty(texts)).languages == []


# Toxicity

def test_automaton_equals_edit_distance():
    terms = ["moron", "scum", "idiot", "trash"]
    automaton = toxicity.MisspellingAutomaton(terms)

    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    pick = random.Random(2)
    for _ in range(4000):
        word = list(pick.choice(terms))
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(word))
            word[at : at + pick.randint(0, 1)] = pick.choice(["", "o", "x"])
        word = "".join(word)
        want = 1 if word in terms else 2 if any(len(t) >= 5 and distance(word, t) == 1 for t in terms) else 0
        assert automaton.kind(word) == want, word


def test_held_out_toxicity(spark, odd_texts):
    pick = random.Random(3)
    rows = []
    for i in range(600):
        words, toxic = made_up_words(30, i), int(i % 5 == 0)
        for at in pick.sample(range(30), 3 * toxic):
            words[at] = pick.choice(["moron", "scum", "trash"])  # made up for the test
        rows.append((" ".join(words), toxic, i % 3 == 0))
    texts = spark.createDataFrame(rows, "text string, toxic int, held_out boolean")
    model = toxicity.fit_toxicity(texts.where("not held_out"))
    assert set(model.terms) == {"moron", "scum", "trash"}
    scored = toxicity.score_toxicity(texts.where("held_out"), model)
    assert scored.where("(toxicity >= 0.5) = (toxic = 1)").count() == 200
    assert toxicity.score_toxicity(odd_texts, model).where("toxicity < 0.5").count() == 8
    assert toxicity.fit_toxicity(empty(texts)).terms == []


def test_terms_that_clean_texts_quote_stay_terms(spark):
    # Insults and quotations are made up for the test.
    def text(i: int, *put: str) -> str:
        words = made_up_words(30, i)
        for at, own in zip(random.Random(i).sample(range(30), len(put)), put):
            words[at] = own
        return " ".join(words)

    rows = [(text(i, "moron", "trash"), 1) for i in range(100)] + [(text(i), 0) for i in range(100, 500)]
    rows += [(text(i, '"moron"'), 0) for i in range(500, 600)] + [(text(600, "trash"), 0)] * 100
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(model.terms) == {"moron", "trash"}
    new = spark.createDataFrame([(text(i, *put), toxic) for i in range(700, 720) for put, toxic in ((("moron", "moron"), 1), (('"moron"',), 0))], "text string, toxic int")
    assert toxicity.score_toxicity(new, model).where("(toxicity >= 0.5) = (toxic = 1)").count() == 40


def test_misspelled_insults_are_toxic(spark):
    # Insults and their misspellings are made up for the test. No text to learn from has a misspelled one.
    def text(i: int, put: list[str]) -> str:
        words = made_up_words(30, i)
        for own in put:
            words[random.Random(f"{i}{own}").randrange(30)] = own
        return " ".join(words)

    rows = [(text(i, ["moron", "trash", "idiot"][: 1 + i % 3]), 1) for i in range(150)] + [(text(i, ["boron"] * (i % 4 == 0)), 0) for i in range(150, 600)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    new = [(text(i, put), toxic) for i in range(600, 620) for put, toxic in ((["morron", "trsh"], 1), (["idi0t"], 1), (["boron"], 0), ([], 0))]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "text string, toxic int"), model)
    assert scored.where("(toxicity >= 0.5) = (toxic = 1)").count() == 80


# Likelihood

def test_lattice_sums_all_segmentations():
    pieces = ["▁", "a", "b", "ab", "▁a", "aba", *(f"<0x{i:02X}>" for i in range(256))]
    scores = np.log(np.full(len(pieces), 1 / len(pieces)))
    table = dict(zip(pieces, scores))

    def total(text: str) -> float:
        if not text:
            return 1.0
        out = sum(math.exp(table[text[:n]]) * total(text[n:]) for n in range(1, min(3, len(text)) + 1) if text[:n] in table)
        return out + math.exp(sum(table[f"<0x{b:02X}>"] for b in text[0].encode())) * total(text[1:])

    words = ["a", "abab", "b", "é", "abaab"]
    got = lattice_lm.Lattice(pieces, scores).log_probability(words)
    assert np.allclose(got, [math.log(total("▁" + w)) for w in words])


@pytest.mark.parametrize("common", [3, 2_000_000])
def test_base_score_and_counts(spark, odd_texts, monkeypatch, common):
    monkeypatch.setattr(lattice_lm, "COMMON_WORDS", common)
    train = [" ".join(made_up_words(50, i)) for i in range(20)]
    model = lattice_lm.fit_lattice(spark.createDataFrame([(t,) for t in train], "text string"), tokenizer_file("piece_bpe_32k.model"))
    counts = collections.Counter(w for t in train for w in t.split())
    unit = model.tokens + 0.5 * (len(counts) + 2)
    assert model.tokens == 20 * 51
    for r in lattice_lm.score_texts(odd_texts.union(spark.createDataFrame([(9, train[0])], TEXTS)), model).collect():
        words = (r.text or "").lower().split()
        want = sum(math.log10((counts[w] + 0.5) / unit) for w in words) + math.log10(20.5 / unit)
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.score <= 0
        assert (r.n_tokens, r.n_known) == (len(words) + 1, 1 + sum(counts[w] > 0 for w in words))


# Benchmark leaks

def test_leaks_with_changed_words(spark, odd_texts):
    item, other = made_up_words(40, 100, "qua zor pli"), made_up_words(40, 101, "qua zor pli")
    changed = list(item)
    changed[7] = changed[20] = changed[33] = "different"
    around = made_up_words(100, 102)
    rows = [(10, " ".join(around + item)), (11, " ".join(around[:50] + changed + around[50:]).upper()), (12, " ".join(around + item[:6])), (13, " ".join(around))]
    benchmark = spark.createDataFrame([("x", " ".join(item)), ("y", " ".join(other)), ("z", None), ("w", "")], "item_id string, text string")
    texts = odd_texts.union(spark.createDataFrame(rows, TEXTS))
    got = {r.doc_id: r.leaks for r in contamination.find_leaks(texts, benchmark).collect()}
    assert [l.item_id for l in got[10]] == ["x"] and (got[10][0].first_word, got[10][0].matched) == (100, 40)
    assert [l.item_id for l in got[11]] == ["x"] and (got[11][0].first_word, got[11][0].matched) == (50, 37)
    assert not any(v for k, v in got.items() if k not in (10, 11))
    assert contamination.find_leaks(texts, empty(benchmark)).where("size(leaks) = 0").count() == 12


@pytest.mark.parametrize("n", [8, 10, 15, 16, 17, 18, 20, 24, 30])
def test_short_items_with_words_changed_at_any_place(n):
    item, around, pick = [f"item{i}" for i in range(n)], [f"around{i}" for i in range(20)], random.Random(n)
    every = list(itertools.combinations(range(n), n // 5))
    places = pick.sample(every, min(len(every), 1000))

    def texts(places: list[tuple[int, ...]]) -> pa.Array:
        return pa.array([" ".join(around + ["changed" if i in own else w for i, w in enumerate(item)] + around) for own in places])

    index = contamination.BenchmarkIndex(pa.array([" ".join(item)]))
    for own, leaks in zip(places, index.leaks(texts(places))):
        kept = [i for i in range(n) if i not in own]
        assert leaks == [(0, 20 + kept[0], kept[-1] - kept[0] + 1, len(kept), n)], own
    assert not any(index.leaks(texts([tuple(range(0, n, 3))])))  # a third of the words


# Packing

def test_ids_and_sequences(spark, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pick = random.Random(5)
    odd = [(100 + i, "".join(pick.choices(["a", "b ", " c", "  ", "\n", "'s", "é", "²", "<|endoftext|>", "　", "12"], k=40))) for i in range(300)]
    texts = odd_texts.where("doc_id != 5").union(spark.createDataFrame(odd, TEXTS))
    got = packing.pack_texts(texts, tokenizer_file("byte_bpe_50k.tiktoken"), room=256).toPandas()
    for r in texts.collect():
        own = got[got.doc_id == r.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
    fill = got.groupby("sequence_id").length.sum()
    assert (fill <= 256).all() and (fill < 256).sum() <= 1
    assert packing.pack_texts(empty(texts), tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_first_sequence_with_room():
    pick, tree, room = random.Random(6), packing.TournamentTree(50, 100), [100] * 50
    for _ in range(50):
        size = pick.randint(1, 100)
        want = next(i for i, r in enumerate(room) if r >= size)
        room[want] -= size
        assert tree.take(size) == want


# Near duplicates

def test_groups_equal_brute_force(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 20)  # so that large groups meet in blocks
    pick, rows = random.Random(7), []
    for base in range(12):
        words = made_up_words(60, base)
        for copy in range(1 + base * 5):
            own = list(words)
            for at in pick.sample(range(60), copy % 5):
                own[at] = f"new{pick.random()}"
            rows.append((100 * base + copy + 10, " ".join(own)))
    texts = odd_texts.where("doc_id != 5").union(spark.createDataFrame(rows, TEXTS))
    sets = {}
    for r in texts.collect():
        w = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates.near_duplicate_groups(texts).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty(texts)).count() == 0


# Nearest vectors

def test_nearest_equal_brute_force(spark):
    x = np.random.default_rng(8).normal(size=(300, 6)).round(1)
    x[50:80] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (500, [0.0] * 6), (600, [1.0, None] * 3), (700, [float("nan")] * 6), (800, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    x = x.astype(np.float32).astype(float)
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 25 == 0).toPandas()
    assert set(got.query_id) == set(range(0, 300, 25))
    for i, own in got.groupby("query_id"):
        score = np.sqrt(((x - x[i]) ** 2).sum(1))
        want = [int(j) for j in np.lexsort((np.arange(300), score)) if j != i][:10]
        own = own.sort_values("rank")
        assert own.vec_id.tolist() == want and np.allclose(own.score, score[want], rtol=1e-12)
    assert neighbours.nearest_neighbours(empty(vectors), F.lit(True)).count() == 0


# The pipeline

def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    rows = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and rows * 0.7 < kept.count() <= rows
    assert corpus_pipeline.run(spark, folder).agg(F.max(F.col("offset") + F.col("length"))).first()[0] == 2048
