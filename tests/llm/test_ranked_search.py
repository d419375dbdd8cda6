"""Ranked search against scoring every document in plain Python."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest

from cartlens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search_by_hand(documents, queries, k):
    held = [(i, collections.Counter(terms(t))) for i, t in documents if terms(t)]
    n, length = len(held), sum(sum(c.values()) for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    asked = collections.defaultdict(set)
    for q, text in queries:
        asked[q] |= set(terms(text))
    out = []
    for q, words in asked.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in words if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("shard, strip, piece", [(16_384, 1_000_000, 8_000_000), (40, 60, 50)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard, strip, piece):
    monkeypatch.setattr(ranked_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(ranked_search, "STRIP_TERMS", strip)
    monkeypatch.setattr(ranked_search, "SLICE_BYTES", piece)
    pick = random.Random(5)
    # Made up: words of very different frequency, in several scripts and cases.
    words = [w + str(n) for n in range(150) for w in ("Ka", "lö", "漢")]
    weights = [1 / (i + 1) for i in range(len(words))]

    def made_up(n):
        return "".join(w + pick.choice(" ,\n_-?") for w in pick.choices(words, weights, k=n))

    documents = [(i, made_up(pick.randint(1, 60))) for i in range(400)] + [(400 + i, "same Text") for i in range(15)]
    documents += [(500, None), (501, ""), (502, "?! \n"), (503, made_up(3000))]
    queries = [(i, made_up(pick.randint(2, 40))) for i in range(25)] + [(25, "TEXT"), (26, None), (27, "nowhere"), (25, "same")]
    frame = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS item_id")
    got = ranked_search.search_documents(frame, spark.createDataFrame([*queries, (None, "same")], "item_id long, text string"), k=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == search_by_hand(documents, queries, 7)


def test_pair_bounds_are_tighter_and_hold(monkeypatch):
    import numpy as np

    pick = np.random.default_rng(6)
    held = pick.random((6, 500)) < 0.3
    term, document = np.nonzero(held)
    impact = pick.integers(1, 1000, len(term))
    lists = ranked_search.Postings(term, document, impact, 6, 500)
    gains = np.zeros((6, 500), int)
    gains[term, document] = impact
    bounds = lists.bounds(list(range(6)))
    assert all(gains[i:].sum(0).max() <= bounds[i] <= sum(lists.most(t) for t in range(i, 6)) for i in range(6))
    assert bounds[0] < sum(lists.most(t) for t in range(6))


def test_search_of_no_rows(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "b")], "item_id long, text string")
    assert ranked_search.search_documents(documents.limit(0), queries).count() == 0
    assert ranked_search.search_documents(documents, queries.limit(0)).count() == 0
    repeated = ranked_search.search_documents(documents.union(documents).union(spark.createDataFrame([(None, "b")], documents.schema)), queries)
    assert [r.doc_id for r in repeated.orderBy("rank").collect()] in ([None, 1, 1], [1, 1, None])
