"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from climgrid.llm import search
from documents import odd_texts, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored(docs, queries, k):
    """Every query's results by scoring all documents."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(1 for _, c in counts if c)
    n_terms = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = {}
    for item_id, text in queries:
        wanted.setdefault(item_id, set()).update(terms(text))
    out = []
    for item_id, asked in wanted.items():
        found = []
        for doc_id, c in counts:
            norm = 50 + 50 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * norm)) for t in asked if t in c)
            if score > 0:
                found.append((-score, doc_id is not None, doc_id))
        out += [(item_id, i, doc_id, -score)
                for i, (score, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def corpus():
    """Many short texts, ties, exact copies and odd rows."""
    docs = [(i, prose(i % 170, 5 + i % 90, 120)) for i in range(600)]
    return docs + [(i and i + 1000, t) for i, t in odd_texts()] + [(2000, "W1X Élan w1x-W2x É")]


QUERIES = [(1, prose(5, 12, 120)), (2, "W1X, w1x!"), (3, "nowhere else"), (4, None), (5, ""),
           (6, prose(17, 40, 120)), (6, "w3x"), (7, "É"), (8, "é")]


@pytest.mark.parametrize("leaf", [1, 40, 10_000])
def test_results_equal_scoring_every_document(spark, corpus, monkeypatch, leaf):
    monkeypatch.setattr(search, "LEAF_POSTINGS", leaf)
    vocabulary = {t: i for i, t in enumerate(sorted({t.encode() for _, q in QUERIES
                                                     for t in terms(q)}))}
    shards = search.build_shards(table(spark, corpus).coalesce(1), vocabulary)
    stats = search._statistics(shards, len(vocabulary))
    expected = scored(corpus, QUERIES, 7)
    for item_id in {i for i, _ in QUERIES}:
        best = search.Best(7)
        asked = sorted({vocabulary[t.encode()] for i, q in QUERIES if i == item_id
                        for t in terms(q)})
        for row in shards.toPandas().itertuples():
            search.Shard(row, stats).search(search.np.array(asked, search.np.int64), best)
        found = [(item_id, i, None if d == search.NO_ID else d, s) for i, (d, s) in enumerate(
            zip(best.ids.tolist(), best.scores.tolist(), strict=True), 1)]
        assert found == [e for e in expected if e[0] == item_id]


@pytest.mark.parametrize("block", [30, 10_000])
def test_ranks_follow_score_then_id(spark, corpus, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_CHARS", block * 10)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    found = search.rank(table(spark, corpus).repartition(5), queries, 7).collect()
    assert sorted(map(tuple, found)) == sorted(scored(corpus, QUERIES, 7))


def test_nothing_to_search_gives_no_results(spark):
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search.rank(table(spark, []), queries).count() == 0
    assert search.rank(table(spark, [(1, None), (2, " ")]), queries).count() == 0
    assert search.rank(table(spark, odd_texts()), queries.limit(0)).count() == 0
