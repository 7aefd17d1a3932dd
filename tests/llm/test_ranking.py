"""Ranked search against a plain scorer that reads every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from pubsift.llm import corpus, ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, queries, k):
    """Rows (query id, rank, document id, score) for distinct queries."""
    bags = [(i, counted(t)) for i, t in docs]
    texts, words = sum(bool(c) for _, c in bags), sum(sum(c.values()) for _, c in bags)
    holders = Counter(term for _, c in bags for term in c)
    rows = []
    for item, text in set(queries):
        weights = {t: math.floor(1000 * math.log((2 * texts + 2) / (2 * holders[t] + 1))) for t in counted(text)}
        scores = []
        for i, bag in bags:
            measure = 20 * (50 + 50 * sum(bag.values()) * texts // max(words, 1))
            score = sum(w * (10**9 * bag[t] // (1000 * bag[t] + measure)) for t, w in weights.items() if t in bag)
            if score > 0:
                scores.append((-score, i is None, i))
        rows += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1], x[2] or 0))[:k])]
    return sorted(rows, key=str)


QUERIES = [(1, "ska vinter HOLM björka fjäll"), (1, "ska vinter HOLM björka fjäll"), (2, None), (3, " .,"), (4, "absent-word"), (None, "sol mare sol é"), (5, "12 日本語")]


@pytest.fixture(scope="module")
def queries(spark):
    return spark.createDataFrame([(*q, "clash") for q in QUERIES], "item_id long, text string, score string")


@pytest.mark.parametrize("k", [1, 3, 50])
def test_ranks_equal_a_plain_scorer(spark, odd_docs, odd_rows, queries, folder, k):
    got = ranking.rank_documents(odd_docs, queries, folder, k).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking([(r[0], r[1]) for r in odd_rows], QUERIES, k)


def test_small_segments_and_blocks_change_nothing(spark, odd_docs, odd_rows, queries, folder, monkeypatch):
    monkeypatch.setattr(ranking, "TERMS_TOGETHER", 4)
    got = ranking.rank_documents(odd_docs, queries, folder, 4).collect()
    assert sorted(map(tuple, got), key=str) == plain_ranking([(r[0], r[1]) for r in odd_rows], QUERIES, 4)


def test_empty_tables_find_nothing(spark, odd_docs, no_docs, queries, folder):
    assert ranking.rank_documents(no_docs, queries, folder + "/a", 5).count() == 0
    assert ranking.rank_documents(odd_docs, queries.limit(0), folder + "/b", 5).count() == 0


@pytest.mark.parametrize("together", [1, 7, 256])
def test_search_opens_what_it_must(monkeypatch, together):
    """Random posting lists with many ties, in queries searched together and apart."""
    monkeypatch.setattr(ranking, "SPLIT_TOGETHER", together)
    monkeypatch.setattr(ranking, "REACH_TOGETHER", 40 * together)
    chance = np.random.default_rng(together)
    held = chance.random((12, 60)) < 0.3
    term, doc = np.nonzero(held)
    impact = chance.integers(1, 6, len(term)) * 100
    segment = ranking.Segment(term, doc, impact)
    asked = chance.random((9, 14)) < 0.4
    query, wanted = np.nonzero(asked)
    dense = np.zeros((14, 60), np.int64)
    dense[term, doc] = impact
    scores = asked.astype(np.int64) @ dense
    found = ranking.best_of(*segment.search(query, wanted, 5, np.zeros(9, np.int64)), 5)
    want = [(q, d, -s) for q in range(9) for s, d in sorted((-scores[q, d], d) for d in range(60) if scores[q, d])[:5]]
    assert list(zip(*(side.tolist() for side in found))) == want


def test_report_ranks_a_table_folder(spark, odd_docs, odd_rows, queries, folder):
    odd_docs.write.parquet(folder + "/documents.parquet")
    queries.write.parquet(folder + "/benchmark.parquet")
    got = corpus.ranked_documents(spark, folder)
    assert got.columns[:4] == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking([(r[0], r[1]) for r in odd_rows], QUERIES, 50)
