"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from tests.llm import corpus
from tillroll.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, top):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            weight = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = 0
            for term in terms(text):
                if tf := c[term]:
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) * (10**9 * tf // (1000 * tf + 12 * weight))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block_docs,owners", [(7, 3), (5000, 1), (5000, 4)])
def test_best_documents_of_every_item(spark, monkeypatch, block_docs, owners):
    monkeypatch.setattr(search, "BLOCK_DOCS", block_docs)
    rows = corpus.documents()
    pieces = [" ".join(terms(rows[i][1])[4:30]) for i in (1, 9, 44, 45)]
    items = list(enumerate([*pieces, pieces[0].upper() + " the the the", "word", "X" * 900, "no term stands here zzz", "", None, " ,. "]))
    got = search.ranked_search(corpus.frame(spark, rows), spark.createDataFrame([*items, items[0]], "item_id int, text string"), top=5, owners=owners)
    want = list(ranked([r[:2] for r in rows], items, 5))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert len({item for item, *_ in want}) >= 7


def test_search_without_rows(spark):
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert search.ranked_search(corpus.frame(spark, []), items).count() == 0
    assert search.ranked_search(corpus.frame(spark), items.where("item_id > 1")).count() == 0


def test_items_in_several_passes(spark, monkeypatch):
    rows = corpus.documents()
    items = [(i, " ".join(terms(rows[i][1])[:12])) for i in range(12)]
    frame = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(search, "ITEMS_AT_ONCE", 5)
    got = search.ranked_search(corpus.frame(spark, rows), frame, top=3)
    assert sorted(map(tuple, got.collect())) == sorted(ranked([r[:2] for r in rows], items, 3))
