"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from formlake.llm import ranked_search

TERM = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            m = 100 - 25 + 25 * c.total() * n_docs // max(n_terms, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in terms(text) if t in c), doc_id))
        for rank, (score, doc_id) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("block", [1 << 16, 100])
def test_best_documents_of_each_item(spark, monkeypatch, block):
    monkeypatch.setattr(ranked_search, "BLOCK", block)
    monkeypatch.setattr(ranked_search, "ITEMS", 5)
    monkeypatch.setattr(ranked_search, "BEAM", 4)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]

    def text(n):
        return " ".join(rng.choices(words, [1 / (i + 1) for i in range(300)], k=n))
    docs = [(i, text(rng.randint(1, 80))) for i in range(900)]
    docs += [(1000 + i, "equal W7 copies") for i in range(40)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, "É\x85é Straße-w1 w1"), (2004, text(50_000))]
    items = [(i, text(rng.randint(1, 40))) for i in range(10)] + [(50, "copies, COPIES; w7"), (51, "É straße"), (52, None), (53, "unheard"), (54, "")]
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, terms string, n long").repartition(3)
    got = ranked_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs, items, 20))


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    # A term that every document has weighs nothing, or next to it.
    assert [tuple(r) for r in ranked_search.rank_documents(docs, items).collect()] == list(expected([(1, "a")], [(1, "a")], 20))
