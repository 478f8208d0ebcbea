"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from chipreg.llm import search

DOCS, ITEMS = "doc_id long, text string, item_id int, score string", "item_id long, text string, rank int"


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def every_score(docs, items, keep):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    documents = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    spread = Counter(term for _, c in counts for term in c)
    queries = {}
    for item_id, text, _ in items:
        queries.setdefault(item_id, set()).update(terms(text))
    for item_id, wanted in queries.items():
        scores = []
        for doc_id, c in counts:
            length = 50 + 50 * c.total() * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * spread[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in wanted if t in c)
            if score:
                scores.append((-score, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:keep], 1))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    words = [f"Word{i}" for i in range(60)] + ["été", "Ñu", "x2"]
    text = lambda n: " ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    docs = [text(rng.randint(1, 80)) for _ in range(700)]
    docs += [docs[3]] * 90 + [None, "", "...", "word1 " * 5000, "WORD1,word2-word3"]
    items = [(i, text(rng.randint(1, 12)), 0) for i in range(20)]
    items += [(3, "x2", 0), (3, "x2", 0), (None, "word5", 0), (30, None, 0), (31, "", 0), (32, "nowhere", 0), (33, "word1 Word1 WORD1", 0)]
    return [(i, t, 0, "") for i, t in enumerate(docs)], items


@pytest.mark.parametrize("keep, entries", [(50, 2_000_000), (7, 500)])
def test_best_documents_match_scoring_every_document(spark, corpus, monkeypatch, keep, entries):
    monkeypatch.setattr(search, "FIRST_READ", 4)
    docs, items = corpus
    got = search.best_documents(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS), keep).collect()
    order = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, got), key=order) == sorted(every_score(docs, items, keep), key=order)


def test_without_documents_or_queries_nothing_is_found(spark, corpus):
    docs, items = (spark.createDataFrame(rows, schema) for rows, schema in zip(corpus, (DOCS, ITEMS)))
    assert search.best_documents(docs.limit(0), items).count() == 0
    assert search.best_documents(docs, items.limit(0)).count() == 0


def test_reading_stops_early_when_few_documents_stand_out():
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            read.append(np.size(key))
            return np.asarray(super().__getitem__(key))

    size = 100_000
    impact = np.concatenate([[900, 800], np.ones(size - 2, np.int64)])
    docs, scores = search.best_of_part((np.arange(size).view(Watched), impact), np.array([0]), np.array([size]), size, np.arange(size), 2, 0)
    assert (docs.tolist(), scores.tolist()) == ([0, 1], [900, 800])
    assert sum(read) <= 3 * search.FIRST_READ
