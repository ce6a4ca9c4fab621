"""Ranked lexical search against a plain computation, on made-up texts."""

import re
from collections import Counter
from math import floor, log
from random import Random

import pytest

from trawler.llm import lexical_search
from trawler.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCUMENTS, ITEMS = "doc_id long, text string, rank int", "item_id string, text string, score int"


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def ranked(documents, items, k):
    texts = [(doc_id, terms(text)) for doc_id, text, _ in documents]
    n_documents, length = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    holding = Counter(term for _, t in texts for term in t)
    result = set()
    for item in {item for item, _, _ in items if item}:
        asked = sum((terms(text) for text in {text for of, text, _ in items if of == item}), Counter())
        scores = set()
        for doc_id, own in texts:
            size = 75 + 25 * own.total() * n_documents // length
            score = sum(often * floor(1000 * log((2 * n_documents + 2) / (2 * holding[term] + 1)))
                        * (10**9 * own[term] // (1000 * own[term] + 12 * size)) for term, often in asked.items() if own[term])
            if doc_id is not None and score > 0:
                scores.add((-score, doc_id))
        result |= {(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k])}
    return result


@pytest.fixture(scope="module")
def rows():
    random = Random(8)
    text = lambda n: " ".join(f"{random.choice(['W', 'w', 'É', 'ß-'])}{int(random.paretovariate(0.6)) % 300}" for _ in range(n))
    documents = [(i, text(random.choice([1, 5, 40, 200])), 0) for i in range(600)]
    documents += [(700 + i, documents[i % 3][1], 0) for i in range(40)]  # ties
    documents += [(800, None, 0), (801, "", 0), (802, "?! --", 0), (803, text(60_000), 0), (None, "w1 w2", 0), (5, documents[5][1], 0)]
    items = [(f"i{i}", text(30), 0) for i in range(12)]
    items += [("copy", documents[0][1], 0), ("none", None, 0), ("empty", "", 0), ("unknown", "qqqq", 0), (None, "w1", 0),
              ("i1", items[1][1], 0), ("i2", "w7 w8", 0), ("long", "w3 " * 5000, 0)]
    return documents, items


def test_ranks_like_a_plain_search(spark, rows):
    documents, items = rows
    found = rank_documents(spark.createDataFrame(documents, DOCUMENTS).repartition(4), spark.createDataFrame(items, ITEMS), 20).collect()
    assert len(found) == len(set(found))
    assert {tuple(row) for row in found} == ranked(documents, items, 20)


def test_tiles_and_waves_change_nothing(spark, rows, monkeypatch):
    documents, items = rows
    monkeypatch.setattr(lexical_search, "EXACT", 10**12)
    monkeypatch.setattr(lexical_search, "WAVE_BYTES", 2000)
    monkeypatch.setattr(lexical_search, "TILE", 7)
    found = rank_documents(spark.createDataFrame(documents[:100], DOCUMENTS), spark.createDataFrame(items[:15], ITEMS), 3).collect()
    assert {tuple(row) for row in found} == ranked(documents[:100], items[:15], 3)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS), spark.createDataFrame([], ITEMS)
    some = spark.createDataFrame([(1, "a", 0)], DOCUMENTS), spark.createDataFrame([("i", "a", 0)], ITEMS)
    assert rank_documents(none[0], some[1]).collect() == []
    assert rank_documents(some[0], none[1]).collect() == []
