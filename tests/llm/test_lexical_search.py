"""Ranked search against a plain calculation over small invented texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tripnet.llm.lexical_search import search, terms

SEPARATORS = re.compile(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [t for t in SEPARATORS.split(lowered) if t]


def plain_search(documents, queries, k):
    counted = [(i, Counter(plain_terms(text))) for i, text in documents if i is not None]
    counted = [(i, c) for i, c in counted if c]
    size, total = len(counted), sum(sum(c.values()) for _, c in counted)
    found = []
    for item, text in set(queries):
        scores = []
        for i, counts in counted:
            norm, score = 75 + 25 * sum(counts.values()) * size // total, 0
            for term in plain_terms(text):
                holding = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * size + 2) / (2 * holding + 1)))
                score += weight * (10**9 * counts[term] // (1000 * counts[term] + 12 * norm))
            scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found, key=repr)


# Made up for the tests: random words, rare and common, with equal, null, empty, long and non-ASCII texts.
DRAW = random.Random(5)
WORDS = [f"w{int(DRAW.paretovariate(0.6))}" for _ in range(4000)]
TEXTS = [" ".join(DRAW.choices(WORDS, k=DRAW.randint(1, 60))) for _ in range(300)]
DOCUMENTS = [*enumerate([*TEXTS, TEXTS[0], TEXTS[0], None, "", " .,\n", "É ü-É 7", "w1 " * 30_000]), (None, "w1 w2")]
QUERIES = [*enumerate(TEXTS[:12]), (0, TEXTS[0]), (20, None), (21, ""), (22, "unheard"), (23, "é É ü w1 W1 7"), (None, "w2")]


@pytest.mark.parametrize("settings", [{}, {"owners": 1}, {"owners": 7, "portion": 900}])
def test_lists_equal_a_plain_calculation(spark, settings):
    documents = spark.createDataFrame([(i, t, "mine", 1) for i, t in DOCUMENTS], "doc_id long, text string, block string, term int")
    queries = spark.createDataFrame([(i, t, "mine") for i, t in QUERIES], "item_id long, text string, query string")
    found = sorted((tuple(r) for r in search(documents.repartition(3), queries, k=5, **settings).collect()), key=repr)
    assert found == plain_search(DOCUMENTS, [q for q in QUERIES if q[1]], 5)


def test_empty_tables_give_no_lists(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search(documents.limit(0), queries).count() == search(documents, queries.limit(0)).count() == 0


def test_terms():
    assert terms("Ab-cD_é1É") == [b"ab", b"cd", "é1É".encode()]
    assert terms(None) == []
