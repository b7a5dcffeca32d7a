import math
import random
import re
from collections import Counter

import pytest

from varda.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def brute_force(documents, items, k):
    bags = [(doc, Counter(terms(text))) for doc, text in documents]
    sizes = [sum(bag.values()) for _, bag in bags]
    n_docs, total = sum(n > 0 for n in sizes), sum(sizes)
    held = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, text in set(items):
        scores = []
        for (doc, bag), n in zip(bags, sizes, strict=True):
            score = 0
            for t in terms(text):
                if bag[t]:
                    m = 75 + 25 * n * n_docs // total
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                    score += weight * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m))
            if score:
                scores.append((-score, doc is None, doc or 0))
        out += [(item, i + 1, None if none else doc, -score) for i, (score, none, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


@pytest.fixture
def rows():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(120)] + ["Ñandú", "ÉTÉ", "été", "x_y", "A1"]
    documents = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(1500)]
    documents += [(2000 + i, "w1 w2, W3-w4\nñandú w2") for i in range(300)]  # copies: equal scores and paths
    documents += [(7, documents[7][1]), (None, "w1 w2 w3"), (3000, None), (3001, ""), (3002, " \n;"), (3003, "w5 " * 40_000)]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(25)]
    items += [(30, "w1 w2 w3"), (30, "w1 w2 w3"), (31, None), (32, "??"), (33, "unheard"), (34, "w5 w5 W5")]
    return documents, items


def test_ranks_equal_brute_force(spark, rows):
    documents, items = rows
    docs = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "'a' as terms", "1 as item")
    asked = spark.createDataFrame(items, "item_id int, text string").selectExpr("*", "0 as doc_id")
    for settings in ({}, {"block_terms": 4000}, {"item_chars": 400}):
        found = [tuple(r) for r in rank_documents(docs.repartition(3), asked, k=10, **settings).collect()]
        assert sorted(found, key=str) == brute_force(documents, [i for i in items if i[1]], 10)


def test_empty_tables(spark, rows):
    documents, items = (spark.createDataFrame(r, "id long, text string") for r in rows)
    documents, items = documents.withColumnRenamed("id", "doc_id"), items.withColumnRenamed("id", "item_id")
    assert rank_documents(documents.limit(0), items).count() == 0
    found = rank_documents(documents, items.limit(0))
    assert found.count() == 0
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
