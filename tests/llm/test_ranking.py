"""Ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

from starlayer.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top):
    counted = {d: Counter(words(t)) for d, t in docs}
    number = sum(1 for c in counted.values() if c)
    total = sum(c.total() for c in counted.values())
    out = []
    for item, text in items:
        scores = []
        for doc, counts in counted.items():
            m = 50 + 50 * counts.total() * number // max(1, total)
            score = 0
            for term in set(words(text)):
                held = sum(1 for c in counted.values() if term in c)
                if counts[term]:
                    weight = math.floor(1000 * math.log((2 * number + 2) / (2 * held + 1)))
                    score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def search(spark, docs, items, top):
    docs = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = ranking.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    return sorted(map(tuple, found.collect()))


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(ranking, "STEP", 16)
    monkeypatch.setattr(ranking, "PIECE", 40)
    draw = random.Random(8)
    stock = [f"w{i}" for i in range(60)] + ["ÉTÉ", "Don't", "x_y", "日本", "W1"]
    share = [1 / (i + 1) for i in range(len(stock))]
    docs = [(i, " ".join(draw.choices(stock, share, k=draw.choice([1, 5, 30, 90])))) for i in range(600)]
    docs += [(600 + i, docs[3][1]) for i in range(40)] + [(700, None), (701, ""), (702, "...")]
    items = [(i, " ".join(draw.choices(stock, k=12))) for i in range(12)] + [(50, "unknown"), (51, None)]
    assert search(spark, docs, items, 7) == plain_ranking(docs, items, 7)
    monkeypatch.setattr(ranking, "QUERY_BYTES", 200)
    assert search(spark, docs, items, 50) == plain_ranking(docs, items, 50)


def test_odd_tables(spark):
    assert search(spark, [], [(1, "a")], 5) == [] and search(spark, [(1, "a b"), (2, "c")], [], 5) == []
    # Documents without an id are counted but not listed, repeated ones are listed each.
    assert [(r[1], r[2]) for r in search(spark, [(None, "a"), (4, "a"), (4, "a"), (5, "b")], [(1, "a"), (1, "a b")], 5)] == [(1, 5), (2, 4), (3, 4)]
