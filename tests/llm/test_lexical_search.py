"""Ranked search against scores worked out for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from feedwright.llm import lexical_search
from feedwright.llm.lexical_search import index_documents, search

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
DOCS, ITEMS = "doc_id long, text string, score string, item string", "item_id long, text string"


def expected(texts, items, top):
    counts = [Counter(re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in TERM.findall(t or "")) for t in texts]
    known = [c for c in counts if c]
    held = Counter(w for c in known for w in c)
    total = sum(sum(c.values()) for c in known)
    out = set()
    for item, text in items:
        scores = []
        for i, c in enumerate(counts):
            part = 75 + 25 * sum(c.values()) * len(known) // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * len(known) + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * part))
                        for w in TERM.findall((text or "").lower()) if w in c)
            scores.append((-score, i))
        out |= {(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:top])}
    return out


def test_every_item_gets_its_best_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 4)
    monkeypatch.setattr(lexical_search, "GROUP", 16)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["É", "ß", "x1"]
    prose = lambda n: " ".join(words[min(int(draw.expovariate(0.02)), 302)] for _ in range(n))
    texts = [None, "", "?! \n", "W1", "w1"] + [prose(draw.choice([3, 30, 300])) for _ in range(400)] + [prose(20_000)]
    texts += [texts[9]] * 60  # a large group of copies, all tied
    items = [(i, prose(25)) for i in range(8)] + [(8, texts[9]), (9, None), (10, ""), (11, "unheard"), (12, "w1 w1 w2"), (13, prose(3000))]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS).repartition(4)
    index = index_documents(docs)
    got = [tuple(r) for r in search(docs, index, spark.createDataFrame(items, ITEMS), top=7).collect()]
    assert set(got) == expected(texts, items, 7) and len(got) == len(set(got))


def test_nothing_to_search_or_to_ask(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([(1, "a")], ITEMS)
    assert [tuple(r)[:3] for r in search(docs, index_documents(docs), items).collect()] == [(1, 1, 1)]
    assert search(docs, index_documents(docs), items.limit(0)).isEmpty()
    for some in (docs.limit(0), docs.withColumn("text", docs.text.substr(9, 1))):
        assert search(some, index_documents(some), items).isEmpty()
