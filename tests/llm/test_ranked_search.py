"""The reversed search against scoring every pair of document and item, on invented rows."""

import math
import random
import re
from collections import Counter

from wharf.llm import ranked_search

TERM = re.compile("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+")


def plain_search(docs, items, best=10):
    fold = lambda text: Counter(t.translate({c: c + 32 for c in range(65, 91)}) for t in TERM.findall(text or ""))
    held = [(key, fold(text)) for key, text in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    texts = {}
    for item, text in items:
        texts.setdefault(item, set()).update(fold(text))
    out = set()
    for item, terms in texts.items():
        scored = []
        for key, c in held:
            m = 100 - 90 + 90 * c.total() * n_docs // max(1, n_terms)
            points = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if points > 0 and key is not None:
                scored.append((-points, key))
        out |= {(item, rank, key, -points) for rank, (points, key) in enumerate(sorted(scored)[:best], 1)}
    return out


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"{c}{k}" for k in range(60) for c in ("a", "É", "中", "B-", "x_")]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 80))) for _ in range(700)]
    docs = [(k, t) for k, t in enumerate(texts + texts[:40])] + [(1000, None), (1001, ""), (1002, "a1 " * 100_000), (None, "a1 a2"), (7, texts[7])]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)] + [(3, "a1"), (3, "a1"), (50, None), (51, "!?"), (52, "nowhere"), (None, "a1 b-")]
    frame = spark.createDataFrame([(k, t, 1, "en") for k, t in docs], "doc_id long, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "SCORED", 100)
    for size in (1 << 24, 200):
        found = ranked_search.search(frame, asked, block_bytes=size)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_search(docs, items), key=str)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
