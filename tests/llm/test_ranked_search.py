"""Ranked search against a plain scoring of every document."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import prose
from threatloom.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_search(docs, items, best):
    counts = [(i, c) for i, t in docs if (c := terms(t))]
    n, total = len(counts), sum(c.total() for _, c in counts)
    used = Counter(t for _, c in counts for t in c)
    rows = set()
    for item, text in set(items):
        weights = {t: k * math.floor(1000 * math.log((2 * n + 2) / (2 * used[t] + 1))) for t, k in terms(text).items()}
        scored = []
        for i, c in counts:
            length = 75 + 25 * c.total() * n // total
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t, w in weights.items() if t in c)
            if score > 0:
                scored.append((-score, i is not None, i or 0))
        rows |= {(item, r + 1, i if named else None, -s) for r, (s, named, i) in enumerate(sorted(scored)[:best])}
    return rows


@pytest.mark.parametrize(("best", "docs_in_range"), [(5, 2048), (100, 7)])
def test_search_finds_the_best_documents(spark, documents, texts, monkeypatch, best, docs_in_range):
    monkeypatch.setattr(ranked_search, "RANGE_DOCS", docs_in_range)
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", 4)
    items = [(k, " ".join((texts[k][1] or "").split()[3:20])) for k in range(12)]
    items += [(50, None), (51, ""), (52, "nowhere-found ÄÖ"), (53, "É ü 🙂 BUY"), (53, "É ü 🙂 BUY"), (None, "buy now")]
    grids, n = ranked_search.term_grids(documents)
    rows = ranked_search.search(grids, n, spark.createDataFrame(items, "item_id long, text string"), best).collect()
    want = plain_search(texts, items, best)
    assert len(rows) == len(want)
    assert {tuple(r) for r in rows} == want


def test_crowded_waves_lose_no_document(spark, monkeypatch):
    import random
    rng = random.Random(8)
    monkeypatch.setattr(ranked_search, "MOST_PATHS", 40)
    monkeypatch.setattr(ranked_search, "FIRST_WAVE", 1)
    docs = [(i, prose(rng, rng.randint(5, 60))) for i in range(300)]
    items = [(i, prose(rng, 30)) for i in range(5)]
    grids, n = ranked_search.term_grids(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = ranked_search.search(grids, n, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in rows} == plain_search(docs, items, 20)


def test_search_of_nothing(spark, no_documents):
    grids, n = ranked_search.term_grids(no_documents)
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranked_search.search(grids, n, items).collect() == []
    assert ranked_search.search(grids, n, items.limit(0)).collect() == []


def test_search_with_broken_characters_missing_ids_and_unknown_terms(spark, monkeypatch):
    # texts made up for the test; bytes that are no UTF-8 all count as the same character
    monkeypatch.setattr(ranked_search, "RANGE_DOCS", 2)
    texts = [(1, b"\xff pear"), (1, b"\xff pear"), (None, b"\xfe\x00\xff fig"), (3, b""), (4, None), (5, b"plum"), (6, b"plum plum"), (7, b"date")]
    docs = spark.createDataFrame(texts, "doc_id long, text binary")
    items = spark.createDataFrame([(1, b"\xfe"), (2, b"PLUM nowhere"), (3, b"nowhere")], "item_id long, text binary")
    as_text = F.col("text").cast("string")
    grids, n = ranked_search.term_grids(docs.withColumn("text", as_text))
    rows = ranked_search.search(grids, n, items.withColumn("text", as_text)).collect()
    assert n == 6
    assert sorted((r["item_id"], r["rank"], r["doc_id"]) for r in rows if r["item_id"] == 2) == [(2, 1, 6), (2, 2, 5)]
    assert sorted((r["rank"], r["doc_id"]) for r in rows if r["item_id"] == 1) == [(1, None), (2, 1), (3, 1)]
    assert len(rows) == 5
