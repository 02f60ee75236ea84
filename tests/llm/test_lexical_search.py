"""The ranked search against scores of all documents, computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from compare import data_dir

from jornada.llm import corpus_queries, lexical_search

ITEM = "item_id long, text string, note string"


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in t) for t in found]


def best_documents(docs: list[tuple], items: list[tuple], most: int) -> Counter:
    split = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(1 for _, c in split if c), sum(c.total() for _, c in split)
    df = Counter(t for _, c in split for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in df.items()}
    out = Counter()
    for item_id, text in dict.fromkeys(items):
        scored = []
        for doc_id, c in split:
            m = 75 + (25 * c.total() * n_docs) // max(1, n_terms)
            score = sum(weight[t] * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if t in c)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out.update((item_id, i, s[3], -s[0]) for i, s in enumerate(sorted(scored)[:most], 1))
    return out


@pytest.mark.parametrize("block,bundle,broadcast", [(4096, 256, 200_000), (7, 2, 200_000), (50, 3, 0)])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, odd_docs, odd_rows, block, bundle, broadcast):
    monkeypatch.setattr(lexical_search, "BLOCK", block)
    monkeypatch.setattr(lexical_search, "BUNDLE", bundle)
    monkeypatch.setattr(lexical_search, "MOST_BROADCAST_TERMS", broadcast)
    items = [(1, odd_rows[0][1]), (1, odd_rows[0][1]), (1, "ab cd"), (2, "ONE two one, x!"), (3, None), (4, "..."),
             (None, "é line-a w"), (5, "日本語 zzzz"), (6, "absent from them all")]
    got = lexical_search.search_documents(odd_docs, spark.createDataFrame([(*i, "extra") for i in items], ITEM), most=9)
    assert Counter(map(tuple, got.collect())) == best_documents([r[:2] for r in odd_rows], items, 9)


def test_benchmark_items_on_tables(spark):
    base = data_dir("odd")
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(key, "text").collect()]
    got = Counter(map(tuple, corpus_queries.benchmark_search(spark, base).collect()))
    assert got == best_documents(read("documents", "doc_id"), read("benchmark", "item_id"), 20)


def test_no_documents_or_items(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "one", None)], ITEM)
    assert lexical_search.search_documents(no_docs, items).count() == 0
    assert lexical_search.search_documents(odd_docs, items.limit(0)).count() == 0
