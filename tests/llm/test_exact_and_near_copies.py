"""Exact copies, near copies and components against plain comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from compare import data_dir
from pyspark.sql import functions as F

from jornada.llm import exact_dedup, ngram_join
from jornada.llm.components import connected_components


def components(nodes, edges):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(low[a], low[b])
            changed |= (low[a], low[b]) != (m, m)
            low[a] = low[b] = m
    return low


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def near_reference(rows, n, percent):
    """(doc_id, set size, component) of each row, from all pairs."""
    sets = [(r[0], shingle_set(r[1], n)) for r in rows]
    real = [(d, s) for d, s in sets if d is not None]
    edges = [(a, b) for i, (a, s) in enumerate(real) for b, t in real[:i]
             if s and t and 100 * len(s & t) >= percent * len(s | t)]
    low = components([d for d, _ in real], edges)
    equal = {}
    for d, s in real:
        if s:
            equal[frozenset(s)] = min(low[d], equal.get(frozenset(s), low[d]))
    return Counter((d, len(s), low[d] if d is not None else equal.get(frozenset(s))) for d, s in sets)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 60)])
def test_near_copies_equal_all_pairs(odd_docs, odd_rows, n, percent):
    got = ngram_join.find_near_copies(odd_docs, n, percent).drop("row_key").collect()
    assert Counter(map(tuple, got)) == near_reference(odd_rows, n, percent)


def test_near_copies_on_tables(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = ngram_join.find_near_copies(docs).drop("row_key").collect()
    assert Counter(map(tuple, got)) == near_reference(rows, 3, 90)


def test_many_blocks_lose_no_link(spark, monkeypatch, odd_docs, odd_rows):
    monkeypatch.setattr(ngram_join, "BLOCK", 3)
    got = ngram_join.find_near_copies(odd_docs, 3, 90).drop("row_key").collect()
    assert Counter(map(tuple, got)) == near_reference(odd_rows, 3, 90)


def test_sketches_rule_out_no_link():
    rng = np.random.default_rng(8)
    base = np.unique(ngram_join.mix(rng.integers(0, 2**63, 900).astype(np.uint64)))
    sets = [np.unique(np.concatenate([rng.permutation(base)[:k], rng.integers(0, 2**64, extra, np.uint64)]))
            for k in (0, 1, 2, 7, 40, 300, 600, 640, 700, 890, 900) for extra in (1, 30, 200)]
    for percent in (40, 80, 90):
        found = {frozenset((i, j)) for i, others in ngram_join.possible_links(
            np.array([len(s) for s in sets]), [ngram_join.sketch(s) for s in sets], percent) for j in others}
        linked = {frozenset((i, j)) for i in range(len(sets)) for j in range(i) if ngram_join.links(
            len(np.intersect1d(sets[i], sets[j])), len(sets[i]), len(sets[j]), percent)}
        assert linked <= found and len(found) < len(sets) ** 2 / 3


def test_unlike_sets_of_a_common_passage(spark):
    # Made-up words: all share a passage, and pairs within a family link, but hardly any with the first document.
    rng = random.Random(9)
    passage, rows = [f"p{i}" for i in range(60)], []
    for family in range(40):
        own = [f"f{family}w{i}" for i in range(60)]
        for _ in range(9):
            changed = list(own)
            changed[rng.randrange(60)] = f"x{rng.random()}"
            rows.append((len(rows), " ".join(passage + changed)))
    got = ngram_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert Counter(map(tuple, got.drop("row_key").collect())) == near_reference(rows, 3, 90)


def test_edges_grow_with_documents_not_with_pairs(spark, monkeypatch):
    # Made-up words: 150 near copies, each pair of which links.
    rng, seen = random.Random(4), []
    words, rows = [f"w{i}" for i in range(200)], []
    for k in range(150):
        changed = list(words)
        for _ in range(2):
            changed[rng.randrange(200)] = f"x{rng.random()}"
        rows.append((k, " ".join(changed)))
    monkeypatch.setattr(ngram_join, "connected_components",
                        lambda edges: (seen.append(edges.count()), connected_components(edges))[1])
    got = ngram_join.find_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90)
    assert {r.component_id for r in got.collect()} == {0}
    assert max(seen) < 2 * len(rows)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for percent in (50, 80, 90):
        signatures = ngram_join.Signatures(percent)
        for size in [*range(1, 60), 333, 2000]:
            a = np.unique(ngram_join.mix(rng.integers(0, 2**63, size).astype(np.uint64)))
            cut = rng.integers(0, 1 + size * (100 - percent) // 100)
            b = np.sort(rng.permutation(a)[cut:])
            assert len(b) * 100 >= percent * len(a)
            assert np.intersect1d(signatures.of(a), signatures.of(b)).size


def test_only_sets_that_may_link_are_signed(spark):
    # Made-up words: 300 texts share a tenth of their words, and each tenth text has a near copy.
    shared, texts = [f"s{i}" for i in range(15)], []
    for i in range(300):
        words = shared + [f"d{i}w{k}" for k in range(135)]
        texts += [words, [*words[:-3], "x", "y", "z"]] if i % 10 == 0 else [words]
    sets = [ngram_join.shingles(" ".join(t), 5, ngram_join.WordHashes()).tobytes() for t in texts]
    rows = spark.createDataFrame(list(enumerate(sets)), "doc_id long, elements binary").repartition(3)
    found = {r.doc_id for r in ngram_join.may_link(rows, 80).collect()}
    near = {i for i, t in enumerate(texts) for j in (i - 1, i + 1) if 0 <= j < len(texts) and texts[j][20] == t[20]}
    assert len(near) == 60 and found == near


def test_one_of_each_near_group_stays(odd_docs, odd_rows):
    left = ngram_join.drop_near_copies(odd_docs).collect()
    assert left[0].asDict().keys() == dict.fromkeys(odd_docs.columns).keys()
    groups = {low for (_, n, low), _ in near_reference(odd_rows, 3, 90).items() if n}
    wordless = [r for r in odd_rows if not (r[1] or "").split()]
    assert len(left) == len(groups) + len(wordless)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    real = [e for e in edges if None not in e]
    want = components({n for e in real for n in e}, real)
    assert got == {n: c for n, c in want.items() if n != c}


def exact_reference(rows):
    text = lambda t: (t or "").encode().lower()
    groups = {}
    for r in rows:
        groups.setdefault(text(r[1]), []).append(r[0])
    out = Counter()
    for r in rows:
        ids = groups[text(r[1])]
        keep = max((i for i in ids if i is not None), default=None)
        out[r[0], keep, len(ids), r[0] == keep, hashlib.sha256(text(r[1])).digest()] += 1
    return out


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 500])
def test_exact_copies(odd_docs, odd_rows, bucket_bytes):
    got = exact_dedup.find_copies(odd_docs, bucket_bytes).drop("row_key").collect()
    assert Counter((*r[:4], bytes(r[4])) for r in got) == exact_reference(odd_rows)


def test_one_copy_of_each_text_stays(odd_docs, odd_rows):
    left = exact_dedup.drop_copies(odd_docs).collect()
    assert Counter(exact_dedup.normalised(r.text) for r in left) == Counter(
        {exact_dedup.normalised(r[1]) for r in odd_rows})


def test_directory_splits_only_overfull_buckets():
    assert exact_dedup.build_directory({}, 10, 3) == [0]
    assert exact_dedup.build_directory({0: 9, 1: 9, 7: 1}, 10, 3) == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_dedup.build_directory({2: 99}, 10, 2) == [0, 0, 1, 2]


def test_texts_with_the_same_key_are_chained():
    import pyarrow as pa

    texts = sorted((hashlib.sha256(t).digest(), t) for t in (str(i).encode() for i in range(50)))
    rows = [(d, x, i, 1) for i, (d, t) in enumerate(texts) for x in (t, None)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["digest", "text", "keep_id", "n"])
    out = [r for b in exact_dedup.chain_entries(key_bytes=0)([batch.slice(0, 33), batch.slice(33)]) for r in b.to_pylist()]
    assert [(r["digest"], r["keep_id"], r["group_size"]) for r in out] == [(d, i, 2) for i, (d, _) in enumerate(texts)]
    other = pa.RecordBatch.from_arrays(
        [pa.array([b"same"] * 2), pa.array([b"a", b"b"]), pa.array([1, 2]), pa.array([1, 1])], batch.schema.names)
    with pytest.raises(ValueError):
        list(exact_dedup.chain_entries()([other]))


def test_no_documents(no_docs):
    assert ngram_join.find_near_copies(no_docs).count() == 0
    assert ngram_join.drop_near_copies(no_docs).count() == 0
    assert exact_dedup.drop_copies(no_docs).count() == 0


def test_rows_with_extra_columns_keep_them(odd_docs):
    assert exact_dedup.drop_copies(odd_docs).filter(F.col("keep_id") == "clash").count() > 0
