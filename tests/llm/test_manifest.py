"""Proofs of rows against a manifest root, held against a tree built in plain Python."""

from __future__ import annotations

import hashlib
from collections import Counter
from zlib import crc32

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from jornada.llm import corpus_queries, merkle


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of it on each level."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for path, i in zip(paths, at):
            run = runs[i // 16]
            path.append(("".join(run[:i % 16]), "".join(run[i % 16 + 1:])))
        at, nodes = [i // 16 for i in at], [sha(*r) for r in runs]
    return nodes[0], paths


def manifest(rows: list[tuple]) -> list[tuple]:
    """(key, leaf, subroot, root, path) of rows (key, group, leaf)."""
    first = lambda v: (v is not None, v)
    groups = {}
    for key, group, leaf in sorted(rows, key=lambda r: (first(r[0]), r[2])):
        groups.setdefault(group, []).append((key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for _, leaf in groups[g]]) for g in names}
    root, upper = tree([trees[g][0] for g in names])
    return [(key, leaf, trees[g][0], root, tuple(path + up)) for g, up in zip(names, upper)
            for (key, leaf), path in zip(groups[g], trees[g][1])]


@pytest.mark.parametrize("sizes", [(1,), (16,), (17,), (1, 2, 16, 257, 300), (1,) * 40])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(1000 * g + i if i % 50 else None, None if g == 1 else f"g{g}é", sha(str(g), str(i)))
            for g, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "key long, owner string, leaf string").withColumn("path", F.lit("replaced"))
    proven = merkle.prove_rows(df.repartition(3), "leaf", "owner", ["key"])
    got = [(r.key, r.leaf, r.subroot, r.root, tuple(tuple(s) for s in r.path)) for r in proven.collect()]
    assert Counter(got) == Counter(manifest(rows))
    wrong = proven.filter(merkle.fold_path(F.col("leaf"), F.col("path")) != F.col("root"))
    assert wrong.count() == 0


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a", "x")] * 20, "key long, owner string, leaf string")
    assert merkle.prove_rows(df, "leaf", "owner", ["key"]).select("root").distinct().count() == 1
    assert merkle.prove_rows(df.limit(0), "leaf", "owner", ["key"]).count() == 0


def test_changed_documents_fail(spark):
    base = data_dir("odd")
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = lambda d, text: leaf_digest(d.doc_id, d.source, d.lang, d.n_chars, text)
    claimed = {d.doc_id: leaf(d, d.text.translate(lower) if d.text and crc32(str(d.doc_id).encode()) % 5 == 0 else d.text)
               for d in docs}
    want = {}
    for key, own, subroot, root, path in manifest([(d.doc_id, d.source, leaf(d, d.text)) for d in docs]):
        folded = claimed[key]
        for left, right in path:
            folded = sha(left, folded, right)
        want[key] = (own, subroot, root, sha(*(a + b for a, b in path)), folded, folded == root)
    got = {r[0]: tuple(r[1:]) for r in corpus_queries.document_proofs(spark, base).collect()}
    assert got == want
    assert {v[-1] for v in want.values()} == {True, False}
