"""Fingerprints against true similarities, and neighbours against a plain walk through the documents."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from compare import data_dir

from jornada.llm import corpus_queries, fingerprints
from jornada.llm.ngram_join import WordHashes


def grams(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_jaccard():
    rng, hashes, errors = random.Random(3), WordHashes(), []
    for size in (40, 200, 2000):
        for kept in (0, 0.3, 0.6, 0.9, 1):
            for _ in range(8):
                a = [f"w{rng.random()}" for _ in range(size)]
                cut = int(size * kept)
                b = a[:cut] + [f"v{rng.random()}" for _ in range(size - cut)]
                x, y = " ".join(a), " ".join(b)
                true = len(grams(x) & grams(y)) / len(grams(x) | grams(y))
                got = fingerprints.likeness(fingerprints.fingerprint(x, hashes), fingerprints.fingerprint(y, hashes))
                assert abs(got - true) < (0.35 if size == 40 else 0.13)
                errors.append(got - true)
    assert abs(sum(errors) / len(errors)) < 0.02


def test_fingerprints_of_odd_texts():
    hashes = WordHashes()
    one = fingerprints.fingerprint("one", hashes)
    assert len(one) == fingerprints.BINS * fingerprints.BITS // 8 and len(set(one)) == 1
    assert fingerprints.fingerprint(" \n", hashes) == fingerprints.fingerprint(None, hashes) == b""
    assert fingerprints.likeness(b"", b"") == 1 and fingerprints.likeness(one, b"") == 0
    assert fingerprints.likeness(one, fingerprints.fingerprint("one", WordHashes())) == 1


def neighbours(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    out, hashes = Counter(), WordHashes()
    sign = lambda text: fingerprints.fingerprint(text, hashes)
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        out[(doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), sign(text).hex(), sign(edited).hex(),
             fingerprints.likeness(sign(text), sign(edited)), fingerprints.likeness(sign(text), sign(following)))] += 1
    return out


def as_text(row) -> tuple:
    return tuple(bytes(v).hex() if isinstance(v, (bytes, bytearray)) else v for v in row)


def test_documents_meet_their_neighbours(spark, odd_docs, odd_rows, no_docs):
    got = fingerprints.fingerprint_documents(odd_docs).collect()
    assert Counter(map(as_text, got)) == neighbours([r[:2] for r in odd_rows])
    alone = fingerprints.fingerprint_documents(odd_docs.filter("doc_id = 7")).collect()
    assert Counter(map(as_text, alone)) == neighbours([odd_rows[7][:2]])
    assert fingerprints.fingerprint_documents(no_docs).count() == 0


def test_fingerprints_on_tables(spark):
    base = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(map(tuple, corpus_queries.document_fingerprints(spark, base).collect())) == neighbours(rows)
