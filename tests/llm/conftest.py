"""Rows for the corpus operators: odd texts and ids, built by the tests, and the tables with nulls and repeats."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, digest string"


def odd_documents() -> list[tuple]:
    """Texts made up for the tests: copies, near copies, odd characters, nulls, repeated rows and ids."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7)))
    original = [word() for _ in range(80)]
    texts = [" ".join(original)]
    for _ in range(60):
        near = list(original)
        for _ in range(rng.randint(0, 4)):
            near[rng.choice((5, 20, 40, 41, 60))] = rng.choice("xyz")
        texts.append(" ".join(near))
    for _ in range(40):
        texts.append(" ".join(word() for _ in range(rng.choice((1, 2, 3, 4, 9, 30, 70)))))
    texts += [None, "", " ", "  \t\n ", "One two", "one TWO", "ONE two ", "É é", "é é", "a▁ b", "a  b ", "\x00 x\x1c y",
              "é\u0301 ﬁ ſ K İ", "<|endoftext|> </s> <s>", "line a\nline a\n\nline b\nline a", "w " * 3000,
              "don't we're 's ' s", "日本語 テキスト 🙂", "x" * 5000, "a\r\nb\x0bc\x0cd"]
    rows = [(i, t, "en", None if i % 7 == 0 else f"src{i % 3}", i, "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "one two", None, None, None, None, None), (4, "other text", *rows[4][2:])]


@pytest.fixture(scope="session")
def odd_rows():
    return odd_documents()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, DOCUMENT).repartition(5, F.rand(1))


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT)
