"""Stages of the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from compare import data_dir


def test_a_longer_version_of_a_text_is_a_near_copy(spark):
    # Made-up words; the second text has 15 more than the first, the third shares half of them.
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words[:100])), (2, " ".join(words[:115])), (3, " ".join(words[50:150]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


def test_the_whole_pipeline_ends_in_tokens_of_kept_documents(spark):
    base = data_dir("odd")
    ids = {r.doc_id for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id").collect()}
    rows = corpus_pipeline.run(spark, base).collect()
    assert rows and {r.doc_id for r in rows} < ids
    assert all(len(r.ids) == r.n_tokens > 0 for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
