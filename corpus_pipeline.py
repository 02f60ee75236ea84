"""Prepare ``documents`` for training: filter, deduplicate, mix and tokenize.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before kept, and returns a DataFrame with the columns
of ``documents``; the last one returns token ids. ``run`` applies them all,
writing each result to the shared checkpoint folder and reading it for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada.llm import corpus_queries, exact_dedup, mixing, ngram_join, quality_rules, sentencepiece_codec
from jornada.llm.shared import store


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules.judge_quality(docs, corpus_queries.trusted_documents(spark, sf_dir))
    return judged.filter("quality.kept").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: passages of five words shared at 80 percent."""
    return ngram_join.drop_near_copies(docs, n=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture of sources, some more than once."""
    return mixing.mix_documents(docs, corpus_queries.SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and SentencePiece ``ids`` of every document in the mix."""
    coded = sentencepiece_codec.encode_and_decode(docs, corpus_queries.tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result is read from its stored form."""
    docs = corpus_queries.table(spark, sf_dir, "documents")
    for _name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), "corpus-stages")
    return docs
