"""The corpus operators on the standard tables, with production parameters.

Each job takes ``(spark, base_dir)`` and reads ``documents``, ``pages``,
``conversations`` or ``labels`` from that folder. Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jornada import session
from jornada.llm import (chat_format, exact_dedup, fingerprints, lexical_search, merkle, mixing, ngram_join,
                         quality_rules, secret_scan, sentencepiece_codec, sharding, token_files, url_filter)
from jornada.llm.shared import store

URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]
END_ID = 2
SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, base_dir, "labels").filter("quality = 1 and toxic = 0").select("doc_id")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents to token files and read where each lies, with a checksum of its ids."""
    manifest = token_files.write_token_files(
        table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
        session.run_dir(spark, "tokens"), END_ID)
    return token_files.read_token_files(manifest)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(table(spark, base_dir, "pages").select("page_id", "url"), rules).drop("url")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of those found by form, and all spans."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.span_text(F.col("found")), 256).alias("base_sha256"),
        secret_scan.span_text(F.sort_array(F.concat("found", "live"))).alias("spans"),
        F.size("examples").cast("long").alias("n_examples"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    coded = sentencepiece_codec.encode_and_decode(
        table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.find_copies(table(spark, base_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place, each shard with the corpus's mixture of sources."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    return sharding.interleave_shards(rows, "source", ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs, trusted_documents(spark, base_dir)).select(
        "doc_id", *[f"quality.{c}" for c in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")])


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, and digests of what the formatted tokens say."""
    path = tokenizer_file("byte_bpe_50k.json")
    return chat_format.describe_conversations(store(chat_format.format_conversations(turns, path), "chat"), path)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the smallest id among its near copies, by word trigrams at 90 percent."""
    return ngram_join.find_near_copies(table(spark, base_dir, "documents"), n=3, percent=90).drop("row_key")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.plan_mix(table(spark, base_dir, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_proofs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prove every document against the root of its manifest, and catch texts changed since.

    As a drill, the text of one document in five is put into lower case before it is checked.
    """
    docs = table(spark, base_dir, "documents")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    leaf = lambda text: merkle.digest_values(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                         F.when(changed, leaf(F.translate("text", upper, lower))).alias("changed_leaf"))
    proven = merkle.prove_rows(leaves, "leaf", "source", ["doc_id"])
    folded = merkle.fold_path(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", merkle.digest_path(F.col("path")).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return lexical_search.search_documents(
        table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"), most=20)


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to its edited text and to the next document."""
    found = fingerprints.fingerprint_documents(table(spark, base_dir, "documents"))
    text = lambda c: F.lower(F.hex(c))
    return found.select(
        "doc_id", "n_chars", text("edited_digest").alias("edited_sha256"), text("fingerprint").alias("fingerprint"),
        text("edited_fingerprint").alias("edited_fingerprint"), "near_edited", "near_next")
