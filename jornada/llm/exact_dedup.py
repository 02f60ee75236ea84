"""Exact deduplication through an extendible-hash index on shared files.

Texts are hashed; the first bits of the hash lead through a directory to a
bucket. The directory starts with one bucket and doubles while a bucket holds
more text than it may, splitting only the overfull ones. Each bucket, a range
of hash keys, has one owner task, which chains entries with the same key,
compares their bytes and writes its part of the index to the shared folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.shared import keep_rows, row_hash, store

#: Texts a task remembers, in bytes, so that further copies travel without their text.
REMEMBERED_BYTES = 32 << 20
MAX_DEPTH = 16
INDEX_SCHEMA = "digest binary, keep_id long, group_size long"


def normalised(text: str | None) -> bytes:
    """UTF-8 bytes of the text with A-Z in lower case; null counts as empty."""
    return (text or "").encode().lower()


def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [normalised(t) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["row_key"],
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
             pa.array([len(t) for t in texts], pa.int64())],
            ["doc_id", "row_key", "digest", "n_bytes"])


def build_directory(loads: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> list[int]:
    """The bucket of each hash prefix, by directory doubling.

    ``loads`` has the bytes under each prefix of ``max_depth`` bits. Slots of
    an overfull bucket get buckets of their own when the directory doubles;
    the others go on sharing one. Buckets are numbered in key order. A bucket
    still overfull at ``max_depth`` stays whole: owners stream their entries.
    """
    sums = [loads.get(i, 0) for i in range(1 << max_depth)]
    levels = [sums]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([below[i] + below[i + 1] for i in range(0, len(below), 2)])
    levels.reverse()
    directory = [0]  # per slot, the first slot of its bucket at the deepest level
    for depth in range(1, max_depth + 1):
        width = 1 << (max_depth - depth)
        doubled, split = [], False
        for slot, bucket in enumerate(directory):
            alone = slot == 0 or directory[slot - 1] != bucket
            alone = alone and (slot + 1 == len(directory) or directory[slot + 1] != bucket)
            if alone and levels[depth - 1][slot] > capacity:
                doubled += [2 * slot * width, (2 * slot + 1) * width]
                split = True
            else:
                doubled += [bucket, bucket]
        if not split:
            break
        directory = doubled
    number = {b: i for i, b in enumerate(sorted(set(directory)))}
    return [number[b] for b in directory]


def send_entries(directory: list[int], prefix_bytes: int = 4):
    """Rows for the owner tasks: each distinct text of a batch once, with its copies counted.

    A text the task has sent before, and still remembers to compare its bytes
    with, travels as a count alone.
    """
    depth = len(directory).bit_length() - 1

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered, held = {}, 0
        for batch in batches:
            counts: dict = {}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                data = normalised(text)
                entry = counts.setdefault(data, [None, 0])
                entry[1] += 1
                if doc_id is not None and (entry[0] is None or doc_id > entry[0]):
                    entry[0] = doc_id
            rows = []
            for data, (keep_id, n) in counts.items():
                digest = hashlib.sha256(data).digest()
                known = remembered.get(digest) == data
                if not known:
                    if held + len(data) > REMEMBERED_BYTES:
                        remembered, held = {}, 0
                    remembered[digest] = data
                    held += len(data) + 100
                prefix = int.from_bytes(digest[:prefix_bytes], "big")
                rows.append((directory[prefix >> (8 * prefix_bytes - depth)], digest,
                             None if known else data, keep_id, n))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(
                    columns, (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))],
                ["bucket", "digest", "text", "keep_id", "n"])

    return entries


def chain_entries(key_bytes: int = 8):
    """The owner's work on entries sorted by digest: chain, compare, add up.

    Entries with the same key, the first ``key_bytes`` of the digest, form a
    chain of different texts. Only the chain at hand is in memory.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, chain = None, {}

        def rows(finished: list) -> pa.RecordBatch:
            columns = list(zip(*finished)) or [()] * 3
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))],
                ["digest", "keep_id", "group_size"])

        for batch in batches:
            finished = []
            for digest, text, keep_id, n in zip(
                    *(batch[c].to_pylist() for c in ("digest", "text", "keep_id", "n"))):
                if digest[:key_bytes] != key:
                    finished += [(d, keep, size) for d, (_, keep, size) in chain.items()]
                    key, chain = digest[:key_bytes], {}
                entry = chain.setdefault(digest, [text, None, 0])
                if text is not None and text != entry[0]:
                    raise ValueError("two different texts have the same SHA-256 digest")
                entry[2] += n
                if keep_id is not None and (entry[1] is None or keep_id > entry[1]):
                    entry[1] = keep_id
            yield rows(finished)
        yield rows([(d, keep, size) for d, (_, keep, size) in chain.items()])

    return index


def find_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """Group rows of ``docs`` (``doc_id``, ``text``) whose texts are equal but for A-Z case.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` of its group, null if all are null), ``group_size``, ``kept``,
    ``digest`` (SHA-256 of the normalised text) and ``row_key``. Null texts
    equal empty ones. Rows that repeat the kept row's id and text all say
    ``kept``; ``drop_copies`` leaves one of them.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    texts = docs.select("doc_id", row_hash("doc_id", "text").alias("row_key"), "text")
    keys = store(texts.mapInArrow(
        hash_texts, "doc_id long, row_key long, digest binary, n_bytes long"), "dedup-keys")
    prefix = F.conv(F.hex(F.substring("digest", 1, MAX_DEPTH // 8)), 16, 10).cast("int")
    loads = keys.groupBy("digest").agg(F.max("n_bytes").alias("n_bytes")).groupBy(
        prefix.alias("prefix")).agg(F.sum("n_bytes").alias("load"))
    directory = build_directory({r["prefix"]: r["load"] for r in loads.collect()}, bucket_bytes)
    entries = texts.select("doc_id", "text").mapInArrow(
        send_entries(directory), "bucket int, digest binary, text binary, keep_id long, n long")
    owned = entries.repartitionById(max(directory) + 1, F.col("bucket")).sortWithinPartitions(
        "digest", F.col("text").isNull())
    index = store(owned.select("digest", "text", "keep_id", "n").mapInArrow(
        chain_entries(), INDEX_SCHEMA), "dedup-index")
    return keys.join(index, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest", "row_key")


def drop_copies(docs: DataFrame, bucket_bytes: int = 64 << 20) -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest ``doc_id``."""
    kept = find_copies(docs, bucket_bytes).filter("kept").groupBy("digest").agg(
        F.min("row_key").alias("row_key"))
    return keep_rows(docs, ["doc_id", "text"], kept.select("row_key", F.array(F.lit(1)).alias("times")))
