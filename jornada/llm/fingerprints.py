"""Short fingerprints of documents whose likeness estimates the Jaccard similarity of the texts.

One-permutation MinHash: each word 5-gram is hashed once, the hash range is cut
into bins, and a bin keeps its smallest hash. An empty bin borrows from the first
filled one in an order of its own (optimal densification), so that two texts
borrow alike. Of each minimum only the lowest bits are stored; the share of bins
that agree by chance is taken off when two fingerprints are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.ngram_join import WordHashes, shingles
from jornada.llm.shared import store

BINS, BITS, WORDS = 512, 2, 5
CHANCE = 1 / (1 << BITS)
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)
#: For each bin, the order in which it asks the others.
_LENDERS = np.random.default_rng(41).permuted(np.tile(np.arange(BINS, dtype=np.uint16), (BINS, 1)), axis=1)
_SHIFTS = np.arange(0, 8, BITS, dtype=np.uint8)
_AGREE = np.array([sum((x >> s) & ((1 << BITS) - 1) == 0 for s in range(0, 8, BITS)) for x in range(256)], np.uint8)
PAIRED = ("doc_id long, n_chars long, edited_digest binary, fingerprint binary, edited_fingerprint binary, "
          "near_edited double, near_next double")


def fingerprint(text: str | None, hashes: WordHashes) -> bytes:
    """``BINS`` values of ``BITS`` bits; no bytes for a text without words."""
    grams = shingles(text, WORDS, hashes)
    if not len(grams):
        return b""
    start = np.searchsorted(grams, _EDGES)
    filled = start < np.append(start[1:], len(grams))
    low = (grams[np.minimum(start, len(grams) - 1)] & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    empty = np.flatnonzero(~filled)
    # Most find a lender among the first few; the rest ask all.
    for asked in (8, BINS):
        if len(empty):
            lenders = _LENDERS[empty, :asked]
            lends = filled[lenders]
            first = lends.argmax(1)
            found = lends[np.arange(len(empty)), first]
            low[empty[found]] = low[lenders[np.arange(len(empty)), first][found]]
            empty = empty[~found]
    return np.bitwise_or.reduce(low.reshape(-1, 8 // BITS) << _SHIFTS, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity, 0 to 1; texts without words are like each other only."""
    if a == b or not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    return max(0.0, (int(_AGREE[differ].sum()) / BINS - CHANCE) / (1 - CHANCE))


def edit(text: str, following: str) -> str:
    """``text`` with its last quarter of characters replaced by the first as many of ``following``."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


class Pairs:
    """Fingerprints of documents and of their edited texts, given in order."""

    def __init__(self):
        self.hashes = WordHashes()

    def sign(self, doc_id: int | None, text: str) -> tuple:
        return doc_id, text, fingerprint(text, self.hashes)

    def row(self, document: tuple, following: tuple) -> tuple:
        doc_id, text, own = document
        edited = edit(text, following[1])
        changed = own if edited == text else fingerprint(edited, self.hashes)
        return (doc_id, len(text), hashlib.sha256(edited.encode()).digest(), own, changed,
                likeness(own, changed), likeness(own, following[2]))


_TYPES = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.float64(), pa.float64())
_NAMES = [f.split()[0] for f in PAIRED.split(", ")]


def _columns(rows: list[tuple], types) -> list[pa.Array]:
    return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]


def pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document but the last of the task, and both ends of the task with their texts."""
    pairs, part, last, first = Pairs(), TaskContext.get().partitionId(), None, None
    end_types, names = (pa.int32(), pa.string(), pa.int64(), pa.string()), [*_NAMES, "part", "end", "end_id", "end_text"]
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            piece, done = batch.slice(at, 1000), []
            for doc_id, text in zip(piece["doc_id"].to_pylist(), piece["text"]):
                document = pairs.sign(doc_id, text.as_py() or "")
                if last is None:
                    first = document
                else:
                    done.append(pairs.row(last, document))
                last = document
            yield pa.RecordBatch.from_arrays(
                [*_columns(done, _TYPES), *(pa.nulls(len(done), t) for t in end_types)], names)
    if last:
        ends = [(part, "first", *first[:2]), (part, "last", *last[:2])]
        yield pa.RecordBatch.from_arrays([*(pa.nulls(2, t) for t in _TYPES), *_columns(ends, end_types)], names)


def pair_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = Pairs()
    for batch in batches:
        rows = [pairs.row(pairs.sign(r["doc_id"], r["text"]), pairs.sign(None, r["next_text"])) for r in batch.to_pylist()]
        yield pa.RecordBatch.from_arrays(_columns(rows, _TYPES), _NAMES)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, and how like they and the next one are.

    Takes ``doc_id`` and ``text``. The edited text ends in the beginning of the
    next document by ``doc_id`` (the first follows the last; a single one
    follows itself), see ``edit``. Returns the columns of ``PAIRED``, a row per
    document. A null text counts as empty; null ids come first, and rows with
    equal ids stand by text.

    Texts are dealt by ranges of ``doc_id`` and compared as they stream by; only
    the last document of each task waits for the first of the next.
    """
    session.ship_package(docs.sparkSession)
    order = [F.col("doc_id"), F.col("text")]
    seen = store(
        docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(*order).mapInArrow(
            pair_neighbours, PAIRED + ", part int, end string, end_id long, end_text string"), "fingerprints")
    ends = seen.filter("end is not null")
    # One row for each task, whatever the number of documents.
    tasks = ends.filter("end = 'last'").select("part")
    ahead = tasks.select("part", F.coalesce(
        F.lead("part").over(Window.orderBy("part")), F.min("part").over(Window.partitionBy(F.lit(0)))).alias("next_part"))
    opening = ends.filter("end = 'first'").select(F.col("part").alias("next_part"), F.col("end_text").alias("next_text"))
    closing = ends.filter("end = 'last'").select("part", F.col("end_id").alias("doc_id"), F.col("end_text").alias("text"))
    last = closing.join(ahead, "part").join(opening, "next_part").select("doc_id", "text", "next_text")
    return seen.filter("end is null").select(_NAMES).union(last.mapInArrow(pair_ends, PAIRED))
