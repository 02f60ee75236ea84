"""Find credentials in a corpus, and tell copied examples from live-looking ones.

Patterns find secrets by their form. Whether a long random token is a
credential shows only across the corpus: tokens that many owners carry are
examples out of manuals and licences, those of a single owner look live. The
scan hashes every candidate, counts its distinct repositories and owners over
all documents, and adds the tokens that few of them have. Words, names and
paths are told from random tokens by the corpus's own letter pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.shared import row_hash, store

_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "live")
SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("value", pa.int64())])
SPANS = "array<struct<start int, kind int, stop int, value long>>"


#: Kinds of characters: letters whatever their case, digits, the other characters of tokens, and the rest.
LETTERS, DIGIT, SIGN, REST = 26, 26, 27, 28
KIND_COUNT = 29
_KIND = np.full(256, REST, np.int64)
for _i in range(26):
    _KIND[[65 + _i, 97 + _i]] = _i
_KIND[48:58] = DIGIT
_KIND[list(b"+/_=-")] = SIGN


def _pairs(text: bytes) -> np.ndarray:
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    return kinds[:-1] * KIND_COUNT + kinds[1:]


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of neighbouring characters occurs, by kind."""
    counts = np.zeros(KIND_COUNT ** 2, np.int64)
    for batch in batches:
        for text in batch["text"]:
            counts += np.bincount(_pairs((text.as_py() or "").encode()), minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int32()), pa.array(counts)], ["pair", "n"])


class Randomness:
    """Tells random tokens from words, names and paths by how unlikely their letter pairs are in the corpus."""

    def __init__(self, counts: np.ndarray):
        table = counts.reshape(KIND_COUNT, KIND_COUNT) + 1.0
        chance = table / table.sum(1, keepdims=True)
        self.bits = -np.log2(chance).ravel()
        # Bits of a pair within the corpus's words, and of one drawn from letters in both cases and digits.
        words = table[:LETTERS, :LETTERS]
        usual = (words * self.bits.reshape(table.shape)[:LETTERS, :LETTERS]).sum() / words.sum()
        drawn = np.append(np.full(LETTERS, 2 / 62), 10 / 62)
        random = drawn @ self.bits.reshape(table.shape)[:LETTERS + 1, :LETTERS + 1] @ drawn
        self.least = usual + 0.6 * (random - usual)

    def __call__(self, token: str) -> bool:
        """Two kinds of characters at least, and pairs nearer to random ones than to the corpus's words."""
        if sum(any(map(kind, token)) for kind in (str.isdigit, str.isupper, str.islower)) < 2:
            return False
        pairs = _pairs(token.encode())
        pairs = pairs[(pairs // KIND_COUNT != SIGN) & (pairs % KIND_COUNT != SIGN)]
        return len(set(token)) >= 10 and len(pairs) > 0 and self.bits[pairs].mean() > self.least


def find_spans(text: str, looks_random: Randomness) -> tuple[list[tuple], list[tuple]]:
    """Spans found by form, and random tokens outside them: (start, kind, stop, hash of the value)."""
    value = lambda v: xxhash.xxh3_64_intdigest(v) - (1 << 63)
    found = [(m.start(), 0, m.end(), value(m[2])) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end(), value(m[0])) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), value(m[0])) for m in _HEX.finditer(text)]
    found.sort()
    tokens, at, reach = [], 0, 0
    for m in _TOKEN.finditer(text):
        while at < len(found) and found[at][0] < m.end():
            reach, at = max(reach, found[at][2]), at + 1
        if reach <= m.start() and looks_random(m[0]):
            tokens.append((m.start(), 3, m.end(), value(m[0])))
    return found, tokens


def scan_texts(looks_random: Randomness):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [find_spans(t.as_py() or "", looks_random) for t in batch["text"]]
            as_structs = lambda part: pa.array(
                [[dict(zip(("start", "kind", "stop", "value"), s)) for s in pair[part]] for pair in spans], pa.list_(SPAN))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "row_key", "repository", "owner")), as_structs(0), as_structs(1)],
                ["doc_id", "row_key", "repository", "owner", "found", "tokens"])

    return scan


def find_secrets(docs: DataFrame, repository: str = "doc_id", owner: str = "source",
                 most_owners: int = 2, most_repositories: int = 10) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``, and who holds it).

    Returns ``doc_id``, ``found`` (spans by form), ``live`` (added spans of
    random tokens that at most ``most_owners`` owners have, in at most
    ``most_repositories`` repositories) and ``examples`` (spans by form whose
    value is more widely copied). A span has ``start`` and
    ``stop`` in code points, ``kind`` (a place in ``KINDS``) and the hash of its
    ``value``. A null text has none; a null repository or owner counts as one.
    """
    session.ship_package(docs.sparkSession)
    pairs = docs.select("text").mapInArrow(count_pairs, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(KIND_COUNT ** 2, np.int64)
    for r in pairs.collect():  # one row for each pair of kinds
        counts[r.pair] = r.n
    scanned = store(docs.select(
        "doc_id", row_hash("doc_id", "text").alias("row_key"), F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"), "text").mapInArrow(
        scan_texts(Randomness(counts)), "doc_id long, row_key long, repository string, owner string, "
                    f"found {SPANS}, tokens {SPANS}"), "secret-spans")
    candidates = scanned.select("row_key", "repository", "owner", F.explode(F.concat("found", "tokens")).alias("span"))
    holders = (
        candidates.select(F.col("span.value").alias("value"), "repository", "owner").distinct()
        .groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))
    told = candidates.select("row_key", "span", F.col("span.value").alias("value")).distinct().join(holders, "value")
    copied = (F.col("owners") > most_owners) | (F.col("repositories") > most_repositories)
    live = F.when((F.col("span.kind") == 3) & ~copied, F.col("span"))
    example = F.when((F.col("span.kind") < 3) & copied, F.col("span"))
    by_row = told.groupBy("row_key").agg(
        F.sort_array(F.collect_list(live)).alias("live"), F.sort_array(F.collect_list(example)).alias("examples"))
    none = F.array().cast(SPANS)
    return scanned.join(by_row, "row_key", "left").select(
        "doc_id", "found", F.coalesce("live", none).alias("live"), F.coalesce("examples", none).alias("examples"))


def span_text(spans: Column) -> Column:
    """``kind:start:stop`` of each span, in order, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")
