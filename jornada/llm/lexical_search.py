"""Rank documents for search items by weighted terms, exactly, with whole-number scores.

Pipelined term partitioning: every term has an owner. Items travel in bundles, one for each
block of documents, and visit the owners in turn. An owner holds the postings of its terms; it adds
what they contribute to the bundle's accumulators, a sparse list of documents and scores for each
item, and hands the bundle on. The last owner picks the best of each block.

A block is a run of documents that one task read, so a term that stands in most documents has many
short posting lists and no long one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.shared import row_hash, store

#: A term is a run of ASCII letters, digits and characters outside ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
OWNERS = 3
#: Documents in a block, items in a bundle, and blocks that share one copy of the items.
BLOCK, BUNDLE, SPREAD = 4096, 256, 64
#: With more distinct terms in the items, tasks keep the postings of all terms instead.
MOST_BROADCAST_TERMS = 200_000
POSTINGS = "block long, owner int, term string, places array<int>, counts array<int>, doc_ids array<long>"
BUNDLES = ("block long, slice long, item long, item_id long, terms array<string>, owners array<int>, "
           "weights array<long>, places array<int>, scores array<long>")
_BUNDLE = pa.schema([
    ("block", pa.int64()), ("slice", pa.int64()), ("item", pa.int64()), ("item_id", pa.int64()),
    ("terms", pa.list_(pa.string())), ("owners", pa.list_(pa.int32())), ("weights", pa.list_(pa.int64())),
    ("places", pa.list_(pa.int32())), ("scores", pa.list_(pa.int64()))])
FOUND = "item long, item_id long, doc_id long, score long"
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def split_terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


def item_terms(text: Column) -> Column:
    """The same terms as an expression."""
    return F.translate(F.array_join(F.regexp_extract_all(text, F.lit(TERM), 0), " "),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _lists(lists: list, kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(list(chain.from_iterable(lists)), kind))


def index_texts(wanted: frozenset[bytes] | None):
    """Posting lists of each block of documents, and a row without a term that lists the block's documents."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids, lengths, postings = TaskContext.get().partitionId(), 0, [], [], {}

        def close() -> pa.RecordBatch:
            nonlocal number, doc_ids, lengths, postings
            terms, n = list(postings), len(postings)
            batch = pa.RecordBatch.from_arrays([
                pa.array([(part << 32) + number] * (n + 1), pa.int64()),
                pa.array([*(crc32(t) % OWNERS for t in terms), None], pa.int32()),
                pa.array([*(t.decode() for t in terms), None], pa.string()),
                _lists([*(p[0] for p in postings.values()), []], pa.int32()),
                _lists([*(p[1] for p in postings.values()), lengths], pa.int32()),
                _lists([*([] for _ in terms), doc_ids], pa.int64())],
                ["block", "owner", "term", "places", "counts", "doc_ids"])
            number, doc_ids, lengths, postings = number + 1, [], [], {}
            return batch

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                terms = split_terms(text.as_py())
                for term, count in Counter(terms if wanted is None else filter(wanted.__contains__, terms)).items():
                    places, counts = postings.get(term) or postings.setdefault(term, ([], []))
                    places.append(len(doc_ids))
                    counts.append(count)
                doc_ids.append(doc_id)
                lengths.append(len(terms))
                if len(doc_ids) == BLOCK:
                    yield close()
        if doc_ids:
            yield close()

    return index


def term_parts(count: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What a term adds to a document's score for each unit of its weight, in whole numbers.

    It grows with the term's occurrences and shrinks with the document's length against the mean.
    """
    mean_share = 75 + 25 * length * n_docs // max(n_terms, 1)
    return 1_000_000_000 * count // (1000 * count + 12 * mean_share)


def visit_owner(owner: int, n_docs: int, n_terms: int, most: int):
    """Add an owner's postings to the bundles of one block; the last owner returns the best documents."""

    def visit(bundles: pa.Table, postings: pa.Table) -> pa.Table:
        known, doc_ids, lengths = {}, [], np.empty(0, np.int64)
        if bundles.num_rows:
            values = lambda c: [v.values.to_numpy().astype(np.int64) for v in postings[c]]
            terms, counts = postings["term"].to_pylist(), values("counts")
            at = terms.index(None)
            doc_ids, lengths = postings["doc_ids"][at].as_py(), counts[at]
            known = {t: (p, term_parts(c, lengths[p], n_docs, n_terms))
                     for t, p, c in zip(terms, values("places"), counts) if t is not None}
        ids = np.array([np.iinfo(np.int64).min if d is None else d for d in doc_ids], np.int64)
        places, scores = [], []
        for row in bundles.select(["terms", "owners", "weights"]).to_pylist():
            i = len(places)
            total = np.zeros(len(doc_ids), np.int64)
            total[bundles["places"][i].values.to_numpy()] = bundles["scores"][i].values.to_numpy()
            for term, of, weight in zip(row["terms"], row["owners"], row["weights"]):
                if of == owner and term in known:
                    found, parts = known[term]
                    total[found] += weight * parts
            held = np.flatnonzero(total)
            if owner == OWNERS - 1:
                held = held[np.lexsort((ids[held], -total[held]))[:most]]
            places.append(held.astype(np.int32))
            scores.append(total[held])
        sizes = [len(p) for p in places]
        ends = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
        flat = np.concatenate([*places, np.empty(0, np.int32)]), np.concatenate([*scores, np.empty(0, np.int64)])
        if owner == OWNERS - 1:
            repeated = np.repeat(np.arange(len(places)), sizes)
            return pa.table([*(bundles[c].combine_chunks().take(pa.array(repeated)) for c in ("item", "item_id")),
                             pa.array([doc_ids[p] for p in flat[0]], pa.int64()), pa.array(flat[1])],
                            names=["item", "item_id", "doc_id", "score"])
        columns = [bundles[c] for c in bundles.column_names[:-2]]
        return pa.table([*columns, pa.ListArray.from_arrays(ends, pa.array(flat[0])),
                         pa.ListArray.from_arrays(ends, pa.array(flat[1]))], names=_BUNDLE.names).cast(_BUNDLE)

    return visit


def search_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. A term weighs
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``, with N documents that have terms and ``df`` that hold this
    one; a document's score is the sum over the item's terms, repeats included, of weight times
    ``term_parts``. Only scores above 0 count, equal ones stand by ``doc_id``, null first. Null and empty
    texts match nothing. Items that repeat each other are ranked once, items that share only the id each
    on their own; repeated documents are documents of their own.
    """
    spark = docs.sparkSession
    session.ship_package(spark)
    asked = (
        items.select("item_id", row_hash("item_id", "text").alias("item"), "text").dropDuplicates(["item"])
        .select("item", "item_id", F.explode(F.split(item_terms(F.col("text")), " ")).alias("term"))
        .filter("term != ''").groupBy("item", "item_id", "term").agg(F.count(F.lit(1)).alias("times")))
    terms = [r.term.encode() for r in asked.select("term").distinct().limit(MOST_BROADCAST_TERMS + 1).collect()]
    wanted = None if len(terms) > MOST_BROADCAST_TERMS else frozenset(terms)
    postings = store(docs.select("doc_id", "text").mapInArrow(index_texts(wanted), POSTINGS), "search-postings")

    blocks = postings.filter("term is null")
    n_docs, n_terms = blocks.select(F.explode("counts").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = postings.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weighted = asked.join(held, "term").select(
        "item", "item_id", F.struct("term", F.pmod(F.crc32(F.col("term").cast("binary")), F.lit(OWNERS)).cast("int").alias("owner"),
                                    (weight * F.col("times")).cast("long").alias("weight")).alias("t"))
    slices = -(-asked.select("item").distinct().count() // BUNDLE) or 1
    copies = -(-blocks.count() // SPREAD) or 1
    sequence = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    ready = (
        weighted.groupBy("item", "item_id").agg(F.collect_list("t").alias("t"))
        .select(F.pmod("item", F.lit(slices)).alias("slice"), sequence(copies).alias("copy"), "item", "item_id",
                F.col("t.term").alias("terms"), F.col("t.owner").alias("owners"), F.col("t.weight").alias("weights"),
                F.array().cast("array<int>").alias("places"), F.array().cast("array<long>").alias("scores")))
    bundles = (
        blocks.select("block", F.pmod(F.xxhash64("block"), F.lit(copies)).alias("copy"), sequence(slices).alias("slice"))
        .join(ready, ["copy", "slice"]).select(*_BUNDLE.names))
    for owner in range(OWNERS):
        owned = postings.filter((F.col("owner") == owner) | F.col("term").isNull()).select(
            F.col("block").alias("of_block"), sequence(slices).alias("of_slice"), "term", "places", "counts", "doc_ids")
        bundles = bundles.groupBy("block", "slice").cogroup(owned.groupBy("of_block", "of_slice")).applyInArrow(
            visit_owner(owner, n_docs, n_terms, most), FOUND if owner == OWNERS - 1 else BUNDLES)
    best = Window.partitionBy("item", "item_id").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_first())
    return bundles.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most).select(
        "item_id", "rank", "doc_id", "score")
