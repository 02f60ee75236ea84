"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Most documents resemble no other. A set that links to another one shares
nearly all its elements with it, so a set goes early when too many of its
elements stand in no other set: a part of all elements, chosen by hash, is
counted for that.

Candidates among the sets left come from PartEnum signatures. Sets are banded by size; within a
band two sets that link differ in at most ``k`` elements. The domain of
elements is cut into partitions, so many that one of them holds at most one
difference, and each partition into three parts, of which then two agree in
full. A set's signatures are hashes of its elements in each two parts of each
partition: sets that link share one.

The sets that share a signature form a group, known by its smallest set, the pivot.
Each set is compared with one pivot that it may link to. What remains are links
between sets of a group that are not connected yet. Most sets of a group share one
passage and no more, so short sketches go first: a bit tells whether a cell holds an
odd number of a set's elements. Two sets differ in at least as many elements as their
sketches in bits, which rules out nearly all pairs that don't link. Whole sets are
compared for the others only, and only until they are connected.

Whole sets take more room than their texts, so they are made again from the text where a step needs them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jornada import session
from jornada.llm.components import connected_components
from jornada.llm.shared import keep_rows, row_hash, store

REMEMBERED_WORDS = 200_000
REMEMBERED_SETS = 200_000
#: Sets whose elements travel together to be counted.
PIECE = 2000
#: Sets of one group that a task takes at once, and elements in them.
BLOCK = 1000
BLOCK_ELEMENTS = 1_000_000
#: Parts in which signatures are grouped one after the other, so that disks hold one part at a time.
ROUNDS = 4
SIGNATURES = "array<struct<signature long, leader long, followed boolean>>"
#: Odd multipliers that mix word hashes into n-gram hashes and elements into signatures.
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams, A-Z in lower case.

    With fewer than ``n`` words the whole sequence is one element; without
    words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    grams = h[: len(h) - n + 1].copy()
    for i in range(1, n):
        grams = grams * _ODD + h[i: len(h) - n + 1 + i]
    grams = np.sort(mix(grams))
    return grams[np.concatenate([[True], grams[1:] != grams[:-1]])]


class Signatures:
    """PartEnum signatures of element sets for a Jaccard threshold of ``percent``."""

    def __init__(self, percent: int):
        self.percent = percent

    def band(self, size: int) -> tuple[int, int]:
        """Number and largest size of the band that holds sets of ``size``."""
        top, number = 1, 0
        while top < size:
            top, number = max(top + 1, top * 3 // 2), number + 1
        return number, top

    def in_band(self, elements: np.ndarray, number: int, top: int) -> np.ndarray:
        # A linked pair differs in at most (100 - p) / (100 + p) of its sizes' sum.
        k = 2 * top * (100 - self.percent) // (100 + self.percent)
        spare = (k // 2 + 1) // 16
        partitions = k // 2 + 1 + spare
        cells = (elements % np.uint64(3 * partitions)).astype(np.int64)
        marks = mix(elements + _ODD)
        low = np.bincount(cells, (marks & np.uint64(0xFFFFFFFF)).astype(float), 3 * partitions)
        high = np.bincount(cells, (marks >> np.uint64(32)).astype(float), 3 * partitions)
        sums = (low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))).reshape(-1, 3)
        counts = np.bincount(cells, minlength=3 * partitions).reshape(-1, 3)
        two_parts = sums.sum(1, keepdims=True, dtype=np.uint64) - sums
        empty = (counts.sum(1, keepdims=True) - counts) == 0
        names = np.arange(3 * partitions, dtype=np.uint64).reshape(-1, 3) + np.uint64(number << 32)
        signed = mix(two_parts ^ mix(names))
        # At least 1 + spare partitions agree in two parts. With no more than ``spare``
        # partitions that have two empty parts, one that agrees is not empty.
        return signed[~empty] if empty.any(1).sum() <= spare else signed.ravel()

    def of(self, elements: np.ndarray) -> np.ndarray:
        """Signatures in the set's own band and in higher ones that hold sets it may link to."""
        if not len(elements):
            return elements
        number, top = self.band(len(elements))
        signed = [self.in_band(elements, number, top)]
        while 100 * len(elements) >= self.percent * (top + 1):
            number, top = self.band(top + 1)
            signed.append(self.in_band(elements, number, top))
        return np.concatenate(signed)


def links(shared, size, other, percent: int):
    """Whether sets of these sizes that share so many elements link."""
    return 100 * shared >= percent * (size + other - shared)


def name_leaders(doc_ids: list, signed: list[np.ndarray]) -> pa.ListArray:
    """Each document's signatures with the first of these documents that has the same one.

    A signature that many documents share is then known by one leader for each
    chunk of rows, and its other documents by their leader.
    """
    lengths = [len(s) for s in signed]
    flat = np.concatenate(signed)
    ids = np.repeat(np.array([d or 0 for d in doc_ids], np.int64), lengths)
    order = np.lexsort((ids, flat))
    ordered = flat[order]
    first = np.ones(len(flat), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    group = np.cumsum(first) - 1
    leader, followed = np.empty_like(ids), np.empty(len(flat), bool)
    leader[order] = ids[order][first][group]
    followed[order] = np.bincount(group)[group] > 1 if len(flat) else followed
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]).astype(np.int32)), pa.StructArray.from_arrays(
            [pa.array(flat.view(np.int64)), pa.array(leader), pa.array(followed)], ["signature", "leader", "followed"]))


def name_sets(n: int):
    """Each document's set size and set key, the same for equal sets."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, keys = [], []
            for text in batch["text"]:
                elements = shingles(text.as_py(), n, hashes)
                sizes.append(len(elements))
                keys.append(xxhash.xxh3_128_digest(elements.tobytes()) if len(elements) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "set_key"])

    return name


def read_sets(n: int):
    """``doc_id`` and elements of each set, without copies of sets that the task remembers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                piece = batch.slice(part, 1000)
                ids, sets = [], []
                for doc_id, text in zip(piece["doc_id"].to_pylist(), piece["text"]):
                    data = shingles(text.as_py(), n, hashes).tobytes()
                    key = xxhash.xxh3_128_digest(data)
                    if doc_id is None or not data or key in seen:
                        continue
                    if len(seen) >= REMEMBERED_SETS:
                        seen.clear()
                    seen.add(key)
                    ids.append(doc_id)
                    sets.append(data)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())],
                                                 ["doc_id", "elements"])

    return read


def deal_elements(percent: int, ranges: int, read=iter):
    """Part of the elements of each piece of sets, dealt by hash to ``ranges``.

    A set may have (100 - ``percent``) percent of its elements alone and still
    link. Of 2.5 times as many, a set unlike all others has too many alone. The first
    range also takes the documents' ids and how many elements each may have alone.
    """
    last = np.uint64(min(2**64 - 1, 2**64 * 25 * (100 - percent) // 1000))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in read(batches):
            for start in range(0, batch.num_rows, PIECE):
                piece = batch.slice(start, PIECE)
                sets = [np.frombuffer(e, np.uint64) for e in piece["elements"].to_pylist()]
                chosen = [s[:np.searchsorted(s, last, "right")] for s in sets]
                flat = np.concatenate(chosen)
                places = np.repeat(np.arange(len(sets), dtype=np.uint16), [len(c) for c in chosen])
                to = (flat & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)
                order = np.argsort(to, kind="stable")
                ends = np.cumsum(np.bincount(to.astype(np.int64), minlength=ranges))[:-1]
                cells = np.split((flat >> np.uint64(32)).astype(np.uint32)[order], ends)
                docs = np.stack([piece["doc_id"].to_numpy(), [len(s) * (100 - percent) // 100 for s in sets]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number] * ranges, pa.int64()), pa.array(range(ranges), pa.int32()),
                     pa.array([c.tobytes() for c in cells], pa.binary()),
                     pa.array([p.tobytes() for p in np.split(places[order], ends)], pa.binary()),
                     pa.array([docs.astype(np.int64).tobytes()] + [None] * (ranges - 1), pa.binary())],
                    ["piece", "range", "cells", "places", "docs"])
                number += 1

    return deal


def keep_alone(group: pa.Table) -> pa.Table:
    """Of one range, the places of elements that stand in one set only."""
    parts = [np.frombuffer(c, np.uint32) for c in group["cells"].to_pylist()]
    cells = np.concatenate(parts)
    order = np.argsort(cells)
    same = cells[order[1:]] == cells[order[:-1]]
    alone = np.ones(len(cells), bool)
    alone[order[1:][same]] = alone[order[:-1][same]] = False
    ends = np.cumsum([len(p) for p in parts])[:-1]
    places = [np.frombuffer(p, np.uint16)[a].tobytes()
              for p, a in zip(group["places"].to_pylist(), np.split(alone, ends))]
    return pa.table([group["piece"], pa.array(places, pa.binary()), group["docs"]], names=["piece", "places", "docs"])


def not_too_many_alone(group: pa.Table) -> pa.Table:
    """The documents of one piece that may link."""
    ids, most = np.frombuffer(next(d for d in group["docs"].to_pylist() if d), np.int64).reshape(2, -1)
    alone = np.bincount(np.frombuffer(b"".join(group["places"].to_pylist()), np.uint16), minlength=len(ids))
    return pa.table([pa.array(ids[alone <= most])], names=["doc_id"])


def may_link(sets: DataFrame, percent: int, read=iter) -> DataFrame:
    """``doc_id`` of the sets (``doc_id``, ``elements``) that share enough elements with others to link to one.

    ``read`` makes the sets from batches of other rows.
    """
    # As many ranges as partitions: a range has about as many elements, however many sets there are.
    dealt = sets.mapInArrow(deal_elements(percent, max(8, sets.rdd.getNumPartitions()), read),
                            "piece long, range int, cells binary, places binary, docs binary")
    alone = dealt.groupBy("range").applyInArrow(keep_alone, "piece long, places binary, docs binary")
    return store(alone.groupBy("piece").applyInArrow(not_too_many_alone, "doc_id long").distinct(),
                 "join-may-link", free=True)


def sign_sets(n: int, percent: int):
    """Each set with its size, sketch and signatures."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(percent)
        for piece in read_sets(n)(batches):
            sets = [np.frombuffer(e, np.uint64) for e in piece["elements"].to_pylist()]
            if sets:
                yield pa.RecordBatch.from_arrays(
                    [piece["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([sketch(s) for s in sets], pa.binary()), piece["elements"],
                     name_leaders(piece["doc_id"].to_pylist(), [signatures.of(s) for s in sets])],
                    ["doc_id", "size", "sketch", "elements", "signatures"])

    return sign


def sketch(elements: np.ndarray) -> bytes:
    """A bit for each of 2 to 4 times as many cells as elements: whether an odd number of them falls there."""
    bits = max(6, len(elements).bit_length() + 1)
    cells = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.packbits((cells & 1).astype(bool), bitorder="little").tobytes()


def possible_links(sizes: np.ndarray, sketches: list[bytes], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set with those of the same or a larger size that its sketch doesn't rule out."""
    order = np.argsort(sizes, kind="stable")
    sizes, lengths = sizes[order], np.array([len(sketches[i]) for i in order])
    folded = {}

    def parities(of: int, to: int) -> tuple[int, np.ndarray]:
        """First place and bits of the sketches of ``of`` bytes, with cells joined until ``to`` bytes are left."""
        if (of, to) not in folded:
            rows = np.flatnonzero(lengths == of)
            bits = np.frombuffer(b"".join(sketches[order[r]] for r in rows), np.uint8)
            for _ in range(int(of // to).bit_length() - 1):
                cells = np.unpackbits(bits, bitorder="little")
                bits = np.packbits(cells[0::2] ^ cells[1::2], bitorder="little")
            folded[of, to] = rows[0], bits.view(np.uint64).reshape(len(rows), -1)
        return folded[of, to]

    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i, end in enumerate(ends):
        first, own = parities(lengths[i], lengths[i])
        for of in np.unique(lengths[i:end]):
            start, others = parities(of, lengths[i])
            low, high = max(i + 1, start), min(end, start + len(others))
            if low < high:
                apart = np.bitwise_count(others[low - start:high - start] ^ own[i - first]).sum(1, dtype=np.int64)
                close = links((sizes[i] + sizes[low:high] - apart) // 2, sizes[i], sizes[low:high], percent)
                if close.any():
                    yield order[i], order[low:high][close]


def near_pivot(percent: int):
    """Pairs of a document and its pivot that their sketches don't rule out."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = zip(batch["size"].to_pylist(), batch["pivot_size"].to_pylist())
            sketches = zip(batch["sketch"].to_pylist(), batch["pivot_sketch"].to_pylist())
            keep = [any(True for _ in possible_links(np.array(n), s, percent)) for n, s in zip(sizes, sketches)]
            yield batch.select(["doc_id", "pivot"]).filter(pa.array(keep, pa.bool_()))

    return near


def near_in_group(percent: int):
    """The sets of a group, from one or two of its blocks, that may link to a set of another component."""

    def near(group: pa.Table) -> pa.Table:
        blocks, component = group["block"].to_numpy(), group["component"].to_numpy()
        two, found = group["first"][0] != group["second"][0], np.zeros(len(blocks), bool)
        for i, others in possible_links(group["size"].to_numpy(), group["sketch"].to_pylist(), percent):
            others = others[component[others] != component[i]]
            others = others[blocks[others] != blocks[i]] if two else others
            found[others] = True
            found[i] |= len(others) > 0
        return group.select(["doc_id", "component", "pivot", "first", "second"]).filter(pa.array(found))

    return near


def connect_components(percent: int):
    """Each component that links between these sets connect to others, with the smallest of those."""

    def connect(group: pa.Table) -> pa.Table:
        sets = sorted(zip(map(len, group["elements"].to_pylist()), group["component"].to_pylist(),
                          group["elements"].to_pylist()), key=lambda s: s[0])
        own = np.array([c for _, c, _ in sets])
        component = own.copy()
        sizes = np.array([length // 8 for length, _, _ in sets])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        cells = np.unique(np.frombuffer(b"".join(e for _, _, e in sets), np.uint64), return_inverse=True)[1]
        held = np.zeros(cells.max() + 1, bool)
        # Only larger sets follow, up to the largest that may link.
        for i, last in enumerate(np.searchsorted(sizes, sizes * 100 // percent, "right")):
            if (component[i + 1:last] == component[i]).all():
                continue
            held[cells[starts[i]:ends[i]]] = True
            shared = np.add.reduceat(held[cells[ends[i]:ends[last - 1]]], starts[i + 1:last] - ends[i], dtype=np.int64)
            held[cells[starts[i]:ends[i]]] = False
            linked = component[i + 1:last][links(shared, sizes[i], sizes[i + 1:last], percent)]
            component[np.isin(component, linked)] = component[i]
        _, first, joined = np.unique(component[np.argsort(own)], return_index=True, return_inverse=True)
        own = np.sort(own)
        lowest = own[first][joined]
        return pa.table([own[own > lowest], lowest[own > lowest]], names=["u", "v"])

    return connect


def compare_sets(percent: int):
    """Links between documents and their pivot.

    Rows come sorted by (pivot, block, doc_id), so the pivot, the smallest id of
    its block, stands before the others.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot, pivot_sets, leading = None, [], False
        for batch in batches:
            found = []
            for at, doc_id, data in zip(*(batch[c].to_pylist() for c in ("pivot", "doc_id", "elements"))):
                elements = np.frombuffer(data, np.uint64)
                if doc_id == at:
                    if at != pivot or not leading:
                        pivot, pivot_sets, leading = at, [], True
                    pivot_sets.append(elements)
                    continue
                leading = False
                shared = [len(np.intersect1d(elements, s, assume_unique=True)) for s in pivot_sets]
                if any(links(k, len(elements), len(s), percent) for k, s in zip(shared, pivot_sets)):
                    found.append((doc_id, at))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["u", "v"])

    return compare


def linked_pairs(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``doc_id``, and ``pivot``, the smaller id) whose sets link, as edges (``u``, ``v``)."""
    # The pivot's set goes to every block of its documents, theirs to one.
    blocks = pairs.groupBy("pivot").agg(F.expr(f"(count(1) + {BLOCK - 1}) div {BLOCK}").alias("blocks"))
    members = pairs.join(blocks, "pivot").select(
        "doc_id", "pivot", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block")).union(blocks.select(
            F.col("pivot").alias("doc_id"), "pivot", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")))
    # Members grow with the documents: they are never broadcast, so the plan is the same at every size.
    return store(
        members.hint("merge").join(sets.select("doc_id", "elements"), "doc_id")
        .repartition("pivot", "block").sortWithinPartitions("pivot", "block", "doc_id").select("pivot", "doc_id", "elements")
        .mapInArrow(compare_sets(percent), "u long, v long"), "join-links", free=True)


def pairs_by_signature(signed: DataFrame) -> DataFrame:
    """Documents that share a signature with a smaller one, their pivot: ``doc_id`` and ``pivot``."""
    parts = []
    for part in range(ROUNDS):
        shared = signed.select("doc_id", F.explode(F.filter(
            "signatures", lambda s: F.pmod(s["signature"], F.lit(ROUNDS)) == part)).alias("s")).select("doc_id", "s.*")
        leaders = store(
            shared.filter("doc_id = leader").select("signature", "leader", "followed")
            .withColumn("pivot", F.min("leader").over(Window.partitionBy("signature")))
            .filter("followed or leader > pivot"), "join-pivots", free=True)
        followers = shared.filter("doc_id > leader").select("doc_id", "signature", "leader")
        parts.append(store(
            leaders.select(F.col("leader").alias("doc_id"), "pivot")
            .union(followers.join(leaders.filter("followed"), ["signature", "leader"]).select("doc_id", "pivot"))
            .filter("doc_id > pivot").distinct(), "join-pairs", free=True))
    return functools.reduce(DataFrame.union, parts).distinct()


def links_within_groups(signed: DataFrame, pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Edges (``u``, ``v``) between components in ``found`` that links between sets of one group connect."""
    placed = store(
        pairs.union(pairs.select(F.col("pivot").alias("doc_id"), "pivot").distinct())
        .join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "pivot", F.coalesce("component", "doc_id").alias("component"))
        .join(signed.select("doc_id", "size", "sketch"), "doc_id"), "join-members", free=True)
    open_ = placed.groupBy("pivot").agg(
        F.expr(f"bigint(ceil(greatest(count(1) / {BLOCK}, sum(size) / {BLOCK_ELEMENTS})))").alias("blocks"),
        (F.min("component") < F.max("component")).alias("apart")).filter("apart").drop("apart")
    dealt = placed.join(open_, "pivot").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.expr("sequence(0L, blocks - 1)")))
    near = store(
        dealt.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
        .groupBy("pivot", "first", "second").applyInArrow(
            near_in_group(percent), "doc_id long, component long, pivot long, first long, second long")
        .distinct(), "join-near", free=True)
    return store(
        near.hint("merge").join(signed.select("doc_id", "elements"), "doc_id")
        .groupBy("pivot", "first", "second").applyInArrow(connect_components(percent), "u long, v long")
        .distinct(), "join-links", free=True)


def find_near_copies(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose sets of word ``n``-grams have a Jaccard similarity of ``percent``/100.

    Takes ``doc_id`` and ``text``. Returns one row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead
    to, itself included) and ``row_key``. A null or empty text has an empty set
    and links with nothing. Rows that share a ``doc_id`` count as one document
    for links; a null ``doc_id`` joins the component of an equal set, or none.
    """
    session.ship_package(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row_hash("doc_id", "text").alias("row_key"), "text")
    sets = store(texts.mapInArrow(
        name_sets(n), "doc_id long, row_key long, n_shingles long, set_key binary"), "join-sets")
    # Equal sets are one, under the smallest id among their documents.
    classes = sets.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    named = store(sets.join(classes, "set_key", "left").drop("set_key"), "join-classes", free=True)
    may = may_link(texts.select("doc_id", "text"), percent, read_sets(n))
    chosen = named.join(may, "doc_id", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    signed = store(
        texts.select("doc_id", "text").join(chosen, "doc_id", "left_semi").mapInArrow(
            sign_sets(n, percent), f"doc_id long, size long, sketch binary, elements binary, signatures {SIGNATURES}"),
        "join-signatures", free=True)
    pairs = store(pairs_by_signature(signed), "join-pairs", free=True)

    sketches = signed.select("doc_id", "size", "sketch")
    pivots = sketches.toDF("pivot", "pivot_size", "pivot_sketch")
    alike = pairs.join(sketches, "doc_id").join(pivots, "pivot").filter(
        f"100 * least(size, pivot_size) >= {percent} * greatest(size, pivot_size)").mapInArrow(
        near_pivot(percent), "doc_id long, pivot long").groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
    # A document with several texts ties their sets together.
    ties = named.filter("doc_id is not null and first_id is not null").select(
        F.col("first_id").alias("u"), F.min("first_id").over(Window.partitionBy("doc_id")).alias("v")).filter("u > v")
    found = connected_components(linked_pairs(signed, store(alike, "join-near", free=True), percent).union(ties))
    found = connected_components(
        found.toDF("u", "v").union(links_within_groups(signed, pairs, found, percent)))
    return named.join(found, F.col("first_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"), "row_key")


def drop_near_copies(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """``docs`` with one row of each component: its smallest ``doc_id``.

    Rows without a ``doc_id`` or without words stay. Of several rows with the
    kept ``doc_id``, one stays.
    """
    found = find_near_copies(docs, n, percent)
    alone = found.filter("n_shingles = 0 or component_id is null")
    first = found.filter("n_shingles > 0 and component_id = doc_id").groupBy("component_id").agg(
        F.min("row_key").alias("row_key"))
    times = alone.groupBy("row_key").agg(F.collect_list(F.lit(1)).alias("times")).union(
        first.select("row_key", F.array(F.lit(1)).alias("times")))
    return keep_rows(docs, ["doc_id", "text"], times)
