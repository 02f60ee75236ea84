"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target over its source's size. The expected copies are summed along the
source's documents and one random offset is added; a document is emitted once
for each whole number its stretch of that sum crosses. Documents stand in order
of size, so the words taken miss the target by no more than about one document.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.llm.shared import WORD, keep_rows, rank_within, row_hash

#: Expected copies are counted in these units, which keeps all sums whole numbers.
UNIT = 1 << 24


def share_out(sizes: dict, weights: Sequence[float], most: int = 3) -> dict:
    """The target size of each source, from its size.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size,
    and the excess goes to the others by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, open_ = float(sum(sizes.values())), {}, names
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ = [s for s in open_ if s not in target]
    return target


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
             seed: int = 29) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``. Returns one row per document:
    ``doc_id``, ``source``, ``size`` (words; 0 for a null or empty text),
    ``source_size``, ``target``, ``copies`` (at most ``most``) and ``row_key``.
    Sizes per source come to the driver, one row for each source of the mix.
    Rows that repeat each other are documents of their own.
    """
    spark = docs.sparkSession
    sized = docs.select(
        "doc_id", "source", row_hash("doc_id", "source", "text").alias("row_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    ranked = rank_within(sized, ["source"], ["size", "row_key", "doc_id"], "mix-ranks")
    sizes = {r["source"]: r["size"] for r in ranked.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = share_out(sizes, weights, most)
    rates = spark.createDataFrame(
        [(s, n, targets[s], min(most * UNIT, int(targets[s] * UNIT / n)) if n else 0,
          xxhash.xxh3_64_intdigest(f"{seed}:{s!r}") % UNIT) for s, n in sizes.items()],
        "of_source string, source_size long, target double, rate long, start long")
    crossed = F.expr(f"((rank + 1) * rate + start) div {UNIT} - (rank * rate + start) div {UNIT}")
    return (
        ranked.join(rates, F.col("source").eqNullSafe(F.col("of_source")))
        .select("doc_id", "source", "size", "source_size", "target", crossed.alias("copies"), "row_key")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
                  seed: int = 29) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as ``plan_mix`` takes it."""
    copies = plan_mix(docs, weights, most, seed).filter("copies > 0").groupBy("row_key").agg(
        F.sort_array(F.collect_list("copies"), asc=False).alias("times"))
    return keep_rows(docs, ["doc_id", "source", "text"], copies)
