"""Cut a corpus into shards that all carry the corpus's mixture of sources.

Proportional stratified interleaving: rows are shuffled within their source by
a seeded hash and ranked; a row's fractional rank ``(rank + 1/2) / rows of its
source`` spreads each source evenly over [0, 1). Sorting all rows by fractional
rank and cutting the order into equal runs gives every shard the same mixture,
with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada.llm.shared import rank_within


def interleave_shards(rows: DataFrame, source: str, order: list[str], shards: int,
                      seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 within the shard) to narrow rows.

    ``order`` names columns that tell rows apart; rows equal in all of them
    are interchangeable. A null source is a source of its own. With fewer rows
    than shards, some shards stay empty. Carry only the columns needed: the
    rows are sorted twice. Columns of ``rows`` named ``shard`` or ``slot`` are
    replaced.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    by = [f"order{i}" for i in range(len(order))]
    shuffled = rows.select(kept.alias("row"), F.col(source).alias("stratum"), *[F.col(c).alias(o) for c, o in zip(order, by)],
                           F.xxhash64(F.lit(seed), *[F.col(c) for c in order]).alias("shuffle"))
    ranked = rank_within(shuffled, ["stratum"], ["shuffle", *by], "shard-ranks")
    spread = ranked.select(
        *shuffled.columns, ((F.col("rank") + 0.5) / F.col("group_rows")).alias("fraction"))
    placed = rank_within(spread, [], ["fraction", "stratum", "shuffle", *by], "shard-order")
    n, total = F.lit(shards).cast("long"), F.col("group_rows")
    shard = F.expr(f"(rank * {shards}L) div group_rows")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("rank") - F.ceil(F.col("shard") * total / n).cast("long"))
        .select("row.*", "shard", "slot")
    )
