"""A Merkle manifest of a dataset: one digest vouches for every row, and each row has a proof.

Rows are leaves. Every ``FANOUT`` consecutive nodes of a tree become one parent,
level by level. A level is one aggregation: conditional aggregates spread the
children of each parent into slot columns, whose concatenation is hashed.
Leaving out a node's own slot column gives its siblings, the proof's step.

There is a tree per group of rows, and one over the groups' roots. Proofs are
put together from the top down, so that the steps above the first level are
written once for each ``FANOUT`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jornada.llm.shared import rank_within, store

FANOUT = 16
SLOTS = [f"slot{i}" for i in range(FANOUT)]
#: What stands left and right of a node in its run, from the leaf's level up.
PATH = "array<struct<left string, right string>>"


def digest_values(*values: Column) -> Column:
    """SHA-256 of values that can't be mistaken for others: ``-`` for null, else ``bytes:value``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def digest_path(path: Column) -> Column:
    """SHA-256 of all siblings of a path, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _leaves(ranked: DataFrame, *columns: str | Column) -> DataFrame:
    """Ranked rows as nodes: place in their tree and the tree's height, 0 for a lone leaf."""
    height = sum(((F.col("group_rows") > FANOUT ** k).cast("int") for k in range(15)), F.lit(0))
    return ranked.select("tree", F.col("rank").alias("place"), height.alias("height"), "digest", *columns)


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The levels above the leaves, with slot columns, and each tree's root."""
    levels, nodes = [], leaves.select("tree", "place", "height", "digest")
    roots = nodes.filter("height = 0")
    for level in range(1, (leaves.agg(F.max("height")).first()[0] or 0) + 1):
        runs = nodes.filter(F.col("height") >= level).groupBy(
            "tree", F.expr(f"place div {FANOUT}").alias("above"), "height").agg(*[
                F.max(F.when(F.col("place") % FANOUT == i, F.col("digest"))).alias(s) for i, s in enumerate(SLOTS)])
        levels.append(store(runs.withColumnRenamed("above", "place").withColumn(
            "digest", F.sha2(F.concat_ws("", *SLOTS), 256)), "manifest-level"))
        nodes = levels[-1].select("tree", "place", "height", "digest")
        roots = roots.union(nodes.filter(F.col("height") == level))
    return levels, roots


def _descend(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Leaves with their ``path`` to the last root, and what else ``tops`` says of their tree.

    ``tops`` has a row per tree: ``of_tree``, its ``top_height``, the ``path`` from its root up, and more.
    """
    told = [c for c in tops.columns if c not in ("of_tree", "top_height", "path")]
    step = lambda side: F.concat_ws("", *[F.when(side(i), F.col(f"above.{s}")) for i, s in enumerate(SLOTS)])
    slot = F.col("node.place") % FANOUT
    above = None
    for level in range(len(levels), -1, -1):
        nodes = levels[level - 1] if level else leaves
        # A tree that ends on this level goes on with its top's path; it has no slots above it.
        ends = tops.filter(F.col("top_height") == level).select(
            "of_tree", F.lit(0).cast("long").alias("at"), "path", *told, *[F.lit(None).cast("string").alias(s) for s in SLOTS])
        above = ends if above is None else above.select(ends.columns).union(ends)
        on = F.col("node.tree").eqNullSafe(F.col("above.of_tree")) & (
            F.expr(f"node.place div {FANOUT}") == F.col("above.at"))
        siblings = F.array(F.struct(step(lambda i: slot > i).alias("left"), step(lambda i: slot < i).alias("right")))
        path = F.when(F.col("above.slot0").isNull(), F.col("above.path")).otherwise(
            F.concat(siblings, F.col("above.path")))
        joined = nodes.alias("node").join(above.alias("above"), on)
        kept = [F.col(f"node.{c}") for c in (SLOTS if level else [c for c in leaves.columns if c not in ("tree", "place")])]
        above = joined.select(F.col("node.tree").alias("of_tree"), F.col("node.place").alias("at"), path.alias("path"),
                              *[F.col(f"above.{c}") for c in told], *kept)
    return above


def prove_rows(rows: DataFrame, digest: str, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every row, whose leaf is the column ``digest``.

    The leaves of a group stand by ``order``, nulls first, then by digest, so
    rows that repeat each other are interchangeable leaves. Groups stand by
    name, null first, and are trees of their own; a lone leaf or group is its
    root itself. ``path`` (``PATH``) holds the siblings up to ``root``: fold it
    with ``fold_path``. Columns of ``rows`` with the name of an added one are
    replaced. Without rows there is no root.
    """
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("subroot", "root", "path")]
    packed = rows.select(F.struct(*kept).alias("row"), F.col(group).alias("tree"), F.col(digest).alias("digest"),
                         *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
    by = [f"order{i}" for i in range(len(order))]
    leaves = _leaves(rank_within(packed, ["tree"], [*by, "digest"], "manifest-leaves"), "row")
    levels, subroots = _grow(leaves)
    groups = _leaves(
        rank_within(subroots.select(F.col("tree").alias("of_group"), F.col("height").alias("group_height"), "digest"),
                    [], ["of_group"], "manifest-groups").withColumn("tree", F.lit("")), "of_group", "group_height")
    group_levels, root = _grow(groups)
    whole = root.select(F.col("tree").alias("of_tree"), F.col("height").alias("top_height"),
                        F.array().cast(PATH).alias("path"), F.col("digest").alias("root"))
    tops = store(_descend(groups, group_levels, whole).select(
        F.col("of_group").alias("of_tree"), F.col("group_height").alias("top_height"), "path",
        F.col("digest").alias("subroot"), "root"), "manifest-tops")
    return _descend(leaves, levels, tops).select("row.*", "subroot", "root", "path")
