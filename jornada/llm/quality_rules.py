"""Quality rules: plain limits on a text, and how much its word n-grams look like trusted text.

Words and word pairs are hashed into buckets and counted over the whole corpus
and over trusted documents. A document's score is the mean log-likelihood ratio
of its n-grams between the two multinomials; it stays at or above a fixed
threshold. All of it is Spark SQL: arrays of words are worked on in place, and
only bucket counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hash buckets of the n-gram models. One row for each comes to the driver.
BUCKETS = 1 << 13
#: Trusted documents the target model is fitted on, at most.
TRUSTED_DOCS = 20_000
#: Set from held-out labels. Rare words share buckets with common ones, so junk scores little lower than good text.
THRESHOLD = -0.05
SPACES = "\t\n\x0b\x0c\r"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def pieces(text: Column) -> Column:
    """The text cut at each white-space character; the pieces that are not empty are its words."""
    spaced = F.coalesce(text, F.lit(""))
    for c in SPACES:
        spaced = F.replace(spaced, F.lit(c), F.lit(" "))
    return F.split(spaced, " ")


def words(text: Column) -> Column:
    return F.array_remove(pieces(text), "")


def repeated_words(words: Column, n: int = 3) -> Column:
    """How many words lie in windows of ``n`` words that the text has twice or more."""
    windows = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, F.lit(1), F.greatest(F.size(h) - (n - 1), F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, *[F.get(h, i + k) for k in range(1, n)]).alias("h"), i.alias("i"))))
    same = lambda s, i, j: F.get(s, j)["h"].eqNullSafe(F.get(s, i)["h"])
    places = let(F.sort_array(windows), lambda s: F.sort_array(F.transform(
        F.filter(s, lambda w, i: same(s, i, i + 1) | ((i > 0) & same(s, i, F.greatest(i - 1, F.lit(0))))),
        lambda w: w["i"])))
    # Each window adds what the next one does not cover.
    return let(places, lambda p: F.aggregate(
        F.transform(p, lambda at, i: F.least(F.coalesce(F.get(p, i + 1) - at, F.lit(n)), F.lit(n))),
        F.lit(0).cast("long"), lambda total, x: total + x))


def features(words: Column, buckets: int) -> Column:
    """Buckets of a text's words and word pairs."""
    return let(words, lambda w: F.concat(
        F.transform(w, lambda x: F.pmod(F.xxhash64(x), F.lit(buckets)).cast("int")),
        F.transform(w, lambda x, i: F.pmod(F.xxhash64(x, F.get(w, i + 1)), F.lit(buckets)).cast("int"))))


def fit_weights(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                trusted_docs: int = TRUSTED_DOCS) -> list[float]:
    """Log-likelihood ratio of each bucket, trusted text over the whole corpus.

    ``trusted`` has the ``doc_id`` of trusted documents; a sample of at most
    ``trusted_docs``, the first by hash, is used, which bounds its broadcast.
    The counts cover all of ``docs``. Each bucket has one count in advance.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_docs)
    marked = docs.select("doc_id", "text").join(
        F.broadcast(chosen.withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = marked.select("trusted", F.explode(features(words(F.col("text")), buckets)).alias("bucket")).groupBy(
        "bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("trusted").alias("target")).collect()
    raw, target = [1] * buckets, [1] * buckets
    for r in counts:
        raw[r["bucket"]] += r["raw"]
        target[r["bucket"]] += r["target"]
    shift = math.log(sum(raw) / sum(target))
    return [math.log(t / r) + shift for t, r in zip(target, raw)]


def judge_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD, least_words: int = 50,
                  most_repeated: int = 50, buckets: int = BUCKETS) -> DataFrame:
    """Add measures and a verdict to every row of ``docs`` (``doc_id``, ``text``).

    Adds one column ``quality``, in place of any of that name: ``n_words``,
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with
    a word that repeat an earlier one), ``n_repeat_words``, ``score``,
    ``base_failed`` (fewer than ``least_words`` words, or over ``most_repeated``
    percent of them repeated) and ``kept``. A null text counts as empty and fails.
    """
    weights = F.expr("array(" + ",".join(f"{w:.6f}D" for w in fit_weights(docs, trusted, buckets)) + ")")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(x, F.lit(" " + SPACES))) > 0)
    measured = docs.select(*[c for c in docs.columns if c != "quality"], let(pieces(text), lambda p: let(
        F.array_remove(p, ""), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (F.length(text) - F.size(p) + 1).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            let(features(w, buckets), lambda f: F.aggregate(
                f, F.lit(0.0), lambda total, x: total + F.get(weights, x)) / F.greatest(F.size(f), F.lit(1))
                ).alias("score")))).alias("quality"))
    failed = (F.col("quality.n_words") < least_words) | (
        100 * F.col("quality.n_repeat_words") > most_repeated * F.col("quality.n_words"))
    return measured.withColumn("quality", F.struct(
        "quality.*", failed.alias("base_failed"), (~failed & (F.col("quality.score") >= threshold)).alias("kept")))
