"""Allow or block URLs by host and path rules.

Each URL is expanded into expressions ``host suffix + path prefix``; only the
numbers of host labels and the path lengths that occur among the rules are
expanded, so no rule is missed and no useless expression is made. Expressions
join the rules on the first eight hex digits of their SHA-256 digests, the full
digest confirms a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULE_SCHEMA = "host string, path string, verdict string"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    A rule fits its host and all subdomains when the path starts with the
    rule's. The longest rule (host and path together, then host) wins; of
    contradicting copies of one rule, ``block`` wins. Without a rule, ``rule``
    is null and ``verdict`` is ``default``. A null URL, or one without ``://``,
    has an empty host and path and fits no rule. Distinct (host, path) pairs
    are judged once, so a URL that many pages share costs no more than one.
    Columns of ``pages`` that have the name of an added one are replaced.
    """
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("rule_verdict")).withColumn(
        "digest", _digest(F.col("host"), F.col("path")))
    shape = rules.agg(F.collect_set(F.size(F.split("host", r"\."))).alias("labels"),
                      F.collect_set(F.length("path")).alias("lengths")).first()
    labels = F.array(*[F.lit(n) for n in sorted(shape["labels"])]).cast("array<int>")
    lengths = F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>")

    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")])
    placed = pages.select(kept.alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    places = placed.filter("host != ''").select("host", "path").distinct()
    suffixes = F.filter(labels, lambda n: n <= F.size(F.split("host", r"\.")))
    prefixes = F.filter(lengths, lambda n: n <= F.length("path"))
    expanded = (
        places.withColumn("n_labels", F.explode(suffixes)).withColumn("n_chars", F.explode(prefixes))
        .withColumn("digest", _digest(
            F.array_join(F.slice(F.split("host", r"\."), -F.col("n_labels"), F.col("n_labels")), "."),
            F.substring(F.col("path"), F.lit(1), F.col("n_chars"))))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS)))
    known = rules.select(
        F.substring("digest", 1, PREFIX_DIGITS).alias("short"), F.col("digest").alias("rule_digest"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "rule_verdict").alias("match"))
    best = (
        expanded.join(known, "short").filter(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path").agg(F.max("match").alias("match")))
    return placed.join(best, ["host", "path"], "left").select(
        "page.*", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.rule_verdict", F.lit(default)).alias("verdict"))
