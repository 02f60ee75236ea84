"""From raw OCR-service replies to recognised text, tokens and punch rows.

A reply body is JSON text. Its recognised text is the first result's
``ParsedText`` when the body is a JSON object whose ``IsErroredOnProcessing``
key is present and not ``true`` and whose ``ParsedResults`` array is not
empty; every other body (error, no results, malformed, not JSON) gives the
empty string. Bodies are parsed and probed inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jornada.operators.records import PUNCH_TEXTS

# Date-like and time-like tokens in recognised text (ASCII digits, no range checks).
DATE_TOKEN = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"
TIME_TOKEN = r"[0-9]{1,2}:[0-9]{2}"
PUNCHES_PER_DATE = 4

# Why a reply yields no text, in the order the checks apply.
REASON_NOT_JSON = "not json"
REASON_NO_STATUS = "no status"
REASON_ERRORED = "errored"
REASON_NO_RESULTS = "no results"
REASON_EMPTY_TEXT = "empty text"


REPLY_SCHEMA = "reply struct<IsErroredOnProcessing: variant, ParsedResults: array<struct<ParsedText: variant>>>"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _probe(body: Column) -> dict[str, Column]:
    # The parser ignores what follows a value. A body is one value and nothing more when it can
    # stand both in an array and as an object's field: any text after it breaks one of the two.
    # Of repeated keys the last one counts.
    reply = F.from_json(F.concat(F.lit('{"reply":'), body, F.lit("}")), REPLY_SCHEMA, STRICT_JSON)["reply"]
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    flag, first = reply["IsErroredOnProcessing"], F.get(reply["ParsedResults"], F.lit(0))["ParsedText"]
    other_results = F.variant_get(F.try_parse_json(body), "$.ParsedResults[0]", "variant").isNotNull()
    return {
        "is_object": reply.isNotNull() & alone.isNotNull() & body.rlike(r"\A\s*\{"),
        "has_flag": F.coalesce(F.array_contains(F.json_object_keys(body), "IsErroredOnProcessing"), F.lit(False)),
        "errored": F.coalesce(F.try_variant_get(flag, "$", "boolean"), F.lit(False))
        & F.coalesce(F.schema_of_variant(flag) == "BOOLEAN", F.lit(False)),
        "has_results": F.coalesce(F.size(reply["ParsedResults"]) > 0, F.lit(False)) | other_results,
        "text_is_string": F.coalesce(F.schema_of_variant(first) == "STRING", F.lit(False)),
        "text": F.try_variant_get(first, "$", "string"),
    }


def reply_text(body: Column | str) -> Column:
    """The recognised text of one reply body, or ``''``."""
    p = _probe(F.col(body) if isinstance(body, str) else body)
    ok = p["is_object"] & p["has_flag"] & ~p["errored"] & p["has_results"] & p["text_is_string"]
    return F.when(ok, p["text"]).otherwise(F.lit(""))


def reply_failure(body: Column | str) -> Column:
    """The first reason a reply yields no text, NULL when it yields text."""
    b = F.col(body) if isinstance(body, str) else body
    p = _probe(b)
    text = F.when(p["text_is_string"], p["text"])
    return (
        F.when(~F.coalesce(p["is_object"], F.lit(False)), REASON_NOT_JSON)
        .when(~p["has_flag"], REASON_NO_STATUS)
        .when(p["errored"], REASON_ERRORED)
        .when(~p["has_results"], REASON_NO_RESULTS)
        .when(F.coalesce(text, F.lit("")) == "", REASON_EMPTY_TEXT)
    )


def with_text(replies: DataFrame, body: str = "body", name: str = "text") -> DataFrame:
    return replies.withColumn(name, reply_text(body))


def with_tokens(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``dates`` and ``times``: every token, left to right, without overlap."""
    t = F.coalesce(F.col(text), F.lit(""))
    return (
        df.withColumn("dates", F.regexp_extract_all(t, F.lit(DATE_TOKEN), 0))
        .withColumn("times", F.regexp_extract_all(t, F.lit(TIME_TOKEN), 0))
    )


def pair_punches(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """Date i (1-based) takes times 4i-3..4i as in, break start, break end, out.

    Dates lacking four times and surplus times give nothing. ``aligned`` is
    true when the reply has exactly four times per date; otherwise punches
    may belong to other days (pairing is by position, as the text is read).
    """
    # A day takes its punches before the rows multiply: times read from a text
    # after that would be searched for again for each of its dates.
    times = F.col("times")
    aligned = (F.size(times) == PUNCHES_PER_DATE * F.size("dates")).alias("aligned")

    def day(date: Column, pos: Column) -> Column:
        at = pos * PUNCHES_PER_DATE
        return F.struct(
            (pos + 1).cast("long").alias("row_no"), date.alias("date_raw"),
            *[F.get(times, at + i).alias(c) for i, c in enumerate(PUNCH_TEXTS)], aligned)

    whole = F.least(F.size("dates"), F.floor(F.size(times) / PUNCHES_PER_DATE).cast("int"))
    return tokens.select(*keys, F.inline(F.slice(F.transform("dates", day), F.lit(1), whole)))


def latest_text_reply(replies_with_text: DataFrame) -> DataFrame:
    """Per source, the most recent reply with non-empty text (ties: larger request id)."""
    latest = F.max_by(
        F.struct("request_id", "requested_at", "text"), F.struct("requested_at", "request_id"))
    return (
        replies_with_text.filter(F.col("text") != "")
        .groupBy("source").agg(latest.alias("_r"))
        .select("source", "_r.request_id", "_r.requested_at", "_r.text")
    )


def misaligned(tokens: DataFrame) -> DataFrame:
    """Replies with a date whose times do not come four per date."""
    n_dates, n_times = F.size("dates"), F.size("times")
    return (
        tokens.filter((n_dates > 0) & (n_times != PUNCHES_PER_DATE * n_dates))
        .select(
            "request_id", "source", n_dates.alias("n_dates"), n_times.alias("n_times"),
            F.least(n_dates, F.floor(n_times / PUNCHES_PER_DATE).cast("int")).alias("n_paired"),
        )
    )


def failures_to_retry(replies_with_text: DataFrame) -> DataFrame:
    """Sources none of whose replies gave text, with the count and last request time."""
    return (
        replies_with_text.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_replies"), F.max("requested_at").alias("last_requested_at"),
             F.count_if(F.col("text") != "").alias("_ok"))
        .filter(F.col("_ok") == 0).drop("_ok")
    )


# The badge line printed on attendance forms ("Crachá: CR-0001"), case and accent tolerant.
BADGE_LINE = r"(?iu)crach(?:á|a\x{0301}?)\s*:\s*([A-Za-z0-9_-]+)"


def with_employee(texts: DataFrame, employees: DataFrame, text: str = "text") -> DataFrame:
    """Attach ``employee_id`` by the badge printed in the text (NULL when unknown).

    ``employees`` is the register (``badge``, ``employee_id``), unique by badge,
    so the join never multiplies rows.
    """
    badge = F.nullif(F.regexp_extract(text, BADGE_LINE, 1), F.lit(""))
    register = employees.select("badge", "employee_id")
    return texts.withColumn("badge", badge).join(register, "badge", "left").drop("badge")
