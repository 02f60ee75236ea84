"""Give each date of a recognised form its own punches, where times do not come four per date.

A missed punch or a holiday shifts every later day when dates take the next
four times by count. Here a date owns the times printed beside it, or the run
of rising times that stands for it when the form was read column by column.
A day with fewer than four fits them to the form's usual punches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jornada import session
from jornada.operators import ocr
from jornada.operators.records import PUNCH_TEXTS

_DATE = re.compile(ocr.DATE_TOKEN)
_TIME_OR_HOLIDAY = re.compile(f"{ocr.TIME_TOKEN}|feriado", re.I | re.A)
_TIME = re.compile(ocr.TIME_TOKEN)
ROWS = "request_id long, source string, row_no long, date_raw string, " + ", ".join(f"{c} string" for c in PUNCH_TEXTS)


def minutes(time: str) -> int:
    hour, minute = time.split(":")
    return int(hour) * 60 + int(minute)


def split_runs(tokens: list[str]) -> list[list[str]]:
    """Runs of rising times; a holiday is an empty run and ends the one before."""
    runs, open_ = [], False
    for token in tokens:
        if ":" not in token:
            runs.append([])
            open_ = False
        elif open_ and minutes(token) > minutes(runs[-1][-1]):
            runs[-1].append(token)
        else:
            runs.append([token])
            open_ = True
    return runs


def owned_times(text: str) -> tuple[list[str], list[list[str]]]:
    """Each date of a text and up to four times that belong to it, in reading order."""
    dates, times = list(_DATE.finditer(text)), list(_TIME.finditer(text))
    if not dates:
        return [], []
    last = dates[-1].end()
    if times and times[0].start() >= last:
        runs = split_runs(_TIME_OR_HOLIDAY.findall(text, last))
        owned = [runs[i] if i < len(runs) else [] for i in range(len(dates))]
    else:
        ends = [d.start() for d in dates[1:]] + [len(text)]
        owned = [[t[0] for t in times if d.end() <= t.start() < end] for d, end in zip(dates, ends)]
    return [d[0] for d in dates], [o[:4] for o in owned]


def place_times(owned: list[list[str]]) -> list[list[str | None]]:
    """Four punches per date: fewer times fill those nearest to the form's usual ones, in their order."""
    full = [[minutes(t) for t in o] for o in owned if len(o) == 4]
    usual = [sorted(punch)[(len(full) - 1) // 2] for punch in zip(*full)]
    placed = []
    for times in owned:
        slots = range(len(times))
        if usual and len(times) < 4:
            slots = min(combinations(range(4), len(times)), key=lambda at: sum(
                abs(minutes(t) - usual[i]) for t, i in zip(times, at)))
        punches: list[str | None] = [None] * 4
        for time, slot in zip(times, slots):
            punches[slot] = time
        placed.append(punches)
    return placed


def _realign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for request_id, source, text in zip(*(batch[c].to_pylist() for c in ("request_id", "source", "text"))):
            dates, owned = owned_times(text)
            rows += [(request_id, source, i, date, *punches)
                     for i, (date, punches) in enumerate(zip(dates, place_times(owned)), 1)]
        kinds = (pa.int64(), pa.string(), pa.int64(), *[pa.string()] * 5)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
            ["request_id", "source", "row_no", "date_raw", *PUNCH_TEXTS])


def realign_punches(texts: DataFrame) -> DataFrame:
    """A row per date of each text (``request_id``, ``source``, ``text``) with its own punches, null where missed.

    Texts with four times per date are paired by position, as ``ocr.pair_punches`` does.
    """
    session.ship_package(texts.sparkSession)
    tokens = ocr.with_tokens(texts)
    even = F.size("times") == ocr.PUNCHES_PER_DATE * F.size("dates")
    paired = ocr.pair_punches(tokens.filter(even), ["request_id", "source"]).drop("aligned")
    uneven = tokens.filter(~even).select("request_id", "source", "text").mapInArrow(_realign, ROWS)
    return paired.unionByName(uneven)
