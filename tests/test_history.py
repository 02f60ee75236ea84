"""Record history: late versions take their place, repeats vanish and return, batches may come in any order."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from compare import data_dir

from jornada.operators import history, records
from jornada.plans import maintenance
from jornada.sources import tables

T0 = dt.datetime(2025, 1, 10)
DAY = dt.timedelta(days=1)


def version(day, clock_out, note=None, row_no=1):
    return ("f", row_no, 7, "06/01/2025", "08:00", None, None, clock_out, note, T0 + day * DAY)


def merged(spark, target, batches):
    for name, batch in batches:
        df = spark.createDataFrame(batch, tables.PUNCH_RECORDS_SCHEMA)
        maintenance.merge_batch(spark, target, df, name, 4, history.with_validity)
    rows = history.changed_versions(maintenance.read_target(spark, target)).collect()
    return sorted((r.row_no, (r.valid_from - T0).days, r.valid_to and (r.valid_to - T0).days, r.clock_out) for r in rows)


def test_a_repeat_returns_when_another_version_comes_between(spark, scratch):
    target = os.path.join(scratch, "t")
    first = ("a", [version(0, "17:00"), version(0, "17:00"), version(4, "17:00"), version(6, "18:00")])
    assert merged(spark, target, [first]) == [(1, 0, 6, "17:00"), (1, 6, None, "18:00")]
    late = ("b", [version(2, "12:00"), version(3, None, row_no=2)])
    want = [(1, 0, 2, "17:00"), (1, 2, 4, "12:00"), (1, 4, 6, "17:00"), (1, 6, None, "18:00"), (2, 3, None, None)]
    assert merged(spark, target, [late]) == want
    assert merged(spark, target, [late, ("the same rows under another name", late[1])]) == want


def test_order_of_batches_does_not_matter(spark, scratch):
    batches = [("a", [version(0, "17:00"), version(3, "17:00", "")]), ("b", [version(1, None)]), ("c", [version(2, None)])]
    found = [merged(spark, os.path.join(scratch, str(i)), order) for i, order in enumerate(itertools.permutations(batches))]
    assert found == [[(1, 0, 1, "17:00"), (1, 1, 3, None), (1, 3, None, "17:00")]] * 6


def test_records_as_of_a_moment_are_those_loaded_until_then(spark):
    loaded = tables.punch_records(spark, data_dir("odd"))
    past = history.changed_versions(history.with_validity(loaded)).cache()
    times = sorted(r[0] for r in loaded.select("loaded_at").distinct().collect())
    for moment in (times[0] - DAY, times[0], times[len(times) // 2], times[-1]):
        want = records.current_rows(loaded.filter(loaded.loaded_at <= moment)).drop("loaded_at")
        got = history.as_of(past, moment).select(*want.columns)
        assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
