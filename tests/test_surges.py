"""Surges of lookups: late rows, restarts and the passing of time."""

from __future__ import annotations

import datetime
import os
import tempfile

from amity.operators.surges import lookup_surges
from amity.streaming.common import folder_stream
from amity.streaming.lookups import current_surges, watch_surges

SCHEMA = "lookup_id bigint, requested_at timestamp, requested_by string"
START = datetime.datetime(2026, 11, 3, 9)


def _rows(hours, who="analyst_01", first_id=0):
    """Made-up lookups, so many hours after the start."""
    return [(first_id + i, START + datetime.timedelta(hours=h), who) for i, h in enumerate(hours)]


def _hours(surges):
    since = lambda t: None if t is None else (t - START).total_seconds() / 3600
    return sorted((r.requested_by, since(r.surge_start), since(r.surge_end), r.peak) for r in surges.collect())


def test_a_surge_begins_with_the_fifth_lookup_and_ends_as_lookups_age(spark):
    rows = spark.createDataFrame(_rows([0, 1, 2, 3, 4, 5]), SCHEMA)
    assert _hours(lookup_surges(rows)) == [("analyst_01", 4, 25, 6)]


def test_a_surge_can_begin_when_old_lookups_leave_the_comparison(spark):
    # 18 earlier lookups hold five recent ones back (35 > 36 is false) until one of them is eight days old
    rows = spark.createDataFrame(_rows([0] + [1] * 17 + [180, 181, 182, 183, 184]), SCHEMA)
    assert (("analyst_01", 192, 204, 5)) in _hours(lookup_surges(rows))


def test_late_lookups_and_restarts_end_with_the_batch_result(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")
    surge, before = _rows([200, 201, 202, 203, 204, 205]), _rows([190 - 7 * i for i in range(22)] * 2, first_id=100)
    other = _rows([3, 3, 3, 3, 3], "analyst_02", 500)

    def land(name, rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))
        watch_surges(folder_stream(spark, f"{landing}/*", spark.createDataFrame([], SCHEMA).schema), out)

    land("a", surge)
    assert _hours(current_surges(spark, out)) == [("analyst_01", 204, 225, 6)]
    at = START + datetime.timedelta(hours=210)
    assert _hours(current_surges(spark, out, at)) == [("analyst_01", 204, None, 6)]
    assert _hours(current_surges(spark, out, START)) == []
    land("b", before + surge + other)  # earlier lookups arrive late and undo the surge; the first ones come again
    everything = spark.createDataFrame(surge + before + other, SCHEMA)
    found = _hours(current_surges(spark, out))
    assert found == _hours(lookup_surges(everything))
    assert ("analyst_01", 204, 225, 6) not in found and ("analyst_02", 3, 27, 5) in found
