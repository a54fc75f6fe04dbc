"""Successive exports of friend lists, on small lists made up for the tests."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime
from amity.streaming import ingest
from amity.streaming.common import folder_stream

SCHEMA = "source_file string, byte_offset bigint, line string, export_date date, landed_at timestamp"


def _export(spark, day, lines, name="a"):
    rows = [(f"{day}-{name}.txt", i, line, date(2026, 1, day), datetime(2026, 1, day)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1)


def test_newer_exports_replace_lists_and_late_older_ones_change_nothing(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="out-")

    def land(rows):
        rows.write.mode("append").parquet(landing)
        stream = folder_stream(spark, os.path.join(landing, "*.parquet"), rows.schema, max_files_per_trigger=1)
        ingest.maintain_mutual_friends_of_exports(stream, out)
        return sorted(map(tuple, ingest.mutual_friends_table(out, spark).select(
            "user_a", "user_b", "mutual_friends").collect()))

    first = _export(spark, 5, ["1\t2,3,9", "2\t1,3,9", "3\t1,2"])
    assert land(first) == [(1, 2, [3, 9]), (1, 3, [2]), (2, 3, [1])]
    assert land(_export(spark, 12, ["1\t2,9", "3\t"])) == [(1, 2, [9])]
    assert land(_export(spark, 8, ["1\t2,3", "3\t1,2"])) == [(1, 2, [9])]
    assert land(first) == [(1, 2, [9])]
    assert land(_export(spark, 19, ["2\t"])) == []
