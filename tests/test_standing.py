"""Lists as they stood at a moment, on small lists made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from amity.operators import standing
from amity.sources.lookups import parse_lookups

SCHEMA = "source_file string, byte_offset bigint, line string, export_date date, landed_at timestamp"


def _file(spark, name: str, day: int, landed: datetime, lines: list[str]):
    return spark.createDataFrame([(name, i, line, date(2026, 1, day), landed) for i, line in enumerate(lines)], SCHEMA)


def test_late_files_count_what_they_change_on_arrival(spark):
    lines = _file(spark, "a", 5, datetime(2026, 1, 5), ["1\t2,3,4", "2\t1,3,4", "3\t1,2", "4\t1"])
    for name, day, landed, rows in [
            ("b", 12, datetime(2026, 1, 13, 23, 59), ["1\t2,3"]),  # just in time: lowers (1, 2) by one
            ("c", 8, datetime(2026, 1, 14), ["1\t2,3,4,5"]),  # late, but a newer list has arrived
            ("d", 12, datetime(2026, 1, 14, 1), ["1\t4", "2\t1,3,4,4", "junk"]),  # more of 1's list of that day
            ("e", 12, datetime(2026, 1, 20), ["3\t"]),  # ends two friendships
            ("f", 1, datetime(2026, 1, 21), [""])]:  # nothing valid
        lines = lines.unionByName(_file(spark, name, day, landed, rows))
    found = {r["source_file"]: tuple(r)[3:] for r in standing.late_file_impact(lines.unionByName(lines)).collect()}
    # By then (1, 2) share 3, and 4 again after d; (1, 3) share 2, (2, 3) share 1.
    assert found == {"c": (0, 0, 0), "d": (1, 0, 1), "e": (0, 2, -2), "f": (0, 0, 0)}
