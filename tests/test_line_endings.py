"""Lines that end in line breaks or several carriage returns, written by hand."""

from __future__ import annotations

from datetime import datetime

from amity.sources.friend_lines import parse_friend_lines
from amity.sources.profile_lines import parse_profile_lines


def _reasons(spark, parse, lines: list[str]) -> list:
    rows = spark.createDataFrame([("a", i, line, datetime(2026, 1, 1)) for i, line in enumerate(lines)],
                                 "source_file string, byte_offset bigint, line string, landed_at timestamp")
    return [r["reason"] for r in parse(rows).orderBy("byte_offset").collect()]


def test_only_spaces_and_carriage_returns_are_trimmed_from_friend_lists(spark):
    assert _reasons(spark, parse_friend_lines, ["1\t2,3\r\r", "1\t2,3\n", "1\t2,3,\n", "1\t2,\r\r", "1\n\t2", "1\t\n"]) == [
        None, "bad_friend_id", "bad_friend_id", None, "bad_user_id", "bad_friend_id"]


def test_only_one_carriage_return_ends_a_profile_line(spark):
    ten = "7,Ana,Lund,1 Oak St,Rome,NY,13440,US,ana,1/2/1990"
    # What is left after the last comma is an eleventh field, unless it is empty.
    assert _reasons(spark, parse_profile_lines, [ten + ",\r", ten + ",\r\r", ten + ",\n", ten + "\r\r", ten + ",,"]) == [
        None, "field_count", "field_count", None, None]
