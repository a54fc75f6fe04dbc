"""People who asked to be forgotten leave every table; the lines are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from amity.operators.erasure import erase_people
from amity.session import fresh_path
from amity.sources.friend_lines import read_friend_lists

LINES = "source_file string, byte_offset bigint, line string, landed_at timestamp"
LOOKUPS = "lookup_id string, person_a string, person_b string"


def test_erased_people_leave_all_tables(spark):
    at = datetime(2026, 1, 5)
    table = lambda *lines: spark.createDataFrame([("a", i, t, at) for i, t in enumerate(lines)], LINES)
    friends = table("1\t7, 2,,007 ,3", "7\t1,2", "2\t1,77", "3\t7", "4", "5\t7,x", "junk\t2", "", " 7 \r\t", "6\t1\t7", "8\t,7,\r")
    friends = friends.union(friends.limit(3))  # deliveries that came twice
    profiles = table("7,Ann", " 7", "1,Bo,7", "", ",7")
    lookups = spark.createDataFrame([("a", "1", " 7"), ("b", "7", None), ("c", "1", "77"), ("d", None, None), ("c", "1", "77")], LOOKUPS)
    erased = spark.createDataFrame([(7,), (7,), (999,)], "user_id bigint")
    out = fresh_path(spark, "erased-test")
    found = erase_people({"friends": friends}, {"profiles": profiles}, {"lookups": lookups}, erased, out)
    assert {(r.table_name, r.byte_offset): r.new_line for r in found.collect()} == {
        ("friends", 0): "1\t 2,,3", ("friends", 1): None, ("friends", 3): "3\t", ("friends", 5): None, ("friends", 8): None,
        ("friends", 9): None, ("friends", 10): "8\t,\r", ("profiles", 0): None, ("profiles", 1): None}

    again = spark.read.parquet(f"{out}/friends.parquet")
    assert again.columns == friends.columns and again.count() == 7 + 2
    expected = {r.user_id: [f for f in r.friends if f != 7] for r in read_friend_lists(friends).collect() if r.user_id != 7}
    assert {r.user_id: r.friends for r in read_friend_lists(again).collect()} == expected
    assert sorted(r.line for r in spark.read.parquet(f"{out}/profiles.parquet").collect()) == ["", ",7", "1,Bo,7"]
    assert sorted(r.lookup_id for r in spark.read.parquet(f"{out}/lookups.parquet").collect()) == ["c", "c", "d"]
