"""A salted join returns exactly the rows of the plain join, hot key included."""

from __future__ import annotations

import pytest

from amity.operators.skew import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(spark, how):
    # key 1 holds a third of the rows; key 9 has no partner; key 4 repeats rows
    big = spark.createDataFrame(
        [(i, 1) for i in range(300)] + [(i, i % 50 + 2) for i in range(600)] + [(7, 4), (7, 4), (8, 9)],
        "user_id long, friend_id long")
    small = spark.createDataFrame([(k, k * 10) for k in range(1, 52)], "friend_id long, age long")
    assert [tuple(r) for r in hot_keys(big, ["friend_id"], 0.1).collect()] == [(1, 4)]
    got = sorted(map(tuple, salted_join(big, small, ["friend_id"], how, share=0.1)
                     .select("user_id", "friend_id", "age").collect()))
    want = sorted(map(tuple, big.join(small, ["friend_id"], how)
                      .select("user_id", "friend_id", "age").collect()))
    assert got == want
