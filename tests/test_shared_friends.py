"""Shared friends and recommendations against brute force, with accounts whose lists are long."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from amity.operators import graph, mutual
from amity.session import written
from amity.sources import friend_lines


@pytest.fixture(scope="module")
def lists():
    """Random lists made up here: 1 and 2 list nearly everybody, the others up to ten users."""
    rnd = random.Random(3)
    found = {u: set(rnd.sample(range(1, 61), rnd.randint(1, 10))) for u in range(3, 61)}
    return found | {1: set(range(1, 60)), 2: set(range(1, 61))}


@pytest.fixture(scope="module")
def relations(spark, lists):
    darcs = spark.createDataFrame([(u, v) for u, friends in lists.items() for v in friends], "user_id long, friend_id long")
    return darcs, graph.list_sizes(darcs), graph.reciprocal_pairs(darcs)


@pytest.mark.parametrize("short", [1000, 12, 0])
def test_shared_friends_of_long_and_short_lists(relations, lists, monkeypatch, short):
    monkeypatch.setattr(graph, "SHORT_LIST", short)
    darcs, sizes, edges = relations
    expected = {(a, b): sorted(lists[a] & lists[b]) for a in lists for b in lists[a]
                if a < b and a in lists[b] and lists[a] & lists[b]}
    rows = mutual.mutual_friends(darcs, sizes, edges).collect()
    assert len(rows) == len(expected) and {(r.user_a, r.user_b): r.mutual_friends for r in rows} == expected
    counts = mutual.shared_friend_counts(darcs, sizes, edges).collect()
    assert sorted(map(tuple, counts)) == sorted((*pair, len(found)) for pair, found in expected.items())
    whole, single = graph.shared_lists(edges, darcs, sizes)
    # A short list travels as one row, whatever it shares.
    assert whole.count() == sum(max(len(lists[a]), len(lists[b])) <= short for a, b in expected)
    assert single.count() == sum(len(m) for (a, b), m in expected.items() if max(len(lists[a]), len(lists[b])) > short)


def test_saved_lists_lie_side_by_side(spark):
    lines = spark.range(3000).selectExpr("id * 7919 % 1009 as user_id", "transform(sequence(1, 9), x -> x * id % 50) as friends").repartition(8)
    saved = written(friend_lines.sorted_list_sets(lines), "list-entries")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, friend_lines.list_sets(lines).collect()))
    # At most the lists at the borders of tasks are in two files.
    files = saved.select("user_id", F.input_file_name().alias("file")).distinct()
    assert files.count() - saved.select("user_id").distinct().count() < 8
