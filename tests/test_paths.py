"""Bridges and introductions against brute force on small random graphs."""

from __future__ import annotations

import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from amity.operators import bridges, introductions
from amity.plans import reports


def _group(start: int, edges: set[tuple[int, int]]) -> set[int]:
    found, todo = {start}, [start]
    while todo:
        x = todo.pop()
        for a, b in edges:
            for here, there in ((a, b), (b, a)):
                if here == x and there not in found:
                    found.add(there)
                    todo.append(there)
    return found


def test_bridges_equal_removing_each_edge(spark):
    rnd = random.Random(11)
    edges: set[tuple[int, int]] = {(900 + i, 901 + i) for i in range(21)}  # a chain, deeper than the other groups
    for base, users, n in [(0, 30, 34), (100, 40, 41), (200, 12, 40), (300, 2, 1)]:
        while len([e for e in edges if base <= e[0] < base + users]) < n:
            a, b = sorted(rnd.sample(range(base, base + users), 2))
            edges.add((a, b))
    expected = set()
    for a, b in edges:
        rest = edges - {(a, b)}
        one = _group(a, rest)
        if b not in one:
            other = _group(b, rest)
            expected.add((a, b, len(one) + len(other), min(len(one), len(other))))
    nodes = spark.createDataFrame([(u,) for e in edges for u in e] + [(5000,)], "user_id bigint").distinct()
    found = bridges.bridges(nodes, spark.createDataFrame(sorted(edges), "user_a bigint, user_b bigint"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert bridges.bridges(nodes.limit(0), found.select("user_a", "user_b").limit(0)).count() == 0


def test_bridges_of_the_tables(spark, sf0001):
    for row in reports.friendship_bridges(spark, sf0001).collect():
        assert row["user_a"] < row["user_b"] and 1 <= row["split_off"] <= row["group_size"] / 2


def _expected_introductions(history: list[tuple], source: int, start: date) -> set[tuple]:
    """Day by day: who has been met for a week introduces all friends of that day."""
    met, by, day = {source: start}, {source: None}, start
    while day < start + timedelta(days=400):
        new: dict[int, int] = {}
        for a, b, since, until in history:
            for u, v in ((a, b), (b, a)):
                if v not in met and u in met and met[u] + timedelta(days=7) <= day and since <= day and (until is None or day < until):
                    new[v] = min(u, new.get(v, u))
        met |= dict.fromkeys(new, day)
        by |= new
        day += timedelta(days=1)
    return {(u, met[u], by[u]) for u in met}


def test_introductions_equal_going_day_by_day(spark):
    rnd, first = random.Random(2), date(2026, 1, 5)
    for _ in range(2):
        history = []
        for _ in range(60):
            a, b = sorted(rnd.sample(range(40), 2))
            since = first + timedelta(days=rnd.randrange(60))
            history.append((a, b, since, rnd.choice([None, since + timedelta(days=rnd.randrange(1, 30))])))
        rows = spark.createDataFrame(history, "user_a bigint, user_b bigint, friends_from date, friends_until date")
        source = max(b for _, b, _, _ in history)
        found = introductions.earliest_introductions(rows, source, first)
        assert {tuple(r) for r in found.collect()} == _expected_introductions(history, source, first)


def test_introductions_of_the_tables_lead_back_to_their_source(spark, sf0001):
    rows = {r["user_id"]: r for r in reports.earliest_introductions(spark, sf0001).orderBy(F.col("user_id")).collect()}
    assert rows and [r["user_id"] for r in rows.values() if r["introduced_by"] is None] == [max(rows)]
    for row in rows.values():
        if row["introduced_by"] is not None:
            assert rows[row["introduced_by"]]["met_on"] + timedelta(days=7) <= row["met_on"]
