"""Angles between users' short vectors are close to those between their whole circles."""

from __future__ import annotations

import numpy as np

from amity.operators.vectors import _sums, neighbourhood_vectors
from amity.plans.friend_graph import FriendGraph


def test_cosines_are_close_to_those_of_whole_circles(spark, sf0001):
    g = FriendGraph.from_dir(spark, sf0001)
    found = {r.user_id: r.vector for r in neighbourhood_vectors(g.users, g.neighbors).collect()}
    edges = np.array([tuple(e) for e in g.edges.collect()])
    assert found.keys() == {r.user_id for r in g.users.collect()}
    ids = np.unique(edges)
    assert {u for u, v in found.items() if v is not None} == set(ids.tolist())

    friends = np.zeros((len(ids), len(ids)))
    a, b = np.searchsorted(ids, edges).T
    friends[a, b] = friends[b, a] = 1
    friends /= friends.sum(1, keepdims=True)
    cosines = lambda m: (m := m / np.linalg.norm(m, axis=1, keepdims=True)) @ m.T
    off = np.abs(cosines((friends + friends @ friends) / 2) - cosines(np.array([found[u] for u in ids.tolist()])))
    assert np.mean(off[np.triu_indices(len(ids), 1)] <= 0.15) >= 0.95
    assert np.mean(off[a, b] <= 0.15) >= 0.95


def test_busy_users_and_people_without_friends(spark):
    # One account is everybody's friend; the others are friends in pairs.
    edges = [(1, i) for i in range(2, 3002)] + [(i, i + 1) for i in range(2, 3002, 2)]
    nbrs = spark.createDataFrame(edges + [e[::-1] for e in edges], "user_id long, neighbor_id long")
    nodes = spark.range(1, 3003).withColumnRenamed("id", "user_id")
    found = {r.user_id: r.vector for r in neighbourhood_vectors(nodes, nbrs).collect()}
    assert len(found) == 3002 and found[3002] is None and {len(v) for v in found.values() if v} == {256}
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    assert cosine(found[2], found[3]) > 0.6 and cosine(found[1], found[2]) < 0.9


def test_short_lists_of_friends_travel_short(spark):
    # A ring: everybody has two friends, so no circle has more than five members.
    ring = spark.range(1000).selectExpr("id as user_id", "explode(array((id + 1) % 1000, (id + 999) % 1000)) as neighbor_id")
    busy = spark.createDataFrame([], "user_id long, _parts long")
    rows = ring.selectExpr("*", "1L as n", "cast(256 + neighbor_id % 256 as smallint) as own", "0D as size",
                           "cast(array() as array<smallint>) as entries")
    sums = _sums(rows, busy).collect()
    assert len(sums) == 1000 and all(r.n == 2 and len(r.entries) == 2 for r in sums)


def test_pairs_of_friends_without_others_have_one_direction(spark):
    nbrs = spark.range(4000).selectExpr("id as user_id", "id ^ 1 as neighbor_id")
    found = {r.user_id: np.array(r.vector) for r in neighbourhood_vectors(nbrs, nbrs).collect()}
    assert all(found[i].any() and (found[i] == found[i + 1]).all() for i in range(0, 4000, 2))
