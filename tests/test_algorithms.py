"""Graph algorithms against brute force in plain Python on small random graphs with a hub."""

from __future__ import annotations

import collections
import datetime
import itertools
import random

import pytest
from pyspark.sql import functions as F

from amity.operators import approx, graph, learning, structure
from amity.plans.friend_graph import FriendGraph

SCHEMA = "source_file string, byte_offset bigint, line string, landed_at timestamp"


def random_lists(seed, n=60, p=0.08, hub=True):
    rng = random.Random(seed)
    lists = collections.defaultdict(set)
    for a, b in itertools.combinations(range(2, n), 2):
        if rng.random() < p:
            lists[a].add(b)
            if rng.random() < 0.9:  # some friendships are listed by one side only
                lists[b].add(a)
    if hub:
        for u in range(2, n):
            if rng.random() < 0.7:
                lists[1].add(u)
                lists[u].add(1)
    for u in range(2, n):
        lists.setdefault(u, set())
        if rng.random() < 0.05:
            lists[u].add(u)  # self-entry
    return lists


def to_graph(spark, lists):
    rows = [("friends/export=2026-11-04/part-000-00000.txt", i, f"{u}\t" + ",".join(map(str, sorted(fs))),
             datetime.datetime(2026, 11, 4)) for i, (u, fs) in enumerate(sorted(lists.items()))]
    return FriendGraph(spark.createDataFrame(rows, SCHEMA))


def adjacency(lists):
    adj = collections.defaultdict(set)
    for u, fs in lists.items():
        for v in fs:
            if v != u and u in lists.get(v, ()):
                adj[u].add(v)
    return adj


def bfs(adj, s):
    d = {s: 0}
    q = collections.deque([s])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in d:
                d[v] = d[u] + 1
                q.append(v)
    return d


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    lists = random_lists(request.param)
    return lists, adjacency(lists), to_graph(spark, lists)


def test_triangles_and_clustering(case):
    lists, adj, g = case
    tri = collections.Counter()
    total = 0
    for a, b, c in itertools.combinations(sorted(lists), 3):
        if b in adj[a] and c in adj[a] and c in adj[b]:
            total += 1
            tri.update([a, b, c])
    et = structure.triangles(g.oriented)
    assert structure.triangle_count(et).first()[0] == total
    assert dict(map(tuple, structure.triangles_per_user(et).collect())) == dict(tri)
    est = approx.triangle_estimate(g.edges, keep=1.0).first()[0]
    assert est == total


def test_two_hop_reach_within_ten_percent(case):
    lists, adj, g = case
    got = dict(map(tuple, approx.two_hop_reach(g.users, g.edges).collect()))
    for u in lists:
        reach = set(adj[u]).union(*[adj[c] for c in adj[u]]) - {u} if adj[u] else set()
        assert abs(got[u] - len(reach)) <= 0.1 * len(reach)


def test_similar_lists_find_near_copies(spark):
    rng = random.Random(3)
    lists = {}
    base = [set(rng.sample(range(1000, 3000), 30)) for _ in range(20)]
    uid = 10
    for b in base:
        for _ in range(3):  # near copies of each base list
            s = set(b)
            for x in rng.sample(sorted(s), 3):
                s.discard(x)
            s.update(rng.sample(range(3000, 9000), 3))
            lists[uid] = s
            uid += 1
    for _ in range(40):  # unrelated lists
        lists[uid] = set(rng.sample(range(1000, 9000), 25))
        uid += 1
    g = to_graph(spark, lists)
    got = {(r.user_a, r.user_b): r.jaccard for r in approx.similar_friend_lists(g.darcs, g.sizes).collect()}
    want = {}
    for a, b in itertools.combinations(sorted(lists), 2):
        j = len(lists[a] & lists[b]) / len(lists[a] | lists[b])
        if j >= 0.6:
            want[(a, b)] = j
    assert want and sum(p in got for p in want) >= 0.9 * len(want)
    for (a, b), j in got.items():
        exact = len(lists[a] & lists[b]) / len(lists[a] | lists[b])
        assert j >= 0.5 and abs(j - exact) < 1e-12


def test_link_model_tells_one_sided_pairs_inside_circles_from_others(spark):
    # Circles of 12 users who list each other, but for one pair in each; and entries to other circles, never returned.
    lists = {c * 100 + i: {c * 100 + j for j in range(12) if j != i} for c in range(1, 9) for i in range(12)}
    inside = {(c * 100, c * 100 + 1) for c in range(1, 9)}
    for a, b in inside:
        lists[b].discard(a)
    rng = random.Random(4)
    for user in lists:
        lists[user].add(rng.choice([v for v in lists if v // 100 != user // 100 and user not in lists[v]]))
    g = to_graph(spark, lists)
    people = spark.createDataFrame([(u, "Here", 30) for u in lists], "user_id long, city string, age int")
    got = {(r.user_a, r.user_b): r for r in learning.friendship_link_prediction(
        g.edges, g.darcs, g.degrees, people, people).collect()}
    one_sided = {(min(u, v), max(u, v)): u for u in lists for v in lists[u] if u not in lists[v]}
    assert {p: r.listed_by for p, r in got.items()} == one_sided
    assert all(got[p].common_friends == 10 for p in inside)
    assert min(got[p].score for p in inside) > max(r.score for p, r in got.items() if p not in inside)


def modularity_of(adj, community):
    ends = sum(map(len, adj.values()))
    inside = sum(community[u] == community[v] for u in adj for v in adj[u])
    totals = collections.Counter()
    for u in adj:
        totals[community[u]] += len(adj[u])
    return inside / ends - sum((n / ends) ** 2 for n in totals.values())


def test_birth_years_are_predicted_from_saved_features(spark):
    """Fitting and predicting read the features of a user's friends instead of deriving them each time."""
    g = to_graph(spark, random_lists(3, n=40))
    ages = g.users.select("user_id", (1950 + F.col("user_id") % 40).cast("int").alias("birth_year"))
    found = learning.birth_year_imputation(g.users, g.darcs, g.edges, ages)
    assert any("/year-features-" in file for file in found.inputFiles())
    assert {r.user_id for r in found.collect()} == {u for u in range(1, 40) if u % 10 == 3}


def test_saved_lists_are_joined_without_shuffling_them(spark):
    links = spark.range(2, 2502).select(F.lit(1).cast("long").alias("node"), F.col("id").alias("other"), (F.col("id") % 2).alias("weight"))
    links = links.union(links.select("other", "node", "weight"))
    lists = graph.lists_by(links, "node", "other", "weight")
    again = lists.select("node", F.explode("other").alias("other"), "weight")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, links.collect()))
    assert lists.where("node = 1").count() > 2  # a long list is several rows
    state = spark.range(10).withColumnRenamed("id", "node").hint("merge")
    plan = lists.join(state, "node")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
