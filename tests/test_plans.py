"""Physical-plan checks: no Python UDFs, no cartesian products, top-k and pushed filters."""

from __future__ import annotations

import pytest

from amity.operators import mutual as mutual_ops
from amity.plans import reports
from amity.plans.friend_graph import FRIEND_LINES, FriendGraph, read_table
from amity.sources.friend_lines import friend_sets


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["mutual_friends", "top_mutual_pairs", "average_friend_age",
                                  "pair_lookup_answers", "common_friends_any_pair", "triangles_per_user",
                                  "friend_recommendations", "reciprocal_friend_pairs", "user_degrees"])
def test_no_python_udf_and_no_cartesian_product(spark, sf0001, name):
    plan = plan_text(getattr(reports, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_top_pairs_use_a_bounded_top_k(spark, sf0001):
    saved = FriendGraph.from_dir(spark, sf0001).mutual
    assert "TakeOrderedAndProject" in plan_text(mutual_ops.top_mutual_pairs(saved))


def test_shared_friends_are_found_by_equal_keys(spark, sf0001):
    g = FriendGraph.from_dir(spark, sf0001)
    plan = plan_text(mutual_ops.mutual_friends(g.darcs, g.sizes, g.edges))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_pair_filter_reaches_the_saved_table_scan(spark, tmp_path, sf0001):
    path = str(tmp_path / "mutual")
    reports.mutual_friends(spark, sf0001).write.parquet(path)
    saved = spark.read.parquet(path)
    plan = plan_text(mutual_ops.lookup_pair(saved, 7, 3))
    assert "PushedFilters: [IsNotNull(user_a), IsNotNull(user_b), EqualTo(user_a,3), EqualTo(user_b,7)]" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = plan_text(friend_sets(read_table(spark, sf0001, FRIEND_LINES)))
    assert "landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
