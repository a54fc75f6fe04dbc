"""Friendships that alone hold a group together.

Every friendship gets a random label, and every user the combined (XOR) label
of their friendships. Added up over a branch of a spanning tree, friendships
inside the branch cancel out: what is left are the labels of those that leave
it. If that is just the friendship to the branch's parent, it is a bridge.
Another set of friendships with the same combined label has a chance of 2**-64.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import neighbors
from amity.operators.iterative import connected_components
from amity.session import fresh_path, written


def spanning_forest(groups: DataFrame, nbrs: DataFrame) -> tuple[DataFrame, int]:
    """A shortest-path tree of every group, from its least id: user_id and parent_id, and the number of levels.

    ``groups`` has user_id and component_id. Friends of one level are on the
    levels next to it, so a round looks at two levels, not at all users so far.
    """
    spark, path = groups.sparkSession, fresh_path(groups.sparkSession, "tree-levels")
    level = groups.where("user_id = component_id").select("user_id", F.lit(None).cast("bigint").alias("parent_id"))
    before, depth = level.limit(0), 0
    while True:
        level.write.parquet(f"{path}/level={depth}")
        level = spark.read.schema("user_id bigint, parent_id bigint").parquet(f"{path}/level={depth}")
        if level.isEmpty():
            return spark.read.schema("user_id bigint, parent_id bigint").parquet(path), depth
        reached = (level.select("user_id").join(nbrs, "user_id").groupBy(F.col("neighbor_id").alias("user_id"))
                   .agg(F.min(F.col("user_id")).alias("parent_id")))
        known = level.select("user_id").union(before.select("user_id"))
        before, level, depth = level, reached.join(known, "user_id", "left_anti"), depth + 1


def branch_sums(tree: DataFrame, values: DataFrame, levels: int) -> DataFrame:
    """For every user, ``label`` combined by XOR and ``size`` added up over the branch below, itself included.

    Each round doubles the distance from which values have come, so a tree of
    a thousand levels takes ten rounds.
    """
    sums = written(tree.select("user_id", F.col("parent_id").alias("above")).join(values, "user_id"), "branch-sums")
    for _ in range(max(levels - 1, 0).bit_length()):
        given = written(sums.where("above is not null").groupBy(F.col("above").alias("user_id")).agg(
            F.bit_xor("label").alias("more_label"), F.sum("size").alias("more_size")), "given-sums")
        onward = sums.where("above is not null").select(F.col("user_id").alias("above"), F.col("above").alias("further"))
        sums = written(sums.join(given, "user_id", "left").join(onward, "above", "left").select(
            "user_id", F.col("further").alias("above"),
            F.col("label").bitwiseXOR(F.coalesce("more_label", F.lit(0))).alias("label"),
            (F.col("size") + F.coalesce("more_size", F.lit(0))).alias("size")), "branch-sums")
    return sums.select("user_id", "label", "size")


def bridges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges without which two users lose every path: user_a < user_b, group_size and split_off.

    ``group_size`` counts the users whom paths join to the two, ``split_off``
    those in the smaller part without the bridge.
    """
    edges = written(edges.select("user_a", "user_b"), "edges")
    nbrs = written(neighbors(edges), "neighbours")
    groups = written(connected_components(nodes, nbrs), "groups")
    tree, levels = spanning_forest(groups, nbrs)
    name = F.xxhash64(F.least("user_id", "neighbor_id"), F.greatest("user_id", "neighbor_id"))
    values = nbrs.groupBy("user_id").agg(F.bit_xor(name).alias("label")).select("user_id", "label", F.lit(1).cast("bigint").alias("size"))
    ends = [F.least("user_id", "parent_id"), F.greatest("user_id", "parent_id")]
    alone = (branch_sums(tree, values, levels).join(tree.where("parent_id is not null"), "user_id")
             .where(F.col("label") == F.xxhash64(*ends)))
    return alone.join(groups.select("user_id", F.col("size").alias("group_size")), "user_id").select(
        ends[0].alias("user_a"), ends[1].alias("user_b"), "group_size",
        F.least("size", F.col("group_size") - F.col("size")).alias("split_off"))
