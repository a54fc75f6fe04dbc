"""Renumbering users from 0 without gaps, for programs that only read small ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.ordering import global_rank


def numbered_ids(users: DataFrame, darcs: DataFrame) -> DataFrame:
    """Every id that owns or stands in a list, with its position among all ids: user_id, node."""
    ids = users.select("user_id").unionByName(darcs.select(F.col("friend_id").alias("user_id"))).distinct()
    return global_rank(ids, [F.asc("user_id")], "rank").select("user_id", (F.col("rank") - 1).alias("node"))


def renumbered_lists(nodes: DataFrame, users: DataFrame, darcs: DataFrame) -> DataFrame:
    """Per id its node and the nodes it lists, ascending: user_id, node, friends.

    ``friends`` is empty for a user whose lines list nobody and null for an id without a valid line.
    """
    friends = nodes.select(F.col("user_id").alias("friend_id"), F.col("node").alias("friend"))
    lists = (darcs.join(friends, "friend_id").groupBy("user_id")
             .agg(F.array_sort(F.collect_list("friend")).alias("friends")))
    owners = users.select("user_id", F.lit(True).alias("owner"))
    nobody = F.when(F.col("owner"), F.array().cast("array<bigint>"))
    return (nodes.join(owners, "user_id", "left").join(lists, "user_id", "left")
            .select("user_id", "node", F.coalesce("friends", nobody).alias("friends")))
