"""Names and cities of shared friends, for one pair or for a whole table of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.mutual import lookup_pair


def _labels(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.col("user_id").alias("friend_id"), "first_name", "city")


def details_for_pairs(requests: DataFrame, mutual: DataFrame, profiles: DataFrame,
                      key: list[str]) -> DataFrame:
    """For each request row with ordered ``user_a``/``user_b`` (plus its ``key`` columns),
    the pair's shared friends that have a profile, as sorted (friend_id, first_name, city).

    Shared friends without a profile are left out; a request whose pair has no
    mutual-friends row or no profiled shared friend gives no row.
    """
    hit = requests.select(*key, "user_a", "user_b").join(mutual, ["user_a", "user_b"])
    exploded = hit.select(*key, "user_a", "user_b", F.explode("mutual_friends").alias("friend_id"))
    labelled = exploded.join(_labels(profiles), "friend_id")
    group = list(dict.fromkeys([*key, "user_a", "user_b"]))
    return labelled.groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("friend_id", "first_name", "city"))).alias("details"))


def mutual_friend_details(mutual: DataFrame, profiles: DataFrame, a: int, b: int) -> DataFrame:
    """Details of one pair given in either order: zero or one row."""
    pair = lookup_pair(mutual, a, b)
    exploded = pair.select("user_a", "user_b", F.explode("mutual_friends").alias("friend_id"))
    labelled = exploded.join(_labels(profiles), "friend_id")
    return labelled.groupBy("user_a", "user_b").agg(
        F.array_sort(F.collect_list(F.struct("friend_id", "first_name", "city"))).alias("details"))
