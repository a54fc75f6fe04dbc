"""How soon one user could meet others through friends who introduce friends, along friendships that begin and end."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import written

#: Days from meeting someone to introducing them to a friend.
DAYS = 7


def _offers(met: DataFrame, friendships: DataFrame, days: int) -> DataFrame:
    """The first day on which each met user can introduce each friend: user_id, day, introduced_by, friends_until.

    Nothing is offered when the friendship has ended by then.
    """
    ready = F.greatest(F.date_add("met_on", days), F.col("friends_from"))
    known = met.select(F.col("user_id").alias("introduced_by"), "met_on")
    return (friendships.join(known, "introduced_by").withColumn("day", ready)
            .where(F.col("friends_until").isNull() | (F.col("day") < F.col("friends_until")))
            .select("user_id", "day", "introduced_by", "friends_until"))


def earliest_introductions(history: DataFrame, source: int, start: date, days: int = DAYS) -> DataFrame:
    """Everyone whom ``source`` can meet from ``start`` on: user_id, met_on and introduced_by.

    ``history`` has user_a, user_b, friends_from and friends_until (null: for
    good), with a row for each period. Every round only users with a new
    earliest day pass it on; it ends when no day moves. ``introduced_by`` is the
    least id that can make the introduction on that day, null for the source.
    """
    period = ["friends_from", "friends_until"]
    friendships = written(
        history.select(F.col("user_a").alias("introduced_by"), F.col("user_b").alias("user_id"), *period).union(
            history.select(F.col("user_b").alias("introduced_by"), F.col("user_a").alias("user_id"), *period)), "friendships")
    spark = history.sparkSession
    met = written(spark.createDataFrame([(source, start)], "user_id bigint, met_on date"), "met")
    moved = met
    while not moved.isEmpty():
        offered = _offers(moved, friendships, days).groupBy("user_id").agg(F.min("day").alias("day"))
        known = written(met.join(offered, "user_id", "full").select(
            "user_id", F.least("met_on", "day").alias("met_on"),
            (F.col("met_on").isNull() | (F.col("day") < F.col("met_on"))).alias("moved")), "met")
        met, moved = known.select("user_id", "met_on"), known.where("moved").select("user_id", "met_on")
    by = (_offers(met, friendships, days).join(met, "user_id").where(F.col("day") == F.col("met_on"))
          .groupBy("user_id").agg(F.min("introduced_by").alias("introduced_by")))
    return met.join(by, "user_id", "left").select("user_id", "met_on", "introduced_by")
