"""Answers to logged pair lookups and lookup-volume reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.time import utc_date
from amity.operators.details import details_for_pairs
from amity.operators.graph import shared_members


def pair_lookup_answers(lookups: DataFrame, mutual: DataFrame) -> DataFrame:
    """Every distinct lookup with the pair's shared friends, null when invalid or absent."""
    return (lookups.select("lookup_id", "user_a", "user_b")
            .join(mutual, ["user_a", "user_b"], "left")
            .select("lookup_id", "user_a", "user_b", "mutual_friends"))


def details_for_lookups(lookups: DataFrame, mutual: DataFrame, profiles: DataFrame) -> DataFrame:
    """Names and cities of shared friends for every valid lookup whose pair has any."""
    valid = lookups.where("valid")
    return details_for_pairs(valid, mutual, profiles, ["lookup_id"]).select(
        "lookup_id", "user_a", "user_b", "details")


def common_friends_any_pair(lookups: DataFrame, darcs: DataFrame, sizes: DataFrame) -> DataFrame:
    """For each valid lookup of two different users: whether they list each other, and the
    ids both lists contain (possibly none), whether or not they are friends.

    Intersections walk the shorter list and probe the longer one, so a lookup
    involving a hub costs the other user's list length.
    """
    req = lookups.where(F.col("valid") & (F.col("user_a") != F.col("user_b"))).select(
        "lookup_id", "user_a", "user_b")
    shared = (shared_members(req, darcs, sizes, member="m")
              .groupBy("lookup_id").agg(F.array_sort(F.collect_list("m")).alias("_common")))
    fwd = darcs.select(F.col("user_id").alias("user_a"), F.col("friend_id").alias("user_b"),
                       F.lit(True).alias("_ab"))
    back = darcs.select(F.col("friend_id").alias("user_a"), F.col("user_id").alias("user_b"),
                        F.lit(True).alias("_ba"))
    return (req.join(fwd, ["user_a", "user_b"], "left")
            .join(back, ["user_a", "user_b"], "left")
            .join(shared, "lookup_id", "left")
            .select("lookup_id", "user_a", "user_b",
                    (F.coalesce("_ab", F.lit(False)) & F.coalesce("_ba", F.lit(False))).alias("are_friends"),
                    F.coalesce("_common", F.array().cast("array<bigint>")).alias("common_friends")))


def lookups_by_analyst_day(lookups: DataFrame) -> DataFrame:
    """Per analyst (null is its own group) and UTC day: lookups, valid ones, distinct valid pairs."""
    pair = F.when(F.col("valid"), F.struct("user_a", "user_b"))
    return (lookups.groupBy("requested_by", utc_date("requested_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("lookups"),
                 F.count_if("valid").alias("valid_lookups"),
                 F.count_distinct(pair).alias("distinct_pairs")))


def lookup_latency(distinct: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per analyst, how long lookups take to reach the log, in seconds, and the share over an hour late.

    A percentile is the smallest delay that at least that percentage of the
    analyst's lookups do not exceed. It is found in two steps, the second that
    holds it and then the microsecond, so that no task sorts all lookups of a
    busy analyst. Lookups without one of the two times count, but have no delay.
    """
    by = "requested_by"
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    counts = distinct.select(by, delay.alias("micros")).groupBy(by, "micros").agg(F.count(F.lit(1)).alias("n"))
    late = F.coalesce(F.sum(F.when(F.col("micros") > 3_600_000_000, F.col("n"))), F.lit(0))
    totals = counts.groupBy(by).agg(
        F.sum("n").alias("lookups"), F.min("micros").alias("min"), F.max("micros").alias("max"),
        late.alias("late_lookups"))

    known = counts.where(F.col("micros").isNotNull()).withColumn("second", F.floor(F.col("micros") / 1_000_000))
    so_far = Window.partitionBy(by).orderBy("second").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = known.groupBy(by, "second").agg(F.sum("n").alias("n")).select(
        by, "second", "n", F.sum("n").over(so_far).alias("upto"),
        F.sum("n").over(Window.partitionBy(by)).alias("all"))
    wanted = F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.expr(f"(`all` * {p} + 99) div 100").alias("place"))
                                 for p in percents])).alias("w")
    holding = (seconds.select(F.col(by).alias("_by"), F.col("second").alias("_second"),
                              (F.col("upto") - F.col("n")).alias("before"), "upto", wanted)
               .where((F.col("w.place") > F.col("before")) & (F.col("w.place") <= F.col("upto"))))
    within = (Window.partitionBy(by, "w.percent").orderBy("micros")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reached = (known.join(holding, F.col(by).eqNullSafe(F.col("_by")) & (F.col("second") == F.col("_second")))
               .select(by, "micros", "w", (F.col("before") + F.sum("n").over(within)).alias("upto"))
               .where(F.col("upto") >= F.col("w.place")))
    found = reached.groupBy(F.col(by).alias("_by")).agg(*[
        F.min(F.when(F.col("w.percent") == p, F.col("micros"))).alias(f"p{p}") for p in percents])

    names = ["min", *[f"p{p}" for p in percents], "max"]
    return totals.join(found, F.col(by).eqNullSafe(F.col("_by")), "left").select(
        by, "lookups", *[(F.col(c) / 1_000_000).alias(f"{c}_seconds") for c in names],
        "late_lookups", (F.col("late_lookups") / F.col("lookups")).alias("late_share"))
