"""Ages and the friend-age ranking.

A user's age is ``as_of_year - birth year``, where the birth year is the third
``/``-separated part of the birth date; month and day are never checked. The
friend-age average divides the sum of *known* friend ages by the number of
*listed* entries, so a friend without a profile or usable date adds 0 to the
sum and 1 to the count.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from amity.functions.ids import parse_int32
from amity.operators.ordering import global_rank, top_k
from amity.operators.skew import salted_join


def ranking_order():
    """avg_friend_age descending, then user_id ascending."""
    return [F.desc("avg_friend_age"), F.asc("user_id")]


RANKING_COLUMNS = ["rank", "user_id", "street", "city", "state", "avg_friend_age"]


def _as_of(as_of_year: int | None) -> int:
    return as_of_year if as_of_year is not None else datetime.date.today().year


def user_ages(profiles: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """(user_id, birth_year, age) for every profile; null when the date has no usable year."""
    parts = F.split("dob", "/", -1)
    year = F.when(F.size(parts) == 3, parse_int32(F.get(parts, 2)))
    return profiles.select(
        "user_id", year.alias("birth_year"),
        (F.lit(_as_of(as_of_year)) - year).cast("int").alias("age"))


def friend_ages(arcs: DataFrame, ages: DataFrame) -> DataFrame:
    """Each list entry with its friend's age (null when unknown); a left join keeps every entry.

    An account listed by most users makes ``friend_id`` a hot key, so the
    join spreads hot keys over several tasks (:func:`salted_join`).
    """
    lookup = ages.select(F.col("user_id").alias("friend_id"), "age")
    return salted_join(arcs.select("user_id", "friend_id"), lookup, ["friend_id"], "left").select(
        "user_id", "friend_id", "age")


def average_friend_age(arcs: DataFrame, ages: DataFrame) -> DataFrame:
    """Per user with a non-empty list: friend_count, known_ages, age_sum, avg_friend_age."""
    per_user = friend_ages(arcs, ages).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friend_count"),
        F.count("age").alias("known_ages"),
        F.coalesce(F.sum("age"), F.lit(0)).cast("bigint").alias("age_sum"))
    return per_user.select(
        "user_id", "friend_count", "known_ages", "age_sum",
        (F.col("age_sum") / F.col("friend_count")).cast("double").alias("avg_friend_age"))


def friend_age_coverage(arcs: DataFrame, profiles: DataFrame, ages: DataFrame) -> DataFrame:
    """Per user: entries without a profile, with a profile but no usable date, and known."""
    lookup = ages.select(F.col("user_id").alias("friend_id"), "age",
                         F.lit(True).alias("_has_profile"))
    joined = salted_join(arcs.select("user_id", "friend_id"), lookup, ["friend_id"], "left")
    return joined.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("friend_count"),
        F.count_if(F.col("_has_profile").isNull()).alias("without_profile"),
        F.count_if(F.col("_has_profile") & F.col("age").isNull()).alias("unknown_date"),
        F.count("age").alias("known"))


def stage_rows(averages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per-user averages with the user's own street, city, state and dob (null without a profile)."""
    addr = profiles.select("user_id", "street", "city", "state", "dob")
    return averages.select("user_id", "avg_friend_age").join(addr, "user_id", "left").select(
        "user_id", "street", "city", "state", "dob", "avg_friend_age")


def write_stage(stage: DataFrame, path: str) -> DataFrame:
    """Save the stage table at ``path`` and read it back.

    Each run adds a folder of its own below ``path``, and only the latest one is
    read. So a rerun replaces the stage, also after a stop halfway, while readers of
    the earlier stage are not disturbed.
    """
    stage.write.parquet(f"{path}/run={time.time_ns()}")
    return read_stage(stage.sparkSession, path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The latest stage saved at ``path``."""
    runs = spark.read.parquet(path)
    latest = max(name.rsplit("run=", 1)[1].split("/")[0] for name in runs.inputFiles())
    return spark.read.parquet(f"{path}/run={latest}")


def rank_friend_ages(stage: DataFrame) -> DataFrame:
    """Sort the stage into the ranking: avg_friend_age descending, then user_id, ranks from 1."""
    return global_rank(stage.drop("dob"), ranking_order()).select(*RANKING_COLUMNS)


def ranking_tail(stage: DataFrame, n: int = 15) -> DataFrame:
    """The n lowest rows of the ranking, with their ranks in the full ranking, in rank order.

    Only the bottom n rows are sorted (``TakeOrderedAndProject``); the total row
    count turns positions from the bottom into ranks.
    """
    rows = stage.drop("dob")
    total = rows.count()
    bottom = top_k(rows, [F.asc("avg_friend_age"), F.desc("user_id")], n, rank_col="_from_end")
    return (bottom.select((F.lit(total) - F.col("_from_end") + 1).cast("bigint").alias("rank"),
                          *[c for c in RANKING_COLUMNS if c != "rank"])
            .orderBy("rank"))


def ranking_by_state(ranking: DataFrame, per_state: int = 3) -> DataFrame:
    """Top users per state by friend-age average (state compared verbatim)."""
    w = Window.partitionBy("state").orderBy(F.desc("avg_friend_age"), F.asc("user_id"))
    return (ranking.where(F.col("state").isNotNull())
            .select("state", "user_id", "avg_friend_age", F.row_number().over(w).alias("rank_in_state"))
            .where(F.col("rank_in_state") <= per_state)
            .select("state", F.col("rank_in_state").cast("int"), "user_id", "avg_friend_age"))


def city_summary(ranking: DataFrame) -> DataFrame:
    """Per (state, city): ranked users living there and the spread of their friend-age averages."""
    return (ranking.where(F.col("city").isNotNull()).groupBy("state", "city")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("avg_friend_age").alias("mean_avg"),
                 F.min("avg_friend_age").alias("min_avg"),
                 F.max("avg_friend_age").alias("max_avg")))
