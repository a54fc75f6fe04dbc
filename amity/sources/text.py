"""Delimited-text results: writers for the four reports and a reader for saved mutual friends.

Every writer uses Spark's default save mode, so writing into an existing folder
fails instead of overwriting it. Sorted outputs are written from range-sorted
partitions, so reading the part files in name order yields the lines in order.
Each writer returns the written lines as (line_no, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.functions.ids import is_int64_text
from amity.operators.ordering import global_rank

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])
TAB = "\t"


def _ids(c) -> F.Column:
    return F.array_join(c, ",")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text, one file per partition, in partition order."""
    lines.select(F.col("line").alias("value")).write.text(path)


def mutual_friends_lines(mutual: DataFrame) -> DataFrame:
    """``a,b<TAB>m1,m2,...`` with the pair key text for sorting."""
    key = F.concat_ws(",", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
    return mutual.select(key.alias("key"),
                         F.concat(key, F.lit(TAB), _ids("mutual_friends")).alias("line"))


def write_mutual_friends_text(mutual: DataFrame, path: str) -> DataFrame:
    """Write mutual friends sorted by the pair key text, compared byte by byte ('0,10' < '0,2')."""
    numbered = global_rank(mutual_friends_lines(mutual), [F.asc("key")], rank_col="line_no")
    write_lines(numbered, path)
    return numbered.select("line_no", "line")


def read_mutual_friends_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``a,b<TAB>m1,m2,...`` lines back into (user_a, user_b, mutual_friends ascending).

    Lines without a tab, or with an id that is not a 64-bit integer, are dropped.
    """
    raw = spark.read.schema(TEXT_SCHEMA).text(path)
    parts = F.split("value", TAB, -1)
    key = F.split(F.get(parts, 0), ",", -1)
    listed = F.get(parts, 1)
    members = F.when(listed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(listed, ",", -1))
    parsed = raw.select(
        F.size(parts).alias("_n"), F.size(key).alias("_nk"),
        F.get(key, 0).alias("_a"), F.get(key, 1).alias("_b"), members.alias("_m"))
    ok = ((F.col("_n") == 2) & (F.col("_nk") == 2) & is_int64_text("_a") & is_int64_text("_b")
          & F.forall("_m", is_int64_text))
    return parsed.where(ok).select(
        F.col("_a").cast("bigint").alias("user_a"), F.col("_b").cast("bigint").alias("user_b"),
        F.array_sort(F.transform("_m", lambda t: t.cast("bigint"))).alias("mutual_friends"))


def _write_small_ordered(rows: DataFrame, path: str) -> DataFrame:
    """Write a small, already numbered result as one file in line_no order."""
    ordered = rows.orderBy("line_no").coalesce(1)
    write_lines(ordered, path)
    return rows.select("line_no", "line")


def write_friend_lists_text(lists: DataFrame, path: str) -> None:
    """Write (node, friends) as friend-list lines ``node<TAB>friend,friend,...``; rows without a list are left out."""
    lists = lists.where(F.col("friends").isNotNull())
    write_lines(lists.select(F.concat(F.col("node").cast("string"), F.lit(TAB), _ids("friends")).alias("line")), path)


def write_top_pairs_text(top_pairs: DataFrame, path: str) -> DataFrame:
    """``a,b<TAB>count<TAB>m1,m2,...`` in rank order (the top-k result is small)."""
    lines = top_pairs.select(
        F.col("rank").cast("bigint").alias("line_no"),
        F.concat(F.col("user_a").cast("string"), F.lit(","), F.col("user_b").cast("string"),
                 F.lit(TAB), F.col("mutual_count").cast("string"),
                 F.lit(TAB), _ids("mutual_friends")).alias("line"))
    return _write_small_ordered(lines, path)


def friend_details_lines(details: DataFrame) -> DataFrame:
    """``a,b<TAB>[name:city,...]`` with labels in friend_id order."""
    labels = F.transform("details", lambda d: F.concat(d["first_name"], F.lit(":"), d["city"]))
    return details.select(
        F.concat(F.col("user_a").cast("string"), F.lit(","), F.col("user_b").cast("string"),
                 F.lit(TAB + "["), F.array_join(labels, ","), F.lit("]")).alias("line"))


def write_friend_details_text(details: DataFrame, path: str) -> DataFrame:
    """One bracketed line per details row (one pair gives at most one row)."""
    lines = friend_details_lines(details).select(F.lit(1).cast("bigint").alias("line_no"), "line")
    return _write_small_ordered(lines, path)


def float32_text(c) -> F.Column:
    """Round to the nearest 32-bit float and print its shortest round-trip decimal
    (46.0, 39.333332, 5.0E-4)."""
    return F.col(c).cast("float").cast("string")


def age_ranking_lines(ranking: DataFrame) -> DataFrame:
    """``id<TAB>street,city,state,avg``, or ``id<TAB>null,avg`` for a user without a profile."""
    address = F.coalesce(
        F.concat(F.col("street"), F.lit(","), F.col("city"), F.lit(","), F.col("state")),
        F.lit("null"))
    return ranking.select(
        F.col("rank").alias("line_no"),
        F.concat(F.col("user_id").cast("string"), F.lit(TAB), address, F.lit(","),
                 float32_text("avg_friend_age")).alias("line"))


def write_age_ranking_text(ranking: DataFrame, path: str) -> DataFrame:
    """Write the ranking in rank order; ``ranking`` must come from a range-sorted rank
    (as produced by the ranking step), so part files in name order are in rank order."""
    lines = age_ranking_lines(ranking)
    write_lines(lines, path)
    return lines
