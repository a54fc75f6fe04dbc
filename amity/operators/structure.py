"""Structure of the mutual-friendship graph: degrees, triangles, clustering and a summary.

Edges point from the end with fewer friends to the other, and every triangle is
found once, from the edge between its two lower ends. The work is O(m^1.5), and
no hub's neighbourhood is ever expanded into all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import list_sizes, shared_members
from amity.operators.ordering import top_k


def user_degrees(users: DataFrame, darcs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Per id owning a line or listed by someone: has_line, listed, listed_by, reciprocal."""
    others = darcs.where(F.col("user_id") != F.col("friend_id"))
    listed = others.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    listed_by = (others.groupBy(F.col("friend_id").alias("user_id"))
                 .agg(F.count(F.lit(1)).alias("listed_by")))
    ids = (users.select("user_id", F.lit(True).alias("has_line"))
           .unionByName(darcs.select(F.col("friend_id").alias("user_id"), F.lit(False).alias("has_line")))
           .groupBy("user_id").agg(F.max("has_line").alias("has_line")))
    return (ids.join(listed, "user_id", "left").join(listed_by, "user_id", "left")
            .join(degrees, "user_id", "left")
            .select("user_id", "has_line",
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
                    F.coalesce("listed_by", F.lit(0)).cast("bigint").alias("listed_by"),
                    F.coalesce("degree", F.lit(0)).cast("bigint").alias("reciprocal")))


def user_reciprocal_degrees(users: DataFrame, degrees: DataFrame) -> DataFrame:
    """Reciprocal degree of every user owning a line, 0 included: (user_id, degree)."""
    return (users.join(degrees, "user_id", "left")
            .select("user_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")))


def degree_distribution(users: DataFrame, degrees: DataFrame) -> DataFrame:
    """How many users have each reciprocal degree."""
    return (user_reciprocal_degrees(users, degrees).groupBy("degree")
            .agg(F.count(F.lit(1)).alias("users")))


def top_users_by_friend_count(users: DataFrame, darcs: DataFrame, degrees: DataFrame,
                              k: int = 10) -> DataFrame:
    """The k users with most mutual friendships, with their distinct listed count."""
    listed = (darcs.where(F.col("user_id") != F.col("friend_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("listed")))
    base = (user_reciprocal_degrees(users, degrees).join(listed, "user_id", "left")
            .select("user_id", F.col("degree").alias("reciprocal"),
                    F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed")))
    ranked = top_k(base, [F.desc("reciprocal"), F.asc("user_id")], k)
    return ranked.select(F.col("rank").cast("int"), "user_id", "reciprocal", "listed")


def dangling_friend_ids(users: DataFrame, darcs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Ids listed by someone but owning no valid line, with how many list them and
    whether a profile exists."""
    listed = darcs.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("listed_by"))
    has_profile = profiles.select("user_id", F.lit(True).alias("_p"))
    return (listed.join(users, "user_id", "left_anti").join(has_profile, "user_id", "left")
            .select("user_id", "listed_by", F.coalesce("_p", F.lit(False)).alias("has_profile")))


def oriented_edges(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Every edge from its end with fewer friends to the other (ties: smaller id first): low, high.

    A user then has at most sqrt(2 * edges) edges leading away, however many friends they have.
    """
    a = degrees.select(F.col("user_id").alias("user_a"), F.col("degree").alias("degree_a"))
    b = degrees.select(F.col("user_id").alias("user_b"), F.col("degree").alias("degree_b"))
    ends = edges.join(a, "user_a").join(b, "user_b")
    a_first = F.col("degree_a") <= F.col("degree_b")  # user_a is the smaller id
    return ends.select(F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("low"),
                       F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("high"))


def triangles(oriented: DataFrame) -> DataFrame:
    """Every triangle once: low, high, third, found from the edge between its two lower ends."""
    away = oriented.select(F.col("low").alias("user_id"), F.col("high").alias("friend_id"))
    return shared_members(oriented, away, list_sizes(away), "low", "high", member="third")


def triangle_count(found: DataFrame) -> DataFrame:
    """Total number of triangles."""
    return found.agg(F.count(F.lit(1)).alias("triangles"))


def triangles_per_user(found: DataFrame) -> DataFrame:
    """Per user in at least one triangle, how many they belong to."""
    return (found.select(F.explode(F.array("low", "high", "third")).alias("user_id"))
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles")))


def clustering_coefficients(degrees: DataFrame, per_user: DataFrame) -> DataFrame:
    """Local clustering coefficient of users with degree at least 2."""
    d = F.col("degree")
    return (degrees.where(d >= 2).join(per_user, "user_id", "left")
            .select("user_id", d.cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
                    (2.0 * F.coalesce("triangles", F.lit(0)) / (d * (d - 1))).alias("coefficient")))


def graph_summary(users: DataFrame, darcs: DataFrame, edges: DataFrame, one_way: DataFrame,
                  degrees: DataFrame, triangles: DataFrame) -> DataFrame:
    """One-row health summary. Each figure is its own aggregate; they are stacked as
    (metric, value) rows and folded into one row, so no cross join is needed."""
    others = darcs.where(F.col("user_id") != F.col("friend_id"))
    parts = [
        users.agg(F.count(F.lit(1)).cast("bigint").alias("v")).withColumn("m", F.lit("users")),
        darcs.agg(F.count_distinct("friend_id").cast("bigint").alias("v")).withColumn("m", F.lit("listed_ids")),
        others.agg(F.count(F.lit(1)).cast("bigint").alias("v")).withColumn("m", F.lit("arcs")),
        edges.agg(F.count(F.lit(1)).cast("bigint").alias("v")).withColumn("m", F.lit("reciprocal_pairs")),
        one_way.agg(F.count(F.lit(1)).cast("bigint").alias("v")).withColumn("m", F.lit("one_way_arcs")),
        darcs.where(F.col("user_id") == F.col("friend_id"))
        .agg(F.count_distinct("user_id").cast("bigint").alias("v")).withColumn("m", F.lit("self_listed")),
        triangles.select(F.col("triangles").cast("bigint").alias("v")).withColumn("m", F.lit("triangles")),
        degrees.agg(F.coalesce(F.sum(F.expr("degree * (degree - 1) div 2")), F.lit(0))
                    .cast("bigint").alias("v")).withColumn("m", F.lit("wedges")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)

    def pick(name: str):
        return F.max(F.when(F.col("m") == name, F.col("v")))

    row = stacked.agg(*[pick(n).alias(n) for n in
                        ["users", "listed_ids", "arcs", "reciprocal_pairs", "one_way_arcs",
                         "self_listed", "triangles", "wedges"]])
    return row.select(
        *[F.col(n).cast("bigint").alias(n) for n in
          ["users", "listed_ids", "arcs", "reciprocal_pairs", "one_way_arcs", "self_listed", "triangles"]],
        F.when(F.col("wedges") > 0, 3.0 * F.col("triangles") / F.col("wedges")).alias("transitivity"))
