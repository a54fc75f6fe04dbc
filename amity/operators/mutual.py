"""Mutual friends: shared friends of every reciprocal pair, and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import shared_lists
from amity.operators.ordering import global_rank, top_k
from amity.session import written


def pair_order():
    """Shared-friend count descending, then user_a, then user_b."""
    return [F.desc("mutual_count"), F.asc("user_a"), F.asc("user_b")]


def mutual_friends(darcs: DataFrame, sizes: DataFrame, edges: DataFrame) -> DataFrame:
    """For each edge (a < b), the ids both lists contain, ascending; pairs sharing nobody drop out.

    A user who lists themselves is a shared friend of their own pairs, and a
    shared friend need not have a list of its own. Each group holds at most
    the shorter list's ids.
    """
    short, long = shared_lists(edges.select("user_a", "user_b"), darcs, sizes)
    return short.select("user_a", "user_b", F.array_sort("members").alias("mutual_friends")).union(
        long.groupBy("user_a", "user_b").agg(F.array_sort(F.collect_list("member"))))


def shared_friend_counts(darcs: DataFrame, sizes: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of shared friends per edge, counted before the shuffle; no list is built."""
    short, long = shared_lists(edges.select("user_a", "user_b"), darcs, sizes)
    return short.select("user_a", "user_b", F.size("members").cast("bigint").alias("mutual_count")).union(
        long.groupBy("user_a", "user_b").agg(F.count(F.lit(1))))


def counted(mutual: DataFrame) -> DataFrame:
    """Number of shared friends per pair, from saved lists (no shuffle)."""
    return mutual.select("user_a", "user_b", F.size("mutual_friends").cast("bigint").alias("mutual_count"))


def top_mutual_pairs(mutual: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs sharing most friends; ties go to the smaller ids. Columns: rank .. mutual_friends."""
    counted = mutual.select("user_a", "user_b",
                            F.size("mutual_friends").cast("bigint").alias("mutual_count"),
                            "mutual_friends")
    return top_k(counted, pair_order(), k).select(
        F.col("rank").cast("int").alias("rank"), "user_a", "user_b", "mutual_count", "mutual_friends")


def top_pairs_by_count(counts: DataFrame, darcs: DataFrame, sizes: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_mutual_pairs` from counts: only the k pairs found get their lists."""
    top = written(top_k(counts, pair_order(), k).select(F.col("rank").cast("int").alias("rank"), *counts.columns), "top-pairs")
    named = F.broadcast(top.select(F.explode(F.array("user_a", "user_b")).alias("user_id")))
    lists, sizes = (df.join(named, "user_id", "left_semi") for df in (darcs, sizes))
    return top.join(mutual_friends(lists, sizes, top), ["user_a", "user_b"]).select(
        "rank", "user_a", "user_b", "mutual_count", "mutual_friends").orderBy("rank")


def pairs_ranked_by_mutual_count(counts: DataFrame) -> DataFrame:
    """Every pair in one total order by shared-friend count, with consecutive ranks."""
    return global_rank(counts, pair_order())


def mutual_count_histogram(counts: DataFrame) -> DataFrame:
    """How many pairs share each number of friends."""
    return (counts.groupBy("mutual_count")
            .agg(F.count(F.lit(1)).alias("pairs")))


def mutual_count_quantiles(counts: DataFrame, qs=(0.5, 0.9, 0.99, 0.999),
                           accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of the shared-friend count (one streaming sketch, no sort).

    ``percentile_approx`` returns a value present in the data with rank error
    about 1/accuracy.
    """
    est = counts.agg(F.percentile_approx("mutual_count", list(qs), accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def pairs_without_mutuals(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """Edges whose two lists share nobody: the pairs the mutual-friends report leaves out."""
    return edges.select("user_a", "user_b").join(
        counts.select("user_a", "user_b"), ["user_a", "user_b"], "left_anti")


def jaccard_of_pairs(counts: DataFrame, sizes: DataFrame) -> DataFrame:
    """Shared over combined distinct ids, for each mutual-friends pair."""
    sa = sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("_na"))
    sb = sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("_nb"))
    joined = counts.join(sa, "user_a").join(sb, "user_b")
    union = F.col("_na") + F.col("_nb") - F.col("mutual_count")
    return joined.select("user_a", "user_b",
                         (F.col("mutual_count") / union).cast("double").alias("jaccard"))


def best_friend_per_user(counts: DataFrame) -> DataFrame:
    """Per user in some pair, the partner sharing most friends, ties to the smaller id.

    A partial ``min`` over (−count, partner) picks the best partner without a window.
    """
    both = (counts.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("other"), "mutual_count")
            .unionByName(counts.select(F.col("user_b").alias("user_id"),
                                       F.col("user_a").alias("other"), "mutual_count")))
    best = both.groupBy("user_id").agg(
        F.min(F.struct((-F.col("mutual_count")).alias("neg"), F.col("other").alias("other"))).alias("b"))
    return best.select("user_id", F.col("b.other").alias("best_friend_id"),
                       (-F.col("b.neg")).alias("mutual_count"))


def mutual_friends_of_user(mutual: DataFrame, user_id: int) -> DataFrame:
    """Every pair of one user, exact match on the pair columns (the filter reaches the scan)."""
    u = F.lit(user_id).cast("bigint")
    hit = mutual.where((F.col("user_a") == u) | (F.col("user_b") == u))
    return hit.select(
        F.when(F.col("user_a") == u, F.col("user_b")).otherwise(F.col("user_a")).alias("friend_id"),
        F.size("mutual_friends").cast("bigint").alias("mutual_count"),
        "mutual_friends")


def lookup_pair(mutual: DataFrame, a: int, b: int) -> DataFrame:
    """The mutual-friends row of one pair given in either order (none for a == b)."""
    lo, hi = min(a, b), max(a, b)
    return mutual.where((F.col("user_a") == F.lit(lo)) & (F.col("user_b") == F.lit(hi)))

