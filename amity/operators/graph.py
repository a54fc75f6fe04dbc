"""Graph relations derived from friend-list arcs.

Vocabulary used across the library:

* ``arcs(user_id, friend_id)``: one row per list entry, repeats and self-entries kept.
* ``darcs``: distinct arcs, self-entries kept (a list read as a set).
* ``list_sizes(user_id, n)``: number of distinct ids in each user's list.
* ``reciprocal pairs(user_a, user_b)``: ``user_a < user_b`` and each lists the other.
  These are the undirected *edges* of the mutual-friendship graph.
* ``neighbors(user_id, neighbor_id)``: both directions of every edge.

Scale notes. A hub account that most users list (and whose own list holds most
users) is the dominant key. Nothing here gathers a long list into one row: pairs
are found by grouping arcs on their unordered pair key, which spreads evenly,
and set intersections go through :func:`shared_members`, which walks the
*shorter* of two lists and probes the longer one on the composite key
``(owner, member)``. For a pair (hub, x) the work is |x's list|, not |hub's
list|; over a graph with m arcs the total is O(m^1.5) (degree ordering).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.session import written, written_by

#: Longest list that is handled as one array.
SHORT_LIST = 1000


def distinct_arcs(arcs: DataFrame) -> DataFrame:
    """Lists read as sets: distinct (user_id, friend_id), self-entries kept."""
    return arcs.select("user_id", "friend_id").distinct()


def list_sizes(darcs: DataFrame) -> DataFrame:
    """Number of distinct ids per list: (user_id, n). Partial aggregation absorbs hubs."""
    return darcs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))


def canonical_pairs(arcs: DataFrame) -> DataFrame:
    """Key every entry by its unordered pair, smaller id first, keeping who listed it."""
    return arcs.select(
        F.least("user_id", "friend_id").alias("user_a"),
        F.greatest("user_id", "friend_id").alias("user_b"),
        F.col("user_id").alias("listed_by"))


def pair_listing(darcs: DataFrame) -> DataFrame:
    """Per unordered pair of distinct users: how many of the two list the other (1 or 2)
    and, for one-sided pairs, who lists. Grouped on the pair key, so hubs spread out."""
    return (canonical_pairs(darcs.where(F.col("user_id") != F.col("friend_id")))
            .groupBy("user_a", "user_b")
            .agg(F.count(F.lit(1)).alias("sides"), F.min("listed_by").alias("listed_by")))


def reciprocal_pairs(darcs: DataFrame) -> DataFrame:
    """Edges: pairs a < b where a lists b and b lists a."""
    return pair_listing(darcs).where(F.col("sides") == 2).select("user_a", "user_b")


def one_way_arcs(darcs: DataFrame) -> DataFrame:
    """Distinct (user_id, friend_id), user_id != friend_id, not listed back."""
    one_sided = pair_listing(darcs).where(F.col("sides") == 1)
    return one_sided.select(
        F.col("listed_by").alias("user_id"),
        F.when(F.col("listed_by") == F.col("user_a"), F.col("user_b"))
        .otherwise(F.col("user_a")).alias("friend_id"))


def neighbors(edges: DataFrame) -> DataFrame:
    """Both directions of every undirected edge: (user_id, neighbor_id)."""
    return (edges.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("neighbor_id"))
            .unionByName(edges.select(F.col("user_b").alias("user_id"),
                                      F.col("user_a").alias("neighbor_id"))))


def degrees(edges: DataFrame) -> DataFrame:
    """Reciprocal degree (number of edges) of every user with at least one edge: (user_id, degree)."""
    return (neighbors(edges).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("degree")))


def lists_by(links: DataFrame, key: str, member: str, *same: str) -> DataFrame:
    """``links`` saved as one row per ``key`` with an array of its ``member`` ids, dealt by ``key``.

    For algorithms that send something along all links in every round: only
    what is sent is shuffled, not the links. A row holds members whose ``same``
    columns are equal. Lists longer than ``SHORT_LIST`` are several rows.
    """
    pieces = (links.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SHORT_LIST)
              .select(key, F.ceil(F.col("_n") / SHORT_LIST).alias("_pieces")))
    # There are at most a thousandth as many keys with long lists as links.
    rows = links.join(F.broadcast(pieces), key, "left").select(
        key, *same, member, F.coalesce(F.pmod(F.xxhash64(member), "_pieces"), F.lit(0)).alias("_piece"))
    return written_by(rows.groupBy(key, *same, "_piece").agg(F.collect_list(member).alias(member)).drop("_piece"), key, "lists")


def shared_lists(pairs: DataFrame, rel: DataFrame, sizes: DataFrame,
                 a: str = "user_a", b: str = "user_b") -> tuple[DataFrame, DataFrame]:
    """For each row of ``pairs``, every m with (a, m) and (b, m) both in ``rel``, in two frames.

    The first has the ``members`` of a pair as one array, the second has one row per ``member``.
    Pairs that share nobody are in neither.

    ``rel`` is a set of (user_id, friend_id) rows (no repeats); ``sizes`` gives
    each owner's number of rows in ``rel`` as (user_id, n). Pair rows keep all
    their columns. The shorter list always travels to the longer one: as one
    array if the longer one is short too, which moves a fraction of the bytes
    that a row per member takes. Otherwise each member is probed by an
    equi-join on (owner, member), so a long list is never copied per pair.
    """
    # There are at most a thousandth as many owners of long lists as rows.
    busy = F.broadcast(sizes.where(F.col("n") > SHORT_LIST).select("user_id"))
    lists = written(rel.join(busy, "user_id", "left_anti").groupBy("user_id")
                    .agg(F.collect_list("friend_id").alias("friends")), "short-lists")
    entries = rel.join(busy, "user_id", "left_semi")
    sz_a = sizes.select(F.col("user_id").alias("_ka"), F.col("n").alias("_na"))
    sz_b = sizes.select(F.col("user_id").alias("_kb"), F.col("n").alias("_nb"))
    # Without a list there is nothing to share.
    p = (pairs.join(sz_a, F.col(a) == F.col("_ka")).join(sz_b, F.col(b) == F.col("_kb"))
         .select(*pairs.columns, F.when(F.col("_na") <= F.col("_nb"), F.col(a)).otherwise(F.col(b)).alias("_scan"),
                 (F.least("_na", "_nb") > SHORT_LIST).alias("_both_long"), (F.greatest("_na", "_nb") > SHORT_LIST).alias("_long")))
    other = F.when(F.col("_scan") == F.col(a), F.col(b)).otherwise(F.col(a)).alias("_probe")
    sent = p.join(lists.withColumnRenamed("user_id", "_scan"), "_scan").select(*pairs.columns, "_long", other, "friends")
    short = (sent.where("not _long").withColumnRenamed("friends", "_sent").join(lists.withColumnRenamed("user_id", "_probe"), "_probe")
             .select(*pairs.columns, F.array_intersect("_sent", "friends").alias("members")).where(F.size("members") > 0))
    asked = sent.where("_long").select(*pairs.columns, "_probe", F.explode("friends").alias("member")).union(
        p.where("_both_long").join(entries.select(F.col("user_id").alias("_scan"), F.col("friend_id").alias("member")), "_scan")
        .select(*pairs.columns, other, "member"))
    long = (asked.join(entries.select(F.col("user_id").alias("_probe"), F.col("friend_id").alias("member")), ["_probe", "member"], "left_semi")
            .select(*pairs.columns, "member"))
    return short, long


def shared_members(pairs: DataFrame, rel: DataFrame, sizes: DataFrame,
                   a: str = "user_a", b: str = "user_b", member: str = "member") -> DataFrame:
    """:func:`shared_lists` in one frame, with one row per shared ``member``."""
    short, long = shared_lists(pairs, rel, sizes, a, b)
    return short.select(*pairs.columns, F.explode("members").alias(member)).union(long)
