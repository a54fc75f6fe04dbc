"""Approximate graph reports: two-hop reach, similar friend lists and a triangle estimate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.graph import degrees, neighbors, shared_members
from amity.operators.skew import hot_keys
from amity.operators.structure import oriented_edges, triangles
from amity.session import written


def two_hop_reach(users: DataFrame, edges: DataFrame, lg_config_k: int = 12,
                  hot_share: float = 0.001) -> DataFrame:
    """Estimated number of distinct users within two edges of each user (the user excluded).

    Each user c contributes a HyperLogLog sketch of {c} and its neighbours;
    a user's reach is the union of its neighbours' sketches, minus itself
    (always in the union when it has an edge). Sketches are built and merged
    with partial aggregates; small sets stay exact inside the sketch.
    """
    nb = neighbors(edges)
    members = nb.unionByName(nb.select("user_id", F.col("user_id").alias("neighbor_id")).distinct())
    sketch = members.groupBy(F.col("user_id").alias("c")).agg(
        F.hll_sketch_agg("neighbor_id", lg_config_k).alias("sk"))
    via = nb.select("user_id", F.col("neighbor_id").alias("c"))
    # A hub's sketch would be copied into one shuffled row per neighbour. Sketches of
    # hot connectors (at most 1 / hot_share of them, each at most 2^lg_config_k
    # bytes) are broadcast instead, and the copies merge map-side.
    hot = hot_keys(via, ["c"], hot_share)
    hot_sketch = F.broadcast(sketch.join(F.broadcast(hot), "c").drop("_parts"))
    cold_rows = via.join(F.broadcast(hot), "c", "left_anti").join(sketch, "c")
    hot_rows = via.join(hot_sketch, "c")
    reach = (cold_rows.unionByName(hot_rows)
             .groupBy("user_id").agg(F.hll_union_agg("sk").alias("u"))
             .select("user_id", (F.hll_sketch_estimate("u") - 1).cast("double").alias("reach_estimate")))
    return (users.join(reach, "user_id", "left")
            .select("user_id", F.coalesce("reach_estimate", F.lit(0.0)).alias("reach_estimate")))


def triangle_estimate(edges: DataFrame, keep: float = 1.0, seed: int = 17) -> DataFrame:
    """Triangle count estimated from a hash sample of edges, scaled by 1 / keep^3.

    Each edge is kept with probability ``keep`` by a seeded hash of its ends
    (so the sample is the same on every retry); triangles of the sampled graph
    are counted exactly. ``keep = 1`` is exact.
    """
    if keep >= 1.0:
        sample = edges
    else:
        u = (F.xxhash64("user_a", "user_b", F.lit(seed)).bitwiseAND((1 << 53) - 1)
             / float(1 << 53))
        sample = edges.where(u < F.lit(keep))
    sample = written(sample, "edge-sample")
    found = triangles(written(oriented_edges(sample, degrees(sample)), "oriented-sample"))
    return found.agg((F.count(F.lit(1)) / (keep ** 3)).cast("double").alias("estimated_triangles"))


def _signatures(sets: DataFrame, num_hashes: int, seed: int) -> DataFrame:
    """MinHash signature rows (user_id, i, h) for i < num_hashes, by partial ``min``."""
    idx = F.explode(F.sequence(F.lit(0), F.lit(num_hashes - 1))).alias("i")
    hashed = sets.select("user_id", "friend_id", idx).select(
        "user_id", "i", F.xxhash64("friend_id", "i", F.lit(seed)).alias("h"))
    return hashed.groupBy("user_id", "i").agg(F.min("h").alias("h"))


def similar_friend_lists(darcs: DataFrame, sizes: DataFrame, min_size: int = 10,
                         threshold: float = 0.5, bands: int = 12, rows: int = 3,
                         seed: int = 7) -> DataFrame:
    """Pairs a < b of lists (each with at least ``min_size`` distinct ids) whose exact Jaccard
    similarity is at least ``threshold``, found by MinHash with banding.

    Two users become candidates when all ``rows`` minhashes of some band agree;
    with 12 bands of 3, a pair with Jaccard 0.6 is found with probability
    above 0.94 and one with 0.7 above 0.99. Candidates whose sizes rule out the
    threshold are dropped, and the rest get their exact Jaccard from a
    shorter-list intersection.
    """
    big = sizes.where(F.col("n") >= min_size)
    sets = darcs.join(big.select("user_id"), "user_id", "left_semi")
    sig = _signatures(sets, bands * rows, seed)
    band_key = (sig.groupBy("user_id", (F.col("i") / rows).cast("int").alias("band"))
                .agg(F.xxhash64(F.array_sort(F.collect_list(F.struct("i", "h")))).alias("bucket")))
    left = band_key.select(F.col("user_id").alias("user_a"), "band", "bucket")
    right = band_key.select(F.col("user_id").alias("user_b"), "band", "bucket")
    cand = (left.join(right, ["band", "bucket"]).where(F.col("user_a") < F.col("user_b"))
            .select("user_a", "user_b").distinct())
    na = big.select(F.col("user_id").alias("user_a"), F.col("n").alias("_na"))
    nb_ = big.select(F.col("user_id").alias("user_b"), F.col("n").alias("_nb"))
    sized = (cand.join(na, "user_a").join(nb_, "user_b")
             .where(F.least("_na", "_nb") >= F.lit(threshold) * F.greatest("_na", "_nb")))
    inter = (shared_members(sized.select("user_a", "user_b"), darcs, sizes, member="m")
             .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("_i")))
    return (inter.join(sized, ["user_a", "user_b"])
            .select("user_a", "user_b",
                    (F.col("_i") / (F.col("_na") + F.col("_nb") - F.col("_i"))).alias("jaccard"))
            .where(F.col("jaccard") >= F.lit(threshold)))
