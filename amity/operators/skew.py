"""Joins that stay balanced when one key holds a large share of the rows.

A hub account can be the key of a third of all arcs. In a shuffle join every
row of that key lands in one task. :func:`salted_join` finds the keys that hold
more rows than a task should get, deals each one's big-side rows to as many
parts as it takes, and copies the matching small-side rows to every part. Other
keys join as usual. There are fewer such keys than shuffle partitions, so their
list is small by construction and safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def hot_keys(big: DataFrame, on: Sequence[str], share: float | None = None) -> DataFrame:
    """Keys of ``big`` holding more than ``share`` of its rows, with the ``_parts`` to deal them to.

    By default that is one task's even share, given the number of shuffle
    partitions. At most ``1 / share`` rows; the counting is a partial aggregate.
    """
    share = share or 1 / int(big.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    floor = max(1, int(big.count() * share))
    return (big.groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > floor).select(*on, F.ceil(F.col("_n") / floor).alias("_parts")))


def salted_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                share: float | None = None) -> DataFrame:
    """``big.join(small, on, how)`` with the hot keys of ``big`` dealt to several tasks.

    ``how`` is "inner" or "left" (rows of ``big`` are kept); results are the
    same rows as the plain join.
    """
    on = list(on)
    hot = F.broadcast(hot_keys(big, on, share))
    parts = F.coalesce("_parts", F.lit(1))
    salted_big = big.join(hot, on, "left").withColumn("_salt", F.pmod(F.xxhash64(*big.columns), parts)).drop("_parts")
    salted_small = (small.join(hot, on, "left")
                    .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1))).drop("_parts"))
    return salted_big.join(salted_small, [*on, "_salt"], how).drop("_salt")
