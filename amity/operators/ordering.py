"""Total orders: top-k and a consecutive global rank that never funnels rows into one task.

``row_number()`` over a window without ``partitionBy`` moves every row to a
single partition. :func:`global_rank` instead range-sorts the rows (a
distributed sort), checkpoints the sorted partitions into the shared
checkpoint folder so their layout is fixed, and numbers rows as
``rows in earlier partitions + position within the partition``. Only one row
per partition (a table bounded by the partition count) is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in its lower 33 bits


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order with their rank from 1 (``TakeOrderedAndProject``).

    The window runs over at most ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """All rows of ``df`` with ``rank_col`` = position (from 1) in ``order``, which must be total.

    The result keeps the sorted partition layout, so writing it yields files
    whose name order is rank order.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*", F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.select(
        *ordered.columns,
        F.shiftright("_mid", _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_rows").over(
            Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select((F.col("_offset") + F.col("_local") + 1).alias(rank_col), *ordered.columns))
