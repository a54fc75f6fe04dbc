"""Surges: times when an analyst looks up far more pairs than usual.

At a moment t, *recent* lookups are those of the day up to t, and *earlier* ones
those of the seven days before. An analyst surges while recent lookups are at
least ``SURGE_FLOOR`` and more than twice their daily mean in the earlier days.

Both numbers change only when a lookup is made, one day later and eight days
later, so surges can begin and end between lookups. The numbers that hold when a
calendar day begins follow from the counts of the eight days before it. Each
analyst's day can therefore be worked out on its own: a busy analyst's history
is dealt to as many tasks as it has days, and a late lookup touches nine days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_KEY = ["requested_by", "day"]
#: Days after its own on which a lookup still counts.
REACH = 8
SURGE_FLOOR = 5


def with_day(lookups: DataFrame) -> DataFrame:
    """Adds ``day``, the number of whole 24-hour days (UTC) since 1970."""
    return lookups.withColumn("day", F.floor(F.unix_micros("requested_at") / F.lit(86_400_000_000)).cast("int"))


def touched_days(lookups: DataFrame) -> DataFrame:
    """(requested_by, day) of every day on which one of these lookups counts."""
    return (lookups.select(*DAY_KEY).distinct()
            .select("requested_by", F.explode(F.sequence(F.col("day"), F.col("day") + REACH)).alias("day")).distinct())


def _surging(recent: str, earlier: str):
    return (F.col(recent) >= SURGE_FLOOR) & (F.col(recent) * 7 > F.col(earlier) * 2)


def surge_pieces(lookups: DataFrame) -> DataFrame:
    """(requested_by, day, pieces): the parts of surges that begin, end or change on each day.

    ``lookups`` has distinct lookups with ``requested_by``, ``requested_at`` and
    ``day``. A day's row is right if the lookups of that day and of the eight
    days before are there. Pieces are in order of time. ``surge_start`` is null
    where a surge goes on from an earlier day, ``surge_end`` where it outlasts the day.
    """
    moments = lookups.groupBy(*DAY_KEY, "requested_at").agg(F.count(F.lit(1)).alias("n"))
    change = lambda days, recent, earlier: F.struct(
        (F.col("day") + days).alias("day"), F.timestamp_add("HOUR", F.lit(24 * days), F.col("requested_at")).alias("at"),
        (F.col("n") * recent).alias("recent"), (F.col("n") * earlier).alias("earlier"))
    changes = (moments.select("requested_by", F.inline(F.array(change(0, 1, 0), change(1, -1, 1), change(REACH, 0, -1))))
               .groupBy(*DAY_KEY, "at").agg(F.sum("recent").alias("recent"), F.sum("earlier").alias("earlier")))

    counts = lookups.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("n"))
    at_midnight = (counts.select("requested_by", "day", "n", F.explode(F.sequence(F.lit(1), F.lit(REACH))).alias("later"))
                   .groupBy("requested_by", (F.col("day") + F.col("later")).alias("day"))
                   .agg(F.sum(F.when(F.col("later") == 1, F.col("n")).otherwise(0)).alias("recent_before"),
                        F.sum(F.when(F.col("later") > 1, F.col("n")).otherwise(0)).alias("earlier_before")))

    so_far = Window.partitionBy(*DAY_KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy(*DAY_KEY).orderBy("at")
    numbers = (changes.join(at_midnight, DAY_KEY, "left").na.fill(0, ["recent_before", "earlier_before"])
               .select(*DAY_KEY, "at", _surging("recent_before", "earlier_before").alias("surging_before"),
                       (F.col("recent_before") + F.sum("recent").over(so_far)).alias("recent"),
                       (F.col("earlier_before") + F.sum("earlier").over(so_far)).alias("earlier"))
               .withColumn("surging", _surging("recent", "earlier"))
               .withColumn("before", F.coalesce(F.lag("surging").over(in_order), "surging_before")))
    begins = F.col("surging") & ~F.col("before")
    pieces = (numbers.withColumn("piece", F.count_if(begins).over(so_far))
              .where(F.col("surging") | F.col("before"))
              .groupBy(*DAY_KEY, "piece")
              .agg(F.min(F.when(begins, F.col("at"))).alias("surge_start"),
                   F.max(F.when(~F.col("surging"), F.col("at"))).alias("surge_end"),
                   F.max(F.when(F.col("surging"), F.col("recent"))).alias("peak")))
    return (pieces.groupBy(*DAY_KEY)
            .agg(F.array_sort(F.collect_list(F.struct("piece", "surge_start", "surge_end", "peak"))).alias("pieces")))


def joined_surges(days: DataFrame) -> DataFrame:
    """(requested_by, surge_start, surge_end, peak): the pieces of all days put together."""
    in_order = Window.partitionBy("requested_by").orderBy("day", "piece").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select(*DAY_KEY, F.inline("pieces"))
            .withColumn("surge", F.count("surge_start").over(in_order))
            .groupBy("requested_by", "surge")
            .agg(F.min("surge_start").alias("surge_start"), F.max("surge_end").alias("surge_end"), F.max("peak").alias("peak"))
            .drop("surge"))


def lookup_surges(lookups: DataFrame) -> DataFrame:
    """Surges in a table of distinct lookups; those without an analyst are left out."""
    return joined_surges(surge_pieces(with_day(lookups.where("requested_by is not null"))))
