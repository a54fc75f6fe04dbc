"""Helpers shared by the corpus operators: staged tables, salted joins, input checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.session import fresh_path

SALTS = 16


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    The result has no lineage beyond its files, so a lost executor costs only
    the tasks it was running, and a frame used twice is computed once.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def salted_left_join(rows: DataFrame, facts: DataFrame, keys: Sequence[str], spread_by: Column,
                     salts: int = SALTS) -> DataFrame:
    """Left-join one fact row per key to ``rows``, spreading each key over ``salts`` tasks.

    For keys that may hold a large share of ``rows``: the facts are copied
    ``salts`` times (they are one narrow row per key), the rows are dealt by
    key and by a hash of ``spread_by``.
    """
    salt = "__salt"
    dealt = rows.withColumn(salt, F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    copies = facts.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return dealt.join(copies, [*keys, salt], "left").drop(salt)
