"""Pair-lookup requests: de-duplication of retried deliveries and id validation.

The log is delivered at least once: a retried delivery repeats the whole row,
so one row per ``lookup_id`` is kept. Ids are typed by analysts and may carry
spaces or leading zeros; anything else (``abc``, ``12,34``, null) is invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import parse_int64


def distinct_lookups(raw: DataFrame) -> DataFrame:
    """One row per lookup_id (retried deliveries are exact copies)."""
    return raw.dropDuplicates(["lookup_id"])


def parse_lookups(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct lookups with parsed ids (``dedupe=False`` for already de-duplicated streams).

    Adds ``id_a``/``id_b`` (null when invalid), ``valid`` (both ids valid) and
    the ordered pair ``user_a`` <= ``user_b`` (null unless valid).
    """
    a = parse_int64("person_a")
    b = parse_int64("person_b")
    df = (distinct_lookups(raw) if dedupe else raw).select(
        "lookup_id", "requested_at", "received_at", "person_a", "person_b", "requested_by",
        a.alias("id_a"), b.alias("id_b"))
    valid = F.col("id_a").isNotNull() & F.col("id_b").isNotNull()
    return df.select(
        "*", valid.alias("valid"),
        F.when(valid, F.least("id_a", "id_b")).alias("user_a"),
        F.when(valid, F.greatest("id_a", "id_b")).alias("user_b"))
