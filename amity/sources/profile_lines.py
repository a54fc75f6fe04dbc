"""Profile text lines: validation, quarantine, the current profile per id and its history.

A profile line holds ten comma-separated fields without quoting: user id, first
name, last name, street, city, state, postal code, country, user name and birth
date. Text is kept verbatim (no trimming, no case folding). When an id has
several valid lines, the latest by (source_file, byte_offset) is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.functions.ids import SPACE_PAD, is_blank, is_int64_text, strip_chars
from amity.sources.friend_lines import physical_lines

# Names of profile fields two to ten, in line order.
PROFILE_FIELDS = ["first_name", "last_name", "street", "city", "state",
                  "postal_code", "country", "user_name", "dob"]

# Reject reasons for profile lines, in the order they are tested.
PROFILE_REJECT_REASONS = ("blank", "field_count", "bad_user_id")


def parse_profile_lines(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Parse every physical line; ``reason`` is null for a valid line.

    One trailing carriage return is removed and empty fields at the end are
    ignored before counting fields, so a line ending in a comma has fewer.
    """
    body = F.regexp_replace(F.regexp_replace("line", "\r\\z", ""), r",+\z", "")
    fields = F.split(body, ",", -1)
    first = strip_chars(F.get(fields, 0), SPACE_PAD)
    reason = (
        F.when(is_blank("line"), F.lit("blank"))
        .when(F.size(fields) != 10, F.lit("field_count"))
        .when(~is_int64_text(first), F.lit("bad_user_id"))
    )
    parsed = (physical_lines(raw) if dedupe else raw).select(
        "source_file", "byte_offset", "line", "landed_at",
        fields.alias("_fields"), first.alias("_first"), reason.alias("reason"))
    valid = F.col("reason").isNull()
    return parsed.select(
        "source_file", "byte_offset", "line", "landed_at",
        F.when(valid, F.col("_first").try_cast("bigint")).alias("user_id"),
        *[F.when(valid, F.get("_fields", i + 1)).alias(name) for i, name in enumerate(PROFILE_FIELDS)],
        "reason",
    )


def valid_profile_lines(raw: DataFrame) -> DataFrame:
    """Every valid physical profile line with its position (source_file, byte_offset)."""
    return (parse_profile_lines(raw).where(F.col("reason").isNull())
            .select("source_file", "byte_offset", "landed_at", "user_id", *PROFILE_FIELDS))


def profile_line_rejects(raw: DataFrame) -> DataFrame:
    """Quarantine: each physical profile line failing validation, with the first failing reason."""
    return (parse_profile_lines(raw).where(F.col("reason").isNotNull())
            .select("source_file", "byte_offset", "line", "reason"))


def latest_profiles(valid_lines: DataFrame) -> DataFrame:
    """Keep, per user_id, the line latest in (source_file, byte_offset) order.

    ``max_by`` is a partial aggregate, so only one candidate per id and task
    crosses the shuffle.
    """
    position = F.struct("source_file", "byte_offset")
    record = F.struct(*PROFILE_FIELDS)
    return (valid_lines.groupBy("user_id")
            .agg(F.max_by(record, position).alias("p"))
            .select("user_id", *[F.col(f"p.{name}").alias(name) for name in PROFILE_FIELDS]))


def read_profiles(raw: DataFrame) -> DataFrame:
    """One current profile per id with a valid line; the latest valid line wins."""
    return latest_profiles(valid_profile_lines(raw))


def profile_conflicts(raw: DataFrame) -> DataFrame:
    """Ids with several valid lines: how many, which one is current, and which fields differ.

    A field counts as changed when its verbatim values are not all equal: its
    smallest value then differs from its largest (fields of valid lines are
    never null).
    """
    lines = valid_profile_lines(raw)
    position = F.struct("source_file", "byte_offset")
    aggs = [F.count(F.lit(1)).alias("versions"),
            F.max(position).alias("winner")]
    aggs += [(F.min(name) != F.max(name)).alias(f"_chg_{name}") for name in PROFILE_FIELDS]
    grouped = lines.groupBy("user_id").agg(*aggs).where(F.col("versions") > 1)
    changed = F.filter(
        F.array(*[F.when(F.col(f"_chg_{name}"), F.lit(name)) for name in PROFILE_FIELDS]),
        lambda x: x.isNotNull())
    return grouped.select(
        "user_id", "versions",
        F.col("winner.source_file").alias("winner_file"),
        F.col("winner.byte_offset").alias("winner_offset"),
        changed.alias("changed_fields"))
