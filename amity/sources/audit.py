"""Per-file audit of the raw line tables: rows, physical lines, rejects and late landing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.sources.friend_lines import friend_line_rejects
from amity.sources.profile_lines import profile_line_rejects

SECONDS_PER_DAY = 86400
LATE_AFTER_DAYS = 2


def _audit_one(raw: DataFrame, rejects: DataFrame, table_name: str) -> DataFrame:
    per_file = raw.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("byte_offset").alias("physical_lines"))
    rejected = rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected_lines"))
    export_date = F.to_date(F.regexp_extract("source_file", r"export=(\d{4}-\d{2}-\d{2})", 1))
    # late: landed at or after 00:00 UTC two days after the export date
    due = (F.unix_date(export_date) + LATE_AFTER_DAYS).cast("bigint") * SECONDS_PER_DAY
    return (per_file.join(rejected, "source_file", "left")
            .select(F.lit(table_name).alias("table_name"), "source_file", export_date.alias("export_date"),
                    "landed_at", "rows", "physical_lines",
                    F.coalesce("rejected_lines", F.lit(0)).cast("bigint").alias("rejected_lines"),
                    (F.unix_micros("landed_at") >= due * 1_000_000).alias("late")))


def ingest_audit(friend_line_rows: DataFrame, profile_line_rows: DataFrame) -> DataFrame:
    """One row per source file of both line tables."""
    return (_audit_one(friend_line_rows, friend_line_rejects(friend_line_rows), "friend_list_lines")
            .unionByName(_audit_one(profile_line_rows, profile_line_rejects(profile_line_rows),
                                    "profile_lines")))
