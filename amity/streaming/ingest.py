"""Continuous ingestion of friend-list and profile files as they land.

Physical lines are de-duplicated in the stream's own state, which remembers the
file and offset of every line. There is no watermark: files may be read in any
order, and one that is read long after newer ones still counts in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.operators.exports import latest_lists
from amity.operators.graph import list_sizes, reciprocal_pairs
from amity.operators.mutual import mutual_friends
from amity.sources.friend_lines import LINE_KEY, parse_friend_lines
from amity.sources.profile_lines import PROFILE_FIELDS, parse_profile_lines
from amity.streaming.common import (BATCH_COLUMN, DELETED_COLUMN, current_rows, path_exists,
                                    run_until_caught_up, upsert_batch)


def distinct_lines(stream: DataFrame) -> DataFrame:
    """Drop repeated deliveries of one physical line from a stream of line rows."""
    return stream.dropDuplicates(LINE_KEY)


def _quarantine(rejects: DataFrame, out_dir: str, name: str) -> None:
    run_until_caught_up(rejects.writeStream.format("parquet")
                        .option("path", f"{out_dir}/{name}")
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/{name}"))


def ingest_friend_lines(stream: DataFrame, out_dir: str) -> None:
    """Keep ``out_dir/friend_lists`` (an upsert log keyed by user_id) and the quarantine
    ``out_dir/friend_line_rejects`` current with every line landed so far.

    The per-user lists live in Spark's state store; each batch emits only the
    users whose lists changed. Checkpoints sit under ``out_dir/_checkpoints``,
    so a rerun resumes where the last one stopped.
    """
    parsed = parse_friend_lines(distinct_lines(stream), dedupe=False)
    _quarantine(parsed.where(F.col("reason").isNotNull())
                .select("source_file", "byte_offset", "line", "reason"), out_dir, "friend_line_rejects")
    lists = (parsed.where(F.col("reason").isNull()).groupBy("user_id")
             .agg(F.collect_list("friends").alias("_parts"))
             .select("user_id", F.array_sort(F.flatten("_parts")).alias("friends")))
    run_until_caught_up(lists.writeStream.outputMode("update")
                        .foreachBatch(upsert_batch(f"{out_dir}/friend_lists"))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/friend_lists"))


def friend_list_table(out_dir: str, spark) -> DataFrame:
    """The current per-user friend lists kept by :func:`ingest_friend_lines`."""
    return current_rows(spark, f"{out_dir}/friend_lists", ["user_id"])


def ingest_profiles(stream: DataFrame, out_dir: str) -> None:
    """Keep ``out_dir/profiles`` keyed by user_id, the latest (source_file, byte_offset)
    winning even when an older file lands late, plus the quarantine of bad lines."""
    parsed = parse_profile_lines(distinct_lines(stream), dedupe=False)
    _quarantine(parsed.where(F.col("reason").isNotNull())
                .select("source_file", "byte_offset", "line", "reason"), out_dir, "profile_line_rejects")
    latest = (parsed.where(F.col("reason").isNull()).groupBy("user_id")
              .agg(F.max_by(F.struct(*PROFILE_FIELDS), F.struct("source_file", "byte_offset")).alias("p"))
              .select("user_id", *[F.col(f"p.{c}").alias(c) for c in PROFILE_FIELDS]))
    run_until_caught_up(latest.writeStream.outputMode("update")
                        .foreachBatch(upsert_batch(f"{out_dir}/profiles"))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/profiles"))


def profile_table(out_dir: str, spark) -> DataFrame:
    return current_rows(spark, f"{out_dir}/profiles", ["user_id"])


def _mutual_batch(out_dir: str, current: Callable[[DataFrame], DataFrame] | None = None):
    """``foreachBatch`` step: log the batch's valid lines, then recompute only the pairs
    with an end among the users those lines touch, and upsert them by pair key.

    By default all lines of a user add up to their list, which only grows.
    ``current`` picks the lines that still count where newer ones replace older
    ones; pairs that stop qualifying are then written as deletions. Each batch
    writes to its own folders, so a replayed batch replaces its own output.
    """
    lines_log = f"{out_dir}/valid_lines"
    table_log = f"{out_dir}/mutual_friends"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{lines_log}/batch_id={batch_id}"))
        lines = spark.read.parquet(lines_log).where(F.col("batch_id") <= batch_id)
        touched = lines.where(F.col("batch_id") == batch_id).select("user_id").distinct()
        counted = current(lines) if current else lines
        darcs = counted.select("user_id", F.explode("friends").alias("friend_id")).distinct()
        near = (darcs.join(touched, "user_id", "left_semi")
                .unionByName(darcs.join(touched.withColumnRenamed("user_id", "friend_id"), "friend_id",
                                        "left_semi")).distinct())
        fresh = mutual_friends(darcs, list_sizes(darcs), reciprocal_pairs(near))
        out = fresh.select("user_a", "user_b", "mutual_friends", F.lit(False).alias(DELETED_COLUMN))
        if current and path_exists(spark, table_log):
            before = _rows_before(spark, table_log, batch_id)
            stale_a = before.join(touched.withColumnRenamed("user_id", "user_a"), "user_a", "left_semi")
            stale_b = before.join(touched.withColumnRenamed("user_id", "user_b"), "user_b", "left_semi")
            stale = (stale_a.unionByName(stale_b).select("user_a", "user_b").distinct()
                     .join(fresh.select("user_a", "user_b"), ["user_a", "user_b"], "left_anti"))
            out = out.unionByName(stale.select("user_a", "user_b",
                                               F.lit(None).cast("array<bigint>").alias("mutual_friends"),
                                               F.lit(True).alias(DELETED_COLUMN)))
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{table_log}/batch_id={batch_id}"))
    return step


def _rows_before(spark, table_log: str, batch_id: int) -> DataFrame:
    """Current pairs as of the end of the previous batch (a replayed batch ignores itself)."""
    log = spark.read.parquet(table_log).where(F.col(BATCH_COLUMN) < batch_id)
    latest = (log.groupBy("user_a", "user_b")
              .agg(F.max_by(F.col(DELETED_COLUMN), F.col(BATCH_COLUMN)).alias("_gone")))
    return latest.where(~F.col("_gone")).select("user_a", "user_b")


def maintain_mutual_friends(stream: DataFrame, out_dir: str) -> None:
    """Keep ``out_dir/mutual_friends`` (keyed by pair) current as friend-list lines land."""
    parsed = parse_friend_lines(distinct_lines(stream), dedupe=False)
    valid = parsed.where(F.col("reason").isNull()).select("user_id", "friends")
    run_until_caught_up(valid.writeStream.foreachBatch(_mutual_batch(out_dir))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/mutual_friends"))


def maintain_mutual_friends_of_exports(stream: DataFrame, out_dir: str) -> None:
    """Keep ``out_dir/mutual_friends`` current as exports of whole lists land.

    A user's latest export replaces their older lists, even when it is empty; an
    older export that lands later changes nothing.
    """
    parsed = parse_friend_lines(distinct_lines(stream), dedupe=False, keep=["export_date"])
    valid = (parsed.where(F.col("reason").isNull() & F.col("export_date").isNotNull())
             .select("user_id", "friends", "export_date"))
    run_until_caught_up(valid.writeStream.foreachBatch(_mutual_batch(out_dir, latest_lists))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/mutual_friends"))


def mutual_friends_table(out_dir: str, spark) -> DataFrame:
    return current_rows(spark, f"{out_dir}/mutual_friends", ["user_a", "user_b"])
