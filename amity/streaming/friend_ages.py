"""The friend-age table, kept current while friend lists and profiles land.

Both inputs feed one streaming query, so one checkpoint holds the progress of
both. A user's average is kept as two sums, listed friends and their ages. Each
batch logs by how much it changes these sums: by the ages of newly listed
friends, and by the changed ages of friends who were listed before. Only users
whose sums or own profile changed are then written anew. A batch that is
repeated after a failure replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.ages import stage_rows, user_ages
from amity.operators.skew import salted_join
from amity.sources.friend_lines import LINE_KEY, list_entries, parse_friend_lines
from amity.sources.profile_lines import PROFILE_FIELDS, latest_profiles, parse_profile_lines
from amity.streaming.common import BATCH_COLUMN, current_rows, run_until_caught_up, upsert_batch

ENTRIES = "user_id bigint, friend_id bigint"
PROFILES = "user_id bigint, source_file string, byte_offset bigint, " + ", ".join(f"{f} string" for f in PROFILE_FIELDS)
SUMS = "user_id bigint, friends bigint, age_sum bigint"


def _known_ages(profiles: DataFrame, as_of_year: int, name: str) -> DataFrame:
    """(friend_id, ``name``): ages, 0 where unknown, as the average counts them."""
    return user_ages(profiles, as_of_year).select(F.col("user_id").alias("friend_id"), F.coalesce("age", F.lit(0)).alias(name))


def _step(out_dir: str, as_of_year: int):
    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def log(name: str, schema: str) -> DataFrame:
            return (spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(f"{out_dir}/{name}")
                    .where(F.col(BATCH_COLUMN) <= batch_id))

        batch.persist()
        friends = parse_friend_lines(batch.where("kind = 'friends'"), dedupe=False).where("reason is null")
        upsert_batch(f"{out_dir}/entries")(list_entries(friends), batch_id)
        people = parse_profile_lines(batch.where("kind = 'profile'"), dedupe=False).where("reason is null")
        upsert_batch(f"{out_dir}/profile_lines")(people.select("user_id", "source_file", "byte_offset", *PROFILE_FIELDS), batch_id)
        batch.unpersist()

        is_new = F.col(BATCH_COLUMN) == batch_id
        entries, lines = log("entries", ENTRIES), log("profile_lines", PROFILES)
        landed = lines.where(is_new).select("user_id").distinct()
        profiles = latest_profiles(lines)
        before = latest_profiles(lines.where(~is_new).join(landed, "user_id", "left_semi"))
        changes = (_known_ages(profiles.join(landed, "user_id", "left_semi"), as_of_year, "age")
                   .join(_known_ages(before, as_of_year, "old_age"), "friend_id", "left")
                   .select("friend_id", (F.col("age") - F.coalesce("old_age", F.lit(0))).alias("age")).where("age <> 0"))

        listed = salted_join(entries.where(is_new).select("user_id", "friend_id"), _known_ages(profiles, as_of_year, "age"),
                             ["friend_id"], "left").select("user_id", F.lit(1).alias("friends"), "age")
        aged = salted_join(entries.where(~is_new).select("user_id", "friend_id"), changes,
                           ["friend_id"]).select("user_id", F.lit(0).alias("friends"), "age")
        sums = (listed.unionByName(aged).groupBy("user_id")
                .agg(F.sum("friends").alias("friends"), F.coalesce(F.sum("age"), F.lit(0)).cast("bigint").alias("age_sum")))
        upsert_batch(f"{out_dir}/sums")(sums, batch_id)

        sums = log("sums", SUMS)
        touched = sums.where(is_new).select("user_id").union(landed).distinct()
        averages = (sums.join(touched, "user_id", "left_semi").groupBy("user_id")
                    .agg((F.sum("age_sum") / F.sum("friends")).alias("avg_friend_age")))
        upsert_batch(f"{out_dir}/friend_ages")(stage_rows(averages, profiles), batch_id)
    return step


def maintain_friend_ages(friend_lines: DataFrame, profile_lines: DataFrame, out_dir: str, as_of_year: int) -> None:
    """Keep ``out_dir/friend_ages``, keyed by user_id, current with all lines of both streams landed so far."""
    rows = [stream.select(F.lit(kind).alias("kind"), *LINE_KEY, "line", "landed_at")
            for kind, stream in (("friends", friend_lines), ("profile", profile_lines))]
    lines = rows[0].unionByName(rows[1]).dropDuplicates(["kind", *LINE_KEY])
    run_until_caught_up(lines.writeStream.foreachBatch(_step(out_dir, as_of_year))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/friend_ages"))


def friend_age_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: address, birth date and friend-age average of every user with friends."""
    return current_rows(spark, f"{out_dir}/friend_ages", ["user_id"])
