"""Streaming reports over a folder of tables: each function takes (spark, tables_dir).

Each run streams the table from the start into a new folder under the shared
checkpoint folder, stops once it has caught up, and returns the table the
stream keeps. Pointing the same jobs at a landing folder with a fixed output
folder makes them incremental: a rerun resumes from its checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.plans.friend_graph import (DEFAULT_AS_OF_YEAR, FRIEND_EXPORTS, FRIEND_LINES, PAIR_LOOKUPS, PROFILE_LINES,
                                      FriendGraph)
from amity.session import fresh_path
from amity.sources.profile_lines import PROFILE_FIELDS
from amity.streaming import friend_ages, ingest
from amity.streaming import lookups as lookup_streams
from amity.streaming.common import current_rows, table_stream


def friend_lines_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user friend lists kept current by the friend-line stream."""
    out = fresh_path(spark, "friend_lines_stream")
    ingest.ingest_friend_lines(table_stream(spark, tables_dir, FRIEND_LINES), out)
    return ingest.friend_list_table(out, spark).select("user_id", "friends")


def mutual_friends_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends kept current pair by pair as friend-list lines stream in."""
    out = fresh_path(spark, "mutual_friends_stream")
    ingest.maintain_mutual_friends(table_stream(spark, tables_dir, FRIEND_LINES), out)
    return ingest.mutual_friends_table(out, spark).select("user_a", "user_b", "mutual_friends")


def mutual_friends_from_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual friends kept current as exports of whole friend lists stream in."""
    out = fresh_path(spark, "mutual_friends_exports_stream")
    ingest.maintain_mutual_friends_of_exports(table_stream(spark, tables_dir, FRIEND_EXPORTS), out)
    return ingest.mutual_friends_table(out, spark).select("user_a", "user_b", "mutual_friends")


def profile_upserts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current profiles kept by the profile-line stream, latest position winning."""
    out = fresh_path(spark, "profiles_stream")
    ingest.ingest_profiles(table_stream(spark, tables_dir, PROFILE_LINES), out)
    return ingest.profile_table(out, spark).select("user_id", *PROFILE_FIELDS)


def pair_lookup_stream_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to streamed lookups against the saved mutual-friends table."""
    out = fresh_path(spark, "lookup_answers_stream")
    g = FriendGraph.from_dir(spark, tables_dir)
    g.mutual.write.parquet(f"{out}/mutual_friends")
    saved = spark.read.parquet(f"{out}/mutual_friends")
    lookup_streams.answer_lookups(table_stream(spark, tables_dir, PAIR_LOOKUPS), saved, out)
    return spark.read.parquet(f"{out}/answers").select("lookup_id", "user_a", "user_b", "mutual_friends")


def lookups_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly lookup counts by request time, on time and late."""
    out = fresh_path(spark, "lookups_per_hour_stream")
    lookup_streams.hourly_lookups(table_stream(spark, tables_dir, PAIR_LOOKUPS), out)
    return current_rows(spark, f"{out}/hourly", ["window_start"]).select(
        "window_start", F.col("on_time").cast("bigint"), F.col("late").cast("bigint"))


def most_looked_up_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten users looked up most, as the running ranking stands at the end of the stream."""
    out = fresh_path(spark, "looked_up_users_stream")
    lookup_streams.rank_looked_up_users(table_stream(spark, tables_dir, PAIR_LOOKUPS), out, 10)
    return lookup_streams.latest_ranking(spark, out)


def analyst_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working sessions of each analyst from the lookup stream."""
    out = fresh_path(spark, "analyst_sessions_stream")
    lookup_streams.analyst_sessions(table_stream(spark, tables_dir, PAIR_LOOKUPS), out)
    return lookup_streams.current_sessions(spark, out)


def lookup_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times when an analyst looked up far more pairs than usual, from the lookup stream."""
    out = fresh_path(spark, "lookup_surges_stream")
    lookup_streams.watch_surges(table_stream(spark, tables_dir, PAIR_LOOKUPS), out)
    return lookup_streams.current_surges(spark, out)


def friend_ages_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-age averages and addresses, kept current as friend lists and profiles stream in."""
    out = fresh_path(spark, "friend_ages_stream")
    friend_ages.maintain_friend_ages(table_stream(spark, tables_dir, FRIEND_LINES),
                                     table_stream(spark, tables_dir, PROFILE_LINES), out, DEFAULT_AS_OF_YEAR)
    return friend_ages.friend_age_table(spark, out)
