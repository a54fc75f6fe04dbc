"""Streaming jobs: several landing files, a stop and a restart, and replayed deliveries
end with the same tables as the batch readers."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from amity.operators.ages import average_friend_age, stage_rows, user_ages
from amity.operators.graph import list_sizes, reciprocal_pairs
from amity.operators.mutual import mutual_friends
from amity.sources import friend_lines, lookups, profile_lines
from amity.streaming import friend_ages, ingest
from amity.streaming import lookups as lookup_streams
from amity.streaming.common import folder_stream


def _land(df, folder, files):
    """Write the rows into ``files`` parquet files in landing order (one landing per file)."""
    ordered = df.withColumn("_k", F.dense_rank().over(Window.orderBy("source_file")) % files)
    for k in range(files):
        part = ordered.where(F.col("_k") == k).drop("_k")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"land-{k:03d}"))


def _landing(spark, raw, files=4):
    root = tempfile.mkdtemp(prefix="landing-")
    _land(raw, os.path.join(root, "staged"), files)
    return root


def _stream_files(spark, root, schema, upto):
    """Expose the first ``upto`` staged landings in the live folder, then stream it."""
    live = os.path.join(root, "live")
    os.makedirs(live, exist_ok=True)
    staged = sorted(os.listdir(os.path.join(root, "staged")))
    for name in staged[:upto]:
        src = os.path.join(root, "staged", name)
        for f in os.listdir(src):
            if f.endswith(".parquet") and not os.path.exists(os.path.join(live, f"{name}-{f}")):
                os.link(os.path.join(src, f), os.path.join(live, f"{name}-{f}"))
    return folder_stream(spark, live, schema, max_files_per_trigger=1)


def test_friend_list_ingest_survives_a_restart(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/friend_list_lines.parquet")
    root = _landing(spark, raw)
    out = tempfile.mkdtemp(prefix="out-")
    ingest.ingest_friend_lines(_stream_files(spark, root, raw.schema, 2), out)
    ingest.ingest_friend_lines(_stream_files(spark, root, raw.schema, 4), out)
    got = sorted((r.user_id, tuple(r.friends)) for r in ingest.friend_list_table(out, spark).collect())
    want = sorted((r.user_id, tuple(r.friends)) for r in friend_lines.read_friend_lists(raw).collect())
    assert got == want
    rejects = spark.read.parquet(f"{out}/friend_line_rejects")
    assert rejects.count() == friend_lines.friend_line_rejects(raw).count()


def test_incremental_mutual_friends_match_the_batch_result(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/friend_list_lines.parquet")
    root = _landing(spark, raw, 3)
    out = tempfile.mkdtemp(prefix="out-")
    ingest.maintain_mutual_friends(_stream_files(spark, root, raw.schema, 1), out)
    ingest.maintain_mutual_friends(_stream_files(spark, root, raw.schema, 3), out)
    darcs = friend_lines.friend_sets(raw)
    want = mutual_friends(darcs, list_sizes(darcs), reciprocal_pairs(darcs))
    got = ingest.mutual_friends_table(out, spark)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_profile_upserts_keep_the_latest_position(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/profile_lines.parquet")
    # land newest files first, so older files arrive late
    root = tempfile.mkdtemp(prefix="landing-")
    files = [r[0] for r in raw.select("source_file").distinct().orderBy(F.desc("source_file")).collect()]
    for i, name in enumerate(files):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(
            os.path.join(root, "staged", f"land-{i:03d}"))
    out = tempfile.mkdtemp(prefix="out-")
    ingest.ingest_profiles(_stream_files(spark, root, raw.schema, len(files)), out)
    got = sorted(map(tuple, ingest.profile_table(out, spark).collect()))
    want = sorted(map(tuple, profile_lines.read_profiles(raw).collect()))
    assert got == want


def test_streamed_lookup_answers_once_per_request(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/odd/pair_lookups.parquet")
    root = tempfile.mkdtemp(prefix="landing-")
    # every row twice, in two separate landings: a retried delivery of the whole log
    raw.coalesce(1).write.parquet(os.path.join(root, "staged", "land-000"))
    raw.coalesce(1).write.parquet(os.path.join(root, "staged", "land-001"))
    fl = spark.read.parquet(f"{data_root}/odd/friend_list_lines.parquet")
    darcs = friend_lines.friend_sets(fl)
    mutual = mutual_friends(darcs, list_sizes(darcs), reciprocal_pairs(darcs))
    out = tempfile.mkdtemp(prefix="out-")
    lookup_streams.answer_lookups(_stream_files(spark, root, raw.schema, 1), mutual, out)
    lookup_streams.answer_lookups(_stream_files(spark, root, raw.schema, 2), mutual, out)
    answers = spark.read.parquet(f"{out}/answers")
    assert answers.count() == lookups.distinct_lookups(raw).count()
    assert answers.select("lookup_id").distinct().count() == answers.count()


def test_friend_ages_follow_profiles_that_land_later(spark, data_root):
    friends = spark.read.parquet(f"{data_root}/odd/friend_list_lines.parquet")
    people = spark.read.parquet(f"{data_root}/odd/profile_lines.parquet")
    friend_root, people_root = _landing(spark, friends, 2), _landing(spark, people, 3)
    out = tempfile.mkdtemp(prefix="out-")
    for friend_files, people_files in ((1, 1), (2, 3)):
        friend_ages.maintain_friend_ages(_stream_files(spark, friend_root, friends.schema, friend_files),
                                         _stream_files(spark, people_root, people.schema, people_files), out, 2019)
    profiles = profile_lines.read_profiles(people)
    entries = friend_lines.list_entries(friend_lines.valid_friend_lines(friends))
    want = stage_rows(average_friend_age(entries, user_ages(profiles, 2019)), profiles)
    got = friend_ages.friend_age_table(spark, out)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
