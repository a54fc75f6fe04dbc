"""Streaming jobs over the pair-lookup log.

Retried deliveries repeat a whole row. The stream's state remembers every
``lookup_id``, without a watermark, so a lookup counts once however late or in
whatever order its files arrive. Aggregations keep their state (one row per
hour or per user) without a watermark too, rather than drop late requests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators.ordering import top_k
from amity.operators.surges import DAY_KEY, REACH, joined_surges, surge_pieces, touched_days, with_day
from amity.sources.lookups import parse_lookups
from amity.streaming.common import (BATCH_COLUMN, DELETED_COLUMN, current_rows, path_exists,
                                    run_until_caught_up, upsert_batch)

#: Lookups this far apart still share a session; a gap of 30 minutes starts a new one.
SESSION_GAP = "1799999999 microseconds"


def distinct_lookups(stream: DataFrame) -> DataFrame:
    """Drop retried deliveries (same lookup_id) from a stream of lookup rows."""
    return stream.dropDuplicates(["lookup_id"])


def _parsed(stream: DataFrame) -> DataFrame:
    """Parse ids of an already de-duplicated stream (no batch de-duplication)."""
    return parse_lookups(stream, dedupe=False)


def answer_lookups(stream: DataFrame, mutual: DataFrame, out_dir: str) -> None:
    """Append one answer per request to ``out_dir/answers``: the pair's shared friends from
    the saved mutual-friends table, or null. The file sink commits exactly once per batch,
    and the checkpoint keeps retried deliveries from being answered again after a restart."""
    answers = (_parsed(distinct_lookups(stream)).select("lookup_id", "user_a", "user_b")
               .join(mutual, ["user_a", "user_b"], "left")
               .select("lookup_id", "user_a", "user_b", "mutual_friends"))
    run_until_caught_up(answers.writeStream.format("parquet").option("path", f"{out_dir}/answers")
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/answers"))


def hourly_lookups(stream: DataFrame, out_dir: str) -> None:
    """Per one-hour window of request time: on-time and late lookup counts (upsert log
    ``out_dir/hourly``), and every late lookup in the side table ``out_dir/late``.

    A lookup is late when it arrives an hour or more after its window closes.
    """
    rows = distinct_lookups(stream).select(
        "lookup_id", "requested_at", "received_at",
        F.window("requested_at", "1 hour").alias("w"))
    rows = rows.select("*", (F.col("received_at") >= F.col("w.end") + F.expr("INTERVAL 1 HOUR")).alias("late"))
    run_until_caught_up(rows.where("late").select("lookup_id", "requested_at", "received_at",
                                                  F.col("w.start").alias("window_start"))
                        .writeStream.format("parquet").option("path", f"{out_dir}/late")
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/late"))
    counts = (rows.groupBy(F.col("w.start").alias("window_start"))
              .agg(F.count_if(~F.col("late")).alias("on_time"), F.count_if("late").alias("late")))
    run_until_caught_up(counts.writeStream.outputMode("update")
                        .foreachBatch(upsert_batch(f"{out_dir}/hourly"))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/hourly"))


def _ranking_step(out_dir: str, k: int):
    def step(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(f"{out_dir}/counts")(batch, batch_id)
        counts = current_rows(batch.sparkSession, f"{out_dir}/counts", ["user_id"])
        ranked = top_k(counts, [F.desc("lookups"), F.asc("user_id")], k).select(
            F.col("rank").cast("int"), "user_id", "lookups")
        upsert_batch(f"{out_dir}/ranking")(ranked, batch_id)
    return step


def rank_looked_up_users(stream: DataFrame, out_dir: str, k: int = 10) -> None:
    """Running top-k users by number of lookups naming them (each distinct valid id once per
    lookup). Counts are kept in state; after each batch the ranking is refreshed."""
    ids = (_parsed(distinct_lookups(stream))
           .select(F.explode(F.array_distinct(F.array("id_a", "id_b"))).alias("user_id"))
           .where("user_id is not null"))
    counts = ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("lookups"))
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(_ranking_step(out_dir, k))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/counts"))


def latest_ranking(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranking written by the most recent batch."""
    log = spark.read.parquet(f"{out_dir}/ranking")
    last = log.agg(F.max("batch_id")).first()[0]
    return log.where(F.col("batch_id") == F.lit(last)).select("rank", "user_id", "lookups")


def _session_step(out_dir: str, gap: str):
    """``foreachBatch`` step: log the batch's lookups, re-sessionize only the analysts the
    batch touches, and upsert their sessions (sessions that merged away become deletions)."""
    log_path = f"{out_dir}/lookups"
    table = f"{out_dir}/sessions"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        (batch.select("lookup_id", "requested_by", "requested_at")
         .withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{log_path}/{BATCH_COLUMN}={batch_id}"))
        log = spark.read.parquet(log_path).where(F.col(BATCH_COLUMN) <= batch_id)
        touched = log.where(F.col(BATCH_COLUMN) == batch_id).select("requested_by").distinct()
        events = log.join(touched, "requested_by", "left_semi")
        fresh = (events.groupBy("requested_by", F.session_window("requested_at", gap).alias("s"))
                 .agg(F.min("requested_at").alias("session_start"),
                      F.max("requested_at").alias("session_end"),
                      F.count(F.lit(1)).alias("lookups"))
                 .select("requested_by", "session_start", "session_end", "lookups",
                         F.lit(False).alias(DELETED_COLUMN)))
        out = fresh
        if path_exists(spark, table):
            before = (spark.read.parquet(table).where(F.col(BATCH_COLUMN) < batch_id)
                      .groupBy("requested_by", "session_start")
                      .agg(F.max_by(F.col(DELETED_COLUMN), F.col(BATCH_COLUMN)).alias("_gone"))
                      .where(~F.col("_gone")).join(touched, "requested_by", "left_semi"))
            gone = before.select("requested_by", "session_start").join(
                fresh.select("requested_by", "session_start"), ["requested_by", "session_start"], "left_anti")
            out = out.unionByName(gone.select(
                "requested_by", "session_start", F.lit(None).cast("timestamp").alias("session_end"),
                F.lit(None).cast("bigint").alias("lookups"), F.lit(True).alias(DELETED_COLUMN)))
        (out.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}"))
    return step


def analyst_sessions(stream: DataFrame, out_dir: str, gap: str = SESSION_GAP) -> None:
    """Working sessions per analyst: lookups closer than ``gap`` belong together.

    Retried deliveries are dropped in the stream's state; each batch then
    recomputes the sessions of the analysts it touched, so sessions of idle
    analysts are settled and never rewritten.
    """
    rows = distinct_lookups(stream).where(F.col("requested_by").isNotNull())
    run_until_caught_up(rows.writeStream.foreachBatch(_session_step(out_dir, gap))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/sessions"))


def current_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sessions as they stand after the last batch."""
    return current_rows(spark, f"{out_dir}/sessions", ["requested_by", "session_start"]).select(
        "requested_by", "session_start", "session_end", "lookups")


def _surge_step(out_dir: str):
    """``foreachBatch`` step: log the batch's lookups by day, then work out anew only the
    days of those analysts on which one of them counts."""
    log_path = f"{out_dir}/lookups"

    def step(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        path = f"{log_path}/{BATCH_COLUMN}={batch_id}"
        (with_day(batch.select("requested_by", "requested_at")).hint("rebalance", F.col("day"))
         .write.mode("overwrite").partitionBy("day").parquet(path))
        new = spark.read.schema("requested_by string, requested_at timestamp, day int").parquet(path)
        first, last = new.agg(F.min("day"), F.max("day")).first()
        if first is None:
            return
        days = touched_days(new)
        needed = days.select("requested_by", F.explode(F.sequence(F.col("day") - REACH, F.col("day"))).alias("day"))
        log = (spark.read.schema(f"requested_by string, requested_at timestamp, {BATCH_COLUMN} bigint, day int").parquet(log_path)
               .where((F.col(BATCH_COLUMN) <= batch_id) & F.col("day").between(first - REACH, last + REACH)))
        pieces = surge_pieces(log.join(needed.distinct(), DAY_KEY, "left_semi"))
        # a day whose surges a late lookup has undone is written too, without pieces
        upsert_batch(f"{out_dir}/surge_days")(days.join(pieces, DAY_KEY, "left"), batch_id)
    return step


def watch_surges(stream: DataFrame, out_dir: str) -> None:
    """Keep the surges of every analyst current as lookups arrive, in any order.

    A surge ends, and may begin, as time passes. These moments follow from the
    lookups known so far, so they are written ahead, and corrected if later
    lookups move them. :func:`current_surges` shows them as of a moment.
    """
    rows = distinct_lookups(stream).where(F.col("requested_by").isNotNull())
    run_until_caught_up(rows.writeStream.foreachBatch(_surge_step(out_dir))
                        .option("checkpointLocation", f"{out_dir}/_checkpoints/surges"))


def current_surges(spark: SparkSession, out_dir: str, as_of: datetime.datetime | None = None) -> DataFrame:
    """Surges after the last batch. With ``as_of``, only those begun by then, and
    ``surge_end`` is null while a surge lasts; ``peak`` is that of the whole surge as known so far."""
    surges = joined_surges(current_rows(spark, f"{out_dir}/surge_days", DAY_KEY))
    if as_of is None:
        return surges
    return (surges.where(F.col("surge_start") <= F.lit(as_of))
            .withColumn("surge_end", F.when(F.col("surge_end") <= F.lit(as_of), F.col("surge_end"))))
