"""Friend lists as they stood at a moment: late files and earlier answers explained.

A list entry stands from ``since`` until just before ``until`` (null: for good).
Moments may be days, or places in the order in which files arrived. Lists at a
moment are never put together: an entry meets a question if it stood then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.functions.time import utc_date
from amity.operators.exports import dated_entries, export_dates
from amity.operators.ordering import global_rank
from amity.operators.skew import salted_join
from amity.session import written
from amity.sources.friend_lines import parse_friend_lines

FILE = ["source_file", "export_date", "landed_at"]
#: A file that lands this many days after its export date, or later, is late.
LATE_AFTER_DAYS = 2


def _stood(moment: str = "moment") -> Column:
    return (F.col("since") <= F.col(moment)) & (F.col("until").isNull() | (F.col("until") > F.col(moment)))


def shared_friends_at(asked: DataFrame, entries: DataFrame) -> DataFrame:
    """Each friend that two mutual friends shared at a moment: user_a, user_b, moment and member.

    ``asked`` has distinct ``user_a`` < ``user_b`` and ``moment``; pairs that didn't name
    each other then have no rows. ``entries`` has user_id, friend_id, since and
    until. The user with fewer entries is walked, the other one's are probed.
    """
    question = ["user_a", "user_b", "moment"]
    times = ["since", "until"]
    for owner, friend in (("user_a", "user_b"), ("user_b", "user_a")):
        named = entries.select(F.col("user_id").alias(owner), F.col("friend_id").alias(friend), *times)
        asked = asked.join(named, ["user_a", "user_b"]).where(_stood()).select(question)
    asked = written(asked, "friends-then")
    sizes = written(entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")), "entry-counts")
    sized = asked
    for side in ("a", "b"):
        sized = salted_join(sized, sizes.select(F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"n_{side}")),
                            [f"user_{side}"])
    walk_a = F.col("n_a") <= F.col("n_b")
    walks = sized.select(
        *question, F.when(walk_a, F.col("user_a")).otherwise(F.col("user_b")).alias("walked"),
        F.when(walk_a, F.col("user_b")).otherwise(F.col("user_a")).alias("probed"))
    met = salted_join(walks, entries.select(F.col("user_id").alias("walked"), F.col("friend_id").alias("member"), *times),
                      ["walked"]).where(_stood()).drop(*times)
    probed = entries.select(F.col("user_id").alias("probed"), F.col("friend_id").alias("member"), *times)
    return met.join(probed, ["probed", "member"]).where(_stood()).select(*question, "member")


def arrived_entries(lines: DataFrame) -> DataFrame:
    """List entries by the arrival of files: user_id, friend_id, since and until.

    ``lines`` has user_id, friends, export_date and ``arrived``, the place of
    the line's file in the order of arrival. An entry stands once its file has
    arrived, until the first file with a newer list of the user. An older
    list that comes after a newer one never stands.
    """
    newer = Window.partitionBy("user_id").orderBy(F.desc("export_date")).rowsBetween(Window.unboundedPreceding, -1)
    exports = written(lines.groupBy("user_id", "export_date").agg(F.min("arrived").alias("first")).select(
        "user_id", "export_date", F.min("first").over(newer).alias("until")), "arrived-exports")
    named = written(lines.select("user_id", "export_date", "arrived", F.explode(F.array_distinct("friends")).alias("friend_id"))
                    .groupBy("user_id", "export_date", "friend_id").agg(F.min("arrived").alias("since")), "arrived-entries")
    return (named.join(exports, ["user_id", "export_date"]).where(F.col("until").isNull() | (F.col("since") < F.col("until")))
            .select("user_id", "friend_id", "since", "until"))


def late_file_impact(raw: DataFrame) -> DataFrame:
    """How each late file changed the numbers of friends that pairs share when it arrived.

    ``raw`` holds export lines. Only pairs with a user whose list the file
    changed are counted, right before and right after it. Returns one row per
    late file: its columns, pairs_raised, pairs_lowered and net_change.
    """
    files = written(global_rank(raw.select(*FILE).distinct(), [F.asc("landed_at"), F.asc("source_file"), F.asc("export_date")])
                    .withColumnRenamed("rank", "arrived"), "files")
    parsed = written(parse_friend_lines(raw, keep=["export_date"]).where("reason is null")
                     .select("user_id", "friends", *FILE), "export-lines")
    entries = written(arrived_entries(salted_join(parsed, files, FILE)), "standing-entries")
    late = files.where(utc_date("landed_at") >= F.date_add("export_date", LATE_AFTER_DAYS))
    # A list changes where one of its entries begins or ends.
    changed = written(entries.select("user_id", F.explode(F.array("since", "until")).alias("arrived")).distinct()
                      .join(late.select("arrived"), "arrived", "left_semi"), "changed-lists")
    moments = changed.select("user_id", F.explode(F.array(F.col("arrived") - 1, F.col("arrived"))).alias("moment"), "arrived")
    partners = salted_join(entries, moments, ["user_id"]).where(_stood()).where("user_id != friend_id")
    pairs = written(partners.select(F.least("user_id", "friend_id").alias("user_a"), F.greatest("user_id", "friend_id").alias("user_b"),
                                    "moment", "arrived").distinct(), "pairs-to-compare")
    shared = written(shared_friends_at(pairs.drop("arrived").distinct(), entries).groupBy("user_a", "user_b", "moment").agg(
        F.count(F.lit(1)).alias("n")), "shared-then")
    changes = pairs.join(shared, ["user_a", "user_b", "moment"]).groupBy("arrived", "user_a", "user_b").agg(
        F.sum(F.when(F.col("moment") == F.col("arrived"), F.col("n")).otherwise(-F.col("n"))).alias("change"))
    sums = changes.groupBy("arrived").agg(
        F.count_if(F.col("change") > 0).alias("pairs_raised"), F.count_if(F.col("change") < 0).alias("pairs_lowered"),
        F.sum("change").alias("net_change"))
    return late.join(sums, "arrived", "left").select(
        *FILE, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("pairs_raised", "pairs_lowered", "net_change")])


def lookup_answers(lookups: DataFrame, lines: DataFrame) -> DataFrame:
    """Answers to pair lookups from the lists that stood on the UTC day of each request.

    ``lookups`` are parsed requests, ``lines`` valid export lines. Returns
    lookup_id, user_a, user_b, the dates ``export_a`` and ``export_b`` of the two lists
    (null without a list by then) and ``mutual_friends`` (null if the two weren't
    friends or shared nobody).
    """
    lines = written(lines, "export-lines")
    asked = written(lookups.select("lookup_id", "user_a", "user_b", utc_date("requested_at").alias("moment")), "lookups")
    question = ["user_a", "user_b", "moment"]
    dates = export_dates(lines).select("user_id", F.col("export_date").alias("since"), F.col("next_export").alias("until"))
    people = asked.where("user_a is not null").select(
        F.explode(F.array("user_a", "user_b")).alias("user_id"), "moment").distinct()
    exports = written(people.join(dates, "user_id").where(_stood()).select("user_id", "moment", "since"), "exports-then")
    entries = written(dated_entries(lines).select(
        "user_id", "friend_id", F.col("export_date").alias("since"), F.col("next_export").alias("until")), "standing-entries")
    shared = written(shared_friends_at(asked.where("user_a < user_b").select(question).distinct(), entries).groupBy(question).agg(
        F.array_sort(F.collect_list("member")).alias("mutual_friends")), "answers")
    answered = asked
    for side in ("a", "b"):
        then = exports.select(F.col("user_id").alias(f"user_{side}"), "moment", F.col("since").alias(f"export_{side}"))
        answered = answered.join(then, [f"user_{side}", "moment"], "left")
    return answered.join(shared, question, "left").select(
        "lookup_id", "user_a", "user_b", "export_a", "export_b", "mutual_friends")
