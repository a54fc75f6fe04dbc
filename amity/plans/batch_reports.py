"""The four classic friend-graph reports, run in order into one output folder.

1. mutual friends of every reciprocal pair, written as sorted text;
2. the ten pairs sharing most friends, read from that saved text;
3. names and cities of the shared friends of the top pair, also from the saved text;
4. the friend-age ranking, after staging per-user averages as a Parquet table.

Each report gets its own sub-folder, written with Spark's default save mode,
so an existing folder makes the run fail instead of being overwritten.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from amity.operators import ages as age_ops
from amity.operators import details as details_ops
from amity.operators import mutual as mutual_ops
from amity.plans.friend_graph import DEFAULT_AS_OF_YEAR, FriendGraph
from amity.sources import text
from amity.sources.folders import read_line_folder

MANIFEST_SCHEMA = T.StructType([T.StructField("output", T.StringType(), False),
                                T.StructField("rows", T.LongType(), False)])


def write_friend_graph_reports(friend_line_rows: DataFrame, profile_line_rows: DataFrame, out_dir: str,
                               as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict[str, DataFrame]:
    """Run the reports into ``out_dir``/<report>; return the written (line_no, line) of each of the four."""
    spark = friend_line_rows.sparkSession
    g = FriendGraph(friend_line_rows, profile_line_rows, as_of_year=as_of_year)
    out = out_dir.rstrip("/")

    mutual_path = f"{out}/mutual_friends"
    mutual_rows = text.write_mutual_friends_text(g.mutual, mutual_path)
    saved = text.read_mutual_friends_text(spark, mutual_path)

    top = mutual_ops.top_mutual_pairs(saved, 10)
    top_rows = text.write_top_pairs_text(top, f"{out}/top_mutual_pairs")

    first = top.where("rank = 1").select("user_a", "user_b").first()
    a, b = (first["user_a"], first["user_b"]) if first else (-1, -1)
    details = details_ops.mutual_friend_details(saved, g.profiles, a, b)
    details_rows = text.write_friend_details_text(details, f"{out}/mutual_friend_details")

    stage = age_ops.write_stage(g.stage, f"{out}/friend_age_stage")
    ranking = age_ops.rank_friend_ages(stage)
    ranking_rows = text.write_age_ranking_text(ranking, f"{out}/friend_age_ranking")

    return {"mutual_friends": mutual_rows, "top_mutual_pairs": top_rows,
            "mutual_friend_details": details_rows, "friend_age_ranking": ranking_rows}


def run_friend_graph_reports(friend_line_rows: DataFrame, profile_line_rows: DataFrame,
                             out_dir: str, as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Run the reports into ``out_dir``/<report>; return (output, rows) for each of the four."""
    written = write_friend_graph_reports(friend_line_rows, profile_line_rows, out_dir, as_of_year)
    manifest = [(name, lines.count()) for name, lines in written.items()]
    return friend_line_rows.sparkSession.createDataFrame(manifest, MANIFEST_SCHEMA)


def reports_from_text(spark: SparkSession, friends_dir: str, profiles_dir: str, out_dir: str,
                      as_of_year: int = DEFAULT_AS_OF_YEAR) -> DataFrame:
    """Run the reports from folders of raw text files; return every written line: report, line_no, line."""
    written = write_friend_graph_reports(read_line_folder(spark, friends_dir), read_line_folder(spark, profiles_dir),
                                         out_dir, as_of_year)
    return reduce(DataFrame.unionByName, [lines.select(F.lit(name).alias("report"), "line_no", "line")
                                          for name, lines in written.items()])
