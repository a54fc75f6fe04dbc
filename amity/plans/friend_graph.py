"""One object that derives every relation of the friendship graph from the raw tables.

``FriendGraph`` holds the raw line tables and builds each relation when it is
first asked for, once per object. The relations that most reports join (parsed
lines, list entries, list sizes, friendships, degrees, mutual friends and profiles) are written to the
checkpoint folder: the lines are parsed once, and adaptive execution can split
the joins of accounts that hold a large share of the rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from amity.operators import ages as age_ops
from amity.operators import graph as graph_ops
from amity.operators import mutual as mutual_ops
from amity.operators import structure
from amity.session import written
from amity.sources import friend_lines, lookups, profile_lines

FRIEND_LINES = "friend_list_lines"
PROFILE_LINES = "profile_lines"
PAIR_LOOKUPS = "pair_lookups"
FRIEND_EXPORTS = "friend_list_exports"

DEFAULT_AS_OF_YEAR = 2019


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class FriendGraph:
    """Relations of one friendship graph, built on demand from raw line tables."""

    def __init__(self, friend_line_rows: DataFrame, profile_line_rows: DataFrame | None = None,
                 lookup_rows: DataFrame | None = None, as_of_year: int | None = DEFAULT_AS_OF_YEAR):
        self.friend_line_rows = friend_line_rows
        self.profile_line_rows = profile_line_rows
        self.lookup_rows = lookup_rows
        self.as_of_year = as_of_year

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str,
                 as_of_year: int | None = DEFAULT_AS_OF_YEAR) -> "FriendGraph":
        return cls(read_table(spark, tables_dir, FRIEND_LINES),
                   read_table(spark, tables_dir, PROFILE_LINES),
                   read_table(spark, tables_dir, PAIR_LOOKUPS),
                   as_of_year=as_of_year)

    @property
    def spark(self) -> SparkSession:
        return self.friend_line_rows.sparkSession

    # friend lists -------------------------------------------------------
    @cached_property
    def friend_lists(self) -> DataFrame:
        return friend_lines.read_friend_lists(self.friend_line_rows)

    @cached_property
    def lines(self) -> DataFrame:
        """Valid lines, parsed once for all relations below."""
        return written(friend_lines.valid_friend_lines(self.friend_line_rows), "friend-lines")

    @cached_property
    def users(self) -> DataFrame:
        return self.lines.select("user_id").distinct()

    @cached_property
    def arcs(self) -> DataFrame:
        return friend_lines.list_entries(self.lines)

    @cached_property
    def darcs(self) -> DataFrame:
        return written(friend_lines.sorted_list_sets(self.lines), "list-entries")

    @cached_property
    def sizes(self) -> DataFrame:
        return written(graph_ops.list_sizes(self.darcs), "list-sizes")

    @cached_property
    def edges(self) -> DataFrame:
        return written(graph_ops.reciprocal_pairs(self.darcs), "friendships")

    @cached_property
    def neighbors(self) -> DataFrame:
        return graph_ops.neighbors(self.edges)

    @cached_property
    def degrees(self) -> DataFrame:
        return written(graph_ops.degrees(self.edges), "degrees")

    @cached_property
    def oriented(self) -> DataFrame:
        return written(structure.oriented_edges(self.edges, self.degrees), "oriented-friendships")

    @cached_property
    def mutual(self) -> DataFrame:
        return written(mutual_ops.mutual_friends(self.darcs, self.sizes, self.edges), "mutual-friends")

    @cached_property
    def shared_counts(self) -> DataFrame:
        """How many friends each pair shares, without their lists."""
        return written(mutual_ops.shared_friend_counts(self.darcs, self.sizes, self.edges), "shared-friend-counts")

    # profiles -----------------------------------------------------------
    def _need_profiles(self) -> DataFrame:
        if self.profile_line_rows is None:
            raise ValueError("this relation needs profile lines")
        return self.profile_line_rows

    @cached_property
    def profiles(self) -> DataFrame:
        return written(profile_lines.read_profiles(self._need_profiles()), "profiles")

    @cached_property
    def ages(self) -> DataFrame:
        return age_ops.user_ages(self.profiles, self.as_of_year)

    @cached_property
    def averages(self) -> DataFrame:
        return age_ops.average_friend_age(self.arcs, self.ages)

    @cached_property
    def stage(self) -> DataFrame:
        return age_ops.stage_rows(self.averages, self.profiles)

    # lookups ------------------------------------------------------------
    @cached_property
    def lookups(self) -> DataFrame:
        if self.lookup_rows is None:
            raise ValueError("this relation needs the pair-lookup log")
        return lookups.parse_lookups(self.lookup_rows)
