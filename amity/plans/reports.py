"""Reports over a folder of raw tables: each function takes (spark, tables_dir).

``tables_dir`` holds ``friend_list_lines.parquet``, ``profile_lines.parquet``,
``pair_lookups.parquet`` and, for changes over time, ``friend_list_exports.parquet``. Reports that write output put it in a new folder
under the session's shared checkpoint folder (``spark.checkpoint.dir``).
Friend ages use birth years as of 2019 unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.operators import ages as age_ops
from amity.operators import approx
from amity.operators import bridges
from amity.operators import centrality
from amity.operators import closure
from amity.operators import compact
from amity.operators import details as details_ops
from amity.operators import exports
from amity.operators import graph as graph_ops
from amity.operators import introductions
from amity.operators import iterative
from amity.operators import learning
from amity.operators import lookups as lookup_ops
from amity.operators import modularity
from amity.operators import mutual as mutual_ops
from amity.operators import neighborhood
from amity.operators import standing
from amity.operators import structure
from amity.operators import vectors
from amity.plans import batch_reports
from amity.plans.friend_graph import FRIEND_EXPORTS, FRIEND_LINES, PAIR_LOOKUPS, PROFILE_LINES, FriendGraph, read_table
from amity.session import fresh_path, written
from amity.sources import audit, friend_lines, profile_lines, text
from amity.sources.lookups import distinct_lookups, parse_lookups

#: The platform's own account, which most users list; reports on people leave it out.
PLATFORM_ID = 1


def _graph(spark: SparkSession, tables_dir: str) -> FriendGraph:
    return FriendGraph.from_dir(spark, tables_dir)


# --- reading ---------------------------------------------------------------

def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed, merged friend list per user (malformed lines dropped)."""
    return _graph(spark, tables_dir).friend_lists


def current_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per user id; the latest valid line wins."""
    return _graph(spark, tables_dir).profiles


def friend_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list lines that fail validation, with the reason, saved as a quarantine table."""
    return written(friend_lines.friend_line_rejects(read_table(spark, tables_dir, FRIEND_LINES)), "friend-line-rejects")


def profile_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile lines that fail validation, with the reason, saved as a quarantine table."""
    return written(profile_lines.profile_line_rejects(read_table(spark, tables_dir, PROFILE_LINES)),
                   "profile-line-rejects")


def profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids with several valid profile lines, the current one and the fields that changed."""
    return profile_lines.profile_conflicts(read_table(spark, tables_dir, PROFILE_LINES))


# --- arcs and pairs --------------------------------------------------------

def friend_arcs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per listed entry: who lists whom."""
    return _graph(spark, tables_dir).arcs


def canonical_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry keyed by its unordered pair, smaller id first, with who listed it."""
    return graph_ops.canonical_pairs(_graph(spark, tables_dir).arcs)


def reciprocal_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs who list each other, with the distinct size of both lists."""
    g = _graph(spark, tables_dir)
    sa = g.sizes.select(F.col("user_id").alias("user_a"), F.col("n").alias("friends_a"))
    sb = g.sizes.select(F.col("user_id").alias("user_b"), F.col("n").alias("friends_b"))
    return g.edges.join(sa, "user_a").join(sb, "user_b").select(
        "user_a", "user_b", "friends_a", "friends_b")


def one_way_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries not listed back, and whether the listed id owns a line."""
    g = _graph(spark, tables_dir)
    owners = g.users.select(F.col("user_id").alias("friend_id"), F.lit(True).alias("_has"))
    return (graph_ops.one_way_arcs(g.darcs).join(owners, "friend_id", "left")
            .select("user_id", "friend_id",
                    F.coalesce("_has", F.lit(False)).alias("friend_has_line")))


# --- mutual friends --------------------------------------------------------

def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared friends of every reciprocal pair that shares any."""
    return _graph(spark, tables_dir).mutual


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).shared_counts


def top_mutual_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten pairs sharing most friends, from the saved mutual-friends table; saved as a table too."""
    g = _graph(spark, tables_dir)
    return written(mutual_ops.top_pairs_by_count(g.shared_counts, g.darcs, g.sizes, 10), "top-mutual-pairs")


def pairs_ranked_by_mutual_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_ops.pairs_ranked_by_mutual_count(_graph(spark, tables_dir).shared_counts)


def mutual_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_ops.mutual_count_histogram(_graph(spark, tables_dir).shared_counts)


def mutual_count_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_ops.mutual_count_quantiles(_graph(spark, tables_dir).shared_counts)


def friend_pairs_without_mutuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return mutual_ops.pairs_without_mutuals(g.edges, g.shared_counts)


def jaccard_friend_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return mutual_ops.jaccard_of_pairs(g.shared_counts, g.sizes)


def best_friend_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mutual_ops.best_friend_per_user(_graph(spark, tables_dir).shared_counts)


def _top_pair(counts: DataFrame) -> tuple[int, int] | None:
    row = counts.orderBy(*mutual_ops.pair_order()).select("user_a", "user_b").first()
    return (row["user_a"], row["user_b"]) if row else None


def mutual_friends_of_top_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of the first user of the top-ranked pair."""
    g = _graph(spark, tables_dir)
    top = _top_pair(mutual_ops.counted(g.mutual))
    user = top[0] if top else -1
    return mutual_ops.mutual_friends_of_user(g.mutual, user)


# --- friend ages -----------------------------------------------------------

def user_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).ages


def average_friend_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _graph(spark, tables_dir).averages


def friend_age_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return age_ops.friend_age_coverage(g.arcs, g.profiles, g.ages)


def stage_friend_ages(spark: SparkSession, tables_dir: str, stage_path: str | None = None) -> DataFrame:
    """Per-user friend-age averages with address and birth date, written as a stage table and read back.

    A run at the same ``stage_path`` replaces the stage; without a path it gets a new folder.
    """
    return age_ops.write_stage(_graph(spark, tables_dir).stage, stage_path or fresh_path(spark, "friend_age_stage"))


def _staged_ranking(spark: SparkSession, tables_dir: str, stage_path: str | None = None) -> DataFrame:
    return age_ops.rank_friend_ages(stage_friend_ages(spark, tables_dir, stage_path))


def friend_age_ranking(spark: SparkSession, tables_dir: str, stage_path: str | None = None) -> DataFrame:
    """Every user with friends, ranked by the average age of the friends they list.

    Stages the averages at ``stage_path``, sorts the stage into the ranking and writes the ranking as text.
    """
    ranking = _staged_ranking(spark, tables_dir, stage_path)
    text.write_age_ranking_text(ranking, fresh_path(spark, "friend_age_ranking"))
    return ranking


def friend_age_ranking_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen lowest rows of the friend-age ranking, in rank order."""
    return age_ops.ranking_tail(stage_friend_ages(spark, tables_dir), 15)


def friend_age_ranking_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three users with the oldest friends on average in each state."""
    g = _graph(spark, tables_dir)
    return age_ops.ranking_by_state(g.stage, 3)


def city_friend_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and city: ranked users living there and the spread of their averages."""
    return age_ops.city_summary(_graph(spark, tables_dir).stage)


# --- text results ----------------------------------------------------------

def write_mutual_friends_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.write_mutual_friends_text(_graph(spark, tables_dir).mutual,
                                          fresh_path(spark, "mutual_friends_text"))


def read_mutual_friends_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write mutual friends as text to a new folder and read the folder back."""
    path = fresh_path(spark, "mutual_friends_text")
    text.write_mutual_friends_text(_graph(spark, tables_dir).mutual, path)
    return text.read_mutual_friends_text(spark, path)


def write_top_pairs_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    top = mutual_ops.top_mutual_pairs(_graph(spark, tables_dir).mutual, 10)
    return text.write_top_pairs_text(top, fresh_path(spark, "top_pairs_text"))


def _top_pair_details(g: FriendGraph, mutual: DataFrame) -> DataFrame:
    top = _top_pair(mutual_ops.counted(mutual))
    if top is None:
        return details_ops.mutual_friend_details(mutual, g.profiles, -1, -1)
    return details_ops.mutual_friend_details(mutual, g.profiles, *top)


def mutual_friend_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and cities of the shared friends of the top-ranked pair, from the saved
    mutual-friends table; the result is also written as text."""
    g = _graph(spark, tables_dir)
    details = written(_top_pair_details(g, g.mutual), "friend-details")
    text.write_friend_details_text(details, fresh_path(spark, "friend_details_text"))
    return details


def write_friend_details_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return text.write_friend_details_text(_top_pair_details(g, g.mutual),
                                          fresh_path(spark, "friend_details_text"))


def write_age_ranking_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranking = _staged_ranking(spark, tables_dir)
    return text.write_age_ranking_text(ranking, fresh_path(spark, "friend_age_ranking"))


def friend_graph_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the four reports in order into one new folder; returns the manifest."""
    return batch_reports.run_friend_graph_reports(
        read_table(spark, tables_dir, FRIEND_LINES), read_table(spark, tables_dir, PROFILE_LINES),
        fresh_path(spark, "friend_graph_reports"))


# --- pair lookups ----------------------------------------------------------

def _mutual_of_lookups(g: FriendGraph) -> DataFrame:
    """Shared friends of the pairs that someone looked up, without those of all other pairs."""
    asked = g.edges.join(g.lookups.select("user_a", "user_b"), ["user_a", "user_b"], "left_semi")
    return mutual_ops.mutual_friends(g.darcs, g.sizes, asked)


def pair_lookup_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return lookup_ops.pair_lookup_answers(g.lookups, _mutual_of_lookups(g))


def mutual_friend_details_for_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return lookup_ops.details_for_lookups(g.lookups, _mutual_of_lookups(g), g.profiles)


def common_friends_any_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return lookup_ops.common_friends_any_pair(g.lookups, g.darcs, g.sizes)


def lookups_by_analyst_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookup_ops.lookups_by_analyst_day(_graph(spark, tables_dir).lookups)


def pair_lookup_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analyst, how long lookups take to reach the log."""
    return lookup_ops.lookup_latency(distinct_lookups(read_table(spark, tables_dir, PAIR_LOOKUPS)))


# --- successive exports ------------------------------------------------------

def _dated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.dated_entries(exports.valid_export_lines(read_table(spark, tables_dir, FRIEND_EXPORTS)))


def friend_list_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friends added and removed between consecutive exports of each user's list."""
    return exports.friend_list_changes(_dated_entries(spark, tables_dir))


def friendship_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods during which each pair of users were mutual friends."""
    return exports.friendship_history(_dated_entries(spark, tables_dir))


def friendship_closure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often strangers become friends by the next export, by number of friends they share."""
    dates = read_table(spark, tables_dir, FRIEND_EXPORTS).select("export_date").distinct()
    return closure.friendship_closure_rates(friendship_history(spark, tables_dir), dates)


def late_file_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many pairs' shared-friend counts each late file of lists raised and lowered when it arrived."""
    return standing.late_file_impact(read_table(spark, tables_dir, FRIEND_EXPORTS))


def lookup_answers_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to every lookup from the lists that stood on the day it was made."""
    lookups = parse_lookups(read_table(spark, tables_dir, PAIR_LOOKUPS))
    return standing.lookup_answers(lookups, exports.valid_export_lines(read_table(spark, tables_dir, FRIEND_EXPORTS)))


def earliest_introductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon the user with the largest id could meet everyone else through friends of friends."""
    people = written(friendship_history(spark, tables_dir).where(~F.lit(PLATFORM_ID).isin(F.col("user_a"), F.col("user_b"))), "history")
    source = people.agg(F.max(F.greatest("user_a", "user_b"))).first()[0]
    if source is None:
        return spark.createDataFrame([], "user_id bigint, met_on date, introduced_by bigint")
    start = people.where(F.lit(source).isin(F.col("user_a"), F.col("user_b"))).agg(F.min("friends_from")).first()[0]
    return introductions.earliest_introductions(people, source, start)


def compact_friend_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ids renumbered from 0, saved as a table and as friend-list text."""
    g = _graph(spark, tables_dir)
    nodes = written(compact.numbered_ids(g.users, g.darcs), "nodes")
    lists = written(compact.renumbered_lists(nodes, g.users, g.darcs), "renumbered-lists")
    text.write_friend_lists_text(lists, fresh_path(spark, "renumbered_lists_text"))
    return lists


# --- graph structure ---------------------------------------------------------

def user_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.user_degrees(g.users, g.darcs, g.degrees)


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.degree_distribution(g.users, g.degrees)


def top_users_by_friend_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.top_users_by_friend_count(g.users, g.darcs, g.degrees, 10)


def dangling_friend_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.dangling_friend_ids(g.users, g.darcs, g.profiles)


def triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.triangle_count(structure.triangles(g.oriented))


def triangles_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return structure.triangles_per_user(structure.triangles(g.oriented))


def clustering_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    per_user = structure.triangles_per_user(structure.triangles(g.oriented))
    return structure.clustering_coefficients(g.degrees, per_user)


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    tri = structure.triangle_count(structure.triangles(g.oriented))
    return structure.graph_summary(g.users, g.darcs, g.edges, graph_ops.one_way_arcs(g.darcs),
                                   g.degrees, tri)


# --- iterative algorithms ----------------------------------------------------

def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return iterative.connected_components(g.users, g.neighbors)


def friendship_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friendships between people whose loss alone would split their group."""
    g = _graph(spark, tables_dir)
    return bridges.bridges(g.users.where(F.col("user_id") != PLATFORM_ID),
                           g.edges.where(~F.lit(PLATFORM_ID).isin(F.col("user_a"), F.col("user_b"))))


def central_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of shortest friendship chains between people that run through each person."""
    g = _graph(spark, tables_dir)
    return centrality.betweenness(g.users.where(F.col("user_id") != PLATFORM_ID),
                                  g.neighbors.where(~F.lit(PLATFORM_ID).isin(F.col("user_id"), F.col("neighbor_id"))))


def _busiest_pair_user(g: FriendGraph) -> int:
    top = _top_pair(g.shared_counts)
    return top[0] if top else -1


def hops_from_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degrees of separation from the first user of the top-ranked pair."""
    g = _graph(spark, tables_dir)
    return iterative.hops_from(g.users, g.neighbors, _busiest_pair_user(g))


def lookup_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mutual-friendship steps between the two users of every valid lookup, up to six."""
    g = _graph(spark, tables_dir)
    pairs = g.lookups.where("valid").select("lookup_id", "user_a", "user_b")
    return iterative.pair_separation(pairs, g.users, g.neighbors, g.degrees, 6)


def k_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return iterative.k_core(g.users, g.neighbors, g.degrees)


def label_propagation_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return iterative.label_propagation(g.users, g.neighbors, 5)


def modularity_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities with many friendships inside and few between them."""
    g = _graph(spark, tables_dir)
    return modularity.modularity_communities(g.users, g.edges)


def neighbourhood_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A short vector per user, alike for users who move in the same circles."""
    g = _graph(spark, tables_dir)
    return vectors.neighbourhood_vectors(g.users, g.neighbors)


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank over distinct arcs between different ids; nodes are owners and listed ids."""
    g = _graph(spark, tables_dir)
    arcs = g.darcs.where(F.col("user_id") != F.col("friend_id"))
    nodes = g.users.unionByName(g.darcs.select(F.col("friend_id").alias("user_id"))).distinct()
    return iterative.pagerank(nodes, arcs)


# --- neighbourhoods ------------------------------------------------------------

def city_friendship_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return neighborhood.city_friendship_matrix(g.edges, g.profiles)


def friend_age_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return neighborhood.friend_age_gap_histogram(g.edges, g.ages)


def infer_missing_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return neighborhood.infer_missing_city(g.users, g.edges, g.profiles)


def friend_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return neighborhood.friend_recommendations(g.edges, g.darcs, g.degrees, k=10, max_connector=5000)


# --- approximate reports -------------------------------------------------------

def two_hop_reach_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return approx.two_hop_reach(g.users, g.edges)


def triangle_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangle estimate from a 90% hash sample of the edges."""
    g = _graph(spark, tables_dir)
    return approx.triangle_estimate(g.edges, keep=0.9)


def similar_friend_lists_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _graph(spark, tables_dir)
    return approx.similar_friend_lists(g.darcs, g.sizes)


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per input file: rows, physical lines, rejected lines and whether it landed late."""
    return audit.ingest_audit(read_table(spark, tables_dir, FRIEND_LINES),
                              read_table(spark, tables_dir, PROFILE_LINES))


# --- learned models --------------------------------------------------------------

def birth_year_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birth years predicted from friends' years for unlabelled and held-out users."""
    g = _graph(spark, tables_dir)
    return learning.birth_year_imputation(g.users, g.darcs, g.edges, g.ages, as_of_year=2019)


def friendship_link_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each friendship that only one side lists is to become mutual."""
    g = _graph(spark, tables_dir)
    return learning.friendship_link_prediction(g.edges, g.darcs, g.degrees, g.profiles, g.ages)
