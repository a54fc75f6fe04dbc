"""Every report with a SQL statement of its result agrees with that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from amity.plans import reference_sql as ref
from amity.plans import reports
from amity.plans import stream_reports
from tests.conftest import assert_same_rows, duck_for

CASES = {
    "read_friend_lists": (reports.friend_lists, ref.READ_FRIEND_LISTS),
    "read_profiles": (reports.current_profiles, ref.READ_PROFILES),
    "friend_line_rejects": (reports.friend_line_rejects, ref.FRIEND_LINE_REJECTS),
    "profile_line_rejects": (reports.profile_line_rejects, ref.PROFILE_LINE_REJECTS),
    "profile_conflicts": (reports.profile_conflicts, ref.PROFILE_CONFLICTS),
    "friend_arcs": (reports.friend_arcs, ref.FRIEND_ARCS),
    "canonical_pairs": (reports.canonical_pairs, ref.CANONICAL_PAIRS),
    "reciprocal_friend_pairs": (reports.reciprocal_friend_pairs, ref.RECIPROCAL_FRIEND_PAIRS),
    "one_way_friendships": (reports.one_way_friendships, ref.ONE_WAY_FRIENDSHIPS),
    "mutual_friends": (reports.mutual_friends, ref.MUTUAL_FRIENDS),
    "mutual_friend_counts": (reports.mutual_friend_counts, ref.MUTUAL_FRIEND_COUNTS),
    "top_mutual_pairs": (reports.top_mutual_pairs, ref.TOP_MUTUAL_PAIRS),
    "pairs_ranked_by_mutual_count": (reports.pairs_ranked_by_mutual_count, ref.PAIRS_RANKED_BY_MUTUAL_COUNT),
    "mutual_count_histogram": (reports.mutual_count_histogram, ref.MUTUAL_COUNT_HISTOGRAM),
    "friend_pairs_without_mutuals": (reports.friend_pairs_without_mutuals, ref.FRIEND_PAIRS_WITHOUT_MUTUALS),
    "jaccard_friend_similarity": (reports.jaccard_friend_similarity, ref.JACCARD_FRIEND_SIMILARITY),
    "best_friend_per_user": (reports.best_friend_per_user, ref.BEST_FRIEND_PER_USER),
    "mutual_friends_of_user": (reports.mutual_friends_of_top_user, ref.MUTUAL_FRIENDS_OF_USER),
    "mutual_friend_details": (reports.mutual_friend_details, ref.MUTUAL_FRIEND_DETAILS),
    "user_ages": (reports.user_ages, ref.USER_AGES),
    "average_friend_age": (reports.average_friend_age, ref.AVERAGE_FRIEND_AGE),
    "friend_age_coverage": (reports.friend_age_coverage, ref.FRIEND_AGE_COVERAGE),
    "stage_friend_ages": (reports.stage_friend_ages, ref.STAGE_FRIEND_AGES),
    "friend_age_ranking": (reports.friend_age_ranking, ref.FRIEND_AGE_RANKING),
    "friend_age_ranking_tail": (reports.friend_age_ranking_tail, ref.FRIEND_AGE_RANKING_TAIL),
    "friend_age_ranking_by_state": (reports.friend_age_ranking_by_state, ref.FRIEND_AGE_RANKING_BY_STATE),
    "city_friend_age_summary": (reports.city_friend_age_summary, ref.CITY_FRIEND_AGE_SUMMARY),
    "write_mutual_friends_text": (reports.write_mutual_friends_text, ref.WRITE_MUTUAL_FRIENDS_TEXT),
    "read_mutual_friends_text": (reports.read_mutual_friends_text, ref.READ_MUTUAL_FRIENDS_TEXT),
    "write_top_pairs_text": (reports.write_top_pairs_text, ref.WRITE_TOP_PAIRS_TEXT),
    "write_friend_details_text": (reports.write_friend_details_text, ref.WRITE_FRIEND_DETAILS_TEXT),
    "write_age_ranking_text": (reports.write_age_ranking_text, ref.WRITE_AGE_RANKING_TEXT),
    "friend_graph_reports": (reports.friend_graph_reports, ref.FRIEND_GRAPH_REPORTS),
    "pair_lookup_answers": (reports.pair_lookup_answers, ref.PAIR_LOOKUP_ANSWERS),
    "mutual_friend_details_for_lookups": (reports.mutual_friend_details_for_lookups,
                                          ref.MUTUAL_FRIEND_DETAILS_FOR_LOOKUPS),
    "common_friends_any_pair": (reports.common_friends_any_pair, ref.COMMON_FRIENDS_ANY_PAIR),
    "lookups_by_analyst_day": (reports.lookups_by_analyst_day, ref.LOOKUPS_BY_ANALYST_DAY),
    "user_degrees": (reports.user_degrees, ref.USER_DEGREES),
    "degree_distribution": (reports.degree_distribution, ref.DEGREE_DISTRIBUTION),
    "top_users_by_friend_count": (reports.top_users_by_friend_count, ref.TOP_USERS_BY_FRIEND_COUNT),
    "dangling_friend_ids": (reports.dangling_friend_ids, ref.DANGLING_FRIEND_IDS),
    "triangle_count": (reports.triangle_count, ref.TRIANGLE_COUNT),
    "triangles_per_user": (reports.triangles_per_user, ref.TRIANGLES_PER_USER),
    "clustering_coefficients": (reports.clustering_coefficients, ref.CLUSTERING_COEFFICIENTS),
    "graph_summary": (reports.graph_summary, ref.GRAPH_SUMMARY),
    "city_friendship_matrix": (reports.city_friendship_matrix, ref.CITY_FRIENDSHIP_MATRIX),
    "friend_age_gap_histogram": (reports.friend_age_gap_histogram, ref.FRIEND_AGE_GAP_HISTOGRAM),
    "infer_missing_city": (reports.infer_missing_city, ref.INFER_MISSING_CITY),
    "friend_recommendations": (reports.friend_recommendations, ref.FRIEND_RECOMMENDATIONS),
    "friend_lines_stream_ingest": (stream_reports.friend_lines_stream_ingest, ref.FRIEND_LINES_STREAM_INGEST),
    "mutual_friends_incremental": (stream_reports.mutual_friends_incremental, ref.MUTUAL_FRIENDS_INCREMENTAL),
    "profile_upserts_stream": (stream_reports.profile_upserts_stream, ref.PROFILE_UPSERTS_STREAM),
    "pair_lookup_stream_answers": (stream_reports.pair_lookup_stream_answers, ref.PAIR_LOOKUP_STREAM_ANSWERS),
    "lookups_per_hour": (stream_reports.lookups_per_hour, ref.LOOKUPS_PER_HOUR),
    "most_looked_up_users": (stream_reports.most_looked_up_users, ref.MOST_LOOKED_UP_USERS),
    "analyst_sessions": (stream_reports.analyst_sessions, ref.ANALYST_SESSIONS),
    "ingest_audit": (reports.ingest_audit, ref.INGEST_AUDIT),
    "connected_components": (reports.connected_components, ref.CONNECTED_COMPONENTS),
    "hops_from_user": (reports.hops_from_user, ref.HOPS_FROM_USER),
    "label_propagation_communities": (reports.label_propagation_communities,
                                      ref.LABEL_PROPAGATION_COMMUNITIES),
    "compact_friend_graph": (reports.compact_friend_graph, ref.COMPACT_FRIEND_GRAPH),
    "pair_lookup_latency": (reports.pair_lookup_latency, ref.PAIR_LOOKUP_LATENCY),
    "friend_list_changes": (reports.friend_list_changes, ref.FRIEND_LIST_CHANGES),
    "friendship_history": (reports.friendship_history, ref.FRIENDSHIP_HISTORY),
    "friendship_closure_rates": (reports.friendship_closure_rates, ref.FRIENDSHIP_CLOSURE_RATES),
    "late_file_impact": (reports.late_file_impact, ref.LATE_FILE_IMPACT),
    "lookup_answers_at_request_time": (reports.lookup_answers_at_request_time, ref.LOOKUP_ANSWERS_AT_REQUEST_TIME),
    "mutual_friends_from_exports": (stream_reports.mutual_friends_from_exports, ref.MUTUAL_FRIENDS_FROM_EXPORTS),
    "lookup_surges": (stream_reports.lookup_surges, ref.LOOKUP_SURGES),
    "friend_ages_incremental": (stream_reports.friend_ages_incremental, ref.STAGE_FRIEND_AGES),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(name, spark, sf001, duck):
    report, sql = CASES[name]
    actual = report(spark, sf001).toPandas()
    expected = duck.sql(sql).df()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["mutual_friends", "friend_age_ranking", "friend_line_rejects",
                                  "profile_conflicts", "pair_lookup_answers", "friend_list_changes",
                                  "friendship_history", "friendship_closure_rates", "pair_lookup_latency", "late_file_impact",
                                  "lookup_answers_at_request_time", "lookup_surges"])
def test_report_matches_sql_on_odd_tables(name, spark, data_root):
    odd = f"{data_root}/odd"
    report, sql = CASES[name]
    assert_same_rows(report(spark, odd).toPandas(), duck_for(odd).sql(sql).df())
