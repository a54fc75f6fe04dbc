"""The four classic reports on a small hand-built graph, text in and text out, plus edge cases."""

from __future__ import annotations

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from amity.operators import ages as age_ops
from amity.operators import details as details_ops
from amity.operators import mutual as mutual_ops
from amity.plans.batch_reports import run_friend_graph_reports
from amity.plans.friend_graph import FriendGraph
from amity.sources import friend_lines, profile_lines, text

LANDED = datetime.datetime(2026, 11, 5, 3, 0, 0)
SCHEMA = "source_file string, byte_offset bigint, line string, landed_at timestamp"

# Invented friend lists: user 3 shares nobody with 0, user 4 has no friends and nobody lists 5 back.
FRIENDS = [
    "0\t10,1,2,3,99",
    "1\t0,2,10",
    "2\t0,1,10",
    "3\t0",
    "4\t",
    "5\t0,1",
    "10\t99,0,1,2",
    "99\t0,10",
]
# Invented profiles: user 99 has none, user 1 an impossible date, user 3 no usable date.
PROFILES = [
    "0,Ada,x,1 Oak St,Austin,Texas,x,x,x,1/5/1990",
    "1,Ben,x,2 Elm St,San Jose,California,x,x,x,2/30/1980",
    "2,Cy,x,3 Ash St,Reno,Nevada,x,x,x,7/4/2000",
    "3,Di,x,4 Fir St,Boise,Idaho,x,x,x,unknown",
    "4,Eli,x,5 Yew St,Salem,Oregon,x,x,x,3/3/1970",
    "5,Fay,x,6 Bay St,Provo,Utah,x,x,x,9/9/1960",
    "10,Gus,x,7 Gum St,Akron,Ohio,x,x,x,12/1/1949",
]


def lines_df(spark, lines, folder="friends", export="2026-11-04", repeat=()):
    rows = []
    offset = 0
    for i, line in enumerate(lines):
        row = (f"{folder}/export={export}/part-000-00000.txt", offset, line, LANDED)
        rows.append(row)
        if i in repeat:
            rows.append(row)
        offset += len(line.encode()) + 1
    return spark.createDataFrame(rows, SCHEMA)


def graph(spark, friends=FRIENDS, profiles=PROFILES):
    return FriendGraph(lines_df(spark, friends), lines_df(spark, profiles, "profiles"), as_of_year=2019)


def collect_lines(df):
    return [r["line"] for r in df.orderBy("line_no").collect()]


def test_mutual_friends_text_in_key_text_order(spark):
    g = graph(spark)
    out = os.path.join(tempfile.mkdtemp(), "mutual")
    written = collect_lines(text.write_mutual_friends_text(g.mutual, out))
    assert written == [
        "0,1\t2,10", "0,10\t1,2,99", "0,2\t1,10", "0,99\t10",
        "1,10\t0,2", "1,2\t0,10", "10,99\t0", "2,10\t0,1",
    ]
    on_disk = [r[0] for f in sorted(os.listdir(out)) if f.startswith("part-")
               for r in [(x.rstrip("\n"),) for x in open(os.path.join(out, f))]]
    assert on_disk == written
    with pytest.raises(Exception):
        text.write_mutual_friends_text(g.mutual, out)


def test_saved_text_reads_back_to_the_same_rows(spark):
    g = graph(spark)
    out = os.path.join(tempfile.mkdtemp(), "mutual")
    text.write_mutual_friends_text(g.mutual, out)
    back = text.read_mutual_friends_text(spark, out)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, g.mutual.collect()))


def test_top_pairs_cut_through_a_tie(spark):
    top = mutual_ops.top_mutual_pairs(graph(spark).mutual, 3)
    out = os.path.join(tempfile.mkdtemp(), "top")
    assert collect_lines(text.write_top_pairs_text(top, out)) == [
        "0,10\t3\t1,2,99", "0,1\t2\t2,10", "0,2\t2\t1,10"]


@pytest.mark.parametrize("a,b", [(10, 0), (0, 10)])
def test_pair_details_either_order(spark, a, b):
    g = graph(spark)
    d = details_ops.mutual_friend_details(g.mutual, g.profiles, a, b)
    out = os.path.join(tempfile.mkdtemp(), "details")
    assert collect_lines(text.write_friend_details_text(d, out)) == ["0,10\t[Ben:San Jose,Cy:Reno]"]


def test_pair_details_absent_pairs_give_no_row(spark):
    g = graph(spark)
    assert details_ops.mutual_friend_details(g.mutual, g.profiles, 3, 0).count() == 0
    assert details_ops.mutual_friend_details(g.mutual, g.profiles, 0, 0).count() == 0


def test_friend_age_ranking_text(spark):
    g = graph(spark)
    ranking = age_ops.rank_friend_ages(g.stage)
    out = os.path.join(tempfile.mkdtemp(), "ranking")
    assert collect_lines(text.write_age_ranking_text(ranking, out)) == [
        "99\tnull,49.5",
        "2\t3 Ash St,Reno,Nevada,46.0",
        "1\t2 Elm St,San Jose,California,39.333332",
        "5\t6 Bay St,Provo,Utah,34.0",
        "3\t4 Fir St,Boise,Idaho,29.0",
        "0\t1 Oak St,Austin,Texas,25.6",
        "10\t7 Gum St,Akron,Ohio,21.75",
    ]
    tail = age_ops.ranking_tail(g.stage, 2).collect()
    assert [(r["rank"], r["user_id"]) for r in tail] == [(6, 0), (7, 10)]


def test_four_reports_run_and_refuse_to_overwrite(spark):
    out = os.path.join(tempfile.mkdtemp(), "reports")
    fl, pl = lines_df(spark, FRIENDS), lines_df(spark, PROFILES, "profiles")
    manifest = dict(map(tuple, run_friend_graph_reports(fl, pl, out).collect()))
    assert manifest == {"mutual_friends": 8, "top_mutual_pairs": 8,
                        "mutual_friend_details": 1, "friend_age_ranking": 7}
    with pytest.raises(Exception):
        run_friend_graph_reports(fl, pl, out)


def test_self_entry_is_a_shared_friend_but_no_pair(spark):
    friends = [x if not x.startswith("3\t") else "3\t0,3" for x in FRIENDS]
    rows = {(r.user_a, r.user_b): r.mutual_friends for r in graph(spark, friends).mutual.collect()}
    assert rows[(0, 3)] == [3]
    assert (3, 3) not in rows


def test_unknown_ages_count_zero_and_negative_ages_stay(spark):
    no_zero = [p for p in PROFILES if not p.startswith("0,")]
    avg = {r.user_id: r.avg_friend_age for r in graph(spark, profiles=no_zero).averages.collect()}
    assert avg[3] == 0.0
    born_2020 = [p.replace("1/5/1990", "1/5/2020") for p in PROFILES]
    avg = {r.user_id: r.avg_friend_age for r in graph(spark, profiles=born_2020).averages.collect()}
    assert avg[3] == -1.0


def test_messy_entries_repeats_and_split_lines(spark):
    base = {(r.user_a, r.user_b): r.mutual_friends for r in graph(spark).mutual.collect()}
    messy = [x if not x.startswith("1\t") else " 01 \t0,,02, 10,\r" for x in FRIENDS]
    assert {(r.user_a, r.user_b): r.mutual_friends for r in graph(spark, messy).mutual.collect()} == base
    split = [x for x in FRIENDS if not x.startswith("1\t")] + ["1\t0", "1\t2,10"]
    assert {(r.user_a, r.user_b): r.mutual_friends for r in graph(spark, split).mutual.collect()} == base
    repeated = [x if not x.startswith("1\t") else "1\t0,0,2,10" for x in FRIENDS]
    g = graph(spark, repeated)
    assert {(r.user_a, r.user_b): r.mutual_friends for r in g.mutual.collect()} == base
    assert {r.user_id: r.avg_friend_age for r in g.averages.collect()}[1] == 36.75


def test_repeated_physical_lines_are_read_once(spark):
    fl = lines_df(spark, FRIENDS, repeat={0, 1})
    lists = {r.user_id: r.friends for r in friend_lines.read_friend_lists(fl).collect()}
    assert lists[0] == [1, 2, 3, 10, 99]
    assert lists[4] == []


def test_rejects_carry_the_first_failing_reason(spark):
    # made-up malformed lines for the test
    bad = ["", " \r", "7\t1\t2", "x\t1", "8\t1,y", "9\t99999999999999999999", "12,13"]
    rejects = {r.line: r.reason for r in friend_lines.friend_line_rejects(lines_df(spark, FRIENDS + bad)).collect()}
    assert rejects == {"": "blank", " \r": "blank", "7\t1\t2": "extra_field", "x\t1": "bad_user_id",
                       "8\t1,y": "bad_friend_id", "9\t99999999999999999999": "bad_friend_id",
                       "12,13": "bad_user_id"}


def test_profile_rules_verbatim_latest_and_rejects(spark):
    # made-up profile lines for the test
    extra = ["2,Cyd,x,3 Ash St,Reno,Nevada,x,x,x,7/4/2000",
             "0,Ada,x,1/2 Oak_St #4,Austin,Texas,x,x,x,1/5/1990",
             "20,Al,x,Apt 1, 2 Main,Town,State,x,x,x,1/1/1990",
             "21,Bo,x,3 Way,Town,State,x,x,x,",
             " 22 ,Cé,x,4 Way,Tōwn,State,x,x,x, 1/1/1990 \r"]
    fl = lines_df(spark, PROFILES + extra, "profiles")
    prof = {r.user_id: r for r in profile_lines.read_profiles(fl).collect()}
    assert prof[2].first_name == "Cyd"
    assert prof[0].street == "1/2 Oak_St #4"
    assert prof[22].city == "Tōwn" and prof[22].dob == " 1/1/1990 "
    assert 20 not in prof and 21 not in prof
    reasons = {r.line: r.reason for r in profile_lines.profile_line_rejects(fl).collect()}
    assert set(reasons.values()) == {"field_count"}
    ages = {r.user_id: (r.birth_year, r.age) for r in age_ops.user_ages(profile_lines.read_profiles(fl), 2019).collect()}
    assert ages[22] == (1990, 29) and ages[3] == (None, None) and ages[1] == (1980, 39)


def test_lookup_pair_matches_exactly_in_either_order(spark):
    m = graph(spark).mutual
    assert [tuple(r) for r in mutual_ops.lookup_pair(m, 1, 0).collect()] == [(0, 1, [2, 10])]
    of_user = {r.friend_id for r in mutual_ops.mutual_friends_of_user(m, 99).collect()}
    assert of_user == {0, 10}


def test_reports_do_not_depend_on_partitioning(spark):
    g = graph(spark)
    fl = lines_df(spark, FRIENDS).repartition(7)
    g7 = FriendGraph(fl, lines_df(spark, PROFILES, "profiles").repartition(5), as_of_year=2019)
    assert sorted(map(tuple, g7.mutual.collect())) == sorted(map(tuple, g.mutual.collect()))
    assert (sorted(map(tuple, age_ops.rank_friend_ages(g7.stage).collect()))
            == sorted(map(tuple, age_ops.rank_friend_ages(g.stage).collect())))
    assert g7.mutual.where(F.size("mutual_friends") == 0).count() == 0


def test_a_second_run_replaces_the_stage(spark, tmp_path):
    path = str(tmp_path / "stage")
    rows = spark.createDataFrame([(1, 30.0), (2, 40.0)], "user_id bigint, avg_friend_age double")
    assert age_ops.write_stage(rows, path).count() == 2
    assert sorted(map(tuple, age_ops.write_stage(rows.where("user_id = 2"), path).collect())) == [(2, 40.0)]
    assert age_ops.read_stage(spark, path).count() == 1
    assert age_ops.write_stage(rows.limit(0), path).count() == 0
