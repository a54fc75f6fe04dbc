"""Accounts of one person are found among made-up profiles; shared homes and placeholders don't mislead."""

from __future__ import annotations

import random

from amity.operators.duplicates import candidate_pairs, duplicate_people

FIELDS = ["first_name", "last_name", "street", "city", "postal_code", "user_name", "dob"]
SCHEMA = "user_id bigint, " + ", ".join(f"{f} string" for f in FIELDS)


def _people(n, seed=3):
    """Made-up people, the first 80 of them in one large home."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ru", "se", "ta"]) for _ in range(4))
    rows = []
    for i in range(n):
        last = word()
        home = ("1 Long Hall", "Town", "10000") if i < 80 else (f"{rng.randrange(5000)} {word()} St", rng.choice(["Town", "Port"]), str(10000 + rng.randrange(900)))
        dob = "unknown" if i % 20 == 0 else f"{rng.randint(1, 12)}/{rng.randint(1, 28)}/{rng.randint(1950, 2005)}"
        rows.append((i, word(), last, *home, f"{last}{rng.randrange(1000)}", dob))
    return rows


def test_accounts_of_one_person_are_found(spark):
    people = _people(1000)
    second = [(5000 + r[0], r[1][:-1], r[2], None, "", "", r[6], r[7]) for r in people[5:1000:50]]   # has not given an address
    second += [(5000 + r[0], r[1], "", r[3], r[4], r[5], "", r[7]) for r in people[6:1000:50]]  # nor names
    found = duplicate_people(spark.createDataFrame(people + second, SCHEMA)).collect()
    pairs = {(r.user_a, r.user_b) for r in found}
    wanted = {(r[0] - 5000, r[0]) for r in second}
    assert len(pairs & wanted) >= 0.9 * len(wanted) and len(pairs - wanted) <= 0.1 * len(wanted)
    assert all(0.5 <= r.match_probability <= 1 for r in found)


def test_large_groups_are_not_paired_off(spark):
    home = [(i, "Ana", "Belo", "1 Long Hall", "Town", "10000", "", "") for i in range(300)]  # all alike
    pairs = {tuple(r) for r in candidate_pairs(spark.createDataFrame(home, SCHEMA)).collect()}
    assert pairs == {(0, i) for i in range(1, 300)}


def test_no_accounts(spark):
    assert duplicate_people(spark.createDataFrame([], SCHEMA)).count() == 0
