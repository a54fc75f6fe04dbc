"""People who hold two accounts, found by comparing profiles.

Accounts are compared if they share two telling details (:data:`SHARED_DETAILS`).
Each compared field then counts for or against a match by how often it agrees
between two accounts of one person and how often by chance. Chance is measured
over all accounts. How one person's accounts agree is learned from the compared
pairs themselves by expectation maximization, so no known duplicates are needed.

A value that many accounts share, such as a placeholder for an unknown birth
date, tells less than a rare one. Equal values therefore count apart where more
than :data:`COMMON_SHARE` of all accounts have them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.session import written

#: Fields compared. City stands for state and country too, which follow from it.
COMPARED = ["first_name", "last_name", "street", "city", "postal_code", "user_name", "dob"]
#: Accounts are compared if they agree on both fields of any of these.
SHARED_DETAILS = [("user_name", "dob"), ("last_name", "street"), ("street", "postal_code"), ("street", "dob")]
#: A value is common if a larger share of all accounts has it; a field has at most 1 / share of them.
COMMON_SHARE = 0.01
#: In larger groups with two shared details, accounts must share a third one to be compared.
LARGE_GROUP = 50
LEVELS = ["different", "close", "common", "equal"]


def _groups(accounts: DataFrame, details: Sequence[Sequence[str]]) -> DataFrame:
    """(user_id, details, group): one row per account and combination of filled-in details."""
    keys = [F.when(reduce(Column.__and__, [F.col(c) != "" for c in fields]),
                   F.struct(F.lit(",".join(fields)).alias("details"), F.xxhash64(*fields).alias("group"))) for fields in details]
    return accounts.select("user_id", F.inline(F.array_compact(F.array(*keys))))


def candidate_pairs(accounts: DataFrame, details: Sequence[Sequence[str]] = SHARED_DETAILS,
                    large_group: int = LARGE_GROUP) -> DataFrame:
    """(user_a, user_b), user_a < user_b: the pairs worth comparing.

    Accounts of a large group are grouped again by a third shared detail. If
    even that leaves a large group, each account is compared with the group's
    first one only, so the work stays in proportion to the accounts.
    """
    key = ["details", "group"]

    def sized(groups: DataFrame) -> DataFrame:
        return groups.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("user_id").alias("first")).where("n > 1")

    def within(groups: DataFrame, sizes: DataFrame) -> DataFrame:
        small = groups.join(sizes.where(F.col("n") <= large_group).select(*key), key)
        return (small.withColumnRenamed("user_id", "user_a").join(small.withColumnRenamed("user_id", "user_b"), key)
                .where("user_a < user_b").select("user_a", "user_b"))

    groups = _groups(accounts, details)
    sizes = written(sized(groups), "shared-details")
    pairs = within(groups, sizes)
    large = sizes.where(F.col("n") > large_group)
    if not large.isEmpty():
        crowded = groups.join(large.select(*key), key, "left_semi").select("user_id").distinct()
        three = sorted({tuple(sorted({*fields, c})) for fields in details for c in COMPARED if c not in fields})
        finer = written(_groups(accounts.join(crowded, "user_id", "left_semi"), three), "three-shared-details")
        finer_sizes = written(sized(finer), "three-shared-details-sizes")
        to_first = (finer.join(finer_sizes.where(F.col("n") > large_group), key).where("user_id > first")
                    .select(F.col("first").alias("user_a"), F.col("user_id").alias("user_b")))
        pairs = pairs.union(within(finer, finer_sizes)).union(to_first)
    return pairs.distinct()


def _agreement(field: str, common: Sequence[str]) -> Column:
    """How a field of two accounts ``a`` and ``b`` agrees: a place in LEVELS, null if either lacks it."""
    a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
    close = (F.least(F.length(a), F.length(b)) > 2) & (F.levenshtein(a, b, 1) >= 0)
    return (F.when((a == "") | (b == ""), None).when((a == b) & a.isin(*common), 2).when(a == b, 3)
            .when(close, 1).when(a.isNotNull() & b.isNotNull(), 0).cast("int").alias(field))


def _compared(pairs: DataFrame, accounts: DataFrame, common: dict[str, list[str]]) -> DataFrame:
    record = F.struct(*COMPARED)
    return (pairs.join(accounts.select(F.col("user_id").alias("user_a"), record.alias("a")), "user_a")
            .join(accounts.select(F.col("user_id").alias("user_b"), record.alias("b")), "user_b")
            .select("user_a", "user_b", *[_agreement(c, common[c]) for c in COMPARED]))


def _chance(accounts: DataFrame, total: int) -> tuple[dict[str, list[str]], dict[str, list[float]]]:
    """Common values of each field, and how often two accounts reach each level by chance."""
    values = accounts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in COMPARED])))
    counts = written(values.where("value <> ''").groupBy("field", "value").agg(F.count(F.lit(1)).alias("n")), "profile-values")
    is_common = F.col("n") > total * COMMON_SHARE
    common: dict[str, list[str]] = {c: [] for c in COMPARED}
    for row in counts.where(is_common).collect():  # at most 1 / COMMON_SHARE values a field
        common[row.field].append(row.value)
    square = F.col("n").cast("double") * F.col("n")
    equal = {r.field: r for r in counts.groupBy("field").agg(
        F.sum("n").alias("n"), F.sum(F.when(is_common, square).otherwise(0.0)).alias("common"),
        F.sum(F.when(is_common, 0.0).otherwise(square)).alias("rare")).collect()}
    # each account meets the few others that a hash deals to the same place: about as many pairs as accounts
    dealt = accounts.select("user_id", F.pmod(F.xxhash64("user_id", F.lit("chance")), F.lit(max(1, total // 2))).alias("place"))
    chance_pairs = (dealt.withColumnRenamed("user_id", "user_a").join(dealt.withColumnRenamed("user_id", "user_b"), "place")
                    .where("user_a < user_b").select("user_a", "user_b"))
    close = _compared(chance_pairs, accounts, common).agg(
        *[F.avg((F.col(c) == 1).cast("double")).alias(c) for c in COMPARED]).first()
    chance = {}
    for c in COMPARED:
        seen = equal[c].n if c in equal else 1
        floor = 1 / (seen + 1) ** 2
        levels = [max(close[c] or 0, 1 / (total + 1)), *(max(x / seen**2, floor) for x in ((equal[c].common, equal[c].rare) if c in equal else (0, 0)))]
        chance[c] = [max(1 - sum(levels), floor), *levels]
    return common, chance


def _learn(patterns: list[tuple[tuple[int | None, ...], int]], chance: dict[str, list[float]], total: int,
           rounds: int = 50) -> dict[str, list[float]]:
    """Log weights for every field and level, with the prior log odds under the key ``prior``.

    ``patterns`` holds each combination of levels with its number of pairs.
    """
    all_pairs = max(total * (total - 1) / 2, 1)
    match = {c: [0.1, 0.1, 0.4, 0.4] for c in COMPARED}
    prior = 1 / max(total, 2)
    for _ in range(rounds):
        weights = {c: [math.log(m / u) for m, u in zip(match[c], chance[c])] for c in COMPARED}
        weights["prior"] = [math.log(prior / (1 - prior))]
        found, seen = 0.0, {c: [0.01] * len(LEVELS) for c in COMPARED}
        for levels, n in patterns:
            odds = weights["prior"][0] + sum(weights[c][x] for c, x in zip(COMPARED, levels) if x is not None)
            sure = n / (1 + math.exp(-max(min(odds, 500), -500)))
            found += sure
            for c, x in zip(COMPARED, levels):
                if x is not None:
                    seen[c][x] += sure
        match = {c: [s / sum(seen[c]) for s in seen[c]] for c in COMPARED}
        prior = min(max(found, 0.5) / all_pairs, 0.5)
    return weights


def duplicate_people(accounts: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """(user_a, user_b, match_probability) for pairs of accounts that are probably one person's.

    ``accounts`` has one row per ``user_id`` with the profile fields; null and
    empty fields are no evidence.
    """
    accounts = written(accounts.select("user_id", *[F.coalesce(c, F.lit("")).alias(c) for c in COMPARED]), "accounts")
    total = accounts.count()
    common, chance = _chance(accounts, total)
    compared = written(_compared(candidate_pairs(accounts), accounts, common), "compared-accounts")
    # at most five outcomes a field: a table of bounded size, whatever the number of pairs
    patterns = [(tuple(r[c] for c in COMPARED), r.n) for r in compared.groupBy(*COMPARED).agg(F.count(F.lit(1)).alias("n")).collect()]
    weights = _learn(patterns, chance, total)
    odds = reduce(Column.__add__, [F.coalesce(F.get(F.array(*map(F.lit, weights[c])), F.col(c)), F.lit(0.0)) for c in COMPARED],
                  F.lit(weights["prior"][0]))
    return (compared.select("user_a", "user_b", (1 / (1 + F.exp(-odds))).alias("match_probability"))
            .where(F.col("match_probability") >= least_probability))
