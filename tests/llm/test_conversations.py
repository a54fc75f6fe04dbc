"""The tree of shared openings and the repair of conversations against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest

from amity.llm.conversation_repair import Repair, repair_reports, repaired_turns
from amity.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, t1 string, start string, depth int"


def turns_of(spark, conversations: dict[int, list[tuple]]):
    """Rows of made-up conversations, with extra columns named like inner ones."""
    rows = [(c, *turn, "x", "y", 1) for c, turns in conversations.items() for turn in turns]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected_trie(paths: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    rows = set()
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = sorted(c for c in found if len(paths[c]) == len(node))
        rows.add((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children),
                  len(leaves), saved, sha(",".join(map(str, ends)))))
    return rows


@pytest.mark.parametrize("width", [1, 3, 4])
def test_trie_equals_brute_force(spark, width):
    rnd = random.Random(width)
    paths = {c: [(rnd.choice(["user", "assistant"]), rnd.choice(["", "a", "bé"])) for _ in range(rnd.choice([1, 2, 5, 9]))]
             for c in range(60)}
    paths |= {c: paths[7] for c in (3000, 100, 9)}  # copies far apart
    paths[500] = [("user", "long " * 20)] * 23
    turns = {c: [(i if i else None, *turn) for i, turn in enumerate(path)] for c, path in paths.items()}
    turns[None] = [(0, "user", "nobody's")]
    silent = spark.createDataFrame([(4000,), (7,), (None,)], "conv_id long")
    found = {tuple(r) for r in prefix_trie(turns_of(spark, turns), silent, width).collect()}
    assert found == expected_trie(paths | {4000: []})


def test_trie_takes_null_texts_as_empty_and_no_rows_as_no_nodes(spark):
    turns = turns_of(spark, {1: [(0, None, None)], 2: [(0, "", "")]})
    assert [r["n_convs"] for r in prefix_trie(turns).collect()] == [2, 2]
    assert prefix_trie(turns.limit(0)).count() == 0
    assert prefix_trie(turns.limit(0), turns.limit(0)).count() == 0


def cheapest(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, list[str]]:
    """The least cost, then letters, over all repairs, keeping whole texts of letters for every role that comes last."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}

    def inserted(best):
        for _ in range(4):
            for last, (cost, audit, lines) in list(best.items()):
                new = "a" if last == "u" else "u"
                offer = (cost + 2, audit + "I", [*lines, names[new] + ":"])
                best[new] = min(best.get(new, offer), offer)
        return best

    best = {"": (0, "", [])}
    for role, text, fault in rows:
        found: dict[str, tuple] = {}
        for last, (cost, audit, lines) in inserted(best).items():
            offers = [(last, cost + 3, "D", [])]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                new = "a" if last == "u" else "u"
                offers.append((new, cost + 2 + extra, "R", [f"{names[new]}:{text}"]))
                if role[:1] in after[last]:
                    offers.append((role[:1], cost + extra, "K", [f"{role}:{text}"]))
            for to, price, letter, line in offers:
                offer = (price, audit + letter, lines + line)
                found[to] = min(found.get(to, offer), offer)
        best = found
    return min(found for last, found in inserted(best).items() if last in ("", "a"))


@pytest.mark.parametrize("settle_every", [1, 5, 256])
def test_repairs_are_the_cheapest_and_first_in_order(settle_every):
    rnd = random.Random(settle_every)
    for _ in range(1500):
        roles = rnd.choice([["user"], ["system", "user", "assistant"], ["user", "assistant", "tool", ""], ["system"]])
        rows = [(rnd.choice(roles), f"t{i}", rnd.choice([None, None, None, "blank", "truncated"]))
                for i in range(rnd.choice([0, 1, 3, 8, 30]))]
        kept: list[str] = []
        repair = Repair(lambda role, text: kept.append(f"{role}:{text}"), settle_every)
        for role, text, fault in rows:
            repair.add(role, text, fault == "blank", fault == "truncated")
        cost, audit = repair.close()
        assert (cost, audit, kept) == cheapest(rows), rows


def test_long_conversations_are_passed_on_early():
    repair = Repair(lambda role, text: None)
    for i in range(20_000):
        repair.add(("user", "assistant")[i % 2], f"{i}.", False, i % 7 == 0)
        assert len(repair._open) <= 512
    assert repair.close() == (2858, "K" * 20_000)


def test_reports_count_faults_and_digest_the_repair(spark):
    turns = turns_of(spark, {
        1: [(0, "user", "Hi."), (1, "assistant", "Hello!"), (5, "assistant", "Hello!"), (6, "user", "And"), (7, "assistant", "Yes?\n")],
        2: [(None, None, None), (3, "user", " \t")],
        None: [(0, "user", "nobody's")]})
    silent = spark.createDataFrame([(9,), (1,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_reports(turns, silent).collect()}
    lines = "user:Hi.\nassistant:Hello!\nuser:And\nassistant:Yes?\n"
    assert found[1] == (3, 0, 1, 1, 1, 4, "KKDKK", sha(lines))
    assert found[9] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[2] == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert set(found) == {1, 2, 9}
    assert {r["conv_id"] for r in repair_reports(turns).collect()} == {1, 2}
    rows = sorted(tuple(r) for r in repaired_turns(turns).collect())
    assert rows == [(1, i, *line.split(":")) for i, line in enumerate(
        ["user:Hi.", "assistant:Hello!", "user:And", "assistant:Yes?\n"])]
    assert repair_reports(turns.limit(0)).count() == 0
