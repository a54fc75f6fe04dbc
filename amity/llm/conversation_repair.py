"""Cheapest repair of conversations: complete turns in the order system, then user and assistant in turn.

An edit keeps, reroles or deletes a turn, or inserts an empty one. A dynamic
program over the turns holds the cheapest edits for each role that may come
last. Edits are linked nodes that share their beginnings, so a longer repair
costs one node, not a copy. Among equally cheap repairs the one whose letters
come first wins: every node knows its ancestors 1, 2, 4, ... steps back and a
hash of all letters up to it, so a search in halving steps finds the place
where two repairs part. Equal hashes are checked against the letters.

Tasks read the turns of their conversations in order, one after the other. As
soon as all repairs still in question begin alike, this beginning is settled:
its turns are passed on and forgotten. No conversation is held as a whole,
unless its repair stays open to the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What each edit costs; an incomplete turn costs one more unless it is deleted.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: The role that came last: none yet, the system, the user, the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that a new or reroled turn takes after each of these, and where that leads.
NEXT = {START: (USER, "user"), SYSTEM: (USER, "user"), USER: (ASSISTANT, "assistant"), ASSISTANT: (USER, "user")}
#: Where a kept turn leads, by the role before it and its own initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
LEGAL_PAIRS = {"su", "ua", "au"}
#: From any role the repair can go on like from any other for at most this much: two turns inserted, one deleted.
DETOUR = 2 * COST[INSERT] + COST[DELETE]
#: Open turns after which the common beginning of the repairs is settled.
SETTLE_EVERY = 256
WHITE = " \t\n\x0b\x0c\r"
PRIME, BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E68


class Edit:
    """One edit with its ancestors 1, 2, 4, ... steps back and the hash of the letters up to it."""

    __slots__ = ("letter", "depth", "hash", "back")

    def __init__(self, letter: str, parent: Edit | None):
        self.letter = letter
        self.back: list[Edit] = []
        if parent is None:
            self.depth, self.hash = 0, 0
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * BASE + ord(letter)) % PRIME
        while parent is not None:
            self.back.append(parent)
            step = len(self.back) - 1
            parent = parent.back[step] if step < len(parent.back) else None

    def ancestor(self, depth: int) -> Edit:
        """The edit of this repair at a smaller depth."""
        node, steps = self, self.depth - depth
        while steps:
            node = node.back[steps.bit_length() - 1]
            steps -= 1 << (steps.bit_length() - 1)
        return node

    def letters(self, after: Edit) -> str:
        """The letters of this repair that follow one of its ancestors."""
        found, node = [], self
        while node is not after:
            found.append(node.letter)
            node = node.back[0]
        return "".join(reversed(found))


def _same(x: Edit, y: Edit) -> bool:
    """Whether two repairs of equal length have equal letters; stops where they share a node."""
    while x is not y:
        if x.letter != y.letter:
            return False
        x, y = x.back[0], y.back[0]
    return True


def _parting(x: Edit, y: Edit, alike: Callable[[Edit, Edit], bool]) -> tuple[Edit, Edit]:
    """The first unlike ancestors of two unlike nodes of equal depth."""
    for step in range(len(x.back) - 1, -1, -1):
        if step < len(x.back) and not alike(x.back[step], y.back[step]):
            x, y = x.back[step], y.back[step]
    return x, y


def precedes(x: Edit, y: Edit) -> bool:
    """Whether the letters of ``x`` come before those of ``y`` in the order of texts."""
    depth = min(x.depth, y.depth)
    a, b = x.ancestor(depth), y.ancestor(depth)
    if a.hash == b.hash and _same(a, b):
        return x.depth < y.depth
    if a.hash != b.hash:
        a, b = _parting(a, b, lambda p, q: p.hash == q.hash)
        if _same(a.back[0], b.back[0]):
            return a.letter < b.letter
    root = x.ancestor(0)  # unlike letters with equal hashes
    return x.letters(root) < y.letters(y.ancestor(0))


class Repair:
    """The repair of one conversation, fed turn by turn.

    ``keep`` is called with role and text of every repaired turn, in order and
    as early as it is certain. ``close`` returns the cost and the letters.
    """

    def __init__(self, keep: Callable[[str, str], None], settle_every: int = SETTLE_EVERY):
        self._keep, self._settle_every = keep, settle_every
        self._root = Edit("", None)
        self._best = {START: (0, self._root)}  # the cheapest edits by the role that came last
        self._open: list[tuple[str, str]] = []
        self._role, self._settled = START, []

    def _offer(self, best: dict[int, tuple[int, Edit]], role: int, cost: int, letter: str, parent: Edit) -> bool:
        known = best.get(role)
        if known is not None and cost > known[0]:
            return False
        node = Edit(letter, parent)
        if known is not None and cost == known[0] and not precedes(node, known[1]):
            return False
        best[role] = (cost, node)
        return True

    def _insert(self) -> None:
        """Add the repairs that go on with inserted turns."""
        grown = list(self._best)
        while grown:
            role = grown.pop()
            cost, node = self._best[role]
            if self._offer(self._best, NEXT[role][0], cost + COST[INSERT], INSERT, node):
                grown.append(NEXT[role][0])

    def add(self, role: str, text: str, delete: bool, incomplete: bool) -> None:
        """Take the next turn; ``delete`` leaves no other choice."""
        self._insert()
        least = min(cost for cost, _ in self._best.values())
        best: dict[int, tuple[int, Edit]] = {}
        for last, (cost, node) in self._best.items():
            if cost > least + DETOUR:
                continue  # dearer than the cheapest with any ending
            self._offer(best, last, cost + COST[DELETE], DELETE, node)
            if not delete:
                kept = KEPT.get((last, role[:1]))
                if kept is not None:
                    self._offer(best, kept, cost + COST[KEEP] + incomplete, KEEP, node)
                self._offer(best, NEXT[last][0], cost + COST[REROLE] + incomplete, REROLE, node)
        self._best = best
        self._open.append((role, text))
        if len(self._open) >= self._settle_every and len(self._open) % self._settle_every == 0:
            self._settle()

    def _settle(self) -> None:
        """Pass on what all repairs in question have in common, and start their nodes anew behind it."""
        nodes = [node for _, node in self._best.values()]
        common = nodes[0]
        for node in nodes[1:]:
            depth = min(common.depth, node.depth)
            a, b = common.ancestor(depth), node.ancestor(depth)
            common = a if a is b else _parting(a, b, lambda p, q: p is q)[0].back[0]
        if common is self._root:
            return
        self._pass_on(common.letters(self._root))
        root, copies = Edit("", None), {}
        for role, (cost, node) in self._best.items():
            path = []
            while node is not common and node not in copies:
                path.append(node)
                node = node.back[0]
            copy = copies.get(node, root)
            for old in reversed(path):
                copy = copies[old] = Edit(old.letter, copy)
            self._best[role] = (cost, copy)
        self._root = root

    def _pass_on(self, letters: str) -> None:
        at = 0
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self._open[at]
            at += letter != INSERT
            if letter == KEEP:
                self._role = KEPT[self._role, role[:1]]
                self._keep(role, text)
            elif letter != DELETE:
                self._role, role = NEXT[self._role]
                self._keep(role, text)
        del self._open[:at]
        self._settled.append(letters)

    def close(self) -> tuple[int, str]:
        """Settle the rest: a conversation ends with the assistant or has no turns."""
        self._insert()
        (cost, node), *others = [self._best[role] for role in (START, ASSISTANT) if role in self._best]
        for other_cost, other in others:
            if other_cost < cost or (other_cost == cost and precedes(other, node)):
                cost, node = other_cost, other
        self._pass_on(node.letters(self._root))
        return cost, "".join(self._settled)


def marked_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation together and in order, each with its first fault.

    A turn is ``blank`` without anything but white space, ``duplicate`` if an
    earlier one of the conversation has the same role and text, ``truncated``
    if its last visible character isn't one of ``.!?``. Null roles and texts are
    empty. Turns with the same number follow the order of role and text. A
    conversation is sorted by Spark, which spills to disk.
    """
    words = F.rtrim("text", F.lit(WHITE))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    rows = (turns.where("conv_id is not null")
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
            .repartition("conv_id"))
    said = Window.partitionBy("conv_id", F.sha2(F.concat_ws("\0", "role", "text"), 256)).orderBy(*order)
    fault = (F.when(words == "", "blank").when(F.row_number().over(said) > 1, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", *order)


def _repaired(rows: Iterable[tuple], keep: Callable[[int, str, str], None]) -> Iterator[tuple]:
    """One report for each conversation of ``rows``, which come in the order of :func:`marked_turns`."""
    current, repair, counts = None, None, {}

    def report() -> tuple:
        cost, audit = repair.close()
        gaps = counts["last"] - counts["first"] + 1 - counts["numbers"] if counts["numbers"] else 0
        return current, gaps, counts["blank"], counts["duplicate"], counts["truncated"], counts["illegal"], cost, audit

    for conv_id, turn, role, text, fault in rows:
        if conv_id != current or repair is None:
            if repair is not None:
                yield report()
            current = conv_id
            counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "numbers"), 0) | {"first": None, "last": None}
            repair, before = Repair(lambda r, t, c=conv_id: keep(c, r, t)), None
        if turn is not None and turn != counts["last"]:
            counts["first"] = turn if counts["first"] is None else counts["first"]
            counts["last"], counts["numbers"] = turn, counts["numbers"] + 1
        if fault is not None:
            counts[fault] += 1
        counts["illegal"] += before is not None and before + role[:1] not in LEGAL_PAIRS
        before = role[:1]
        repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated")
    if repair is not None:
        yield report()


def _rows(batches: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for batch in batches:
        turns = [None if missing else int(t) for t, missing in zip(batch["number"], batch["turn_missing"])]
        yield from zip(batch["conv_id"].tolist(), turns, batch["role"], batch["text"], batch["fault"])


def _numbered(turns: DataFrame) -> DataFrame:
    """:func:`marked_turns` with whole turn numbers beside nulls, which pandas would turn into fractions."""
    return marked_turns(turns).select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(0).cast("long")).alias("number"),
        F.col("turn").isNull().alias("turn_missing"), "role", "text", "fault")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``turn`` from 0, ``role`` and ``text``.

    Takes the same rows as :func:`repair_reports`. Conversations of which
    nothing is left have no rows.
    """
    def repair(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list[tuple] = []
        number = {"conv_id": None, "next": 0}

        def keep(conv_id: int, role: str, text: str) -> None:
            if number["conv_id"] != conv_id:
                number.update(conv_id=conv_id, next=0)
            kept.append((conv_id, number["next"], role, text))
            number["next"] += 1

        def table() -> pd.DataFrame:
            found = pd.DataFrame(kept, columns=["conv_id", "turn", "role", "text"])
            kept.clear()
            return found

        for _ in _repaired(_rows(batches), keep):
            if len(kept) >= SETTLE_EVERY:
                yield table()
        yield table()

    return _numbered(turns).mapInPandas(repair, "conv_id long, turn long, role string, text string")


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; nulls
    and repeated turn numbers are taken as in :func:`marked_turns`, rows without
    ``conv_id`` are left out. ``conversations`` may list further ``conv_id``, to
    report those without turns as well.

    Returns ``conv_id``, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (turns whose role can't follow the
    one before), ``cost``, ``audit`` (the letters of the edits) and
    ``repaired_sha256``, a digest of the repaired ``role:text`` lines.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests: dict[int, object] = {}

        def keep(conv_id: int, role: str, text: str) -> None:
            line = f"{role}:{text}".encode("utf-8", "surrogatepass")
            if conv_id in digests:
                digests[conv_id].update(b"\n" + line)
            else:
                digests[conv_id] = hashlib.sha256(line)

        found = []
        for report in _repaired(_rows(batches), keep):
            found.append((*report, digests.pop(report[0], hashlib.sha256()).hexdigest()))
            if len(found) >= 10_000:
                yield pd.DataFrame(found, columns=["conv_id", *counts, "audit", "repaired_sha256"])
                found = []
        yield pd.DataFrame(found, columns=["conv_id", *counts, "audit", "repaired_sha256"])

    reports = _numbered(turns).mapInPandas(
        repair, f"conv_id long, {', '.join(c + ' long' for c in counts)}, audit string, repaired_sha256 string")
    if conversations is None:
        return reports
    listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return listed.join(reports, "conv_id", "full").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
