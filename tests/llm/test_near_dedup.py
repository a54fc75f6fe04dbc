"""Groups of near duplicates against the comparison of all pairs of sets."""

from __future__ import annotations

import random

from amity.llm.near_dedup import duplicate_groups, without_near_duplicates

DOCS = "doc_id long, text string, id long, key string, root long, signature string"


def expected(texts: dict[int, str | None], percent: int = 80, width: int = 4) -> set[tuple]:
    white = " \t\n\x0b\x0c\r"
    sets = {}
    for doc, text in texts.items():
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lowered.translate({ord(c): " " for c in white}).split(" ") if w]
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {doc: doc for doc in texts}

    def top(d: int) -> int:
        while group[d] != d:
            d = group[d]
        return d

    for a in texts:
        for b in texts:
            shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
            if a < b and union and 100 * shared >= percent * union:
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {(d, len(sets[d]), top(d), top(d) == d) for d in texts}


def made_up(rnd: random.Random, n: int) -> list[str]:
    return [rnd.choice("ka lo mi nu pe ra so ti vu wy".split()) + str(rnd.randrange(99)) for _ in range(n)]


def test_groups_equal_those_of_all_pairs(spark):
    rnd = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "One two", 4: "one\x0btwo", 5: "É two", 6: "é two", 7: "a\x1cb c"}
    for family in range(12):
        # Each text changes the one before it, so a chain links texts that are hardly alike.
        words = made_up(rnd, rnd.choice([3, 12, 80, 300]))
        for _ in range(rnd.choice([1, 4, 25])):
            texts[len(texts) + rnd.choice([0, 1000])] = " ".join(words)
            words = list(words)
            for _ in range(rnd.choice([0, 1, max(1, len(words) // 30)])):
                words[rnd.randrange(len(words))] = "changed" + str(rnd.randrange(10 ** 6))
    # Texts that share a long passage but aren't similar.
    passage = made_up(rnd, 60)
    texts |= {9000 + i: " ".join(passage + made_up(rnd, 30)) for i in range(40)}
    rows = [(d, t, 1, "k", 1, "s") for d, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "nobody's", 1, "k", 1, "s")], DOCS)
    found = {tuple(r) for r in duplicate_groups(docs).collect()}
    assert found == expected(texts)
    kept = without_near_duplicates(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert {r["doc_id"] for r in kept.collect()} == {d for d, _, _, stays in found if stays}
    assert kept.columns == docs.columns


def test_no_documents(spark):
    assert duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0
