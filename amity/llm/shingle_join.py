"""Near-duplicate documents: a Jaccard join on word shingles with Bayesian pruning.

Documents with equal word sequences form one text; only one copy of each text
takes part in the join. A text has a MinHash signature of its shingles, and
texts that agree on a band of the signature, directly or through others, form
a cluster. Within a cluster the signatures are compared a few values at a
time: with ``m`` of ``n`` values equal, the similarity has a Beta posterior,
and the pair is dropped as soon as reaching the threshold becomes less likely
than ``DOUBT``. The remaining pairs are verified by their exact similarity.

Large clusters are cut into blocks that are compared two at a time in separate
tasks, so no cluster is held by one task and none is cut short. Tasks return
the number of links of each text and enough links to connect the similar
texts, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.common import salted_left_join, staged

SHINGLE, SIMILARITY = 5, 0.8
#: Bands and values in each: a pair at the threshold meets with a chance of over 99.99 %.
BANDS, ROWS = 26, 5
#: Values compared before each look at the posterior, and the chance at which a pair is given up.
STEP, DOUBT = 26, 1e-5
#: Texts of one cluster that are compared with as many others in one task.
BLOCK = 400
#: Tables of ids up to this length are sent to every task.
BROADCAST_ROWS = 300_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, split at white space of ASCII."""
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


def shingles(words: list[bytes], width: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words is one shingle; one without words has none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    ids: dict[bytes, int] = {}
    row = np.fromiter((ids.setdefault(w, len(ids)) for w in words), np.int64, len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, ids), np.uint64, len(ids))[row]
    size = min(width, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):  # a polynomial in the word hashes, modulo 2**64
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - size + 1 + i]
    total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def hash_seeds(values: int) -> np.ndarray:
    """Odd multipliers, one for each value of a signature."""
    return np.random.default_rng(17).integers(0, 1 << 63, values, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(found: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The least 32-bit hash of the shingles under each seed."""
    best = np.full(len(seeds), np.uint32(0xFFFFFFFF))
    for at in range(0, len(found), 1024):
        part = found[at:at + 1024]
        mixed = ((part ^ (part >> np.uint64(32))) * seeds[:, None]) >> np.uint64(32)
        best = np.minimum(best, mixed.min(axis=1).astype(np.uint32))
    return best


def least_matches(values: int, threshold: float, step: int = STEP, doubt: float = DOUBT) -> dict[int, int]:
    """After ``n`` compared values, the equal ones a pair needs to be worth comparing on.

    With a uniform prior the posterior of the similarity after ``m`` of ``n``
    is Beta(m + 1, n - m + 1); its tail beyond the threshold is a binomial sum.
    """
    needed = {}
    for n in range(step, values + 1, step):
        tails = np.cumsum([math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m) for m in range(n + 1)])
        needed[n] = int(np.argmax(tails >= doubt))
    return needed


def compare_blocks(left: pd.DataFrame, right: pd.DataFrame | None, threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each row of ``left``, the similar rows of ``right``; without ``right``, later rows of ``left``."""
    other = left if right is None else right
    a, b = (np.frombuffer(b"".join(x["signature"]), np.uint32).reshape(len(x), -1) for x in (left, other))
    sets, others = ([np.frombuffer(s, np.uint64) for s in x["shingles"]] for x in (left, other))
    needed = least_matches(a.shape[1], threshold)
    for i, mine in enumerate(sets):
        rows = np.arange(i + 1 if right is None else 0, len(other))
        equal = np.zeros(len(rows), np.int64)
        for n, least in needed.items():
            equal = equal + (b[rows, n - STEP:n] == a[i, n - STEP:n]).sum(axis=1)
            rows, equal = rows[equal >= least], equal[equal >= least]
        if len(rows):
            yields = []
            for j in rows:
                both = np.searchsorted(mine, others[j]).clip(max=len(mine) - 1)
                shared = int((mine[both] == others[j]).sum())
                if shared >= threshold * (len(mine) + len(others[j]) - shared):
                    yields.append(j)
            if yields:
                yield i, np.array(yields)


def connected(members: DataFrame) -> DataFrame:
    """Groups of ids connected through shared keys: ``id`` and ``root``, the least id of its group.

    ``members`` has ``id`` and ``key``. Every round passes the least id seen
    through each key and then skips ahead to the root's own root, until
    nothing changes.
    """
    members = staged(members.select("id", "key").distinct(), "group-members")
    roots, changed = members.select("id").distinct().withColumn("root", F.col("id")), 1
    while changed:
        least = members.join(roots, "id").groupBy("key").agg(F.min("root").alias("least"))
        passed = salted_left_join(members, least, ["key"], F.col("id")).groupBy("id").agg(F.min("least").alias("next"))
        ahead = staged(passed.join(roots, "id"), "group-roots")
        onward = ahead.select(F.col("id").alias("next"), F.col("next").alias("further"))
        roots = staged(salted_left_join(ahead, onward, ["next"], F.col("id")).select(
            "id", F.least("next", "further").alias("root"), (F.col("root") != F.least("next", "further")).alias("moved")),
            "group-roots")
        changed = roots.where("moved").count()
        roots = roots.select("id", "root")
    return roots


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, 128 bits that name the text's words, and the signature; texts without words are left out."""
    seeds = hash_seeds(BANDS * ROWS)

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                if words := words_of(text):
                    rows.append((doc_id, xxhash.xxh3_128_digest(b" ".join(words)),
                                 signature(shingles(words, width), seeds).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "words", "signature"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInPandas(
        sign, "doc_id long, words binary, signature binary")


def _with_shingles(docs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Adds the shingles of the texts, read again from their first copies."""
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shingles=[shingles(words_of(t), width).tobytes() for t in batch["text"]]).drop(columns="text")

    small = texts.count() <= BROADCAST_ROWS // 4
    rows = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(texts) if small else texts, "id")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInPandas(cut, f"{kept}, shingles binary")


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE) -> DataFrame:
    """The near-duplicate class of every document.

    ``docs`` has an integer ``doc_id`` and ``text``. Two texts are linked if
    their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``threshold``; classes are connected by links. Returns ``doc_id``,
    ``class_id`` (the least ``doc_id`` of the class), ``n_links`` (different
    texts linked to the document's text) and ``n_copies`` (documents with the
    same words, itself included). Null, empty and blank texts are in a class of
    their own. Rows that share a ``doc_id`` give one row.
    """
    signed = staged(_signed(docs, width), "signatures")
    texts = staged(signed.groupBy("words").agg(
        F.min("doc_id").alias("id"), F.countDistinct("doc_id").alias("n_copies"), F.first("signature").alias("signature")),
        "distinct-texts")
    # Texts that agree on a band of the signature, directly or through others.
    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", F.lit(4 * ROWS * i + 1), F.lit(4 * ROWS)))
    bands = texts.select("id", F.explode(F.array(*map(band, range(BANDS)))).alias("key"))
    shared = bands.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    clusters = connected(bands.join(shared.select("key"), "key"))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = staged(clusters.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
                    .join(texts.select("id", "signature"), "id"), "clusters")
    members = _with_shingles(docs, placed, width)
    # Each block meets each block of its cluster once: the pair is named by its two numbers in order.
    meetings = members.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"first": F.least("block", "with"), "second": F.greatest("block", "with")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id")
        same = rows["first"].iat[0] == rows["second"].iat[0]
        left = rows if same else rows[rows["block"] == rows["first"]]
        right = None if same else rows[rows["block"] == rows["second"]]
        ids = left["id"].to_numpy(), (left if same else right)["id"].to_numpy()
        links: dict[int, int] = {}
        joined: dict[int, int] = {}

        def root(x: int) -> int:
            while joined.setdefault(x, x) != x:
                joined[x] = x = joined[joined[x]]
            return x

        for i, found in compare_blocks(left, right, threshold):
            one = int(ids[0][i])
            links[one] = links.get(one, 0) + len(found)
            for other in ids[1][found].tolist():
                links[other] = links.get(other, 0) + 1
                joined[max(root(one), root(other))] = min(root(one), root(other))
        return pd.DataFrame([(x, root(x), n) for x, n in links.items()], columns=["id", "key", "n"])

    linked = staged(meetings.groupBy("root", "first", "second").applyInPandas(compare, "id long, key long, n long"), "links")
    counts = linked.groupBy("id").agg(F.sum("n").alias("n_links"))
    # A text is joined to the roots that it has in its tasks, and every root to itself.
    classes = connected(linked.select("id", "key").union(linked.select(F.col("key").alias("id"), "key")))
    known = staged(texts.join(counts, "id", "left").join(classes, "id", "left").select(
        "words", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"),
        "text-classes")
    found = salted_left_join(signed.select("doc_id", "words"), known, ["words"], F.col("doc_id")).drop("words")
    blank = docs.select("doc_id").join(signed.select("doc_id"), "doc_id", "left_anti").select(
        "doc_id", F.col("doc_id").cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"))
    return found.union(blank).dropDuplicates(["doc_id"])


def one_of_each_class(docs: DataFrame, threshold: float = SIMILARITY, width: int = SHINGLE) -> DataFrame:
    """The documents without near duplicates of a document with a smaller id, with all their columns."""
    classes = near_duplicates(docs, threshold, width)
    return docs.join(classes.where("class_id != doc_id").select("doc_id"), "doc_id", "left_anti")
