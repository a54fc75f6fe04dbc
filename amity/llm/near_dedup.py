"""Removal of near-duplicate documents: one document stays of each group that is linked by similarity.

Documents with equal sets of word shingles are one text. Texts whose MinHash
signatures agree on a band meet in a bucket. Candidates are compared a batch of
signature values at a time: after each batch the equal values give a posterior
of the similarity, and a pair is given up once it reaches the threshold with
less than the chosen probability. The others are confirmed on their full sets.

Only groups are asked for, not all links, so a bucket needn't compare all its
pairs. First each text meets one pivot, which joins nearly all of a large group
of copies with a single comparison a text. Then texts that share a bucket but
still belong to different groups meet, if they also share a rare shingle, as
sets that are similar enough always do. The result is as if all had met.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.llm.common import salted_left_join, staged
from amity.llm.shingle_join import connected, hash_seeds, least_matches, shingles, signature
from amity.operators.skew import salted_join

WIDTH, PERCENT = 4, 80
#: Bands and values in each: a pair at the threshold misses all of them with a chance of 3 in 100,000.
BANDS, ROWS = 26, 5
#: Signature values in a batch, and the chance of losing a pair at the threshold over all batches.
BATCH, MISS = 26, 1e-4
#: Counters for the uses of shingles; each shingle is counted in one of them.
COUNTERS = 1 << 17
#: Sizes of sets in one class differ by up to this factor.
CLASS = 1.12
#: Tables of ids up to this length are sent to every task (a number a row), so that texts stay where they are.
BROADCAST_ROWS = 1_000_000


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of a text.

    Words are split at ASCII white space, A to Z in lower case. A text with
    fewer words is one shingle, a text without words has none.
    """
    return shingles((text or "").encode("utf-8", "surrogatepass").lower().split(), width)


def _signed(docs: DataFrame, width: int) -> DataFrame:
    """Size, signature and a 128-bit name of every document's shingle set."""
    seeds = hash_seeds(BANDS * ROWS)

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = (shingle_set(text, width) for text in batch["text"])
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), signature(s, seeds).tobytes() if len(s) else b"")
                    for s in found]
            yield pd.DataFrame(rows, columns=["n_shingles", "name", "signature"]).assign(doc_id=batch["doc_id"].to_numpy())

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, name binary, signature binary")


def _full_sets(docs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """The shingles of the given texts as arrays, read again from the documents that stand for them."""
    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, width).view(np.int64) for t in batch["text"]]})

    ids = F.broadcast(texts) if texts.count() <= BROADCAST_ROWS else texts
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(ids, "id", "left_semi")
    return rows.mapInPandas(cut, "id long, shingles array<long>").dropDuplicates(["id"])


def _could_reach(percent: int) -> Callable[[Iterable[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A pass over pairs of signatures that keeps those whose similarity may still reach the threshold."""
    needed = least_matches(BANDS * ROWS, percent / 100, BATCH, MISS / (BANDS * ROWS // BATCH))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c]), np.uint32).reshape(len(batch), -1) for c in ("signature", "other"))
            rows, equal = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for n, least in needed.items():
                equal = equal + (a[rows, n - BATCH:n] == b[rows, n - BATCH:n]).sum(axis=1)
                rows, equal = rows[equal >= least], equal[equal >= least]
            yield batch.iloc[rows][["id", "pivot"]]

    return compare


def _links(pairs: DataFrame, texts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``id``, ``pivot``) whose sets are similar enough; a pivot may be in any share of the pairs."""
    def enough(shared: Column, a: Column, b: Column) -> Column:
        return 100 * shared >= percent * (a + b - shared)

    pairs = staged(pairs, "candidate-pairs")
    others = texts.select(F.col("id").alias("pivot"), F.col("n_shingles").alias("n"), F.col("signature").alias("other"))
    signed = salted_join(pairs, others, ["pivot"]).join(texts.select("id", "n_shingles", "signature"), "id")
    signed = signed.where(enough(F.least("n", "n_shingles"), F.col("n"), F.col("n_shingles")))
    likely = staged(signed.select("id", "pivot", "signature", "other").mapInPandas(
        _could_reach(percent), "id long, pivot long"), "likely-pairs")
    full = salted_join(likely, sets.select(F.col("id").alias("pivot"), F.col("shingles").alias("other")), ["pivot"])
    full = full.join(sets, "id").withColumn("shared", F.size(F.array_intersect("shingles", "other")))
    return staged(full.where(enough(F.col("shared"), F.size("shingles"), F.size("other"))).select("id", "pivot"), "links")


def _groups(links: DataFrame) -> DataFrame:
    """Texts connected by links: ``id`` and ``root``, the least id of the group."""
    return connected(links.select("id", F.col("pivot").alias("key")).union(links.select(F.col("pivot").alias("id"), "pivot")))


def _still_apart(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The buckets that hold texts of different groups: ``key``, ``id`` and ``group``."""
    placed = staged(buckets.select("key", "id").join(groups, "id", "left").select(
        "key", "id", F.coalesce("root", "id").alias("group")), "placed-texts")
    mixed = placed.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a < b").select("key")
    return staged(placed.join(mixed, "key", "left_semi"), "mixed-buckets")


def _rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keys under which similar texts are sure to meet: ``key``, ``id`` and ``group``.

    Two sets as similar as asked share so many shingles that one of them is
    among the first few of either, whatever order all sets follow. Here the
    order starts with rare shingles, so texts that merely share a common
    passage don't meet. How many come first depends on both sizes; texts are
    dealt to classes of similar size and have keys for each class near theirs.
    """
    here = staged(sets.join(members.select("id", "group").distinct(), "id"), "sets-apart")
    counts = (here.select(F.explode("shingles").alias("s")).groupBy(F.pmod("s", F.lit(COUNTERS)).alias("counter"))
              .agg(F.count("*").alias("n")).toPandas())
    uses = np.zeros(COUNTERS, np.int32)
    uses[counts["counter"].to_numpy(np.int64)] = np.minimum(counts["n"], np.iinfo(np.int32).max)
    sent = here.sparkSession.sparkContext.broadcast(uses)
    reach = int(np.ceil(np.log(100 / percent) / np.log(CLASS)))

    def keys(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts, lengths = [np.zeros(0, np.int64)], []
            for found in batch["shingles"]:
                found = np.sort(np.asarray(found, np.int64))
                found = found[np.argsort(sent.value[found % COUNTERS], kind="stable")]
                own, before = int(np.log(len(found)) / np.log(CLASS)), len(parts)
                for other in range(max(0, own - reach), own + reach + 1):
                    # The least number of shingles shared with a similar set of that class.
                    shared = int(np.ceil(percent / (100 + percent) * (len(found) + int(CLASS ** other)) - 1e-6))
                    if shared <= len(found):
                        first = found[:len(found) - max(shared, 1) + 1].view(np.uint64)
                        both = min(own, other) * 1000 + max(own, other)
                        parts.append((first * np.uint64(0x9E3779B97F4A7C15) + np.uint64(both)).view(np.int64))
                lengths.append(sum(map(len, parts[before:])))
            yield pd.DataFrame({"key": np.concatenate(parts), "id": np.repeat(batch["id"].to_numpy(), lengths),
                                "group": np.repeat(batch["group"].to_numpy(), lengths)})

    return here.select("id", "group", "shingles").mapInPandas(keys, "key long, id long, group long")


def _across_groups(buckets: DataFrame) -> DataFrame:
    """The pairs of texts of different groups that share a key.

    All but the largest group of a key look for partners, so a large group
    never meets itself.
    """
    counts = buckets.groupBy("key", "group").agg(F.count("*").alias("n"))
    largest = counts.groupBy("key").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count("*").alias("groups"))
    members = staged(salted_join(buckets, largest.where("groups > 1"), ["key"]), "bucket-members")
    seekers = members.where("group != largest").select("key", F.col("id").alias("pivot"), F.col("group").alias("own"))
    met = salted_join(members, seekers, ["key"]).where("group != own and (group = largest or id < pivot)")
    return met.select(F.greatest("id", "pivot").alias("id"), F.least("id", "pivot").alias("pivot")).distinct()


def duplicate_groups(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """The group of near duplicates of every document.

    ``docs`` has an integer ``doc_id`` and ``text``. Two documents are linked if
    their sets of ``width``-word shingles share at least ``percent`` hundredths
    of their union; a group is whatever links connect. Returns ``doc_id``,
    ``n_shingles`` (the size of its set), ``component_id`` (the least
    ``doc_id`` of its group) and ``kept`` (whether that is its own). Null, empty and blank texts have
    no shingles and are linked with nothing. Rows without ``doc_id`` are left
    out; rows that share one give one row, with the larger set and lesser group.
    """
    signed = staged(_signed(docs, width), "signed-documents")
    texts = staged(signed.where("n_shingles > 0").groupBy("name").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "distinct-sets")
    band = lambda i: F.xxhash64(F.lit(i), F.substring("signature", F.lit(4 * ROWS * i + 1), F.lit(4 * ROWS)))
    bands = texts.select("id", F.explode(F.array(*map(band, range(BANDS)))).alias("key"))
    shared = bands.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("key")
    buckets = staged(bands.join(shared, "key", "left_semi"), "buckets")
    sets = staged(_full_sets(docs, staged(buckets.select("id").distinct(), "texts-met"), width), "full-sets")
    members = staged(texts.join(sets.select("id"), "id", "left_semi").drop("name"), "signatures")
    # Each text meets the pivot with which it shares most buckets.
    pivots = buckets.groupBy("key").agg(F.min("id").alias("pivot"))
    meetings = salted_join(buckets, pivots, ["key"]).where("id != pivot").groupBy("id", "pivot").agg(F.count("*").alias("n"))
    first = meetings.groupBy("id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot"))
    links = _links(first, members, sets, percent)
    apart = _still_apart(buckets, _groups(links))
    rare = staged(_rare_shingles(apart, sets, percent), "rare-shingles")
    groups = _groups(links.union(_links(_across_groups(rare), members, sets, percent)))
    known = texts.join(groups, "id", "left").select("name", F.coalesce("root", "id").alias("root"))
    found = salted_left_join(signed.select("doc_id", "n_shingles", "name"), known, ["name"], F.col("doc_id"))
    return found.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("root", "doc_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """The documents, with all their columns, that no document of their group precedes."""
    dropped = duplicate_groups(docs, percent, width).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")
