"""Removal of repeated passages: every byte inside a long string that also occurs earlier.

The corpus is treated as one collection of suffixes, of which a sample is
enough. Each window of ``LENGTH`` bytes chooses an anchor inside itself: the
place of its least ``GRAM``-byte hash. Equal windows choose the same place, so
two equal strings always meet at a sampled suffix. Neighbouring windows with
the same anchor form one entry.

Entries are suffixes with two leading tokens: the hash at the anchor and the
hash of all bytes that the entry's windows cover. Spark's sampled splitters
range-partition them by these tokens, document and place, so a passage with
very many copies spreads over several buckets. Each bucket sorts its entries
token by token. Of equal entries all but the first are repeats. Entries that
agree on the anchor only, and those at a bucket's borders, are compared window
by window across all buckets.

Strings are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.common import staged

#: Length of a string that counts as repeated, and of the strings whose hashes choose the anchors.
LENGTH, GRAM = 100, 32
#: Entries sorted by one task.
BUCKET = 1_000_000
#: Lists of places with so many entries in all are sent to every task; longer ones are joined by shuffling.
BROADCAST_PLACES = 4_000_000
#: Bytes of a text hashed at a time.
SECTION = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    up, down = (np.full(n, np.uint64(x)) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_UP, _DOWN = _powers(SECTION + 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_hashes(data: bytes) -> np.ndarray:
    """Sums from which the hash of any part of the bytes follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * _UP[:len(data)], out=sums[1:])
    return sums


def hash_of(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mixed((sums[end] - sums[start]) * _DOWN[start])


def entries(data: bytes, length: int = LENGTH, gram: int = GRAM) -> Iterator[tuple[np.ndarray, ...]]:
    """Entries of a text: anchor hash, content hash, first window and number of windows."""
    for at in range(0, max(0, len(data) - length + 1), SECTION - length + 1):
        part = data[at:at + SECTION]
        sums = prefix_hashes(part)
        n = len(part) - gram + 1
        grams = _mixed((sums[gram:] - sums[:n]) * _DOWN[:n])
        # The least hash of each window: running minima from both sides of fixed blocks.
        wide = length - gram + 1
        packed = np.full(-(-n // wide) * wide, np.uint64(0xFFFFFFFFFFFFFFFF))
        packed[:n] = (grams & ~_PLACE) | np.arange(n, dtype=np.uint64)
        blocks = packed.reshape(-1, wide)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        windows = len(part) - length + 1
        anchor = (np.minimum(behind[:windows], ahead[wide - 1:wide - 1 + windows]) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(first, append=windows)
        yield grams[anchor[first]].view(np.int64), hash_of(sums, first, first + count + length - 1).view(np.int64), first + at, count


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _sampled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        held, rows = [], 0
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
            for anchor, content, start, count in entries(_bytes(text)):
                held.append((np.full(len(start), doc_id), anchor, content, start, count))
                rows += len(start)
            if rows > 200_000:
                yield pd.DataFrame(dict(zip(["doc_id", "anchor", "content", "start", "n"], map(np.concatenate, zip(*held)))))
                held, rows = [], 0
        if held:
            yield pd.DataFrame(dict(zip(["doc_id", "anchor", "content", "start", "n"], map(np.concatenate, zip(*held)))))


def _sorted_bucket(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Repeated entries of one bucket, and those still to be compared (``open``)."""
    held = [b for b in batches if len(b)]
    if not held:
        return
    rows = pd.concat(held, ignore_index=True)
    rows = rows.iloc[np.lexsort([rows[c].to_numpy() for c in ("start", "doc_id", "content", "anchor")])]
    anchor, content = rows["anchor"].to_numpy(), rows["content"].to_numpy()
    new_anchor = np.diff(anchor, prepend=anchor[0]) != 0
    new_anchor[0] = True
    new = new_anchor | (np.diff(content, prepend=content[0]) != 0)
    group = np.cumsum(new_anchor) - 1
    alone = np.bincount(group, weights=new)[group] == 1  # one content for this anchor
    edge = (anchor == anchor[0]) | (anchor == anchor[-1])
    keep = ~new | ~alone | edge
    yield pd.DataFrame({"doc_id": rows["doc_id"].to_numpy(), "start": rows["start"].to_numpy(),
                        "n": rows["n"].to_numpy(), "open": new})[keep]


def _merged(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that touch or overlap as runs of windows, in order."""
    for batch in batches:
        starts, ns = [], []
        for first, n in zip(batch["starts"], batch["ns"]):
            order = np.argsort(first)
            first = np.asarray(first, np.int64)[order]
            end = np.maximum.accumulate(first + np.asarray(n, np.int64)[order])
            new = np.flatnonzero(np.concatenate([[True], first[1:] > end[:-1]]))
            starts.append(first[new])
            ns.append(end[np.append(new[1:] - 1, len(end) - 1)] - first[new])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "starts": starts, "ns": ns})


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Documents with their ``places``: lists of first windows and of the number of windows from there."""
    lists = staged(places.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))
                   .mapInPandas(_merged, "doc_id long, starts array<int>, ns array<int>"), "places")
    few = (lists.agg(F.sum(F.size("starts"))).first()[0] or 0) <= BROADCAST_PLACES
    return docs.select("doc_id", "text").join(F.broadcast(lists) if few else lists, "doc_id", how)


def _windows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The hash of every window of the listed entries."""
    for batch in batches:
        for doc_id, text, starts, ns in batch[["doc_id", "text", "starts", "ns"]].itertuples(index=False):
            data, order = _bytes(text), np.argsort(starts)
            starts, ns = np.asarray(starts)[order], np.asarray(ns)[order]
            at = np.repeat(starts - np.concatenate([[0], np.cumsum(ns)[:-1]]), ns) + np.arange(ns.sum())
            section = at // (SECTION - LENGTH + 1)
            for s in np.unique(section):
                base = s * (SECTION - LENGTH + 1)
                own = at[section == s]
                sums = prefix_hashes(data[base:base + SECTION])
                yield pd.DataFrame({"hash": hash_of(sums, own - base, own - base + LENGTH).view(np.int64),
                                    "doc_id": doc_id, "start": own})


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of ``LENGTH`` bytes that also start earlier: ``doc_id``, ``start`` and ``n`` windows in a row."""
    found = staged(docs.select("doc_id", "text").mapInPandas(
        _sampled, "doc_id long, anchor long, content long, start int, n int"), "suffixes")
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(found.count() / BUCKET))
    marked = staged(found.repartitionByRange(buckets, "anchor", "content", "doc_id", "start").mapInPandas(
        _sorted_bucket, "doc_id long, start int, n int, open boolean"), "repeated-suffixes")
    windows = _with_places(docs, marked.where("open").select("doc_id", "start", "n"), "inner").mapInPandas(
        _windows, "hash long, doc_id long, start int")
    earlier = F.row_number().over(Window.partitionBy("hash").orderBy("doc_id", "start"))
    later = windows.withColumn("copy", earlier).where("copy > 1").select("doc_id", "start", F.lit(1).alias("n"))
    return staged(marked.where("not open").select("doc_id", "start", "n").union(later), "repeated-windows")


def _removed(data: bytes, starts: np.ndarray | None, ns: np.ndarray | None) -> tuple[list[tuple[int, int]], bytes]:
    """The maximal removed runs (start, end), and the remaining bytes."""
    if starts is None or not len(starts):
        return [], data
    order = np.argsort(starts)
    starts = np.asarray(starts, np.int64)[order]
    ends = np.maximum.accumulate(starts + np.asarray(ns, np.int64)[order] + LENGTH - 1)
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    spans = list(zip(starts[new].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()))
    borders = [0, *(x for span in spans for x in span), len(data)]
    return spans, b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))


def passage_digests(docs: DataFrame) -> DataFrame:
    """What is left of every document without its repeated passages.

    ``docs`` has an integer ``doc_id``, once each, and ``text``; null texts are
    empty. A byte is removed if some string of ``LENGTH`` bytes over it also
    starts in a document with a smaller ``doc_id`` or further up in the same
    one. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed
    runs) and ``kept_sha256`` of the remaining bytes.
    """
    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, starts, ns in batch[["doc_id", "text", "starts", "ns"]].itertuples(index=False):
                data = _bytes(text)
                spans, kept = _removed(data, starts, ns)
                rows.append((doc_id, len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return _with_places(docs, repeated_windows(docs), "left").mapInPandas(
        digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
