"""Short vectors for users, alike for those who move in the same circles.

A user's circle gives half of its weight to their friends, evenly. Each friend
passes an even share of the other half on to their own friends. Circles are as
long as there are users, so every user is given one place of a short vector and
a sign, both from a hash of the id, and circles are added up there. Angles
between the sums are nearly those between the circles.

Most people have far fewer friends than a vector has places. So vectors travel
as their ``entries`` only: whole amounts from -127 to 127, each in one number
with its place, and the ``size`` of one unit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amity.operators.skew import hot_keys
from amity.session import written

#: Numbers in a vector, at most 256: the error of a cosine is about one over its square root.
LENGTH = 256
SUMS = "user_id long, n long, size double, entries array<smallint>"


def _own(user_id: str, length: int) -> Column:
    """The entry that stands for a user: 1 or -1 in one place."""
    name = F.xxhash64(user_id)
    return ((1 - 2 * F.getbit(name, F.lit(62)).cast("int")) * 256 + F.pmod(name, F.lit(length))).cast("smallint").alias("own")


def _packed(users: np.ndarray, n: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Rows of ``SUMS`` for whole vectors."""
    size = np.maximum(np.abs(sums).max(axis=1), 1e-300) / 127
    amounts = np.rint(sums / size[:, None]).astype(np.int16)
    kept = amounts != 0
    entries = (amounts * 256 + np.arange(256)).astype(np.int16)[kept]
    ends = np.concatenate([[0], np.cumsum(kept.sum(axis=1))]).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(users), pa.array(n), pa.array(size), pa.ListArray.from_arrays(ends, entries)],
                                      ["user_id", "n", "size", "entries"])


def _places(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a batch, and how many each row has."""
    entries = batch.column("entries")
    return entries.flatten().to_numpy(), np.diff(entries.offsets.to_numpy())


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per user of rows that are sorted by user; the last user of a batch may go on in the next."""
    users = n = sums = None
    for batch in batches:
        if not batch.num_rows:
            continue
        user, count, own, size = (batch.column(c).to_numpy() for c in ("user_id", "n", "own", "size"))
        entries, lengths = _places(batch)
        new = np.concatenate([[True], user[1:] != user[:-1]])
        group, first = np.cumsum(new) - 1, np.flatnonzero(new)
        at = np.concatenate([group * 256 + (own & 255), np.repeat(group, lengths) * 256 + (entries & 255)])
        amounts = np.concatenate([own >> 8, (entries >> 8) * np.repeat(size, lengths)])
        found = np.bincount(at, amounts, len(first) * 256).reshape(-1, 256)
        counts = np.add.reduceat(count, first)
        if users is not None:
            if users[0] == user[0]:
                found[0] += sums[0]
                counts[0] += n[0]
            else:
                yield _packed(users, n, sums)
        if len(first) > 1:
            yield _packed(user[first[:-1]], counts[:-1], found[:-1])
        users, n, sums = user[first[-1:]], counts[-1:], found[-1:].copy()
    if users is not None:
        yield _packed(users, n, sums)


def _sums(rows: DataFrame, busy: DataFrame) -> DataFrame:
    """Per ``user_id`` the sum of ``own`` and ``entries``; ``busy`` users are added up in several tasks first."""
    added = lambda df, *deal: df.repartition("user_id", *deal).sortWithinPartitions("user_id").select(
        "user_id", "n", "own", "size", "entries").mapInArrow(_add, SUMS)
    parts = added(rows.join(busy, "user_id").withColumn("_salt", F.pmod(F.xxhash64("neighbor_id"), "_parts")), "_salt")
    return added(rows.join(busy, "user_id", "left_anti")).union(added(parts.withColumn("own", F.lit(0).cast("smallint"))))


def neighbourhood_vectors(nodes: DataFrame, nbrs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(user_id, vector) for all ``nodes``; the vector is null for users without friends.

    ``nbrs`` has every friendship from both sides, ``user_id`` and
    ``neighbor_id``. Vectors hold whole numbers from -127 to 127; only their
    directions tell something. The second pass sends each friend's own friends,
    in two bytes each and never more than ``length`` of them.
    """
    nbrs = written(nbrs.select("user_id", "neighbor_id"), "neighbours")
    busy = F.broadcast(written(hot_keys(nbrs, ["user_id"]), "busy-users"))
    rows = nbrs.select("*", F.lit(1).cast("long").alias("n"), _own("neighbor_id", length))
    friends = written(_sums(rows.select("*", F.lit(0.0).alias("size"), F.array().cast("array<smallint>").alias("entries")), busy),
                      "friends-places")
    shares = friends.select(F.col("user_id").alias("neighbor_id"), (F.col("size") / F.col("n")).alias("size"), "entries")
    circles = _sums(rows.join(shares, "neighbor_id"), busy).select("user_id", "entries")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, lengths = _places(batch)
            whole = np.zeros((batch.num_rows, length), np.float32)
            whole[np.repeat(np.arange(len(lengths)), lengths), entries & 255] = entries >> 8
            whole[lengths == 0, 0] = 1  # friends in one place whose signs differ cancel each other out
            vectors = pa.ListArray.from_arrays(np.arange(0, whole.size + 1, length, dtype=np.int32), whole.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("user_id"), vectors, batch.column("known")], ["user_id", "vector", "known"])

    joined = nodes.select("user_id").join(circles, "user_id", "left").select(
        "user_id", F.coalesce("entries", F.array().cast("array<smallint>")).alias("entries"), F.col("entries").isNotNull().alias("known"))
    return joined.mapInArrow(spread, "user_id long, vector array<float>, known boolean").select(
        "user_id", F.when(F.col("known"), F.col("vector")).alias("vector"))
