"""Shared openings of conversations as one tree: every distinct run of first turns is a node.

Each turn gets an id from its role and text, and the ids of a conversation are
laid out in columns, a few turns to a row. One ``ROLLUP`` over these columns
groups all prefixes at once, and ``grouping_id`` tells how many turns each
group has. Longer conversations go on in further rows, which are grouped
together with the node at which the row before them ended. Such a node is
named by the combined hash of all turns up to it, so all rows are rolled up
together, however long a conversation is.

Sums over subtrees need no walk over the tree. Every node belongs to its least
conversation, and a conversation owns the nodes from some depth of its path on.
What a conversation repeats from others is the text before that depth, so sums
over the conversations of a node give the sums over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.common import staged
from amity.operators.skew import salted_join

#: Turns laid out in one row.
WIDTH = 4
#: Ids of conversations that end at the same node are joined in pieces of up to 2 ** PIECE_BITS.
PIECE_BITS = 10


def _place_hash(depth: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its place; a prefix is named by those of all its turns, combined by XOR."""
    return (F.xxhash64(depth, turn["a"], turn["b"]),
            F.xxhash64(F.lit("second"), depth, turn["a"], turn["b"]))


def turn_blocks(turns: DataFrame, width: int = WIDTH) -> DataFrame:
    """The turns of each conversation as ids in columns ``t1`` to ``t<width>``, with the node before them.

    ``start`` names the node that the turns follow: its two hashes, its depth
    and the length of all texts up to it. ``n_turns`` and ``size`` are those of
    the whole conversation, ``end`` is the node it ends at.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("second"), role, text).alias("b"),
                 F.length(text).cast("long").alias("size")).alias("t"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "t")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("conv_id")
    placed = ids.withColumn("depth", F.row_number().over(order).cast("long"))
    x, y = _place_hash(F.col("depth"), F.col("t"))
    placed = placed.withColumns({"x": x, "y": y}).withColumns({
        "to_x": F.bit_xor("x").over(so_far), "to_y": F.bit_xor("y").over(so_far), "to_size": F.sum("t.size").over(so_far),
        "n_turns": F.count("*").over(whole), "size": F.sum("t.size").over(whole),
        "end_x": F.bit_xor("x").over(whole), "end_y": F.bit_xor("y").over(whole)})
    slot = (F.col("depth") - 1) % width
    start = F.struct(F.col("to_x").bitwiseXOR(F.col("x")).alias("x"), F.col("to_y").bitwiseXOR(F.col("y")).alias("y"),
                     (F.col("depth") - 1).alias("depth"), (F.col("to_size") - F.col("t.size")).alias("size"))
    same = [F.first(c).alias(c) for c in ("n_turns", "size", "end_x", "end_y")]
    return placed.groupBy("conv_id", F.floor((F.col("depth") - 1) / width).alias("block")).agg(
        F.max(F.when(slot == 0, start)).alias("start"), *same,
        *[F.max(F.when(slot == i, F.col("t"))).alias(f"t{i + 1}") for i in range(width)]).drop("block")


def _prefixes(blocks: DataFrame, width: int, *aggregates: str) -> DataFrame:
    """Every distinct prefix with aggregates over the conversations that start with it.

    Columns: ``x``, ``y`` and ``depth`` name the node, ``parent_x`` and
    ``parent_y`` the node above, ``before`` is the length of the texts above
    the node's last turn.
    """
    columns = [f"t{i + 1}" for i in range(width)]
    groups = blocks.sparkSession.sql(
        f"SELECT start, {', '.join(columns)}, {width} - bit_count(grouping_id()) AS level, {', '.join(aggregates)} "
        f"FROM {{blocks}} GROUP BY start, ROLLUP({', '.join(columns)})", blocks=blocks)
    # A conversation that ended earlier leaves the further columns empty, which is no prefix of its own.
    last = F.coalesce(*[F.when(F.col("level") == i + 1, F.col(c).isNotNull()) for i, c in enumerate(columns)],
                      F.col("start.depth") == 0)
    x, y, before = [F.col("start.x")], [F.col("start.y")], F.col("start.size")
    for i, name in enumerate(columns):
        a, b = _place_hash(F.col("start.depth") + i + 1, F.col(name))
        inside = F.col("level") > i
        x.append(x[-1].bitwiseXOR(F.when(inside, a).otherwise(0)))
        y.append(y[-1].bitwiseXOR(F.when(inside, b).otherwise(0)))
        before = before + F.when(F.col("level") > i + 1, F.col(f"{name}.size")).otherwise(0)
    above = lambda steps: F.coalesce(*[F.when(F.col("level") == i + 1, steps[i]) for i in range(width)])
    names = [a.split(" AS ")[1] for a in aggregates]
    return groups.where(last).select(
        x[-1].alias("x"), y[-1].alias("y"), (F.col("start.depth") + F.col("level")).alias("depth"),
        above(x).alias("parent_x"), above(y).alias("parent_y"), before.alias("before"), *names)


def _ends(blocks: DataFrame) -> DataFrame:
    """For every node at which conversations end, the digest of their ids in ascending order.

    Ids are joined in pieces of bounded length, and a task reads the pieces of
    its nodes one after the other: no list of ids is held as a whole.
    """
    pieces = (blocks.where("start.depth = 0")
              .groupBy(F.col("end_x").alias("x"), F.col("end_y").alias("y"), F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"].tolist(), batch["y"].tolist(), batch["ids"]):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=["x", "y", "ends_sha256"])

    return (pieces.repartition("x", "y").sortWithinPartitions("x", "y", "piece").select("x", "y", "ids")
            .mapInPandas(digest, "x long, y long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """The tree of shared openings: one row per distinct sequence of first turns, and one for the root.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; two
    turns are equal if role and text are, null being empty. Turns are taken in
    ascending order of ``turn``, null first; repeated numbers follow an order
    fixed by what the turns say. ``conversations`` may list further ``conv_id``
    that have no turns; these end at the root. Rows without a ``conv_id`` are
    left out, and without any conversation there is no node, not even a root.

    Returns ``conv_id`` (the least conversation that starts so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens`` (the
    code points that need not be read again when each node of the subtree is
    read once instead of once for every conversation) and ``ends_sha256`` (a
    digest of the ids of the conversations that end here).
    """
    blocks = turn_blocks(turns, width)
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        root = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("x", "y", "depth", "size")])
        zeros = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_turns", "size", "end_x", "end_y")}
        blocks = blocks.join(listed, "conv_id", "full").withColumns({"start": F.coalesce("start", root), **zeros})
    blocks = staged(blocks, "turn-blocks")
    found = _prefixes(blocks, width, "min(conv_id) AS conv_id", "max(n_turns) AS longest")
    # Where a conversation's own nodes begin, and whether it stands for a node without children.
    owners = found.groupBy("conv_id").agg(
        F.min(F.struct("depth", "before"))["before"].alias("repeats"),
        F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    known = blocks.join(owners, "conv_id", "left").withColumns(
        {"repeats": F.coalesce("repeats", "size"), "leaf": F.coalesce("leaf", F.lit(0).cast("long"))})
    nodes = staged(_prefixes(
        known, width, "min(struct(conv_id, repeats)) AS least", "count(*) AS n_convs",
        "sum(repeats) AS repeated", "sum(leaf) AS n_leaves"), "prefixes")
    children = nodes.groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                           F.col("least.conv_id").alias("parent_conv_id"))
    return (salted_join(nodes, parents, ["parent_x", "parent_y"], "left")
            .join(children, ["x", "y"], "left").join(_ends(blocks), ["x", "y"], "left")
            .select(F.col("least.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
                    F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("repeated") - F.col("least.repeats") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
