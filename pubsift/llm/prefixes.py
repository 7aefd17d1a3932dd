"""The prefix trie of conversations, measured along its Euler tour.

Every distinct sequence of first turns is a node.  The tour enters and exits
each node once; list ranking tells how far along the tour each of these arcs
lies, and sums over a subtree are differences of running sums between a node's
two arcs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pubsift.operators.ordering import position_in_order, running_totals_in_arrival_order
from pubsift.sources.tables import staged

# Turns of one conversation, or children of one node, that one task handles together.
TOGETHER = 1 << 16
# Arcs of one partition that are followed together.
ARCS_TOGETHER = 1 << 20


def conversation_paths(turns: DataFrame, folder: str) -> DataFrame:
    """Each conversation's turns by depth, with a hash (``a``, ``b``) of all turns up to there.

    The hash of a prefix is the sum of the hashes of its turns, each taken with
    its depth, so a very long conversation is summed in pieces.
    """
    order = [F.col("conv"), F.asc_nulls_first("turn"), F.col("one"), F.col("two")]
    placed = position_in_order(turns, order, "place")
    firsts = staged(placed.groupBy("conv").agg(F.min("place").alias("first")), f"{folder}/firsts")
    depth = (F.col("place") - F.col("first") + 1).alias("depth")
    exact = "decimal(28,0)"
    deep = placed.join(firsts, "conv").select("conv", "size", "one", "two", depth).select(
        "conv",
        "depth",
        "size",
        F.floor((F.col("depth") - 1) / TOGETHER).alias("piece"),
        F.xxhash64("depth", "one", "two").cast(exact).alias("own_a"),
        F.xxhash64("two", "depth", "one").cast(exact).alias("own_b"),
    )
    deep = staged(deep, f"{folder}/turns")
    earlier = Window.partitionBy("conv").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = deep.groupBy("conv", "piece").agg(F.sum("own_a").alias("a"), F.sum("own_b").alias("b"))
    before = pieces.select("conv", "piece", F.sum("a").over(earlier).alias("before_a"), F.sum("b").over(earlier).alias("before_b"))
    inside = Window.partitionBy("conv", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)

    def prefix(name: str) -> Column:
        return (F.coalesce(f"before_{name}", F.lit(0)) + F.sum(f"own_{name}").over(inside)).cast("decimal(38,0)").alias(name)

    joined = deep.join(before.where("piece > 0"), ["conv", "piece"], "left")
    return staged(joined.select("conv", "depth", "size", "own_a", "own_b", prefix("a"), prefix("b")), f"{folder}/paths")


def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow each arc as far as its successors are at hand: where that leads, and in how many steps."""

    def followed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).sort_by("arc")
        arc, after = rows["arc"].to_numpy(), rows["next"].fill_null(-1).to_numpy()
        at = np.minimum(np.searchsorted(arc, after), len(arc) - 1)
        inside = arc[at] == after
        end, steps = np.where(inside, at, np.arange(len(arc))), inside.astype(np.int64)
        while (end[end] != end).any():
            steps, end = steps + steps[end], end[end]
        leads = after[end]
        return pa.RecordBatch.from_arrays([pa.array(arc), pa.array(leads, mask=leads < 0), pa.array(steps + 1)], ["arc", "next", "steps"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= ARCS_TOGETHER:
            yield followed(held)
            held, size = [], 0
    if size:
        yield followed(held)


def list_ranks(arcs: DataFrame, folder: str) -> DataFrame:
    """``arc`` and ``left``, the number of arcs from it to the end of the list, itself included.

    ``arcs`` has columns ``arc`` and ``next`` (NULL at the end).  Each task first
    follows the arcs it holds; only those that other tasks lead to go on, and
    double their reach in every round.
    """
    near = staged(arcs.repartitionByRange("arc").mapInArrow(follow, "arc bigint, next bigint, steps bigint"), f"{folder}/near")
    entered = near.select(F.col("next").alias("arc")).where("arc IS NOT NULL").distinct()
    far = staged(near.join(entered, "arc", "left_semi"), f"{folder}/far-0")
    turn = 0
    while not far.where("next IS NOT NULL").isEmpty():
        turn += 1
        ahead = far.select(F.col("arc").alias("next"), F.col("next").alias("beyond"), F.col("steps").alias("more"))
        jumped = far.join(ahead, "next", "left").select("arc", F.col("beyond").alias("next"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
        far = staged(jumped, f"{folder}/far-{turn}")
    rest = far.select(F.col("arc").alias("next"), F.col("steps").alias("more"))
    return near.join(rest, "next", "left").select("arc", (F.col("steps") + F.coalesce("more", F.lit(0))).alias("left"))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of its ``conv`` values in order, joined by commas.

    Sorted pieces are joined in parallel; one task per node hashes the pieces in order.
    """
    kind = ends.schema["conv"].dataType.simpleString()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, text = batch["node"].to_numpy(), batch["text"].to_pylist()
            cuts = [0, *(np.flatnonzero(np.diff(node)) + 1).tolist(), len(node)]
            joined = pa.array([",".join(text[a:b]) for a, b in zip(cuts, cuts[1:])], pa.string())
            at = pa.array(cuts[:-1])
            yield pa.RecordBatch.from_arrays([batch["node"].take(at), batch["conv"].take(at), joined], ["node", "conv", "text"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            done = []
            for node, text in zip(batch["node"].to_pylist(), batch["text"]):
                if node == now:
                    running.update(b",")
                else:
                    done += [] if now is None else [(now, running.hexdigest())]
                    now, running = node, hashlib.sha256()
                running.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "digest"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([running.hexdigest()])], ["node", "digest"])

    named = ends.select("node", "conv", F.col("conv").cast("string").alias("text"))
    pieces = named.repartitionByRange("node", "conv").sortWithinPartitions("node", "conv").mapInArrow(join, f"node bigint, conv {kind}, text string")
    return pieces.repartition("node").sortWithinPartitions("node", "conv").mapInArrow(digest, "node bigint, digest string")


def prefix_trie(
    turns: DataFrame,
    folder: str,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per node of the trie of all conversations' turns, from the root (``depth`` 0) on.

    A node stands for a distinct sequence of first turns and has ``n_convs``
    conversations that begin with it, the smallest of which names it
    (``conv_id``; ``parent_conv_id`` names its parent).  Further columns:
    ``n_children``; ``n_leaves``, the childless nodes of its subtree, itself
    included; ``saved_tokens``, the UTF-8 bytes that sharing spares in its
    subtree, where each node spares its last text once per conversation but one;
    and ``ends_sha256``, a digest of the ids of the conversations that end at it.

    Turns stand in the order of ``turn``, NULL first; turns that share a number
    stand in the order of their content's hash, a repeated turn as often as it is
    there.  A NULL role or text counts as empty.  Turns without a conversation id
    are left out.  ``conversations`` may name conversations without any turn,
    which end at the root.  Without any conversation there is no node.
    Intermediate tables go below ``folder``.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    content = [F.octet_length(said[1]).cast("bigint").alias("size"), F.xxhash64(*said).alias("one"), F.xxhash64(said[1], F.lit(0), said[0]).alias("two")]
    own = turns.where(F.col(conv_id).isNotNull()).select(F.col(conv_id).alias("conv"), F.col(turn).alias("turn"), *content)
    paths = conversation_paths(own, folder)
    ends = paths.groupBy("conv").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("end"))
    if conversations is not None:
        named = conversations.select(F.col(conv_id).alias("conv")).where("conv IS NOT NULL").distinct()
        ends = named.join(ends, "conv", "full")
    nothing = [F.lit(0).cast("decimal(38,0)").alias(x) for x in ("a", "b")]
    ends = staged(ends.select("conv", F.coalesce("end", F.struct(F.lit(0).cast("bigint").alias("depth"), *nothing)).alias("end")).select("conv", "end.*"), f"{folder}/ends")

    prefix = ["depth", "a", "b"]
    measures = [F.min("conv").alias("conv"), F.count("*").alias("members"), *[F.min(c).alias(c) for c in ("size", "own_a", "own_b")]]
    whole = [F.min("conv").alias("conv"), F.count("*").alias("members")]
    root = ends.agg(*whole).where("members > 0").select(
        F.lit(0).cast("bigint").alias("depth"), *nothing, "conv", "members", F.lit(0).cast("bigint").alias("size"), *[F.lit(None).cast("decimal(28,0)").alias(c) for c in ("own_a", "own_b")]
    )
    nodes = paths.groupBy(*prefix).agg(*measures).select(*root.columns).union(root)
    # Numbered by their smallest conversation, so most nodes follow their parent.
    nodes = staged(position_in_order(nodes, [F.col("conv"), F.col("depth")], "node"), f"{folder}/nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"), F.col("conv").alias("parent_conv"))
    up = [(F.col(x) - F.col(f"own_{x}")).cast("decimal(38,0)").alias(f"up_{x}") for x in ("a", "b")]
    tree = nodes.select("node", "conv", "depth", "members", (F.col("size") * (F.col("members") - 1)).alias("saved"), *up)
    tree = staged(tree.join(above, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b"), f"{folder}/tree")

    # Children stand in the order of their numbers.  A node with very many is handled in pieces.
    piece = F.floor(F.col("node") / TOGETHER).alias("piece")
    children = tree.where("parent IS NOT NULL").select("parent", "node", piece)
    pieces = children.groupBy("parent", "piece").agg(F.min("node").alias("first"), F.count("*").alias("n"))
    following = pieces.select("parent", "piece", F.lead("first").over(Window.partitionBy("parent").orderBy("piece")).alias("first")).where("first IS NOT NULL")
    beside = F.lead("node").over(Window.partitionBy("parent", "piece").orderBy("node"))
    siblings = children.withColumn("beside", beside).join(following, ["parent", "piece"], "left").select("node", F.coalesce("beside", "first").alias("sibling"))
    families = pieces.groupBy("parent").agg(F.min("first").alias("child"), F.sum("n").alias("children")).withColumnRenamed("parent", "node")
    linked = tree.join(families, "node", "left").join(siblings, "node", "left")
    linked = staged(linked.withColumn("leaf", F.col("child").isNull().cast("bigint")), f"{folder}/linked")

    # Arc 2n enters node n, arc 2n + 1 exits it.
    enter = F.struct((2 * F.col("node")).alias("arc"), F.coalesce(2 * F.col("child"), 2 * F.col("node") + 1).alias("next"))
    leave = F.struct((2 * F.col("node") + 1).alias("arc"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1).alias("next"))
    ranks = list_ranks(linked.select(F.inline(F.array(enter, leave))), f"{folder}/tour")
    placed = ranks.select(F.floor(F.col("arc") / 2).alias("node"), (F.col("arc") % 2 == 0).alias("enters"), (-F.col("left")).alias("place"))
    gains = placed.join(linked.select("node", "leaf", "saved"), "node").withColumn("tour", F.lit(0))
    sums = running_totals_in_arrival_order(
        gains, {f"{m}_sum": F.when(F.col("enters"), F.col(m)).otherwise(0) for m in ("leaf", "saved")}, "tour", "place", TOGETHER
    )
    # From just before the entry to the exit.
    subtree = [(F.max(f"{m}_sum") - F.min(f"{m}_sum") + F.max(m)).alias(f"all_{m}") for m in ("leaf", "saved")]
    totals = sums.groupBy("node").agg(*subtree)

    ended = ends.join(nodes.select(*prefix, "node"), prefix).select("node", "conv")
    result = linked.join(totals, "node").join(id_digests(ended), "node", "left")
    return result.select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.col("parent_conv").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.coalesce("children", F.lit(0)).cast("bigint").alias("n_children"),
        F.col("all_leaf").alias("n_leaves"),
        F.col("all_saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
