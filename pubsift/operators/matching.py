"""Largest matchings in a graph of two kinds of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.sources.tables import staged

# Certain pairs are picked out again while that removes at least this share of the links.
WORTHWHILE = 0.1


def largest_matching(links: DataFrame, folder: str) -> DataFrame:
    """As many pairs ``a``, ``b`` from ``links`` as possible, with no ``a`` and no ``b`` twice.

    Repeated links and NULL ends do not matter.  First come pairs that some
    largest matching holds for certain: a node with a single link is paired with
    its neighbour.  That settles most nodes and all links of a very popular one.
    The rest is improved along alternating paths until none is left, which is
    when a matching is largest.  Intermediate tables go below ``folder``.
    """
    rest = staged(links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL").distinct(), f"{folder}/links-0")
    pairs, before, turn = [], rest.count(), 0
    size = before
    while size and (not turn or before - size >= WORTHWHILE * before):
        turn, before = turn + 1, size
        for one, other in (("b", "a"), ("a", "b")):
            single = rest.groupBy(one).agg(F.min(other).alias(other), F.count("*").alias("n")).where("n = 1")
            certain = staged(single.groupBy(other).agg(F.min(one).alias(one)).select("a", "b"), f"{folder}/certain-{turn}-{one}")
            pairs.append(certain)
            left = rest.join(certain.select("a"), "a", "left_anti").join(certain.select("b"), "b", "left_anti")
            rest = staged(left.select("a", "b"), f"{folder}/links-{turn}-{one}")
        size = rest.count()
    found = _improve(rest, f"{folder}/paths") if size else rest
    for certain in pairs:
        found = found.union(certain)
    return found


def _improve(links: DataFrame, folder: str) -> DataFrame:
    """A largest matching of ``links``, from an empty one.

    Each phase grows a tree from every free ``b``: over a link to a new ``a``,
    from there to the ``b`` it is paired with, and so on.  A tree that reaches a
    free ``a`` has found a path along which every pair can be moved on, which
    makes one pair more.  Trees share no node, so all paths are taken at once.
    """
    matching, phase = links.limit(0), 0
    while True:
        phase += 1
        at = f"{folder}-{phase}"
        free = links.select("b").distinct().join(matching.select("b"), "b", "left_anti")
        no_steps = F.array().cast(T.ArrayType(links.schema))
        tips = staged(free.select("b", F.col("b").alias("root"), no_steps.alias("path")), f"{at}/tips-0")
        reached, ends, depth = links.select("a").limit(0), None, 0
        while not tips.isEmpty():
            depth += 1
            step = F.array(F.struct("a", "b"))
            grown = links.join(tips, "b").join(reached, "a", "left_anti").select("a", F.struct("root", F.concat("path", step).alias("path")).alias("t"))
            grown = grown.groupBy("a").agg(F.min("t").alias("t")).select("a", "t.*")
            grown = staged(grown.join(matching.withColumnRenamed("b", "mate"), "a", "left"), f"{at}/grown-{depth}")
            reached = reached.union(grown.select("a"))
            new = grown.where("mate IS NULL").groupBy("root").agg(F.min("path").alias("path"))
            ends = staged(new if ends is None else ends.union(new), f"{at}/ends-{depth}")
            # A tree that has found its path stops growing.
            onward = grown.where("mate IS NOT NULL").join(ends.select("root"), "root", "left_anti")
            tips = staged(onward.select(F.col("mate").alias("b"), "root", "path"), f"{at}/tips-{depth}")
        if ends is None or ends.isEmpty():
            return matching
        moved = ends.select(F.inline("path"))
        matching = staged(matching.join(moved.select("a"), "a", "left_anti").union(moved), f"{at}/matching")
