"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.sources.tables import staged


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node with a link.

    ``links`` has columns ``a`` and ``b``; direction, repeats and loops do not
    matter; nodes may be of any type that sorts.  Alternates two steps until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Minima are reduced per node before their shuffle, but the join that hands
    them on reads all links of one node in one task.  Each round is written
    below ``folder``.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))

    def state(pairs: DataFrame):
        return pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    # Always from the larger to the smaller node.
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    now = staged(now, f"{folder}/links-0")
    before, turn = None, 0
    while (found := state(now)) != before:
        before, turn = found, turn + 1
        both = now.union(now.select("b", "a"))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = staged(large, f"{folder}/large-{turn}")
        small = large.join(smallest(large), "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = staged(small.where("a <> b").distinct(), f"{folder}/links-{turn}")
    roots = now.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
