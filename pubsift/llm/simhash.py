"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

Distinct fingerprints are dealt into shards that every close pair must share,
each shard's BK-tree (children keyed by their Hamming distance to the parent)
is searched along the edges within the radius only, and the links found are
closed to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.operators.components import connected_components
from pubsift.sources.tables import staged

BITS = 64
# Fingerprints in one tree at most; larger shards are cut into blocks that
# are searched against each other in separate groups.
TREE_SIZE = 4096
# Fingerprints that descend the trees together; bounds the search frontier.
QUERIES_TOGETHER = 4096


def simhash(text: bytes, shingle: int) -> int:
    """Fingerprint of the shingles of ``shingle`` words, repeats included.

    A bit is set if it is set in more than half of the shingles' XXH64
    values.  A text with fewer words is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(words) - shingle + 1)
    last = ends[min(shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())), np.uint64, n)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint as a long with the same 64 bits; NULL text counts as empty."""

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return hashed.asNondeterministic()(F.encode(text, "UTF-8"))


def grow_forest(group: np.ndarray, prints: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, dict[int, int]]:
    """BK-trees, one per group, over the ``chosen`` positions; values are distinct within a group.

    Returns the edges as sorted keys ``parent * 65 + distance``, the child of
    each edge, and the root of each group.  Trees grow level by level: of the
    values that reach the same edge, the first becomes the node there and the
    others go on to its children.
    """
    _, first, back = np.unique(group[chosen], return_index=True, return_inverse=True)
    roots = dict(zip(group[chosen][first].tolist(), chosen[first].tolist()))
    parent = chosen[first][back]
    waiting = chosen
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while True:
        going = waiting != parent
        waiting, parent = waiting[going], parent[going]
        if not len(waiting):
            break
        edge = parent * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[parent])
        edges, first, back = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(edges)
        children.append(waiting[first])
        parent = waiting[first][back]
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order], roots


def close_pairs(group: np.ndarray, prints: np.ndarray, in_tree: np.ndarray, asking: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of one group within ``radius`` bits, in bounded batches."""
    edges, children, roots = grow_forest(group, prints, np.flatnonzero(in_tree))
    queries = np.flatnonzero(asking)
    for at in range(0, len(queries), QUERIES_TOGETHER):
        query = queries[at : at + QUERIES_TOGETHER]
        node = np.fromiter((roots.get(g, -1) for g in group[query].tolist()), np.int64, len(query))
        query, node = query[node >= 0], node[node >= 0]
        found = []
        while len(query):
            distance = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            near = (distance <= radius) & (query != node)
            found.append((query[near], node[near]))
            base = node * (BITS + 1)
            low = np.searchsorted(edges, base + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(edges, base + np.minimum(distance + radius, BITS), "right")
            many = high - low
            step = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            query, node = np.repeat(query, many), children[np.repeat(low, many) + step]
        yield tuple(np.concatenate(side) for side in zip(*found)) if found else (query, node)


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few pairs as connect the same positions: each with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def link_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``radius`` bits.

    ``prints`` has one distinct long column ``print``.  The bits are cut into
    ``radius + 2`` bands: two close fingerprints agree on at least two whole
    bands, so they meet in the shard of those two.
    """
    bands = radius + 2
    cuts = [BITS * i // bands for i in range(bands + 1)]

    def band(i: int) -> Column:
        width = cuts[i + 1] - cuts[i]
        return F.shiftrightunsigned("print", cuts[i]).bitwiseAND(F.lit((1 << width) - 1))

    shards = [
        F.struct(F.lit(n).alias("pair"), band(i).alias("x"), band(j).alias("y")) for n, (i, j) in enumerate(combinations(range(bands), 2))
    ]
    dealt = prints.select("print", F.explode(F.array(*shards)).alias("s")).select("print", "s.*")
    shard = ["pair", "x", "y"]
    sizes = dealt.groupBy(shard).agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / TREE_SIZE).cast("int")
    own, other = F.col("own"), F.col("other")
    members = (
        dealt.join(sizes, shard)
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.xxhash64(*shard, F.least(own, other), F.greatest(own, other)).alias("shard"),
            "print",
            (own <= other).alias("in_tree"),
            (own >= other).alias("asking"),
        )
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := list(batches)):
            return
        rows = pa.Table.from_batches(held)
        group, values = rows["shard"].to_numpy(), rows["print"].to_numpy().view(np.uint64)
        for a, b in close_pairs(group, values, rows["in_tree"].to_numpy(), rows["asking"].to_numpy(), radius):
            a, b = spanning(a, b)
            yield pa.RecordBatch.from_arrays([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))], ["a", "b"])

    return members.repartition("shard").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``print`` and ``component`` (smallest id reachable) per document.

    Documents link when their fingerprints differ in at most ``radius``
    bits; exact copies of a fingerprint are searched once.  Rows keep their
    number: repeated ids give repeated rows, and a NULL id takes part but
    never names a component unless all of its ids are NULL.  Intermediate
    tables go below ``folder``.
    """
    named = staged(docs.select(F.col(doc_id).alias("id"), fingerprint(F.col(text), shingle).alias("print")), f"{folder}/prints")
    firsts = named.groupBy("print").agg(F.min("id").alias("first"))
    firsts = staged(firsts, f"{folder}/distinct")
    roots = connected_components(link_fingerprints(firsts.select("print"), radius), folder)
    rooted = firsts.join(roots, firsts["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    of_print = rooted.join(lowest, "root").select("print", "component")
    return named.join(of_print, "print").select(F.col("id").alias(doc_id), "print", "component")
