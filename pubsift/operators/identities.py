"""Which author entries are one person, by weights learned from the entries themselves.

Entries with one last name that also share an article, an address, an ORCID, an
affiliation or the whole name are compared: how well their fore names, ORCIDs,
addresses, affiliations and articles agree forms a pattern.  Two kinds of pairs
are assumed, of one person and of two.  How often each kind agrees in each part
is estimated from the number of pairs per pattern by expectation maximisation:
pairs in which both have an ORCID show what is true, and the others follow them.
Pairs that are almost surely of one person are linked.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from pubsift.operators.components import connected_components
from pubsift.sources.tables import staged

# Each part of a pattern is 0 (unlike), 1 (cannot be told) or 2 (alike).
PARTS = ("fore", "orcid", "emails", "affiliations", "article")
LEVELS = 3
# In the order of names, an entry is compared with so many that follow it.
NEIGHBOURS = 4
SURE = 0.95
# What makes an entry.
ENTRY = ("article", "fore_name", "last_name", "orcid", "emails", "affiliations")


@arrow_udf(T.StringType())
def folded(names: pa.Array) -> pa.Array:
    """Letters and digits only, without case and accents."""

    def fold(name: str | None) -> str | None:
        plain = unicodedata.normalize("NFKD", name or "").casefold()
        return "".join(c for c in plain if c.isalnum()) or None

    return pa.array([fold(n.as_py()) for n in names], pa.string())


def _entry_key() -> Column:
    return F.md5(F.to_json(F.struct(*ENTRY)))


def author_entries(records: DataFrame) -> DataFrame:
    """Distinct authors with a last name of each article; ``records`` has ``pmid`` and ``author_list``."""
    authors = records.select(F.col("pmid").alias("article"), F.explode("author_list").alias("a")).select("article", "a.*")
    named = authors.select(*ENTRY).distinct()
    # The first 64 bits of the key, as a number that sorts like it.
    node = F.conv(F.left(_entry_key(), F.lit(16)), 16, -10).cast("long").bitwiseXOR(F.lit(-(2**63))).alias("node")
    return named.select("*", node, folded("last_name").alias("last"), folded("fore_name").alias("fore")).where("last IS NOT NULL")


def _agreement(one: str, other: str) -> list[Column]:
    """The parts of the pattern of two entries."""

    def parts(name: str) -> tuple[Column, Column]:
        return F.col(f"{one}.{name}"), F.col(f"{other}.{name}")

    def level(known: Column, alike: Column) -> Column:
        return F.when(~F.coalesce(known, F.lit(False)), 1).when(alike, 2).otherwise(0)

    a, b = parts("fore")
    short = F.least(F.length(a), F.length(b))
    # An initial fits many names.
    fore = F.when(a == b, 2).when(a.isNull() | b.isNull() | ((short == 1) & (F.left(a, F.lit(1)) == F.left(b, F.lit(1)))), 1).otherwise(0)
    same = [level(a.isNotNull() & b.isNotNull(), a == b) for a, b in (parts("orcid"),)]
    lists = [level((F.size(a) > 0) & (F.size(b) > 0), F.arrays_overlap(a, b)) for a, b in map(parts, ("emails", "affiliations"))]
    a, b = parts("article")
    return [fore, *same, *lists, level(a.isNotNull() & b.isNotNull(), a == b)]


def compared_pairs(entries: DataFrame) -> DataFrame:
    """Pairs of entries ``a``, ``b`` (by ``node``) with their ``pattern``, each once.

    Entries that share a last name and something else are put in the order of
    their fore names and compared with the next few, so that a frequent name or
    a shared desk address gives no more pairs than it has entries.  Each entry
    travels once for everything it may share, so texts are compared by hashes.
    """

    def tagged(kind: str, values: Column) -> Column:
        return F.transform(F.filter(values, lambda v: v != ""), lambda v: F.concat(F.lit(kind), v))

    single = {"o": "orcid", "n": "fore", "r": "article"}
    shared = [tagged(kind, F.array(F.col(name))) for kind, name in single.items()]
    lists = [tagged(kind, F.coalesce(name, F.array().cast("array<string>"))) for kind, name in (("e", "emails"), ("w", "affiliations"))]

    def hashed(value: Column) -> Column:
        return F.when(value.isNotNull(), F.xxhash64(value))

    evidence = [hashed(F.col(name)).alias(name) for name in ("orcid", "article")]
    evidence += [F.transform(name, hashed).alias(name) for name in ("emails", "affiliations")]
    dealt = entries.select("last", F.struct("fore", "node", *evidence).alias("one"), F.explode(F.concat(*shared, *lists)).alias("key"))
    dealt = dealt.select(F.xxhash64("last", "key").alias("group"), "one")
    order = Window.partitionBy("group").orderBy("one.fore", "one.node")
    near = [F.lead("one", n).over(order) for n in range(1, NEIGHBOURS + 1)]
    followed = dealt.select("one", F.array_compact(F.array(*near)).alias("near"))
    pairs = followed.select("one", F.explode("near").alias("other")).where("one.node <> other.node")
    pattern = F.concat(*[p.cast("string") for p in _agreement("one", "other")])
    # Fore names that cannot be one name are never of one person.
    pairs = pairs.where(_agreement("one", "other")[0] > 0)
    return pairs.select(F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b"), pattern.alias("pattern")).distinct()


def learn_patterns(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """How likely a pair with each pattern is of one person."""
    patterns = sorted(counts)
    if not patterns:
        return {}
    levels = np.array([[int(c) for c in p] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    chosen = np.eye(LEVELS)[levels]
    orcid = levels[:, PARTS.index("orcid")]
    # At first, pairs of one person agree mostly and others rarely.
    same, other = np.tile([0.1, 0.3, 0.6], (len(PARTS), 1)), np.tile([0.6, 0.3, 0.1], (len(PARTS), 1))
    share = 0.5
    for _ in range(rounds):
        log = [np.log((chosen * p).sum(axis=2)).sum(axis=1) for p in (same, other)]
        likely = 1 / (1 + np.exp(np.clip(log[1] - log[0] + np.log((1 - share) / share), -500, 500)))
        likely = np.where(orcid == 1, likely, orcid / 2)
        share = np.clip((n * likely).sum() / n.sum(), 0.001, 0.999)
        same, other = (_frequencies(chosen, n * weight) for weight in (likely, 1 - likely))
    return dict(zip(patterns, likely.tolist()))


def _frequencies(chosen: np.ndarray, weight: np.ndarray) -> np.ndarray:
    # One pair more of each level keeps unseen levels possible.
    seen = (chosen * weight[:, None, None]).sum(axis=0) + 1
    return seen / seen.sum(axis=1, keepdims=True)


def author_identities(records: DataFrame, folder: str) -> DataFrame:
    """Each distinct author entry with the ``person`` it belongs to.

    ``records`` has ``pmid`` and ``author_list``.  Entries without a last name,
    such as groups, are left out.  A person is named by the smallest key of
    their entries, so the id stays while the entries do.  Intermediate tables go
    below ``folder``.
    """
    entries = staged(author_entries(records), f"{folder}/entries")
    pairs = staged(compared_pairs(entries), f"{folder}/pairs")
    # As many counts as there are patterns, 243 at most.
    chances = learn_patterns({r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()})
    links = pairs.where(F.col("pattern").isin([p for p, chance in chances.items() if chance >= SURE])).select("a", "b")
    people = connected_components(links, f"{folder}/links")
    names = entries.groupBy(F.col("node").alias("root")).agg(F.min(F.unhex(_entry_key())).alias("person"))
    found = entries.join(people.join(names, "root").select("node", "person"), "node", "left")
    return found.select(*ENTRY, F.coalesce(F.lower(F.hex("person")), _entry_key()).alias("person"))
