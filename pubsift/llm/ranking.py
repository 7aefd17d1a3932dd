"""Ranked lexical search over posting lists with range-maximum tables.

Documents are cut into segments.  A segment holds one posting list per term,
and per list a sparse table that tells where the greatest impact between any two
documents lies.  A query starts with all documents of a segment as one interval;
these maxima, summed over its terms, bound every score in the interval.  The
intervals with the highest bounds are split at their document of greatest
impact, whose score is then known exactly.  Intervals that cannot reach the best
scores found so far are never opened.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from pubsift.llm.textbatch import TextBatch
from pubsift.sources.tables import staged

# ASCII letters and digits and every other character beyond ASCII make terms.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# A segment is closed at this many documents or postings.
SEGMENT_DOCUMENTS = 8192
SEGMENT_POSTINGS = 1 << 20
# Distinct terms of the queries that are answered together; more queries take further passes.
TERMS_TOGETHER = 100_000
# Intervals of one query that are split together.
SPLIT_TOGETHER = 256
# Postings that the queries searched together may reach; bounds the open intervals.
REACH_TOGETHER = 4 << 20
# Groups in which the results of all segments are first cut down to the best.
MERGE_GROUPS = 32


def terms(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every term with A-Z lower-cased, and the index of its text."""
    at, _, text = batch.words(SEPARATORS)
    return batch.word_hashes(at, SEPARATORS), text


@dataclass
class Queries:
    """A block of queries: their ids, and pairs of query number and term number."""

    ids: pa.Array
    query: np.ndarray
    term: np.ndarray
    vocabulary: np.ndarray


def query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[Queries]:
    """Distinct queries in blocks of bounded size; the driver holds one block at a time."""
    kind = queries.schema[query_id].dataType
    ids, found, size = [], [], 0

    def block() -> Queries:
        vocabulary, term = np.unique(np.concatenate(found), return_inverse=True)
        number = np.repeat(np.arange(len(found)), [len(f) for f in found])
        return Queries(pa.array(ids, to_arrow_type(kind)), number, term, vocabulary)

    for row in queries.select(query_id, text).distinct().toLocalIterator():
        own = np.unique(terms(TextBatch.of(pa.array([row[1] or ""])))[0])
        if size and size + len(own) > TERMS_TOGETHER:
            yield block()
            ids, found, size = [], [], 0
        ids.append(row[0])
        found.append(own)
        size += len(own)
    if ids:
        yield block()
def index_segments(docs: DataFrame, vocabulary: np.ndarray, doc_id: str, text: str) -> DataFrame:
    """One row per segment: its documents in order of their ids, its postings of
    the terms in ``vocabulary`` as three arrays, how many documents hold each
    term, and how many documents and terms it has in all."""
    kind = docs.schema[doc_id].dataType.simpleString()
    schema = (
        f"ids array<{kind}>, lengths array<bigint>, term array<int>, doc array<int>, tf array<int>, "
        "held array<int>, holders array<bigint>, texts bigint, words bigint"
    )

    def segment(ids: list[pa.Array], lengths: list[np.ndarray], postings: list[np.ndarray]) -> pa.RecordBatch:
        named, length = pa.concat_arrays(ids), np.concatenate(lengths)
        order = pc.sort_indices(named).to_numpy()
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        term, doc, tf = np.concatenate(postings, axis=1)
        doc = place[doc]
        sort = np.lexsort((doc, term))
        held, holders = np.unique(term, return_counts=True)
        columns = [length[order], term[sort].astype(np.int32), doc[sort].astype(np.int32), tf[sort].astype(np.int32), held.astype(np.int32), holders]
        rows = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in [named.take(pa.array(order)), *map(pa.array, columns)]]
        return pa.RecordBatch.from_arrays([*rows, pa.array([int((length > 0).sum())]), pa.array([int(length.sum())])], schema.replace(",", "").split()[::2])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, postings, documents, size = [], [], [], 0, 0
        for batch in batches:
            done = 0
            for part in TextBatch.of(pc.fill_null(batch["text"], "")).slices():
                found, owner = terms(part)
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                asked = vocabulary[at] == found
                pairs, tf = np.unique(owner[asked] * len(vocabulary) + at[asked], return_counts=True)
                doc, term = np.divmod(pairs, len(vocabulary))
                ids.append(batch["id"].slice(done, len(part)))
                lengths.append(np.bincount(owner, minlength=len(part)))
                postings.append(np.stack([term, doc + documents, tf]))
                done, documents, size = done + len(part), documents + len(part), size + len(pairs)
                if documents >= SEGMENT_DOCUMENTS or size >= SEGMENT_POSTINGS:
                    yield segment(ids, lengths, postings)
                    ids, lengths, postings, documents, size = [], [], [], 0, 0
        if ids:
            yield segment(ids, lengths, postings)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(cut, schema)


def range_maxima(impact: np.ndarray, longest: int) -> np.ndarray:
    """Sparse table: row ``k`` holds the place of the greatest value among the ``2**k`` from each place on."""
    levels = np.zeros((int(longest).bit_length(), len(impact)), np.int32)
    levels[0] = np.arange(len(impact))
    for k in range(1, len(levels)):
        half = 1 << (k - 1)
        left, right = levels[k - 1, :-half], levels[k - 1, half:]
        levels[k, : len(left)] = np.where(impact[right] > impact[left], right, left)
    return levels


def best_of(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each query, equal ones by ascending document."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    keep = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[keep], doc[order][keep], score[order][keep]


def reached(query: np.ndarray, score: np.ndarray, k: int, floor: np.ndarray) -> np.ndarray:
    """``floor``, raised to a query's lowest score where it has ``k`` of them."""
    lowest = np.full(len(floor), np.iinfo(np.int64).max)
    np.minimum.at(lowest, query, score)
    return np.where(np.bincount(query, minlength=len(floor)) >= k, np.maximum(floor, lowest), floor)


class Segment:
    """Posting lists of one segment one after the other, by term and then by document."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.doc, self.impact, self.size = doc, impact, int(doc.max(initial=-1)) + 1
        self.terms, self.start = np.unique(term, return_index=True)
        self.end = np.append(self.start[1:], len(term))
        self.place = term.astype(np.int64) * self.size + doc
        self.maxima = range_maxima(impact, (self.end - self.start).max(initial=1))

    def top(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the greatest impact in each range; no range is empty."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        left, right = self.maxima[level, low], self.maxima[level, high - (1 << level)]
        return np.where(self.impact[right] > self.impact[left], right, left)

    def search(self, query: np.ndarray, term: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best documents of each query: query, document and score.

        ``query`` and ``term`` are pairs, sorted by query.  ``floor`` has a
        score per query that ``k`` other documents reach; what is below it is
        left out, and so is a score of 0.
        """
        none = np.zeros(0, np.int64)
        found = [(none, none, none)]
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            held = self.terms[at] == term
            query, at = query[held], at[held]
            reach = np.cumsum(self.end[at] - self.start[at])
            while len(query):
                # Whole queries, one at least, up to the reach.
                last = query[min(int(np.searchsorted(reach, REACH_TOGETHER)), len(query) - 1)]
                stop = np.searchsorted(query, max(last, query[0] + 1))
                stop = len(query) if reach[-1] <= REACH_TOGETHER else stop
                found.append(self._search(query[:stop], at[:stop], k, np.maximum(floor, 1)))
                query, at, reach = query[stop:], at[stop:], reach[stop:] - reach[stop - 1]
        return tuple(np.concatenate(side) for side in zip(*found))

    def _search(self, query: np.ndarray, at: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        none = np.zeros(0, np.int64)
        best = (none, none, none)
        # Each open interval has an owner (its query) and a bound; each of its
        # terms has a range of postings there and the place of its maximum.
        owner, interval = np.unique(query, return_inverse=True)
        term, low, high = self.terms[at].astype(np.int64), self.start[at], self.end[at]
        peak = self.top(low, high)
        bound = np.bincount(interval, self.impact[peak], len(owner)).astype(np.int64)
        while len(owner):
            order = np.lexsort((-bound, owner))
            chosen = np.zeros(len(owner), bool)
            chosen[order[np.arange(len(order)) - np.searchsorted(owner[order], owner[order]) < SPLIT_TOGETHER]] = True
            mine = chosen[interval]
            n, own = int(chosen.sum()), owner[chosen]
            part, t, lo, hi, top = (np.cumsum(chosen) - 1)[interval[mine]], term[mine], low[mine], high[mine], peak[mine]
            # The document of greatest impact in each chosen interval, and its score.
            order = np.lexsort((self.impact[top], part))
            split = self.doc[top[order[np.append(np.flatnonzero(np.diff(part[order])), len(order) - 1)]]].astype(np.int64)
            cut = np.searchsorted(self.place, t * self.size + split[part])
            hit = cut < hi
            hit[hit] = self.doc[cut[hit]] == split[part[hit]]
            score = np.bincount(part[hit], self.impact[cut[hit]], n).astype(np.int64)
            best = best_of(*(np.concatenate(pair) for pair in zip(best, (own, split, score))), k)
            floor = reached(best[0], best[2], k, floor)
            # What is left and right of it, without terms that have no posting there.
            halves = np.concatenate([2 * part, 2 * part + 1])
            lo, hi = np.concatenate([lo, cut + hit]), np.concatenate([cut, hi])
            some = lo < hi
            halves, t, lo, hi = halves[some], np.concatenate([t, t])[some], lo[some], hi[some]
            top = self.top(lo, hi)
            sides = np.bincount(halves, self.impact[top], 2 * n).astype(np.int64)
            # Intervals stay open while they can reach the best scores.
            rest = ~mine
            interval = np.concatenate([(np.cumsum(~chosen) - 1)[interval[rest]], halves + len(owner) - n])
            owner, bound = np.concatenate([owner[~chosen], np.repeat(own, 2)]), np.concatenate([bound[~chosen], sides])
            can = bound >= floor[owner]
            on = can[interval]
            term, low = np.concatenate([term[rest], t])[on], np.concatenate([low[rest], lo])[on]
            high, peak = np.concatenate([high[rest], hi])[on], np.concatenate([peak[rest], top])[on]
            interval, owner, bound = (np.cumsum(can) - 1)[interval[on]], owner[can], bound[can]
        high_enough = best[2] >= floor[best[0]]
        return tuple(side[high_enough] for side in best)


def weigh(holders: dict[int, int], size: int, texts: int) -> np.ndarray:
    """Weight of each term number by how many of all ``texts`` hold it."""
    return np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holders.get(t, 0) + 1))) for t in range(size)], np.int64)


def impacts(weight: np.ndarray, tf: np.ndarray, length: np.ndarray, texts: int, words: int) -> np.ndarray:
    """What a term adds to a document's score: its weight times a saturating
    count, which long documents need more occurrences to reach."""
    lengths, back = np.unique(length, return_inverse=True)
    measure = np.array([50 + 50 * n * texts // words for n in lengths.tolist()], np.int64)[back]
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * measure))


def rank_documents(
    docs: DataFrame, queries: DataFrame, folder: str, k: int, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Documents with a score of 0 are left out; equal scores stand by ascending
    document id, NULL last.  A NULL or empty text has no term: such a document
    is never found and such a query finds nothing.  A repeated query counts
    once, a repeated document as often as it is there.  Terms are compared by
    64-bit hashes.  The index of the queries' terms goes below ``folder``.
    """
    asked, found = queries.schema[query_id].dataType.simpleString(), docs.schema[doc_id].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"query {asked}, doc {found}, score bigint")
    for number, block in enumerate(query_blocks(queries, query_id, text)):
        if not len(block.vocabulary):
            continue
        index = staged(index_segments(docs, block.vocabulary, doc_id, text), f"{folder}/segments-{number}")
        texts, words = (value or 0 for value in index.agg(F.sum("texts"), F.sum("words")).first())
        if not texts:
            continue
        pairs = index.select(F.explode(F.arrays_zip("held", "holders")).alias("p"))
        holders = dict(pairs.groupBy("p.held").agg(F.sum("p.holders")).collect())
        search = _searcher(block, weigh(holders, len(block.vocabulary), texts), texts, words, k)
        out = out.union(index.select("ids", "lengths", "term", "doc", "tf").mapInArrow(search, out.schema))
    # Every task sends its best: cut them down in groups before one task ranks a query.
    best = [F.desc("score"), F.asc_nulls_last("doc")]
    group = F.pmod(F.hash("doc"), F.lit(MERGE_GROUPS))
    few = out.withColumn("place", F.row_number().over(Window.partitionBy("query", group).orderBy(*best))).where(F.col("place") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*best))).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query_id), "rank", F.col("doc").alias(doc_id), "score")


def _searcher(block: Queries, weight: np.ndarray, texts: int, words: int, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        # Scores reached in earlier segments spare work in later ones.
        query, score, floor = none, none, np.zeros(len(block.ids), np.int64)
        for batch in batches:
            for at in range(batch.num_rows):
                ids, length, term, doc, tf = (column[at].values for column in batch.columns)
                length, term, doc, tf = (values.to_numpy().astype(np.int64) for values in (length, term, doc, tf))
                segment = Segment(term, doc, impacts(weight[term], tf, length[doc], texts, words))
                found = segment.search(block.query, block.term, k, floor)
                both = np.concatenate([query, found[0]]), np.concatenate([score, found[2]])
                query, _, score = best_of(both[0], np.zeros(len(both[0])), both[1], k)
                floor = reached(query, score, k, floor)
                yield pa.RecordBatch.from_arrays([block.ids.take(pa.array(found[0])), ids.take(pa.array(found[1])), pa.array(found[2])], ["query", "doc", "score"])

    return search
