"""Interpolated modified Kneser-Ney n-gram models over a whole corpus.

Spark first counts the words and numbers them, the most frequent ones first, so
that n-grams travel as short numbers.  N-grams are then counted and kept as
arrays of sorted hashes, one file per hash range, in a folder that all
executors share.  Workers map the files into memory and read only the pages
that their lookups touch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.llm.countarrays import CountArray, ascending, lookup, opened, places, row_hash, save
from pubsift.llm.hasharrays import shared_path
from pubsift.llm.textbatch import STEP_BYTES, TextBatch

# Words are 48-bit hashes until they are numbered; 1 stands after a text's last word.
WORD_BITS = 48
END = np.uint64(1)
# Numbers that no counted word has: before a text's first word, and for words never counted.
BEGIN, UNSEEN = np.uint64(0), np.uint64(2**64 - 1)
# What an n-gram's entry counts: it itself (in the highest order its
# occurrences, else the distinct words seen before it), and as a context the
# sum of what follows it and how many followers have count one, two, and three
# or more.  The highest order has the first only.
FIELDS = ("count", "total", "ones", "twos", "more")
# Text counted together before the shuffle; its words are hashed in smaller steps.
COUNTED_BYTES = 16 << 20
# N-grams whose columns are copied together before they are sent.
STEP_GRAMS = 1 << 18


def tokens(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each followed by an end token, and where each text starts."""
    if len(batch.data) > STEP_BYTES and len(batch) > 1:
        parts = [tokens(part) for part in batch.slices()]
        ends = np.cumsum([0, *(offsets[-1] for _, offsets in parts)])
        return np.concatenate([w for w, _ in parts]), np.concatenate([[0], *(o[1:] + e for (_, o), e in zip(parts, ends))])
    starts, _, owner = batch.words()
    words = batch.word_hashes(starts) >> np.uint64(64 - WORD_BITS)
    words = np.maximum(words, np.uint64(2))
    counts = np.bincount(owner, minlength=len(batch))
    offsets = np.append(0, np.cumsum(counts + 1))
    out = np.full(offsets[-1], END, np.uint64)
    out[np.arange(len(words)) + owner] = words
    return out, offsets


def grams(words: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For each token the ``order`` words that end with it, oldest first."""
    out = np.full((len(words), order), BEGIN, words.dtype)
    out[:, -1] = words
    place = np.arange(len(words)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, order):
        inside = place >= back
        out[inside, -1 - back] = words[np.flatnonzero(inside) - back]
    return out


def word_key(words: np.ndarray) -> np.ndarray:
    """Word hashes as keys of arrays, in the same order."""
    return words << np.uint64(64 - WORD_BITS)


def add_up(keys: np.ndarray, columns: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, their columns, and the sums of their counts (each column x row)."""
    order = ascending(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    sums = np.zeros((len(counts), len(first)), np.int64)
    for total, c in zip(sums, counts if len(keys) else []):
        np.add.reduceat(c[order].astype(np.int64, copy=False), first, out=total)
    return keys[first], columns.take(order[first], axis=1), sums


PACKED = "part int, size int, widths binary, planes binary"


def packed(home: np.ndarray, columns: np.ndarray, parts: int) -> pa.RecordBatch:
    """Rows of numbers (column x row) as one compressed row per hash range; ``home`` ascends.

    Each range is ordered by its first number, of which only the steps are
    kept.  Equal bytes of all rows stand together, without leading zero bytes.
    """
    cuts = np.searchsorted(home, np.arange(parts + 1))
    rows = []
    for part in np.flatnonzero(np.diff(cuts)):
        own = columns[:, cuts[part] : cuts[part + 1]]
        own = own.take(ascending(own[0] << np.uint64(64 - WORD_BITS)), axis=1)
        own[0, 1:] -= own[0, :-1].copy()
        widths = [(int(c.max()).bit_length() + 7) // 8 for c in own]
        planes = b"".join(c.view(np.uint8).reshape(-1, 8)[:, :w].T.tobytes() for c, w in zip(own, widths))
        rows.append((part, own.shape[1], bytes(widths), pa.compress(planes, codec="zstd", asbytes=True)))
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)], ["part", "size", "widths", "planes"])


def unpacked(rows: pa.Table) -> np.ndarray:
    """The numbers (column x row) of all packed rows, in four bytes each if all of them fit."""
    sizes, widths = rows["size"].to_pylist(), rows["widths"].to_pylist()
    out, first = np.zeros((len(widths[0]), sum(sizes)), np.uint32), 0
    for size, wide, planes in zip(sizes, widths, rows["planes"]):
        data, at = np.frombuffer(pa.decompress(planes.as_buffer(), size * sum(wide), codec="zstd"), np.uint8), 0
        for column, width in enumerate(wide):
            own = np.zeros((size, 8), np.uint8)
            own[:, :width] = data[at : at + size * width].reshape(width, size).T
            own, at = own.view(np.uint64)[:, 0], at + size * width
            if column == 0:
                own = np.cumsum(own, dtype=np.uint64)
            if out.itemsize == 4 and int(own.max()) >> 32:
                out = out.astype(np.uint64)
            out[column, first : first + size] = own
        first += size
    return out


def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Each hash range of a task with all its numbers."""
    if held := [b for b in batches if b.num_rows]:
        table = pa.Table.from_batches(held)
        for part in table["part"].unique().to_pylist():
            yield part, unpacked(table.filter(pc.equal(table["part"], part)))


def in_steps(parts: int, *keys: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Positions in each of the ``keys``, some hash ranges at a time, to bound the memory of a step."""
    steps = min(parts, 255, -(-sum(map(len, keys)) // STEP_GRAMS))
    own = [(places(k, parts)[0] * steps // parts).astype(np.uint8) for k in keys]
    for step in range(steps):
        yield [np.flatnonzero(o == step) for o in own]


def sent(keys: np.ndarray, columns: np.ndarray, counts: np.ndarray, parts: int) -> pa.RecordBatch:
    """N-grams (column x row) with the sums of their counts, packed."""
    keys, columns, counts = add_up(keys, columns, counts)
    return packed(places(keys, parts)[0], np.vstack([columns, counts.astype(np.uint64)]), parts)


def shorter(words: np.ndarray, count: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """What distinct n-grams (column x row) add to the fields of their last words and of their first ones."""
    last, first = row_hash(words[1:]), row_hash(words[:-1])
    for ends, begins in in_steps(parts, last, first):
        ended = np.zeros((len(FIELDS), len(ends)), np.int64)
        ended[0] = 1
        n = count[begins]
        began = np.stack([np.zeros_like(n), n, n == 1, n == 2, n > 2])
        columns = np.hstack([words[1:].take(ends, axis=1), words[:-1].take(begins, axis=1)])
        yield sent(np.append(last[ends], first[begins]), columns, np.hstack([ended, began]), parts)


def numbered(words: np.ndarray, home: str, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each word was counted, and its number."""
    counts, numbers = lookup(f"{home}/words", parts, 2, word_key(words))
    return counts, np.where(counts > 0, numbers.astype(np.uint64), UNSEEN)


@dataclass(frozen=True)
class NgramModel:
    """Where the arrays lie, and the sums that the formulas need.

    ``discounts`` has, for each order from 1, what is taken off counts of one,
    two, and three or more.
    """

    folder: str
    order: int
    parts: int
    tokens: int
    vocabulary: int
    contexts: int
    kinds: tuple[int, int, int]
    discounts: tuple[tuple[float, float, float], ...]

    def probabilities(self, numbers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each word of the texts after the ones before it."""
        off = [np.array([0.0, *d]) for d in self.discounts]

        def reduced(count: np.ndarray, order: int) -> np.ndarray:
            return np.maximum(count - off[order - 1][np.minimum(count, 3)], 0)

        def met(order: int) -> np.ndarray:
            """Fields of the n-gram that ends with each word, then of the one before any text."""
            fields = 1 if order == self.order else len(FIELDS)
            return lookup(f"{self.folder}/{order}", self.parts, fields, row_hash(seen[-order:]))

        seen = np.vstack([grams(numbers, offsets, self.order), np.full((1, self.order), BEGIN)]).T
        before = np.arange(len(numbers)) - 1
        before[offsets[:-1]] = len(numbers)
        total = max(self.contexts, 1)
        spare = np.dot(self.discounts[0], self.kinds) / total if self.contexts else 1.0
        found = met(1)
        out = reduced(found[0, :-1], 1) / total + spare / (self.vocabulary + 1)
        for order in range(2, self.order + 1):
            after, ones, twos, more = found[1:, before].astype(np.float64)
            found = met(order)
            known = after > 0
            after = np.where(known, after, 1)
            d = self.discounts[order - 1]
            spare = np.where(known, (d[0] * ones + d[1] * twos + d[2] * more) / after, 1)
            out = np.where(known, reduced(found[0, :-1], order) / after, 0) + spare * out
        return out


def number_words(texts: DataFrame, home: str, parts: int) -> tuple[int, int]:
    """Count all words and number them from 1, frequent ones first; returns tokens and distinct words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in TextBatch.of(rows["text"]).slices(COUNTED_BYTES):
                words, often = np.unique(tokens(batch)[0], return_counts=True)
                yield packed(places(word_key(words), parts)[0], np.stack([words, often.astype(np.uint64)]), parts)

    def size_class(counts: np.ndarray) -> np.ndarray:
        return 63 - np.frexp(counts.astype(np.float64))[1]

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, columns in by_part(batches):
            keys, _, counts = add_up(word_key(columns[0].astype(np.uint64)), columns[:1], columns[1:])
            save(f"{home}/counted/{part}", places(keys, parts)[1], counts, keys.view(np.int64))
            classes = np.bincount(size_class(counts[0]), minlength=64)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "tokens": [int(counts.sum())], "classes": [classes.tolist()]})

    counted = texts.mapInArrow(count, PACKED).repartitionById(parts, F.col("part"))
    found = sorted(counted.mapInArrow(merge, "part int, tokens long, classes array<long>").collect())
    if not found:
        return 0, 0
    sizes = np.array([r.classes for r in found])
    # By class, then by range: where the numbers of each class of each range start.
    starts = (np.cumsum(sizes.T) - sizes.T.ravel()).reshape(sizes.T.shape).T + 1
    first = {r.part: row for r, row in zip(found, starts)}

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in rows["id"].to_pylist():
                if part in first:
                    array = CountArray(f"{home}/counted/{part}")
                    counts, keys = array.at(np.arange(len(array.rest)))
                    kind = size_class(counts)
                    order = np.argsort(kind, kind="stable")
                    numbers = np.empty(len(kind), np.int64)
                    within = np.arange(len(kind)) - np.searchsorted(kind[order], kind[order])
                    numbers[order] = first[part][kind[order]] + within
                    save(f"{home}/words/{part}", places(keys.view(np.uint64), parts)[1], counts[None], numbers)
            yield pa.RecordBatch.from_pydict({"done": [rows.num_rows]})

    texts.sparkSession.range(0, parts, 1, parts).mapInArrow(number, "done long").agg(F.sum("done")).collect()
    return sum(r.tokens for r in found), int(sizes.sum())


def _discounts(n: list[int]) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts from how many n-grams have count 1, 2, 3 and 4."""
    if min(n) <= 0:
        return 0.5, 0.75, 0.9  # too little text to estimate them
    y = n[0] / (n[0] + 2 * n[1])
    found = (1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2])
    return tuple(float(min(max(d, 0.05), k + 0.95)) for k, d in enumerate(found))


def count_ngrams(docs: DataFrame, folder: str, order: int = 2, text: str = "text") -> NgramModel:
    """Learn a model from all rows of ``docs``; a NULL text is an empty one.

    Each order is counted after the one above it, from whose distinct n-grams
    its continuation counts follow.  N-grams are summed before each shuffle
    and dealt by their hash, so a frequent word or pair loads no single task.
    Repeated rows count as often as they occur; without rows every word is
    equally unlikely.  ``folder`` must be mounted on every machine.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    home = f"{shared_path(folder)}/ngrams"
    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    n_tokens, vocabulary = number_words(texts, home, parts)

    narrow = np.uint32 if vocabulary < 2**32 else np.uint64

    def first_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in TextBatch.of(rows["text"]).slices(COUNTED_BYTES):
                words, offsets = tokens(batch)
                words = numbered(words, home, parts)[1].astype(narrow)
                seen = grams(words, offsets, order).T
                keys = row_hash(seen)
                for (at,) in in_steps(parts, keys):
                    yield sent(keys[at], seen.take(at, axis=1), np.ones((1, len(at)), np.int64), parts)

    def level(k: int):
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, columns in by_part(batches):
                keys, words, counts = add_up(row_hash(columns[:k]), columns[:k], columns[k:])
                del columns
                save(f"{home}/{k}/{part}", places(keys, parts)[1], counts)
                if k > 1:
                    met = counts[0] > 0  # entries that are only contexts pass nothing on
                    yield from shorter(words.compress(met, axis=1), counts[0, met], parts)

        return merge

    counted = texts.mapInArrow(first_counts, PACKED)
    for k in range(order, 0, -1):
        counted = counted.repartitionById(parts, F.col("part")).mapInArrow(level(k), PACKED)
    counted.agg(F.count("*")).collect()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for part in rows["id"].to_pylist():
                for k in range(1, order + 1):
                    if array := opened(f"{home}/{k}/{part}"):
                        count, often = array.tally()
                        n = [int(often[count == i].sum()) for i in range(1, 5)]
                        yield pa.RecordBatch.from_pydict({"k": [k], "n": [n], "more": [int(often[count > 2].sum())], "total": [int(count @ often)]})

    per_part = spark.range(0, parts, 1, parts).mapInArrow(sums, "k long, n array<long>, more long, total long")
    each = [F.sum(F.get("n", F.lit(i))).alias(f"n{i + 1}") for i in range(4)]
    found = {r["k"]: r.asDict() for r in per_part.groupBy("k").agg(*each, F.sum("more").alias("more"), F.sum("total").alias("total")).collect()}
    nothing = dict.fromkeys(("n1", "n2", "n3", "n4", "more", "total"), 0)
    one = found.get(1, nothing)
    return NgramModel(
        folder=home,
        order=order,
        parts=parts,
        tokens=n_tokens,
        vocabulary=vocabulary,
        contexts=one["total"],
        kinds=(one["n1"], one["n2"], one["more"]),
        discounts=tuple(_discounts([found.get(k, nothing)[f"n{i}"] for i in range(1, 5)]) for k in range(1, order + 1)),
    )


def score(text: Column, model: NgramModel) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per text; NULL counts as empty.

    Tokens are the words and one end; known ones occur in the model's
    corpus.  ``base_score`` is the log10 probability under add-0.1 smoothed
    word frequencies, ``score`` that under the n-gram model; perplexity is
    ``10 ** (-score / n_tokens)``.
    """

    @arrow_udf("struct<n_tokens:long,n_known:long,base_score:double,score:double>")
    def scored(texts: pa.Array) -> pa.Array:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
        for batch in TextBatch.of(texts).slices():
            words, offsets = tokens(batch)
            counts, numbers = numbered(words, model.folder, model.parts)
            base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
            own = np.log10(model.probabilities(numbers, offsets))
            first = offsets[:-1]
            for column, values in zip(columns, (np.ones(len(words), np.int64), (counts > 0).astype(np.int64), base, own)):
                column.append(np.add.reduceat(values, first))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["n_tokens", "n_known", "base_score", "score"])

    return scored.asNondeterministic()(F.coalesce(text, F.lit("")))
