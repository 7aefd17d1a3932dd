"""Removal of long byte strings that occur more than once in a corpus.

Texts are parsed into phrases at places that a rolling hash triggers: of every
window of ``length`` bytes, the place whose next ``TRIGGER`` bytes hash lowest.
Equal windows have equal triggers, so the phrases around them form a
dictionary in which repeated text appears once.  A phrase that occurs twice
settles all of its windows; only windows of phrases that differ around a
shared trigger are brought into one corpus-wide order themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.llm.hasharrays import lookup, range_of, save, shared_path
from pubsift.llm.textbatch import BYTE_CODES, STEP_BYTES, TextBatch, mix, powers

TRIGGER = 64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@lru_cache(maxsize=1)
def _scales() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for any place in a piece."""
    up = powers(2 * STEP_BYTES)
    down = np.full(len(up), _INVERSE, np.uint64)
    down[0] = 1
    return up, np.multiply.accumulate(down, out=down)


@dataclass
class Parse:
    """Phrases of a piece of text.

    The windows that start at ``first`` to ``last`` share one trigger, whose
    bytes hash to ``trigger``; ``phrase`` is the hash of all bytes they cover.
    """

    sums: np.ndarray
    length: int
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    phrase: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> "Parse":
        """``offsets`` are where each text starts, and the end."""
        up, _ = _scales()
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
        none = np.zeros(0, np.int64)
        self = cls(sums, length, none, none, none.astype(np.uint64), none.astype(np.uint64))
        starts, ends = offsets[:-1], offsets[1:]
        long_enough = ends - starts >= length
        starts, counts = starts[long_enough], (ends - starts)[long_enough] - length + 1
        if not len(starts):
            return self
        windows = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        chosen, hashes = self._triggers(windows)
        new = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
        self.first = windows[new]
        self.last = windows[np.append(new[1:], len(windows)) - 1]
        # Triggers are the lowest hashes around, so they are spread over the ranges again.
        self.trigger = mix(hashes[chosen[new]] + np.uint64(TRIGGER))
        self.phrase = self.hashes(self.first, self.last + length)
        return self

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each range, wherever it lies."""
        value = (self.sums[end] - self.sums[start]) * _scales()[1][start]
        return mix(value + (end - start).astype(np.uint64))

    def _triggers(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each window's lowest hash lies (the first of equal ones), and the hash at every place."""
        places = np.arange(len(self.sums) - TRIGGER)
        hashes = self.hashes(places, places + TRIGGER)
        width = self.length - TRIGGER + 1
        # Cut into blocks as wide as a window: its minimum is that of a block's end or the next one's beginning.
        blocks = -(-len(hashes) // width)
        ranked = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
        ranked[: len(hashes)] = (hashes & ~np.uint64(0xFFFF)) | (places % width).astype(np.uint64)
        ranked = ranked.reshape(blocks, width)
        head = np.minimum.accumulate(ranked, axis=1).ravel()[windows + width - 1]
        tail = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()[windows]
        early = (tail >> np.uint64(16)) <= (head >> np.uint64(16))
        block = np.where(early, windows, windows + width - 1) // width
        return block * width + (np.where(early, tail, head) & np.uint64(0xFFFF)).astype(np.int64), hashes

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every window of the chosen phrases."""
        first, counts = self.first[chosen], (self.last - self.first + 1)[chosen]
        starts = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return starts, self.hashes(starts, starts + self.length)


def pieces(part: TextBatch, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Place, bytes, and offsets of what to parse of a slice: all of it, or overlapping pieces of a longer text."""
    if len(part.data) <= STEP_BYTES:
        yield 0, part.data, part.offsets
    else:
        for at in range(0, len(part.data) - length + 1, STEP_BYTES):
            data = part.data[at : at + STEP_BYTES + length - 1]
            yield at, data, np.array([0, len(data)])


def _packed(kind: str, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Distinct hashes and how often each occurs, one row per hash range."""
    distinct, counts = np.unique(hashes, return_counts=True)
    cuts = np.searchsorted(range_of(distinct, parts), np.arange(parts + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [
            pa.array([kind] * len(full), pa.string()),
            pa.array(full.astype(np.int32)),
            pa.array([distinct[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary()),
            pa.array([counts[cuts[p] : cuts[p + 1]].astype(np.uint32).tobytes() for p in full], pa.binary()),
        ],
        ["kind", "part", "hashes", "counts"],
    )


PACKED = "kind string, part int, hashes binary, counts binary"


def _keep_repeated(packed: DataFrame, home: str, parts: int) -> None:
    """Save the hashes that occur at least twice, with their counts, as sorted arrays."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int], list] = {}
        for rows in batches:
            for kind, part, hashes, counts in zip(*(rows[c] for c in ("kind", "part", "hashes", "counts"))):
                held.setdefault((kind.as_py(), part.as_py()), []).append((hashes.as_py(), counts.as_py()))
        for (kind, part), found in held.items():
            hashes = np.concatenate([np.frombuffer(h, np.uint64) for h, _ in found])
            counts = np.concatenate([np.frombuffer(c, np.uint32) for _, c in found]).astype(np.int64)
            order = np.argsort(hashes)
            hashes = hashes[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
            total = np.minimum(np.add.reduceat(counts[order], first), 2**32 - 1)
            save(f"{home}/{kind}/{part}", hashes[first][total > 1], total[total > 1][:, None])
            yield pa.RecordBatch.from_pydict({"n": [int((total > 1).sum())]})

    packed.repartitionById(parts, F.col("part")).mapInArrow(merge, "n long").agg(F.sum("n")).collect()


def remove_repeats(docs: DataFrame, folder: str, length: int = 200, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that occur elsewhere.

    A string counts as repeated if it starts at any other place of the
    corpus, in the same text too; strings do not reach over texts, may
    overlap, and are judged on the input.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary,
    since a cut may fall inside a character), one row per input row; a NULL
    text is an empty one.  ``folder`` must be mounted on every machine.
    """
    if not TRIGGER < length < STEP_BYTES:
        raise ValueError(f"length must be between {TRIGGER} and {STEP_BYTES}")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    home = f"{shared_path(folder)}/repeats"
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def counts(kind: str, hashes: np.ndarray) -> np.ndarray:
        return lookup(f"{home}/{kind}", parts, 1, hashes)[0]

    def parsed(values: pa.Array) -> Iterator[Parse]:
        for part in TextBatch.of(values).slices():
            for _, data, offsets in pieces(part, length):
                yield Parse.of(data, offsets, length)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for parse in parsed(rows["text"]):
                yield _packed("trigger", parse.trigger, parts)
                yield _packed("phrase", parse.phrase, parts)

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for parse in parsed(rows["text"]):
                triggers, whole = counts("trigger", parse.trigger), counts("phrase", parse.phrase)
                # Phrases alike wherever their trigger occurs need no closer look.
                yield _packed("window", parse.windows((triggers > 1) & (triggers != whole))[1], parts)

    def without_repeats(batch: TextBatch) -> pa.Array:
        change = np.zeros(len(batch.data) + 1, np.int32)
        for base, data, offsets in pieces(batch, length):
            parse = Parse.of(data, offsets, length)
            whole = counts("phrase", parse.phrase) > 1
            starts, hashes = parse.windows(~whole & (counts("trigger", parse.trigger) > 1))
            starts = starts[counts("window", hashes) > 1]
            np.add.at(change, base + np.concatenate([parse.first[whole], starts]), 1)
            np.add.at(change, base + length + np.concatenate([parse.last[whole], starts]), -1)
        gone = np.cumsum(change)[:-1] > 0
        opens = gone.copy()
        opens[1:] &= ~gone[:-1]
        first = batch.offsets[:-1][batch.offsets[:-1] < len(gone)]
        opens[first] = gone[first]
        removed, spans = (np.diff(np.append(0, np.cumsum(x))[batch.offsets]) for x in (gone, opens))
        sizes = np.diff(batch.offsets)
        ends = np.append(0, np.cumsum(sizes - removed))
        left = batch.data[~gone].tobytes()
        kept = pa.array([left[a:b] for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(removed), pa.array(spans), kept], ["n_bytes", "n_removed", "n_spans", "kept"])

    @arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(values: pa.Array) -> pa.Array:
        batch = TextBatch.of(values)
        return pa.concat_arrays([without_repeats(part) for part in batch.slices() or [batch]])

    _keep_repeated(texts.select("text").mapInArrow(phrases, PACKED), home, parts)
    _keep_repeated(texts.select("text").mapInArrow(single_windows, PACKED), home, parts)
    return texts.select("id", cut.asNondeterministic()("text").alias("r")).select(F.col("id").alias(doc_id), "r.*")
