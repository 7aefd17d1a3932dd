"""Benchmark items inside documents, also with their numbers, names or units changed.

Texts become templates: numbers, names and units turn into typed
placeholders.  Windows of five template words are hash-joined with those of
the benchmark, and most values behind the placeholders must map consistently
from the item to the document.  Windows of the words themselves, whatever their
case, find copies that templates miss: short, full of numbers or re-wrapped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.llm.textbatch import TextBatch, mix
from pubsift.sources.tables import staged

WINDOW = 5
# A window must keep this many plain words, else it would fit nearly any text.
PLAIN_WORDS = 3
# Share of an item's windows that a document must hold.
LEAST_SHARE = 0.8
# The shortest item that is looked for: a single word is in too many texts.
LEAST_WORDS = 2
# Size of a broadcast table of hashes: 8 MB whatever the benchmark's size.
FILTER_BITS = 1 << 26

NUMBER, NAME, UNIT = (np.uint64(n) for n in (1, 2, 3))
# Units that follow a number.
UNITS = """
    mm cm m km inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce
    ounces lb lbs pound pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh
""".split()

# Letters, digits and all bytes outside ASCII make up a word; signs are left out.
SIGNS = np.ones(256, bool)
SIGNS[48:58] = SIGNS[65:91] = SIGNS[97:123] = SIGNS[128:] = False
DIGITS = np.zeros(256, bool)
DIGITS[48:58] = True
UPPER = np.zeros(256, bool)
UPPER[65:91] = True
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[[33, 46, 58, 63]] = True


def _unit_hashes() -> np.ndarray:
    batch = TextBatch.of(pa.array([" ".join(UNITS)]))
    return np.sort(batch.word_hashes(batch.words()[0], SIGNS))


UNIT_HASHES = _unit_hashes()


def bit_table(hashes: DataFrame) -> np.ndarray:
    """One bit per remainder of the column ``window``."""
    # Hashes are unsigned; a power of two divides 2**64, so remainders of the signed column agree.
    bit = F.pmod("window", F.lit(FILTER_BITS))
    words = hashes.select(F.shiftright(bit, 6).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(window, {FILTER_BITS}) & 63 AS int))").alias("bit"))
    table = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def holds(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table; all that are in it and few others."""
    bit = hashes % np.uint64(FILTER_BITS)
    return (bits[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def first_letters(batch: TextBatch, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where each word's first letter is; an opening sign may stand before it."""
    return np.minimum(starts + SIGNS[batch.data[starts]], ends - 1)


def small_words(texts: DataFrame) -> DataFrame:
    """Hashes (``window``) of words that ``texts`` write without a capital."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for batch in TextBatch.of(rows["text"]).slices():
                starts, ends, _ = batch.words()
                small = ~UPPER[batch.data[first_letters(batch, starts, ends)]]
                yield pa.RecordBatch.from_pydict({"window": np.unique(batch.word_hashes(starts, SIGNS)[small]).view(np.int64)})

    return texts.select("text").mapInArrow(pick, "window long")


@dataclass
class Templates:
    """Template words of a batch: text, code (placeholder or word hash) and the value behind it."""

    owner: np.ndarray
    code: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, batch: TextBatch, small: np.ndarray) -> "Templates":
        """``small`` is the bit table of words that are no names where they open a sentence or line."""
        starts, ends, owner = batch.words()
        value = batch.word_hashes(starts, SIGNS)
        if not len(starts):
            return cls(owner, value, value)
        data = batch.data
        first = first_letters(batch, starts, ends)
        second = np.minimum(first + 1, ends - 1)
        opens = np.ones(len(starts), bool)
        breaks = np.cumsum(data == 10)
        opens[1:] = SENTENCE_ENDS[data[ends[:-1] - 1]] | (owner[1:] != owner[:-1]) | (breaks[starts[1:]] != breaks[starts[:-1]])
        number = np.add.reduceat(DIGITS[data].astype(np.int32), starts) > 0
        name = UPPER[data[first]] & ~UPPER[data[second]] & (second > first) & ~number
        name[name] = ~(opens[name] & holds(small, value[name]))
        after_number = np.zeros(len(starts), bool)
        after_number[1:] = number[:-1] & (owner[1:] == owner[:-1])
        unit = after_number & (UNIT_HASHES[np.minimum(np.searchsorted(UNIT_HASHES, value), len(UNIT_HASHES) - 1)] == value)
        code = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, value)))
        kept = value != 0
        return cls(owner[kept], code[kept], value[kept])

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each window inside one text with enough plain words."""
        n = len(self.code) - WINDOW + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        plain = np.append(0, np.cumsum(self.code > UNIT))
        hashes = np.zeros(n, np.uint64)
        for i in range(WINDOW):
            hashes = mix(hashes + self.code[i : i + n] + np.uint64(0x9E3779B97F4A7C15))
        good = (self.owner[:n] == self.owner[WINDOW - 1 :]) & (plain[WINDOW:] - plain[:-WINDOW] >= PLAIN_WORDS)
        at = np.flatnonzero(good)
        return at, hashes[at]


    def copies(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``words`` words inside one text, by the words themselves."""
        n = max(len(self.value) - words + 1, 0)
        hashes = np.full(n, words, np.uint64)
        for i in range(words):
            hashes = mix(hashes + self.value[i : i + n] + np.uint64(0xD1B54A32D192ED03))
        at = np.flatnonzero(self.owner[:n] == self.owner[words - 1 :][:n])
        return at, hashes[at]


def text_windows(texts: DataFrame, small, wanted=None) -> DataFrame:
    """``id``, ``place``, ``window``, ``slots`` (values behind placeholders) and ``copy`` of each window.

    ``texts`` has ``id`` and ``text``.  Windows with ``copy`` are of the words
    themselves and have no slots.  ``small`` and ``wanted`` are broadcast bit
    tables.  With ``wanted``, copies have any length from two words, and
    windows outside it are left out early; without, texts shorter than a
    window are one copy as a whole.
    """
    kind = texts.schema["id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, first = rows["id"], 0
            for batch in TextBatch.of(rows["text"]).slices():
                words = Templates.of(batch, small.value)
                n_words = np.bincount(words.owner, minlength=len(batch))
                found = [(*words.windows(), False)]
                for size in range(LEAST_WORDS, WINDOW + 1):
                    at, hashes = words.copies(size)
                    if wanted is None and size < WINDOW:
                        whole = n_words[words.owner[at]] == size
                        at, hashes = at[whole], hashes[whole]
                    found.append((at, hashes, True))
                for at, hashes, copy in found:
                    if wanted is not None:
                        held = holds(wanted.value, hashes)
                        at, hashes = at[held], hashes[held]
                    if not len(at):
                        continue
                    begins = np.searchsorted(words.owner, words.owner[at])
                    slots = np.zeros(len(at) + 1, np.int32), np.zeros(0, np.uint64)
                    if not copy:
                        inside = at[:, None] + np.arange(WINDOW)
                        slot = words.code[inside] <= UNIT
                        slots = np.append(0, np.cumsum(slot.sum(axis=1))).astype(np.int32), words.value[inside][slot]
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids.take(pa.array(words.owner[at] + first)),
                            pa.array((at - begins).astype(np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.ListArray.from_arrays(pa.array(slots[0]), pa.array(slots[1].view(np.int64))),
                            pa.array(np.full(len(at), copy)),
                        ],
                        ["id", "place", "window", "slots", "copy"],
                    )
                first += len(batch)

    return texts.select("id", "text").mapInArrow(cut, f"id {kind}, place int, window long, slots array<long>, copy boolean")


def mostly_consistent(values: pa.Array) -> pa.Array:
    """Whether at least half of the slots are unchanged or hold what their item value mostly became."""
    out = []
    for pairs in values.to_pylist():
        counts = Counter((p["item_slots"], p["slots"]) for p in pairs)
        became: dict[int, int] = {}
        for (old, new), n in counts.items():
            if old != new:
                became[old] = max(became.get(old, 0), n)
        same = sum(n for (old, new), n in counts.items() if old == new)
        out.append(2 * (same + sum(became.values())) >= len(pairs))
    return pa.array(out, pa.bool_())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, folder: str, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns ``doc_id``, ``item_id``, ``share`` (of the item's distinct
    windows found, at least 0.8) and ``verbatim`` (no placeholder value
    differs).  Template windows that line up the same way count only if most
    values of the item stand for one value of the document each.  Items of two
    to four words must occur as a whole.  Items of one word, NULL ids and NULL
    texts match nothing; rows that share an id count as one text.  Benchmark
    windows are staged below ``folder``.
    """
    spark = docs.sparkSession

    def named(df: DataFrame, key: str) -> DataFrame:
        return df.select(F.col(key).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")

    texts = named(benchmark, item_id)
    small = spark.sparkContext.broadcast(bit_table(small_words(texts)))
    items = staged(text_windows(texts, small), f"{folder}/benchmark-windows")
    found = text_windows(named(docs, doc_id), small, spark.sparkContext.broadcast(bit_table(items)))

    sizes = items.groupBy(F.col("id").alias("item"), "copy").agg(F.count_distinct("window").alias("n_windows"))
    wanted = items.select(F.col("id").alias("item"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"), "copy")
    lined_up = (
        found.join(wanted, ["window", "copy"])
        .groupBy("id", "item", "copy", (F.col("place") - F.col("item_place")).alias("shift"))
        # No more rows than the item has windows.
        .agg(F.collect_set("window").alias("windows"), F.flatten(F.collect_list(F.arrays_zip("item_slots", "slots"))).alias("values"))
    )
    same = F.forall("values", lambda v: v["item_slots"] == v["slots"])
    per_pair = (
        lined_up.where(arrow_udf(mostly_consistent, "boolean")("values"))
        .select("id", "item", "copy", same.alias("same"), F.explode("windows").alias("window"))
        .groupBy("id", "item", "copy", "window").agg(F.max("same").alias("same"))
        .groupBy("id", "item", "copy").agg(F.count("*").alias("n"), F.min("same").alias("same"))
    )
    # Templates tell whether a value differs; where only the words match, a whole copy has none.
    by_template, whole = F.max(F.when(~F.col("copy"), F.col("same"))), F.max(F.col("share") == 1)
    return (
        per_pair.join(sizes, ["item", "copy"])
        .withColumn("share", F.col("n") / F.col("n_windows"))
        .where(F.col("share") >= LEAST_SHARE)
        .groupBy("id", "item")
        .agg(F.max("share").alias("share"), F.coalesce(by_template, whole).alias("verbatim"))
        .select(F.col("id").alias(doc_id), F.col("item").alias(item_id), "share", "verbatim")
    )
