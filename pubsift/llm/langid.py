"""Language identification down to spans of mixed-language text.

Each word gets a score per language from byte trigrams counted in labelled
documents.  The script a word is written in narrows its candidate languages;
a Viterbi pass with a penalty for switching then labels runs of words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.llm.textbatch import LOWER, SPACES, TextBatch

SLOTS = 1 << 16
# Documents learned from per language at most (in expectation; picked by a hash of the id).
LEARNED_DOCUMENTS = 3000
# Log10 score that a change of language costs.
SWITCH = 6.0
# A language is a candidate for a script that holds this share of its letters.
SCRIPT_SHARE = 0.01

# Scripts by code point: (name, first, last).
SCRIPT_RANGES = (
    ("latin", 0x41, 0x2FF),
    ("latin", 0x1E00, 0x1EFF),
    ("latin", 0x2C60, 0x2C7F),
    ("latin", 0xA720, 0xA7FF),
    ("latin", 0xFF21, 0xFF5A),
    ("greek", 0x370, 0x3FF),
    ("greek", 0x1F00, 0x1FFF),
    ("cyrillic", 0x400, 0x52F),
    ("hebrew", 0x590, 0x5FF),
    ("arabic", 0x600, 0x6FF),
    ("arabic", 0x750, 0x77F),
    ("arabic", 0x8A0, 0x8FF),
    ("arabic", 0xFB50, 0xFEFC),
    ("south_asian", 0x900, 0xFFF),
    ("east_asian", 0x3005, 0x312F),
    ("east_asian", 0x3400, 0x9FFF),
    ("east_asian", 0xF900, 0xFAFF),
    ("east_asian", 0xFF66, 0xFF9F),
    ("east_asian", 0x20000, 0x323AF),
    ("hangul", 0x1100, 0x11FF),
    ("hangul", 0x3130, 0x318F),
    ("hangul", 0xAC00, 0xD7FF),
)
# Letters outside these ranges are of script "other", which rules no language out.
SCRIPTS = (*dict.fromkeys(name for name, _, _ in SCRIPT_RANGES), "other")
OTHER = len(SCRIPTS)


def _script_table() -> np.ndarray:
    """Script of each code point, counted from 1; 0 for all but letters and the marks that belong to a script."""
    table = np.zeros(0x110000, np.uint8)
    # No letters are assigned from 0x33480 on.
    kinds = np.array([unicodedata.category(chr(c))[0] for c in range(0x33480)])
    table[: len(kinds)][(kinds == "L") | (kinds == "M")] = OTHER
    for name, first, last in SCRIPT_RANGES:
        own = table[first : last + 1]
        own[own > 0] = 1 + SCRIPTS.index(name)
    # Accents and variation selectors go with any script.
    for first, last in ((0x300, 0x36F), (0x1AB0, 0x1AFF), (0x1DC0, 0x1DFF), (0x20D0, 0x20FF), (0xFE00, 0xFE0F), (0xFE20, 0xFE2F)):
        table[first : last + 1] = 0
    return table


SCRIPT_OF = _script_table()


def scripts_of(data: np.ndarray) -> np.ndarray:
    """Script of the character that starts at each byte of UTF-8 text; 0 at its later bytes."""
    out = SCRIPT_OF[:256][data]
    out[data >= 0x80] = 0
    at = np.flatnonzero(data >= 0xC0)
    head = data[at].astype(np.int32)
    size = 2 + (head >= 0xE0) + (head >= 0xF0)
    point = head & (0x7F >> size)
    for i in (1, 2, 3):
        longer = size > i
        point[longer] = point[longer] << 6 | (data[at[longer] + i] & 0x3F)
    out[at] = SCRIPT_OF[point]
    return out


def trigrams(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes ending at each place, lower-cased; white space counts as one blank."""
    codes = LOWER[data].astype(np.uint32)
    codes[SPACES[data]] = 32
    before = np.full(len(codes) + 2, 32, np.uint32)
    before[2:] = codes
    slots = (before[:-2] * np.uint32(0x9E3779B1) + before[1:-1]) * np.uint32(0x85EBCA77) + before[2:]
    return (slots * np.uint32(0xC2B2AE3D)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Log10 trigram probabilities per language and the scripts each is written in."""

    languages: tuple[str, ...]
    scores: np.ndarray  # slot x language
    allowed: np.ndarray  # script (0: none) x language

    def word_scores(self, batch: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of each word, and its score per language."""
        starts, ends, owner = batch.words()
        if not len(starts):
            return starts, ends, owner, np.zeros((0, len(self.languages)), np.float32)
        script = scripts_of(batch.data)
        each = self.scores[trigrams(batch.data)]
        each[script == 0] = 0  # digits, signs and later bytes of a character say nothing
        scores = np.add.reduceat(each, starts)
        written = np.maximum.reduceat(script, starts)
        scores[~self.allowed[written]] -= 1000
        return starts, ends, owner, scores


def viterbi(scores: np.ndarray, offsets: np.ndarray, switch: float) -> np.ndarray:
    """Best language of each word, given scores of all texts' words and where each text's words start.

    All texts advance together, one word at a time, longest first.
    """
    labels = np.zeros(len(scores), np.uint8)
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] > 0]
    if not len(order):
        return labels
    first, sizes = offsets[:-1][order], sizes[order]
    running = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")  # texts with more than t words
    back = np.zeros(scores.shape, np.uint8)
    own = np.arange(scores.shape[1], dtype=np.uint8)
    total = scores[first].copy()
    last = np.zeros(len(order), np.int64)
    for t in range(1, int(sizes[0])):
        n = running[t]
        last[n : running[t - 1]] = total[n : running[t - 1]].argmax(axis=1)
        value = total[:n]
        best = value.max(axis=1)[:, None] - switch
        stay = value >= best
        back[first[:n] + t] = np.where(stay, own, value.argmax(axis=1)[:, None])
        total[:n] = scores[first[:n] + t] + np.where(stay, value, best)
    last[: running[-1]] = total[: running[-1]].argmax(axis=1)
    for t in range(int(sizes[0]) - 1, -1, -1):
        n = running[t]
        at = first[:n] + t
        labels[at] = last[:n]
        last[:n] = back[at, last[:n]]
    return labels


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", doc_id: str = "doc_id") -> LanguageModel:
    """Count trigrams and scripts of a bounded, evenly spread choice of labelled documents.

    Rows without a language or text are ignored.  Without any usable row the
    model knows no language.
    """
    usable = labelled.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(counts))
    if not languages:
        return LanguageModel((), np.zeros((SLOTS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, LEARNED_DOCUMENTS / counts[k]))])
    chosen = usable.where(F.pmod(F.xxhash64("id", F.lit("learn")), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.zeros((len(languages), SLOTS), np.int64)
        scripts = np.zeros((len(languages), len(SCRIPTS) + 1), np.int64)
        for rows in batches:
            names = np.array(rows["lang"].to_pylist(), object)
            for k, name in enumerate(languages):
                own = rows["text"].filter(pa.array(names == name))
                data = TextBatch.of(own).data
                script = scripts_of(data)
                grams[k] += np.bincount(trigrams(data)[script > 0], minlength=SLOTS)
                scripts[k] += np.bincount(script, minlength=len(SCRIPTS) + 1)
        yield pa.RecordBatch.from_pydict({"grams": [grams.tobytes()], "scripts": [scripts.tobytes()]})

    # Every task looks for chosen documents; their number is bounded, so few
    # tasks then count them and few tables come back.
    parts = chosen.select("lang", "text").repartition(6).mapInArrow(count, "grams binary, scripts binary").collect()
    grams = sum(np.frombuffer(p["grams"], np.int64).reshape(len(languages), SLOTS) for p in parts)
    scripts = sum(np.frombuffer(p["scripts"], np.int64).reshape(len(languages), -1) for p in parts)
    smooth = grams + 0.5
    scores = np.log10(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
    letters = np.maximum(scripts[:, 1:].sum(axis=1, keepdims=True), 1)
    allowed = (scripts / letters >= SCRIPT_SHARE).T
    allowed[~allowed.any(axis=1)] = True  # a script nobody was seen to write rules nobody out
    allowed[[0, OTHER]] = True
    return LanguageModel(languages, scores, allowed)


SPANS = "array<struct<lang:string,start:int,end:int>>"


def identify(text: Column, model: LanguageModel, switch: float = SWITCH) -> Column:
    """Struct of ``lang``, ``score`` and ``spans`` for each text.

    ``spans`` are maximal runs of words in one language (start and end in
    code points); ``lang`` is the one with most bytes and ``score`` its share.
    A text that is NULL or has no letter is ``und`` with score 0 and no spans,
    and so is every text if the model knows no language.
    """
    names = np.array([*model.languages, "und"], object)

    @arrow_udf(f"struct<lang:string,score:double,spans:{SPANS}>")
    def label(texts: pa.Array) -> pa.Array:
        parts = [_label(piece, model, names, switch) for piece in TextBatch.of(texts).slices()]
        if not parts:
            parts = [_label(TextBatch.of(texts), model, names, switch)]
        return pa.concat_arrays(parts)

    known = text.isNotNull() & text.rlike(r"\p{L}")
    return label.asNondeterministic()(F.when(known, text).otherwise(""))


def _label(batch: TextBatch, model: LanguageModel, names: np.ndarray, switch: float) -> pa.Array:
    und = len(model.languages)
    starts, ends, owner, scores = model.word_scores(batch)
    if not und:
        starts, ends, owner, scores = starts[:0], ends[:0], owner[:0], scores[:0]
    offsets = np.searchsorted(owner, np.arange(len(batch) + 1))
    labels = viterbi(scores, offsets, switch)
    new = np.ones(len(labels), bool)
    new[1:] = (labels[1:] != labels[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    final = np.append(first[1:], len(labels))[: len(first)] - 1
    # Code points before each byte, counted from the start of its text.
    points = np.append(0, np.cumsum((batch.data & 0xC0) != 0x80))
    base = points[batch.offsets[owner[first]]]
    kinds, texts = labels[first], owner[first]
    weight = np.zeros((len(batch), und + 1), np.int64)
    np.add.at(weight, (texts, kinds), ends[final] - starts[first])
    weight[:, und] = weight.sum(axis=1) == 0
    best = weight.argmax(axis=1)
    share = np.where(best == und, 0.0, weight.max(axis=1) / np.maximum(weight[:, :und].sum(axis=1), 1))
    spans = pa.StructArray.from_arrays(
        [
            pa.array(names[kinds], pa.string()),
            pa.array((points[starts[first]] - base).astype(np.int32)),
            pa.array((points[ends[final]] - base).astype(np.int32)),
        ],
        ["lang", "start", "end"],
    )
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(texts, np.arange(len(batch) + 1)).astype(np.int32)), spans)
    return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(share), lists], ["lang", "score", "spans"])
