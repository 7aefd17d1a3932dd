"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: unlabelled documents are a mix of
toxic and clean ones, so their risk as clean text is corrected by the share
of toxic documents (the class prior), and the corrected part is kept from
going negative, where it would only fit noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pubsift.llm.textbatch import LOWER, TextBatch, mix

SLOTS = 1 << 20
# First bytes of a word that count as features of their own, for inflected words.
PREFIXES = (4, 6)
# Documents of each kind learned from at most (in expectation; picked by a hash of the id).
LEARNED_DOCUMENTS = 6000
# A feature gets a weight only if toxic examples hold it more often than unlabelled
# text does, by this log-likelihood ratio; chance alone gives 15 once in 10,000 features.
LEAST_RATIO = 15.0
# Steps of the fit, the size of the first one (later ones shrink to nothing), and
# how strongly weights are pulled to zero.
STEPS = 400
RATE = 0.05
SHRINKAGE = 1e-3


def features(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text and slot of every feature: each word as a whole and its first bytes."""
    starts, ends, owner = batch.words()
    slots = [batch.word_hashes(starts)]
    head = np.zeros(len(starts), np.uint64)
    for i in range(max(PREFIXES)):
        at = starts + i
        inside = at < ends
        byte = np.where(inside, LOWER[batch.data[np.minimum(at, len(batch.data) - 1)]] if len(at) else 0, 0)
        head = head * np.uint64(257) + byte.astype(np.uint64) + np.uint64(1)
        if i + 1 in PREFIXES:
            slots.append(mix(head + np.uint64(i)))
    return np.tile(owner, len(slots)), (np.concatenate(slots) >> np.uint64(44)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, batch: TextBatch) -> np.ndarray:
        """Probability that each text is toxic."""
        owner, slots = features(batch)
        told = self.weights[slots] != 0
        # Once per text, however often it repeats a word, as in training.
        owner, slots = np.divmod(np.unique(owner[told] * SLOTS + slots[told]), SLOTS)
        total = np.bincount(owner, self.weights[slots], minlength=len(batch))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def telling(toxic: np.ndarray, n: int, other: np.ndarray, m: int) -> np.ndarray:
    """Features found in significantly more of ``n`` toxic documents than of ``m`` others, given how many hold each."""

    def surprise(seen: np.ndarray, of: int, share: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1) / np.maximum(of * share, 1e-9))

    share = (toxic + other) / (n + m)
    ratio = 2 * (surprise(toxic, n, share) + surprise(other, m, share) + surprise(n - toxic, n, 1 - share) + surprise(m - other, m, 1 - share))
    return np.flatnonzero((ratio > LEAST_RATIO) & (toxic * m > other * n) & (toxic > 1))


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> ToxicityModel:
    """Weights that minimise the non-negative risk, given each document's feature slots."""
    weights = np.zeros(SLOTS, np.float32)
    if not toxic or not unlabelled or not 0 < prior < 1:
        return ToxicityModel(weights, float(np.log(max(prior, 1e-3) / (1 - min(prior, 0.999)))))
    seen = [np.bincount(np.concatenate([np.unique(x) for x in docs]), minlength=SLOTS) for docs in (toxic, unlabelled)]
    used = telling(seen[0], len(toxic), seen[1], len(unlabelled))
    place = np.full(SLOTS, -1, np.int32)
    place[used] = np.arange(len(used))

    def matrix(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        kept = [x[x >= 0] for x in (place[np.asarray(d)] for d in docs)]
        return np.repeat(np.arange(len(kept)), [len(x) for x in kept]), np.concatenate(kept)

    sides = [(*matrix(toxic), len(toxic)), (*matrix(unlabelled), len(unlabelled))]
    w, b = np.zeros(len(used)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, STEPS + 1):
        odds = [np.clip(np.bincount(rows, w[cols], minlength=n) + b, -30, 30) for rows, cols, n in sides]
        toxic_p, unlabelled_p = (1 / (1 + np.exp(-z)) for z in odds)
        # Mean logistic loss of calling unlabelled text clean, without its toxic share.
        clean_risk = np.logaddexp(0, odds[1]).mean() - prior * np.logaddexp(0, odds[0]).mean()
        if clean_risk >= 0:
            pull = [np.full(len(toxic), -prior / len(toxic)), unlabelled_p / len(unlabelled)]
        else:
            pull = [prior * toxic_p / len(toxic), -unlabelled_p / len(unlabelled)]
        slope = np.append(SHRINKAGE * w, 0.0)
        for (rows, cols, _), p in zip(sides, pull):
            slope[:-1] += np.bincount(cols, p[rows], minlength=len(used))
            slope[-1] += p.sum()
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        size = RATE * (1 - step / (STEPS + 1)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        move = size * first / (1 - 0.9**step)
        w -= move[:-1]
        b -= move[-1]
    weights[used] = w
    return ToxicityModel(weights, float(b))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Fit on a bounded, evenly spread choice of ``docs``.

    Documents that ``labels`` marks toxic are the confirmed examples; all
    documents, labelled or not, serve as unlabelled text.  The class prior is
    the toxic share of the labels that belong to ``docs``.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = labels.select(F.col(doc_id).alias("id"), F.col(toxic).alias("toxic")).where("toxic IS NOT NULL").groupBy("id").agg(F.max("toxic").alias("toxic"))
    counts = texts.select("id").join(marks, "id", "left").agg(F.count("*").alias("n"), F.count("toxic").alias("labelled"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()

    def some(of: int) -> Column:
        share = min(1.0, LEARNED_DOCUMENTS / max(of, 1))
        return F.pmod(F.xxhash64("id", F.lit("learn")), F.lit(1_000_000)) < share * 1_000_000

    @arrow_udf("array<int>")
    def slots(values: pa.Array) -> pa.Array:
        owner, found = features(TextBatch.of(values))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(values) + 1))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found[order]))

    # About LEARNED_DOCUMENTS ids whatever the input, so they can go to every task.
    examples = marks.where("toxic = 1").where(some(counts["toxic"])).select("id")
    known = texts.join(F.broadcast(examples), "id", "left_semi")
    rows = known.select(F.lit(True).alias("toxic"), "text").union(texts.where(some(counts["n"])).select(F.lit(False), "text"))
    # Distinct slots keep the driver's share small: a long text repeats its words.
    table = rows.select("toxic", F.array_distinct(slots("text")).alias("slots")).toArrow()
    of_toxic = table["toxic"].to_numpy()
    lists = [x.values.to_numpy() for x in table["slots"]]
    prior = counts["toxic"] / max(counts["labelled"], 1)
    return fit([x for x, t in zip(lists, of_toxic) if t], [x for x, t in zip(lists, of_toxic) if not t], prior)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that a text is toxic; NULL counts as empty."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(part) for part in TextBatch.of(texts).slices())]))

    return score.asNondeterministic()(F.coalesce(text, F.lit("")))
