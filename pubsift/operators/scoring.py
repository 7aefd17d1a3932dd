"""Relevance scoring with a pluggable scorer.

A scorer adds a ``probability`` column in [0, 1] from a record's text.
Three kinds are provided:

* :class:`ExpressionScorer`: a ``Column`` expression, evaluated in the JVM;
* :class:`PipelineModelScorer`: a fitted MLlib ``PipelineModel``;
* :class:`BatchModelScorer`: any Python model applied to Arrow batches with
  ``predict_batch_udf``, which loads the model once per Python worker.

:func:`classify` then labels rows at a threshold.  Eligibility filters
should run first: they are cheap and they cannot move across a Python
scorer.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pubsift.operators.ordering import running_totals_in_order


class Scorer(Protocol):
    """Adds a ``probability`` double column to a DataFrame of records."""

    def score(self, records: DataFrame) -> DataFrame: ...


class ExpressionScorer:
    """Scores with a ``Column`` built from the record's columns."""

    def __init__(self, expression: Column | Callable[[], Column]):
        self._expression = expression

    def score(self, records: DataFrame) -> DataFrame:
        expr = self._expression() if callable(self._expression) else self._expression
        return records.withColumn("probability", expr.cast("double"))


def stub_probability() -> Column:
    """A deterministic stand-in score for exercising the steps around a model.

    ``((37 * pmid) + characters in the abstract) mod 1000 / 1000``, with a
    NULL abstract counting as 0.  It is not a model.
    """
    pmid = F.col("pmid").try_cast("bigint")
    chars = F.coalesce(F.length(F.col("abstract")), F.lit(0)).cast("bigint")
    return ((F.lit(37) * pmid + chars) % F.lit(1000)).cast("double") / F.lit(1000.0)


def stub_scorer() -> ExpressionScorer:
    """The stand-in scorer of :func:`stub_probability`."""
    return ExpressionScorer(stub_probability)


class PipelineModelScorer:
    """Scores with a fitted MLlib ``PipelineModel`` reading ``title`` and ``abstract``.

    The model's probability vector is reduced to the probability of class 1.
    Only the record's own columns and ``probability`` are kept.
    """

    def __init__(self, model, positive_index: int = 1):
        self._model = model
        self._index = positive_index

    def score(self, records: DataFrame) -> DataFrame:
        from pyspark.ml.functions import vector_to_array

        columns = records.columns
        scored = self._model.transform(records)
        probability = vector_to_array(F.col("probability"))[self._index]
        return scored.select(*[F.col(c) for c in columns if c != "probability"], probability.alias("probability"))


class BatchModelScorer:
    """Scores Arrow batches of ``(title, abstract)`` with a Python model.

    ``make_predict_fn`` is called once per Python worker and returns a
    function from two numpy arrays of text to an array of probabilities.
    The UDF is marked nondeterministic so that a filter on its result
    cannot make Spark evaluate it twice.
    """

    def __init__(self, make_predict_fn: Callable, batch_size: int = 1000):
        from pyspark.ml.functions import predict_batch_udf
        from pyspark.sql import types as T

        self._udf = predict_batch_udf(
            make_predict_fn, return_type=T.DoubleType(), batch_size=batch_size
        ).asNondeterministic()

    def score(self, records: DataFrame) -> DataFrame:
        title = F.coalesce(F.col("title"), F.lit(""))
        abstract = F.coalesce(F.col("abstract"), F.lit(""))
        return records.withColumn("probability", self._udf(title, abstract))


def check_threshold(threshold: float) -> float:
    """Reject a threshold outside [0, 1] before any Spark work."""
    if threshold is None or not (0.0 <= float(threshold) <= 1.0):
        raise ValueError(f"threshold must lie in [0, 1]: {threshold!r}")
    return float(threshold)


def classify(records: DataFrame, scorer: Scorer, threshold: float) -> DataFrame:
    """Add ``probability`` and ``classification``: 1 at or above the threshold.

    No row is dropped; each row is scored once.
    """
    threshold = check_threshold(threshold)
    scored = scorer.score(records)
    label = F.when(F.col("probability") >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return scored.withColumn("classification", label)


def positives(scored: DataFrame) -> DataFrame:
    """Scored rows classified as relevant."""
    return scored.where(F.col("classification") == F.lit(1))


def threshold_choice(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """What each possible threshold selects, and how well that agrees with curators.

    ``scored`` holds one row per ``pmid`` with its ``probability``; every
    distinct probability is a threshold.  ``labels`` holds ``pmid`` and
    ``relevant`` (1 or 0); a pmid with conflicting labels counts as unlabelled.
    """
    agreed = labels.groupBy("pmid").agg(F.min("relevant").alias("_label"), F.max("relevant").alias("_other"))
    agreed = agreed.where(F.col("_label") == F.col("_other"))
    judged = scored.select("pmid", F.col("probability").alias("threshold")).join(agreed, "pmid", "left")
    steps = judged.groupBy("threshold").agg(
        F.count("*").alias("selected"), F.count("_label").alias("labelled"), F.count_if(F.col("_label") == 1).alias("relevant")
    )
    sums = running_totals_in_order(steps, [F.col("threshold").desc()], ["selected", "labelled", "relevant"])
    return sums.select(
        "threshold",
        "selected",
        "labelled",
        "relevant",
        F.try_divide("relevant", "labelled").alias("precision"),
        F.try_divide("relevant", "total_relevant").alias("recall"),
    )
