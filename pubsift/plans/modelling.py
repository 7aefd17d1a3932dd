"""Training and applying the relevance model on the deployment's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.citations import is_eligible
from pubsift.models import relevance
from pubsift.operators import documents, scoring, screen
from pubsift.plans.settings import MIN_YEAR
from pubsift.schemas import ARRIVAL_COLUMNS
from pubsift.session import new_run_dir
from pubsift.sources.tables import CITATION_RECORDS, RELEVANCE_LABELS, read_table, staged


def _examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """The labelled records as a small table: fitting reads them many times."""
    found = relevance.labelled_examples(
        read_table(spark, base_dir, RELEVANCE_LABELS), read_table(spark, base_dir, CITATION_RECORDS)
    )
    return staged(found, new_run_dir(spark, "examples"))


def train_relevance_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on labelled records outside the held-out fold and score the fold.

    Returns one row per held-out pmid: label, probability and the
    classification at 0.5.  The fitted model is saved below the checkpoint
    root.
    """
    examples = _examples(spark, base_dir)
    model = relevance.fit_relevance_model(
        examples.where(~relevance.is_held_out()), new_run_dir(spark, "relevance-model")
    )
    held_out = examples.where(relevance.is_held_out())
    scored = scoring.classify(held_out, relevance.RelevanceModelScorer(model), 0.5)
    return scored.select("pmid", "label", "probability", "classification")


def model_scored_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eligible current record scored by a model fitted on all usable labels."""
    records = read_table(spark, base_dir, CITATION_RECORDS)
    examples = _examples(spark, base_dir)
    model = relevance.fit_relevance_model(examples, new_run_dir(spark, "relevance-model"))
    # Eligibility is a function of the row, so it is computed before the
    # revision pick and only a flag travels with the text: the current
    # revision still decides, and the grouped rows stay narrow.
    readable = screen.readable(records).select(
        *ARRIVAL_COLUMNS, "pmid", "title", "abstract", is_eligible(MIN_YEAR).alias("_eligible")
    )
    current = documents.latest_revisions(readable).where(F.col("_eligible")).drop("_eligible")
    scored = scoring.classify(current, relevance.RelevanceModelScorer(model), 0.5)
    return scored.select("pmid", "probability", "classification")
