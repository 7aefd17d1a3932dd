"""A relevance classifier learned from curator labels on record text.

Features come only from the title and abstract: tokens, hashed term
presence (a word counts once per record, so a long abstract cannot swamp
the rest) weighted by inverse document frequency, fed to a regularised
logistic regression.
Everything runs in MLlib on the executors; the fitted pipeline is saved and
reloaded before scoring, so the scoring model is exactly the saved one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.operators import documents, scoring, screen

TEXT = "_text"


def agreed_labels(labels: DataFrame) -> DataFrame:
    """One label per pmid: judgements that disagree drop the pmid, agreeing
    repeats count once."""
    judged = labels.groupBy("pmid").agg(F.min("relevant").alias("_lo"), F.max("relevant").alias("_hi"))
    return judged.where(F.col("_lo") == F.col("_hi")).select("pmid", F.col("_lo").cast("int").alias("label"))


def with_text(records: DataFrame) -> DataFrame:
    return records.withColumn(TEXT, F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit(""))))


def labelled_examples(labels: DataFrame, records: DataFrame) -> DataFrame:
    """Current revisions of the labelled pmids with their agreed label.

    Only labelled pmids are grouped for the revision pick, not the corpus.
    """
    agreed = agreed_labels(labels)
    wanted = screen.readable(records).join(agreed.select("pmid"), "pmid", "left_semi")
    current = documents.latest_revisions(wanted)
    return current.join(agreed, "pmid").select("pmid", "title", "abstract", "label")


def relevance_pipeline(num_features: int = 1 << 18) -> Pipeline:
    tokens = RegexTokenizer(inputCol=TEXT, outputCol="_tokens", pattern=r"\W+", minTokenLength=2)
    content = StopWordsRemover(inputCol="_tokens", outputCol="_words")
    counts = HashingTF(inputCol="_words", outputCol="_tf", numFeatures=num_features, binary=True)
    weights = IDF(inputCol="_tf", outputCol="features", minDocFreq=1)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.1)
    return Pipeline(stages=[tokens, content, counts, weights, model])


def fit_relevance_model(examples: DataFrame, path: str) -> PipelineModel:
    """Fit on ``examples`` (title, abstract, label), save to ``path`` and
    return the model loaded back from there."""
    fitted = relevance_pipeline().fit(with_text(examples).withColumn("label", F.col("label").cast("double")))
    fitted.write().save(path)
    return PipelineModel.load(path)


class RelevanceModelScorer(scoring.PipelineModelScorer):
    """Scores records with a fitted relevance pipeline."""

    def score(self, records: DataFrame) -> DataFrame:
        columns = records.columns
        return super().score(with_text(records)).select(*columns, "probability")


def is_held_out(pmid_col: str = "pmid", folds: int = 5):
    """Held-out records: integer pmid divisible by ``folds``."""
    return (F.col(pmid_col).try_cast("bigint") % F.lit(folds)) == F.lit(0)
