"""The relevance model: label agreement, held-out split and quality."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from table_rows import data_dir
from pubsift.models import relevance
from pubsift.operators import documents, screen
from pubsift.plans import modelling


def test_conflicting_judgements_drop_the_pmid(spark):
    labels = spark.createDataFrame(
        [("1", 1), ("1", 1), ("2", 1), ("2", 0), ("3", 0)], "pmid string, relevant int"
    )
    got = sorted(tuple(r) for r in relevance.agreed_labels(labels).collect())
    assert got == [("1", 1), ("3", 0)]


def test_held_out_fold_is_integer_pmid_divisible_by_five(spark):
    df = spark.createDataFrame([("10",), ("11",), ("0",), ("x",), (None,)], "pmid string")
    assert [r["pmid"] for r in df.where(relevance.is_held_out()).collect()] == ["10", "0"]


@pytest.fixture(scope="module")
def held_out(spark):
    return modelling.train_relevance_model(spark, data_dir("sf0.1")).cache()


def test_held_out_rows_are_exactly_the_agreed_labelled_fold(spark, held_out):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/relevance_labels.parquet")
    records = spark.read.parquet(f"{data_dir('sf0.1')}/citation_records.parquet")
    readable = records.where(F.col("corrupt_record").isNull()).select("pmid").distinct()
    expected = relevance.agreed_labels(labels).join(readable, "pmid").where(relevance.is_held_out())
    assert sorted(r["pmid"] for r in held_out.collect()) == sorted(r["pmid"] for r in expected.collect())


def test_held_out_quality(held_out):
    rows = held_out.collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert all(r["classification"] == int(r["probability"] >= 0.5) for r in rows)
    accuracy = sum(r["label"] == r["classification"] for r in rows) / len(rows)
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        held_out.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.8
    assert accuracy >= 0.75


def test_every_current_eligible_record_is_scored_once(spark):
    scored = modelling.model_scored_citations(spark, data_dir("sf0.01"))
    counts = scored.groupBy("pmid").count().where(F.col("count") > 1).count()
    assert counts == 0
    assert scored.where(~F.col("probability").between(0.0, 1.0)).count() == 0


def test_scored_records_are_the_current_revisions_that_pass_screening(spark):
    records = spark.read.parquet(f"{data_dir('odd')}/citation_records.parquet")
    current = screen.eligible(documents.latest_revisions(screen.readable(records)), 2021)
    scored = modelling.model_scored_citations(spark, data_dir("odd"))
    assert sorted(r["pmid"] for r in scored.collect()) == sorted(r["pmid"] for r in current.collect())
