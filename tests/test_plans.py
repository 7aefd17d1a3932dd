"""Physical plans: filters reach the scan, no Python outside a Python
scorer, a Python scorer is evaluated once, a page is a pushed range of its sort
key, running totals gather only small per-chunk totals into one task, and two
tables are compared in one pass."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_rows import data_dir
from pubsift.operators import scoring
from pubsift.operators.store import differing_rows
from pubsift.plans import screening, serving


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_screening_pushes_filters_and_runs_no_python(spark):
    plan = plan_of(screening.eligible_citations(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNull(corrupt_record), IsNotNull(author_list)" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_feed_page_is_a_range_read_without_gathering_rows_in_one_task(spark):
    plan = plan_of(serving.feed(spark, data_dir("sf0.01"), pubstart="2021-01-01", limit=50, skip=10))
    assert "SinglePartition" not in plan and "TakeOrderedAndProject" not in plan
    assert "pub_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_python_scorer_is_evaluated_once_when_filtered_and_selected(spark):
    # Defined here so that the executors receive it by value.
    def make_length_model():
        def predict(titles: np.ndarray, abstracts: np.ndarray) -> np.ndarray:
            lengths = np.array([len(t) + len(a) for t, a in zip(titles, abstracts)], dtype=float)
            return (lengths % 100) / 100.0

        return predict

    records = spark.createDataFrame(
        [(str(i), "t" * i, None if i % 3 else "a" * (2 * i)) for i in range(60)],
        "pmid string, title string, abstract string",
    )
    scorer = scoring.BatchModelScorer(make_length_model, batch_size=16)
    relevant = scoring.positives(scoring.classify(records, scorer, 0.5))
    plan = plan_of(relevant.select("pmid", "probability"))
    assert plan.count("ArrowEvalPython") == 1
    got = {r["pmid"]: r["probability"] for r in relevant.collect()}
    expected = {
        str(i): ((i + (0 if i % 3 else 2 * i)) % 100) / 100.0
        for i in range(60)
        if ((i + (0 if i % 3 else 2 * i)) % 100) / 100.0 >= 0.5
    }
    assert got == expected
    assert relevant.where(F.col("classification") != 1).count() == 0


@pytest.mark.parametrize(
    "report", [screening.running_hit_stats, screening.fixed_batches, serving.newest_first], ids=lambda f: f.__name__
)
def test_running_totals_gather_only_per_chunk_totals_in_one_task(spark, report):
    lines = [line.strip(" :+-*") for line in plan_of(report(spark, data_dir("sf0.01"))).splitlines()]
    single = [i for i, line in enumerate(lines) if line.startswith("Exchange SinglePartition")]
    assert single
    for i in single:
        assert lines[i + 1].startswith("HashAggregate"), lines[i : i + 2]


def test_comparing_two_tables_reads_and_shuffles_each_once(spark):
    store = f"{data_dir('sf0.01')}/article_store.parquet"
    plan = plan_of(differing_rows(spark.read.parquet(store), spark.read.parquet(store).where("id > '1'")))
    assert plan.count("FileScan") == 2 and plan.count("Exchange") == 1
