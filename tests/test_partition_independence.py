"""Results do not depend on how many partitions the shuffles use."""

import pytest

from table_rows import assert_same_rows, data_dir, spark_rows
from pubsift.plans import audits, enrichment, screening, serving

REPORTS = [
    screening.latest_revisions,
    screening.running_hit_stats,
    screening.fixed_batches,
    serving.newest_first,
    serving.mail_merge,
    enrichment.enriched_positives,
    audits.recipient_load,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_same_rows_with_one_or_many_shuffle_partitions(spark, report):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ["1", "13"]:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_rows(report(spark, data_dir("sf0.01"))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert_same_rows(results[0], results[1], ordered=report is serving.mail_merge)
