import pytest

from table_rows import assert_same_rows, data_dir, duck_rows, spark_rows
from pubsift.plans import reference_sql, screening

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_recent_relevant_articles_matches_sql(spark, duck_views, folder):
    actual = spark_rows(screening.recent_relevant_articles(spark, data_dir(folder)))
    expected = duck_rows(duck_views(folder), reference_sql("recent_relevant_articles"))
    assert actual
    # Revisions of one pmid may tie in order, so compare the rows as a multiset
    # and the publication dates in page order.
    assert_same_rows(actual, expected)
    assert [r["pub_date"] for r in actual] == [r["pub_date"] for r in expected]


@pytest.mark.parametrize("partitions", ["3", "200"])
def test_recent_relevant_articles_same_for_any_partition_count(spark, duck_views, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        actual = spark_rows(screening.recent_relevant_articles(spark, data_dir("odd")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    expected = duck_rows(duck_views("odd"), reference_sql("recent_relevant_articles"))
    assert_same_rows(actual, expected)
    assert [r["pub_date"] for r in actual] == [r["pub_date"] for r in expected]
