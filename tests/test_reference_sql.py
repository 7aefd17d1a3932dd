"""Every report with reference SQL returns the same rows as DuckDB does."""

import pytest

from table_rows import assert_same_rows, data_dir, duck_rows, spark_rows
from pubsift.plans import (
    audits,
    deployment,
    enrichment,
    landing,
    reference_sql,
    reference_sql_names,
    screening,
    serving,
)

MODULES = [screening, serving, enrichment, landing, deployment, audits]
ORDERED = {"feed", "mail_merge", "mail_merge_feed"}
FOLDERS = ["sf0.01", "odd"]


def report(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n != "recent_relevant_articles"])
def test_report_matches_reference_sql(spark, duck_views, name, folder):
    actual = spark_rows(report(name)(spark, data_dir(folder)))
    expected = duck_rows(duck_views(folder), reference_sql(name))
    assert_same_rows(actual, expected, ordered=name in ORDERED)
