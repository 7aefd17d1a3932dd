"""Where the test tables lie, and comparison of rows from Spark and DuckDB."""

import datetime as dt
import math
import os

TABLES = [
    "citation_records",
    "pmc_supplements",
    "file_listing",
    "file_ledger",
    "id_requests",
    "article_store",
    "relevance_labels",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def normalize(value, digits=9):
    """Comparable plain value: rows to dicts, UTC timestamps without zone, rounded doubles."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: normalize(value[k], digits) for k in sorted(value)}
    if isinstance(value, (list, tuple)):
        return [normalize(v, digits) for v in value]
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if hasattr(value, "is_finite"):  # Decimal
        return round(float(value), digits)
    return value


def spark_rows(df):
    return [normalize(r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    names = rel.columns
    return [normalize(dict(zip(names, r))) for r in rel.fetchall()]


def _key(row):
    return repr(sorted(row.items()))


def assert_same_rows(actual, expected, ordered=False):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if ordered:
        for a, e in zip(actual, expected):
            assert a == e
    else:
        assert sorted(map(_key, actual)) == sorted(map(_key, expected))
