"""Exports of the store and of feed pages read back exactly."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir
from pubsift.operators import feed as feed_ops
from pubsift.plans import exports
from pubsift.sources import delimited
from pubsift.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


def plain(value):
    """A collected value as JSON would carry it."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value
    return value


def parsed(line):
    def stamp(v):
        if isinstance(v, str) and len(v) == 32 and v[10] == "T":
            return dt.datetime.fromisoformat(v)
        return v

    def walk(v):
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        return stamp(v)

    return walk(json.loads(line))


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_export_lines_parse_back_to_the_store_rows(spark, folder):
    store = read_table(spark, data_dir(folder), "article_store")
    expected = {r["id"]: plain(r) for r in store.collect()}
    lines = exports.json_export(spark, data_dir(folder)).collect()
    assert len(lines) == len(expected)
    for row in lines:
        obj = parsed(row["json"])
        assert set(obj) == set(store.columns)
        assert obj == expected[row["id"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_json_export_keeps_feed_order(spark, folder):
    page = feed_ops.feed(read_table(spark, data_dir(folder), "article_store"))
    got = [r["id"] for r in exports.feed_json_export(spark, data_dir(folder)).collect()]
    assert got == [r["id"] for r in page.collect()]


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_csv_export_reads_back_as_text_rows_in_order(spark, folder):
    page = feed_ops.feed(read_table(spark, data_dir(folder), "article_store"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    text = delimited.csv_ready(page)
    expected = text.select(
        *[
            F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ssxxx").alias(f.name)
            if f.dataType.typeName() == "timestamp"
            else F.col(f.name).cast("string").alias(f.name)
            for f in text.schema.fields
        ]
    ).collect()
    got = exports.feed_csv_export(spark, data_dir(folder))
    assert got.columns == page.columns
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in expected]


@pytest.mark.parametrize("folder", FOLDERS)
def test_mail_merge_csv_has_header_and_rows_in_order(spark, folder):
    merge = feed_ops.mail_merge(read_table(spark, data_dir(folder), "article_store"))
    got = exports.csv_export(spark, data_dir(folder))
    assert got.columns == merge.columns
    assert [r["pmid"] for r in got.collect()] == [r["pmid"] for r in merge.collect()]
