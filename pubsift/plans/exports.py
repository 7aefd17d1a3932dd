"""Exports of the store and of feed pages, written below the checkpoint root.

Each function writes its folder and returns what reading it back gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubsift.operators import feed as feed_ops
from pubsift.session import new_run_dir
from pubsift.sources import delimited
from pubsift.sources.tables import ARTICLE_STORE, read_table


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ARTICLE_STORE)


def export_json_lines(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    delimited.write_json_lines(df, path)
    return delimited.read_json_lines(spark, path)


def export_csv(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    delimited.write_csv(df, path)
    return delimited.read_headered_csv(spark, path, multi_line=True, ordered=True)


def json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole store as JSON Lines; returns id and line."""
    return export_json_lines(spark, _store(spark, base_dir), "store-json")


def feed_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's default page as JSON Lines, in feed order; returns id and line."""
    return export_json_lines(spark, feed_ops.feed(_store(spark, base_dir)), "feed-json")


def feed_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed's default page as CSV, in feed order; returns the rows read back."""
    return export_csv(spark, feed_ops.feed(_store(spark, base_dir)), "feed-csv")


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail-merge rows over the whole store as CSV; returns the rows read back."""
    return export_csv(spark, feed_ops.mail_merge(_store(spark, base_dir)), "merge-csv")
