"""Reports over the article store: lookups, ranges, pages and mail merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.contacts import author_emails_in_order
from pubsift.operators import feed as feed_ops
from pubsift.operators import screen
from pubsift.operators.store import table_scan as _table_scan
from pubsift.schemas import DOCUMENT
from pubsift.sources.tables import ARTICLE_STORE, ID_REQUESTS, read_table, table_path


def _store(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ARTICLE_STORE)


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article store typed by its declared schema (empty if absent)."""
    return _table_scan(spark, table_path(base_dir, ARTICLE_STORE), DOCUMENT)


def predicate_filter(spark: SparkSession, base_dir: str, predicate=None) -> DataFrame:
    """Stored rows for which ``predicate`` holds (default: probability >= 0.995)."""
    condition = F.col("probability") >= F.lit(0.995) if predicate is None else predicate
    return screen.predicate_filter(_store(spark, base_dir), condition)


def key_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows for the ids of the id-request list."""
    ids = feed_ops.request_ids(read_table(spark, base_dir, ID_REQUESTS))
    return feed_ops.key_lookup(_store(spark, base_dir), ids)


def updated_range(spark: SparkSession, base_dir: str, start: str = "2025-03-01", end: str = "2025-09-01") -> DataFrame:
    """Stored rows last updated in ``[start, end)``."""
    return feed_ops.updated_range(_store(spark, base_dir), start, end)


def pubdate_range(
    spark: SparkSession, base_dir: str, pubstart: str = "2021-01-01", pubend: str = "2026-01-01"
) -> DataFrame:
    """Stored rows published in ``[pubstart, pubend)``."""
    return feed_ops.pubdate_range(_store(spark, base_dir), pubstart, pubend)


def newest_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row's position in the newest-first order."""
    return feed_ops.newest_first(_store(spark, base_dir))


def paginate(spark: SparkSession, base_dir: str, skip: int = 1000, limit: int = 500) -> DataFrame:
    """One page of the newest-first order: id, pub_date, rank."""
    return feed_ops.paginate(_store(spark, base_dir), skip, limit)


def feed(spark: SparkSession, base_dir: str, **args) -> DataFrame:
    """The feed's page for the given arguments (defaults: everything, first page)."""
    return feed_ops.feed(_store(spark, base_dir), **args)


def mail_merge_feed(spark: SparkSession, base_dir: str, **args) -> DataFrame:
    """The feed's page reshaped into mail-merge rows."""
    return feed_ops.mail_merge_feed(_store(spark, base_dir), **args)


def mail_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mail-merge rows over the whole store, one per recipient address."""
    return feed_ops.mail_merge(_store(spark, base_dir))


def outreach_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who is mailed in which week, and about which article; one row per address."""
    return feed_ops.outreach_rounds(_store(spark, base_dir))


def first_per_recipient(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient address, the first stored article in feed order."""
    return feed_ops.first_per_recipient(_store(spark, base_dir))


def contact_pick(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored article: recipient address and author name."""
    return feed_ops.contact_pick(_store(spark, base_dir))


def citation_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per dated stored article: journal name and year."""
    return feed_ops.citation_label(_store(spark, base_dir))


def ordered_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stored article: its authors' addresses, repeats removed, first seen first."""
    store = _store(spark, base_dir)
    return store.select("id", author_emails_in_order(F.col("author_list")).alias("emails"))


def first_n(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` stored ids in id order."""
    feed_ops.check_count(n)
    return feed_ops.first_n(_store(spark, base_dir).select("id"), n, [F.col("id").asc()])
