"""Reports joining documents to the full-text contact records and id lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.contacts import all_addresses
from pubsift.operators import documents, enrich, feed, scoring, screen
from pubsift.operators.matching import largest_matching
from pubsift.plans.settings import JOB_THRESHOLD, MIN_YEAR, REPORT_AS_OF
from pubsift.schemas import ARRIVAL_COLUMNS, CITATION_COLUMNS, DOCUMENT_COLUMNS
from pubsift.session import new_run_dir
from pubsift.sources.tables import (
    ARTICLE_STORE,
    CITATION_RECORDS,
    ID_REQUESTS,
    PMC_SUPPLEMENTS,
    read_table,
)


def _supplements(spark: SparkSession, base_dir: str) -> DataFrame:
    supplements = read_table(spark, base_dir, PMC_SUPPLEMENTS).select(*ARRIVAL_COLUMNS, *CITATION_COLUMNS)
    return enrich.supplement_latest(supplements)


def supplement_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One contact record per pmid, the last to arrive."""
    return _supplements(spark, base_dir)


def supplement_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored document, with contact details merged where one matches."""
    store = read_table(spark, base_dir, ARTICLE_STORE)
    return enrich.supplement_join(store, _supplements(spark, base_dir)).select(*DOCUMENT_COLUMNS)


def outreach_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    """One mailing that brings as many stored articles as possible to somebody,
    with no address written to twice.

    A mail merge picks one address per article, so articles that share it lose
    their mail.  Here each article may go to any of its authors' or
    correspondence addresses.
    """
    articles = supplement_join(spark, base_dir).where(F.col("pub_date").isNotNull())
    addresses = all_addresses(F.col("author_list"), F.col("correspondence"))
    links = articles.select(F.col("id").alias("a"), F.explode(addresses).alias("b"))
    plan = largest_matching(links, new_run_dir(spark, "matching"))
    return plan.select(F.col("a").alias("id"), F.col("b").alias("emailRecipientAddress"))


def author_email_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each stored document matched to a contact record: id and merged authors."""
    store = read_table(spark, base_dir, ARTICLE_STORE)
    return enrich.author_email_merge(store, _supplements(spark, base_dir))


def enriched_positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevant (0.99) eligible records as documents, one per id, enriched."""
    records = screen.eligible(screen.readable(read_table(spark, base_dir, CITATION_RECORDS)), MIN_YEAR)
    scored = scoring.classify(records, scoring.stub_scorer(), JOB_THRESHOLD)
    docs = documents.last_write_wins(documents.to_document(scoring.positives(scored), REPORT_AS_OF))
    return enrich.supplement_join(docs, _supplements(spark, base_dir)).select(*DOCUMENT_COLUMNS)


def _ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.request_ids(read_table(spark, base_dir, ID_REQUESTS)).withColumnRenamed("id", "pmid")


def fetch_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current revision of each requested pmid found in the corpus.

    The id list is applied before the revision pick: only the requested
    pmids are grouped, not the whole corpus.
    """
    records = screen.readable(read_table(spark, base_dir, CITATION_RECORDS))
    wanted = records.join(_ids(spark, base_dir), "pmid", "left_semi")
    return documents.record_columns(documents.latest_revisions(wanted))


def missing_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested ids that no readable record holds."""
    records = screen.readable(read_table(spark, base_dir, CITATION_RECORDS))
    return feed.ids_not_found(_ids(spark, base_dir), records)
