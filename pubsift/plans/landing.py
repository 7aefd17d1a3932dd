"""Reports over landing-area listings and the file ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pubsift.operators import files
from pubsift.plans.deployment import ledger_table
from pubsift.session import new_run_dir
from pubsift.sources.tables import CITATION_RECORDS, FILE_LEDGER, FILE_LISTING, read_table


def _listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, FILE_LISTING)


def data_file_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows of data archives, across all listings."""
    return files.data_file_filter(_listing(spark, base_dir))


def file_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data-archive listing rows in ledger shape."""
    return files.file_facts(files.data_file_filter(_listing(spark, base_dir)))


def file_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest listing with size, modification time and type."""
    return files.file_manifest(_listing(spark, base_dir))


def new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data archives of the latest listing that the ledger does not know."""
    return files.new_files(_listing(spark, base_dir), read_table(spark, base_dir, FILE_LEDGER))


def ledger_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a ledger version that adds the latest listing's new archives; returns it.

    For archives handled outside the update job, which writes its own ledger
    after its store.
    """
    ledger = ledger_table(spark, new_run_dir(spark, "ledger-update"), base_dir)
    known = ledger.read()
    ledger.commit(files.ledger_update(known, files.new_files(_listing(spark, base_dir), known)))
    return ledger.read()


def archive_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archives in the listings, the ledger and the corpus, reconciled by name."""
    ledger, records = read_table(spark, base_dir, FILE_LEDGER), read_table(spark, base_dir, CITATION_RECORDS)
    return files.archive_audit(_listing(spark, base_dir), ledger, records)
