"""Landing-area listings and the ledger of handled archives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.functions.dates import utc_timestamp_text

# Names of data archives: a lower-case "pubmed" prefix, anything, then
# ".xml.gz" at the very end.  Checksums, statistics pages, directory entries
# and other names fail it.
DATA_FILE_PATTERN = r"^pubmed.+\.xml\.gz\z"


def is_data_file(name):
    """Column predicate: the name is a data archive's (case-sensitive, untrimmed)."""
    return name.rlike(DATA_FILE_PATTERN)


def data_file_filter(listing: DataFrame) -> DataFrame:
    """Listing rows naming data archives, across all listings."""
    return listing.where(is_data_file(F.col("name")))


def latest_listing(listing: DataFrame) -> DataFrame:
    """The rows of the most recent listing.

    The newest ``listed_at`` is one aggregated row, joined back as a
    broadcast semi join; a listing table partitioned by ``listed_at`` is
    then pruned at run time.
    """
    newest = listing.agg(F.max("listed_at").alias("listed_at"))
    return listing.join(F.broadcast(newest), "listed_at", "left_semi")


def file_facts(entries: DataFrame) -> DataFrame:
    """Ledger-shaped rows: ``id`` and ``filename`` both the name, facts kept."""
    return entries.select("listed_at", F.col("name").alias("id"), F.col("name").alias("filename"), "facts")


def file_manifest(listing: DataFrame) -> DataFrame:
    """Entries of the latest listing with size, modification time and type.

    A missing key or an unreadable value gives NULL.  Nothing is filtered.
    """
    facts = F.col("facts")
    return latest_listing(listing).select(
        "name",
        facts["size"].try_cast("bigint").alias("size"),
        utc_timestamp_text(facts["modify"], "yyyyMMddHHmmss").alias("modified"),
        facts["type"].alias("type"),
    )


def new_files(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Data archives of the latest listing that the ledger does not know.

    Names compare exactly; a name listed twice appears once; a known name
    whose size or time changed is not new.
    """
    current = data_file_filter(latest_listing(listing)).dropDuplicates(["name"])
    unseen = current.join(ledger.select("id"), current["name"] == ledger["id"], "left_anti")
    return unseen.select(F.col("name").alias("id"), F.col("name").alias("filename"), "facts")


def ledger_update(ledger: DataFrame, new: DataFrame) -> DataFrame:
    """The ledger after a run: every old row, plus the new archives."""
    known = ledger.select("id", "filename", "facts")
    return known.unionByName(new.join(known.select("id"), "id", "left_anti").select("id", "filename", "facts"))


def archive_audit(listing: DataFrame, ledger: DataFrame, records: DataFrame) -> DataFrame:
    """Every data archive that a listing, the ledger or the corpus names, reconciled.

    ``listed`` (in the latest listing), ``handled`` (in the ledger), how many
    of its records are ``readable`` and ``unreadable``, and ``size_changed``:
    whether any listing gives another size than the ledger, NULL if one of
    the two gives none.  Only archive positions are shuffled, no record text.
    """
    newest = listing.agg(F.max("listed_at").alias("listed_at")).withColumn("_latest", F.lit(True))
    size = F.col("facts")["size"]
    listed = (
        data_file_filter(listing).join(F.broadcast(newest), "listed_at", "left").groupBy("name")
        .agg(F.bool_or("_latest").alias("_latest"), F.min(size).alias("_least"), F.max(size).alias("_most"))
    )
    handled = ledger.select(F.col("id").alias("name"), size.alias("_known"), F.lit(True).alias("_handled"))
    # A record landed twice has one position and counts once.
    positions = records.select(
        F.col("source_file").alias("name"), "record_pos", F.col("corrupt_record").isNull().alias("_readable")
    )
    read = positions.where(is_data_file(F.col("name"))).distinct().groupBy("name").agg(
        F.count_if("_readable").alias("readable"), F.count_if(~F.col("_readable")).alias("unreadable")
    )
    every = listed.join(handled.where(is_data_file(F.col("name"))), "name", "full").join(read, "name", "full")
    return every.select(
        "name",
        F.coalesce("_latest", F.lit(False)).alias("listed"),
        F.coalesce("_handled", F.lit(False)).alias("handled"),
        F.coalesce("readable", F.lit(0)).alias("readable"),
        F.coalesce("unreadable", F.lit(0)).alias("unreadable"),
        ((F.col("_least") != F.col("_known")) | (F.col("_most") != F.col("_known"))).alias("size_changed"),
    )
