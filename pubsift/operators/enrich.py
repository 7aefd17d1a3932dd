"""Contact enrichment from the full-text source.

Documents that carry a ``pmc`` ask for the contact record with the same
``pmid`` (the two sources spell ``pmc`` differently, so it is never the join
key).  Matched documents gain the record's correspondence after their own
and have author emails merged by exact name; nothing else changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.functions.contacts import contact_address, merge_author_emails
from pubsift.functions.dates import utc_literal
from pubsift.operators.documents import latest_by

_EMPTY_CORRESPONDENCE = "array<struct<emails:array<string>,notes:string>>"


def supplement_latest(supplements: DataFrame) -> DataFrame:
    """One contact record per pmid, the last to arrive."""
    return latest_by(supplements, "pmid")


def contact_addresses(supplements: DataFrame) -> DataFrame:
    """Who can be written to per contact record: its authors' names and
    addresses, and one address list per correspondence note."""
    authors = F.transform("author_list", lambda a: F.struct(a["fore_name"], a["last_name"], a["emails"]))
    notes = F.transform(
        F.coalesce("correspondence", F.array()), lambda c: F.coalesce(c["emails"], F.array().cast("array<string>"))
    )
    return supplements.select(
        "source_file",
        "record_pos",
        "pmid",
        F.regexp_replace("pmc", "^PMC", "").alias("pmc"),
        authors.cast("array<struct<fore_name:string,last_name:string,emails:array<string>>>").alias("authors"),
        notes.alias("correspondence_emails"),
    )


def _contacts(supplements: DataFrame) -> DataFrame:
    return supplements.select(
        F.col("pmid").alias("_s_pmid"),
        F.col("author_list").alias("_s_authors"),
        F.col("correspondence").alias("_s_correspondence"),
    )


def supplement_join(documents: DataFrame, supplements: DataFrame) -> DataFrame:
    """Every document once, with contact details merged where one matches.

    ``supplements`` must hold one row per pmid (see :func:`supplement_latest`).
    Only documents with a ``pmc`` ask, so that test is part of the join
    condition rather than a split of the input: the documents' plan runs
    once, and the join key ``pmid`` is never NULL, so no reducer collects
    the documents that do not ask.
    """
    asks = (F.col("pmid") == F.col("_s_pmid")) & F.col("pmc").isNotNull()
    joined = documents.join(_contacts(supplements), asks, "left")
    matched = F.col("_s_pmid").isNotNull()
    empty = F.array().cast(_EMPTY_CORRESPONDENCE)
    return joined.withColumns(
        {
            "correspondence": F.when(
                matched,
                F.concat(F.coalesce(F.col("correspondence"), empty), F.coalesce(F.col("_s_correspondence"), empty)),
            ).otherwise(F.col("correspondence")),
            "author_list": F.when(
                matched, merge_author_emails(F.col("author_list"), F.col("_s_authors"))
            ).otherwise(F.col("author_list")),
        }
    ).drop("_s_pmid", "_s_authors", "_s_correspondence")


def author_email_merge(documents: DataFrame, supplements: DataFrame) -> DataFrame:
    """For each document matched to a contact record: id and the merged authors."""
    asking = documents.where(F.col("pmc").isNotNull())
    joined = asking.join(_contacts(supplements), F.col("pmid") == F.col("_s_pmid"), "inner")
    return joined.select("id", merge_author_emails(F.col("author_list"), F.col("_s_authors")).alias("author_list"))


def newly_reachable(store: DataFrame, supplements: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Stored articles without a recipient address that the contact records now
    give one: the enriched rows, stamped ``as_of``.

    The contact records are first cut to the pmids that ask, so the latest
    one is not picked for the whole contact table.
    """
    address = F.coalesce(contact_address(F.col("author_list"), F.col("correspondence")), F.lit(""))
    asking = store.where((address == "") & F.col("pmc").isNotNull())
    contacts = supplement_latest(supplements.join(asking.select("pmid"), "pmid", "left_semi"))
    reached = supplement_join(asking, contacts).where(address != "")
    return reached.withColumn("last_updated", utc_literal(as_of))
