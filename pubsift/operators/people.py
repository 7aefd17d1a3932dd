"""Which email addresses belong to one person."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.operators.components import connected_components
from pubsift.sources.tables import staged


def same_person_addresses(author_lists: DataFrame, folder: str) -> DataFrame:
    """Per distinct address its ``person`` (the smallest address of the group)
    and how many ``addresses`` the group has.

    ``author_lists`` has a column ``author_list``.  Two addresses belong
    together if one author entry holds both or if they differ only in the case
    of A to Z, also through a chain of such links.  Names link nothing.  NULL
    and empty addresses are left out.  Intermediate tables go below ``folder``.
    """
    emails = F.explode(F.transform("author_list", lambda a: F.array_distinct(F.filter(a["emails"], lambda e: e != ""))))
    # Repeated author entries say nothing new, and most authors have none.
    entries = staged(author_lists.select(emails.alias("emails")).where(F.size("emails") > 0).distinct(), f"{folder}/entries")

    def folded(address):
        return F.translate(address, string.ascii_uppercase, string.ascii_lowercase)

    spellings = entries.select(F.explode("emails").alias("address")).distinct().withColumn("node", folded(F.col("address")))
    # One link from the first address to each other one joins a whole entry.
    first = folded(F.col("emails")[0])
    links = entries.where(F.size("emails") > 1).select(first.alias("a"), F.explode("emails").alias("b"))
    groups = connected_components(links.withColumn("b", folded(F.col("b"))), f"{folder}/links")
    grouped = spellings.join(groups, "node", "left").select("address", F.coalesce("root", "node").alias("root"))
    people = grouped.groupBy("root").agg(F.min("address").alias("person"), F.count("*").alias("addresses"))
    return grouped.join(people, "root").select("address", "person", "addresses")
