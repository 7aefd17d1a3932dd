"""Author, address and citation-text expressions over nested columns.

All of them work inside one row with higher-order array functions, so they
need no explode and no shuffle however long an author list is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pubsift.functions.dates import utc_year

# A blank-free run of characters holding an @, as written in affiliation text.
_ADDRESS_RUN = r"(\S*@\S*)"


def _same_name(a: Column, b: Column) -> Column:
    """Exact fore and last name equality, NULL equal to NULL."""
    return a["fore_name"].eqNullSafe(b["fore_name"]) & a["last_name"].eqNullSafe(b["last_name"])


def merge_author_emails(authors: Column, supplement_authors: Column) -> Column:
    """Merge a contact record's author emails into a document's authors.

    Only supplement authors with a non-NULL ``emails`` take part.  Each one
    updates the first document author with the same fore and last name.
    For such an author the new list is the matching supplement authors'
    emails, latest first, then the author's own, without repeats.  Other
    authors, and later namesakes of an updated author, keep their emails as
    they are.  Authors are never added, removed or reordered.
    """
    donors = F.filter(F.coalesce(supplement_authors, F.array()), lambda s: s["emails"].isNotNull())

    def merged(author: Column, index: Column) -> Column:
        earlier_namesake = F.exists(
            F.filter(authors, lambda other, j: j < index), lambda other: _same_name(other, author)
        )
        matches = F.filter(donors, lambda s: _same_name(s, author))
        new_emails = F.array_distinct(
            F.concat(
                F.flatten(F.reverse(F.transform(matches, lambda s: s["emails"]))),
                F.coalesce(author["emails"], F.array().cast("array<string>")),
            )
        )
        return F.when((F.size(matches) > 0) & ~earlier_namesake, author.withField("emails", new_emails)).otherwise(
            author
        )

    return F.transform(authors, merged)


def author_emails_in_order(authors: Column) -> Column:
    """Every author's addresses in author order, first occurrence kept.

    NULL email lists are skipped; no address, or no author list, gives an
    empty array.
    """
    lists = F.transform(
        F.coalesce(authors, F.array()), lambda a: F.coalesce(a["emails"], F.array().cast("array<string>"))
    )
    return F.array_distinct(F.flatten(lists))


def all_addresses(authors: Column, correspondence: Column) -> Column:
    """Every address an article can be sent to, once: its authors' and those of
    its correspondence entries.  NULL and empty ones are left out."""
    entries = author_emails_in_order(correspondence)
    return F.filter(F.array_union(author_emails_in_order(authors), entries), lambda e: e != "")


def contact_author(authors: Column) -> Column:
    """The last author with a non-NULL email list, else the last author."""
    with_emails = F.filter(authors, lambda a: a["emails"].isNotNull())
    return F.coalesce(F.try_element_at(with_emails, F.lit(-1)), F.try_element_at(authors, F.lit(-1)))


def contact_address(authors: Column, correspondence: Column) -> Column:
    """One recipient address for an article.

    The last address of the last author with a non-NULL email list.  When
    that gives NULL or an empty string, the last address of the last
    correspondence entry, if that entry has any; earlier entries are never
    tried.  An empty string with no fallback is returned as it is.
    """
    with_emails = F.filter(authors, lambda a: a["emails"].isNotNull())
    author_address = F.try_element_at(F.try_element_at(with_emails, F.lit(-1))["emails"], F.lit(-1))
    last_entry = F.try_element_at(correspondence, F.lit(-1))
    entry_emails = last_entry["emails"]
    fallback = F.when(F.size(entry_emails) > 0, F.try_element_at(entry_emails, F.lit(-1)))
    need_fallback = author_address.isNull() | (author_address == F.lit(""))
    return F.when(need_fallback & (F.coalesce(F.size(entry_emails), F.lit(0)) > 0), fallback).otherwise(
        author_address
    )


def contact_name(authors: Column) -> Column:
    """The fore name of :func:`contact_author`, possibly NULL."""
    return contact_author(authors)["fore_name"]


def article_citation(journal: Column, pub_date: Column) -> Column:
    """``"<journal>, <year>"`` with the abbreviation when it is not NULL.

    The abbreviation wins even when empty; a NULL or empty name gives the
    four-digit year alone.
    """
    name = F.when(journal["iso_abbreviation"].isNotNull(), journal["iso_abbreviation"]).otherwise(journal["title"])
    year = F.lpad(utc_year(pub_date).cast("string"), 4, "0")
    return F.when(F.coalesce(name, F.lit("")) == F.lit(""), year).otherwise(F.concat(name, F.lit(", "), year))


def affiliation_emails(author: Column) -> Column:
    """Addresses written in an author's affiliation texts, in order.

    Every blank-free run holding an ``@``, with one closing full stop
    removed; case and repeats are kept.
    """
    runs = F.flatten(
        F.transform(
            F.coalesce(author["affiliations"], F.array().cast("array<string>")),
            lambda text: F.coalesce(F.regexp_extract_all(text, F.lit(_ADDRESS_RUN), 1), F.array().cast("array<string>")),
        )
    )
    return F.transform(runs, lambda run: F.regexp_replace(run, r"\.$", ""))
