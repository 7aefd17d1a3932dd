"""Column builders: pure expressions, evaluated inside whole-stage codegen."""

from pubsift.functions.citations import (
    EXCLUDED_PUBLICATION_TYPES,
    JOURNAL_ARTICLE,
    has_authors,
    is_eligible,
    is_plain_journal_article,
    published_since,
    whole_integer,
)
from pubsift.functions.contacts import (
    affiliation_emails,
    article_citation,
    author_emails_in_order,
    contact_address,
    contact_author,
    contact_name,
    merge_author_emails,
)
from pubsift.functions.dates import day_bound, pub_date, pub_month

__all__ = [
    "EXCLUDED_PUBLICATION_TYPES",
    "JOURNAL_ARTICLE",
    "affiliation_emails",
    "article_citation",
    "author_emails_in_order",
    "contact_address",
    "contact_author",
    "contact_name",
    "day_bound",
    "has_authors",
    "is_eligible",
    "is_plain_journal_article",
    "merge_author_emails",
    "pub_date",
    "pub_month",
    "published_since",
    "whole_integer",
]
