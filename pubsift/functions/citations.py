"""Screening predicates over citation columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The publication type a record must carry: journal article.
JOURNAL_ARTICLE = "D016428"

# Publication types that exclude a record: comment, review, retraction of
# publication, retracted publication, published erratum.
EXCLUDED_PUBLICATION_TYPES = ("D016420", "D016454", "D016440", "D016441", "D016425")

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def whole_integer(text: Column, type_name: str = "bigint") -> Column:
    """The integer value of ``text`` when the whole text is an optionally
    signed integer, else NULL (``2021 Spring`` and ``2021.5`` give NULL)."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def has_authors(author_list: Column | None = None) -> Column:
    """True when the author list is present; an empty list passes."""
    col = F.col("author_list") if author_list is None else author_list
    return col.isNotNull()


def is_plain_journal_article(
    types: Column | None = None,
    required: str = JOURNAL_ARTICLE,
    excluded: tuple[str, ...] = EXCLUDED_PUBLICATION_TYPES,
) -> Column:
    """A journal article of none of the excluded kinds.

    NULL elements are ignored, and a NULL or empty list fails.  Exclusion
    wins over inclusion.
    """
    col = F.col("publication_type_list") if types is None else types
    codes = F.array_compact(col)
    wanted = F.array_contains(codes, F.lit(required))
    unwanted = F.arrays_overlap(codes, F.array(*[F.lit(c) for c in excluded]))
    return F.coalesce(wanted & ~unwanted, F.lit(False))


def published_since(min_year: int | None, year: Column | None = None) -> Column:
    """Year text is a whole integer of at least ``min_year``; all pass for None."""
    if min_year is None:
        return F.lit(True)
    col = F.col("journal.pub_year") if year is None else year
    value = whole_integer(col, "decimal(38,0)")
    return F.coalesce(value >= F.lit(int(min_year)), F.lit(False))


def is_eligible(min_year: int | None = 2021) -> Column:
    """Fit for scoring: with authors, a plain journal article, recent enough."""
    return has_authors() & is_plain_journal_article() & published_since(min_year)
