"""Record selection: readable rows, copies removed, eligibility filters.

Filters here are plain ``Column`` predicates, so Catalyst pushes what it can
into the Parquet scan and evaluates the rest inside whole-stage codegen.
Copy removal is a shuffle, so callers apply it after the filters, where the
fewest rows remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.functions.citations import has_authors as _has_authors
from pubsift.functions.citations import is_eligible, is_plain_journal_article, published_since
from pubsift.schemas import ARRIVAL_COLUMNS


def readable(records: DataFrame) -> DataFrame:
    """Records the archive reader could parse (``corrupt_record`` is NULL)."""
    return records.where(F.col("corrupt_record").isNull()).drop("corrupt_record")


def rejected(records: DataFrame) -> DataFrame:
    """Records the archive reader could not parse, with their raw text."""
    return records.where(F.col("corrupt_record").isNotNull()).select(*ARRIVAL_COLUMNS, "corrupt_record")


def without_copies(records: DataFrame) -> DataFrame:
    """One row per arrival position: a record landed twice counts once.

    Rows equal in ``source_file`` and ``record_pos`` are whole copies, so
    removing exact repeats is enough.  Grouping by the whole row needs no
    aggregate buffer, so Spark runs it as a hash aggregate that folds copies
    together inside each partition before the shuffle, instead of sorting
    wide rows by key.  Apply it after filters and projections that keep
    the arrival columns, so that the fewest and narrowest rows move;
    columns added before it must be deterministic functions of the row.
    Map columns cannot be grouped, so rows holding one fall back to a
    pick by arrival key.
    """
    if any(isinstance(f.dataType, T.MapType) for f in records.schema.fields):
        return records.dropDuplicates(ARRIVAL_COLUMNS)
    return records.distinct()


def predicate_filter(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows for which ``predicate`` is true; false and NULL are dropped."""
    return df.where(predicate)


def project_field(df: DataFrame, field: str) -> DataFrame:
    """One column per row, repeats and NULLs kept."""
    return df.select(F.col(field))


def has_authors(records: DataFrame) -> DataFrame:
    """Records with an author list; an empty list passes."""
    return records.where(_has_authors())


def pubtype_filter(records: DataFrame) -> DataFrame:
    """Journal articles that are not comments, reviews, retractions,
    retracted publications or errata."""
    return records.where(is_plain_journal_article())


def min_year_filter(records: DataFrame, min_year: int | None) -> DataFrame:
    """Records whose year is a whole integer of at least ``min_year``."""
    return records.where(published_since(min_year))


def eligible(records: DataFrame, min_year: int | None = 2021) -> DataFrame:
    """Records fit for scoring: authors present, a plain journal article,
    published in or after ``min_year``."""
    return records.where(is_eligible(min_year))


def eligible_records(records: DataFrame, min_year: int | None = 2021) -> DataFrame:
    """Readable, eligible records, each arrival position once."""
    return without_copies(eligible(readable(records), min_year))
