"""Shaping scored records into stored documents, and picking revisions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsift.functions.dates import pub_date, utc_literal
from pubsift.schemas import ARRIVAL_COLUMNS, CITATION_COLUMNS, DOCUMENT_COLUMNS


def to_document(scored: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Stored-document shape: ``id`` from ``pmid``, ``pub_date`` from the
    journal's date parts and ``last_updated`` = the run's ``as_of``.

    The document columns come first, in store order; any other columns
    (arrival position, unknown fields) are carried along after them.
    """
    shaped = scored.withColumns(
        {
            "id": F.col("pmid"),
            "pub_date": pub_date(F.col("journal")),
            "last_updated": utc_literal(as_of),
        }
    )
    extra = [c for c in shaped.columns if c not in DOCUMENT_COLUMNS]
    return shaped.select(*DOCUMENT_COLUMNS, *extra)


def latest_by(df: DataFrame, key: str, order: list[str] | None = None) -> DataFrame:
    """Per ``key``, the row that is greatest in ``order`` (arrival order by default).

    ``max_by`` aggregates partially before the shuffle, so a key that holds
    a large share of the rows is reduced on the map side instead of landing
    whole on one reducer.
    """
    order = order or ARRIVAL_COLUMNS
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    picked = df.groupBy(key).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_row.{c}").alias(c) for c in df.columns])


def latest_revisions(records: DataFrame) -> DataFrame:
    """Each pmid's current revision: the last to arrive."""
    return latest_by(records, "pmid")


def last_write_wins(documents: DataFrame) -> DataFrame:
    """Of several document rows with one id, the one that arrived last."""
    return latest_by(documents, "id")


def document_columns(df: DataFrame) -> DataFrame:
    """Just the store's columns, in store order."""
    return df.select(*DOCUMENT_COLUMNS)


def record_columns(df: DataFrame) -> DataFrame:
    """Arrival position and citation columns, in that order."""
    return df.select(*ARRIVAL_COLUMNS, *CITATION_COLUMNS)
