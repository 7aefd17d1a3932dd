"""Serving the article store: date ranges, newest-first pages, mail merge.

Range predicates are half-open and compare against folded timestamp
literals, so they reach the Parquet scan as pushed filters.  A page is found by
ranking the narrow sort keys over all tasks, never by sending every task's best
rows to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.functions.contacts import article_citation, contact_address, contact_name
from pubsift.functions.dates import day_bound, utc_literal, week_start
from pubsift.operators.ordering import position_in_order

EARLIEST_DAY = "1400-01-01"
LATEST_DAY = "9999-12-31"
MAX_PAGE = 100_000

# The feed order as (column, descending) pairs: newest publication first with
# NULL last, then id ascending.
FEED_KEYS = [("pub_date", True), ("id", False)]


def feed_order() -> list[Column]:
    """Publication date, newest first, NULL last; ties by id as a binary string."""
    return [_sort_column(name, descending) for name, descending in FEED_KEYS]


def check_page(skip: int, limit: int) -> tuple[int, int]:
    for name, value in (("skip", skip), ("limit", limit)):
        if not isinstance(value, int) or isinstance(value, bool) or not (0 <= value <= MAX_PAGE):
            raise ValueError(f"{name} must be an integer from 0 to {MAX_PAGE}: {value!r}")
    return skip, limit


def _in_range(column: str, start: str, end: str) -> Column:
    lo, hi = day_bound(start), day_bound(end)
    col = F.col(column)
    return (col >= utc_literal(lo)) & (col < utc_literal(hi))


def updated_range(store: DataFrame, start: str = EARLIEST_DAY, end: str = LATEST_DAY) -> DataFrame:
    """Rows with ``start <= last_updated < end``; bounds are UTC midnights."""
    return store.where(_in_range("last_updated", start, end))


def pubdate_range(store: DataFrame, pubstart: str = EARLIEST_DAY, pubend: str = LATEST_DAY) -> DataFrame:
    """Rows with ``pubstart <= pub_date < pubend``; a NULL date never passes."""
    return store.where(_in_range("pub_date", pubstart, pubend))


def newest_first(store: DataFrame) -> DataFrame:
    """Every row's id, publication date and 1-based position in feed order."""
    return position_in_order(store.select("id", "pub_date"), feed_order(), "rank")


def paginate(store: DataFrame, skip: int = 0, limit: int = MAX_PAGE) -> DataFrame:
    """Positions ``skip+1`` to ``skip+limit`` of the feed order: id, pub_date, rank.

    A range of the distributed ranking of :func:`newest_first`.
    """
    skip, limit = check_page(skip, limit)
    return newest_first(store).where((F.col("rank") > F.lit(skip)) & (F.col("rank") <= F.lit(skip + limit)))


def feed(
    store: DataFrame,
    start: str = EARLIEST_DAY,
    end: str = LATEST_DAY,
    pubstart: str = EARLIEST_DAY,
    pubend: str = LATEST_DAY,
    limit: int = MAX_PAGE,
    skip: int = 0,
) -> DataFrame:
    """One page of stored rows, updated in ``[start, end)`` and published in
    ``[pubstart, pubend)``, newest publication first.

    Every argument is checked before any data is read.
    """
    updated, published = _in_range("last_updated", start, end), _in_range("pub_date", pubstart, pubend)
    skip, limit = check_page(skip, limit)
    return ordered_page(store.where(updated & published), skip, limit)


def _sort_column(name: str, descending: bool) -> Column:
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()


def _step(name: str, descending: bool, bound: Column | None, after: bool) -> Column:
    """The row comes strictly after (or before) ``bound`` on this key alone."""
    col = F.col(name)
    # NULL sorts last when descending and first when ascending.
    null_last = descending
    if bound is None:
        return F.lit(False) if after == null_last else col.isNotNull()
    beyond = (col < bound) if descending == after else (col > bound)
    return (col.isNull() | beyond) if after == null_last else (col.isNotNull() & beyond)


def _same(name: str, bound: Column | None) -> Column:
    return F.col(name).isNull() if bound is None else F.col(name) == bound


def _within(keys: list[tuple[str, bool]], bounds: list[Column | None], after: bool) -> Column:
    """Lexicographically at or after (or at or before) ``bounds`` in key order."""
    condition = F.lit(True)
    for (name, descending), bound in reversed(list(zip(keys, bounds))):
        condition = _step(name, descending, bound, after) | (_same(name, bound) & condition)
    return condition


def ordered_page(
    rows: DataFrame,
    skip: int,
    limit: int,
    keys: list[tuple[str, bool]] | None = None,
) -> DataFrame:
    """Rows ``skip+1`` to ``skip+limit`` of ``rows`` in the order of ``keys``
    (feed order by default), which must be total: no two rows equal on all keys.

    Only the key columns are ranked, by a range-partitioned sort spread over
    all tasks; the first and last key of the page (one row) come to the
    driver, and the page is the rows between them, a filter that reaches the
    scan as a range on the leading key.  The rows are read twice, so pass a
    scan or a staged table.
    """
    skip, limit = check_page(skip, limit)
    keys = keys or FEED_KEYS
    order = [_sort_column(name, descending) for name, descending in keys]
    wanted = skip + limit
    if limit == 0:
        return rows.limit(0)
    names = [name for name, _ in keys]
    timestamps = {f.name for f in rows.schema.fields if isinstance(f.dataType, T.TimestampType)}
    # Timestamps travel as epoch microseconds, so no local zone touches them.
    plain = [F.unix_micros(F.col(n)).alias(n) if n in timestamps else F.col(n) for n in names]
    ranked = position_in_order(rows.select(*names), order, "_rank").select(*plain, "_rank")
    in_page = ranked.where((F.col("_rank") > F.lit(skip)) & (F.col("_rank") <= F.lit(wanted)))
    key = F.struct(*names)
    ends = in_page.agg(F.min_by(key, "_rank").alias("first"), F.max_by(key, "_rank").alias("last")).first()
    if ends is None or ends["first"] is None:
        return rows.limit(0)

    def literal(name: str, value) -> Column | None:
        # Folds to a constant, so the comparison is pushed to the scan.
        if value is None:
            return None
        return F.timestamp_micros(F.lit(value)) if name in timestamps else F.lit(value)

    first = [literal(n, ends["first"][n]) for n in names]
    last = [literal(n, ends["last"][n]) for n in names]
    page = rows.where(_within(keys, first, after=True) & _within(keys, last, after=False))
    return page.orderBy(*order)


def with_contact(store: DataFrame) -> DataFrame:
    """Add the mail-merge contact: ``authorName`` and ``emailRecipientAddress``."""
    return store.withColumns(
        {
            "authorName": contact_name(F.col("author_list")),
            "emailRecipientAddress": contact_address(F.col("author_list"), F.col("correspondence")),
        }
    )


def contact_pick(store: DataFrame) -> DataFrame:
    """Per stored article: id, the chosen author's fore name and address."""
    return with_contact(store).select("id", "authorName", "emailRecipientAddress")


def citation_label(store: DataFrame) -> DataFrame:
    """Per dated stored article: ``"<journal>, <year>"``."""
    dated = store.where(F.col("pub_date").isNotNull())
    return dated.select("id", article_citation(F.col("journal"), F.col("pub_date")).alias("articleCitation"))


def _merge_columns() -> list[Column]:
    return [
        F.col("pmid"),
        F.col("doi"),
        article_citation(F.col("journal"), F.col("pub_date")).alias("articleCitation"),
        F.col("pub_date").alias("pubDate"),
        F.col("last_updated").alias("lastUpdated"),
        F.col("authorName"),
        F.col("emailRecipientAddress"),
    ]


def _first_per_address(addressed: DataFrame, *before: Column) -> DataFrame:
    """Per address, the row with the smallest ``before``, ties in feed order.

    ``min_by`` on ``(before, -pub_date, id)`` is a partial aggregate, so one
    address shared by many articles is reduced before the shuffle.
    """
    key = F.struct(*before, F.lit(0) - F.unix_micros(F.col("pub_date")), F.col("id"))
    others = [c for c in addressed.columns if c != "emailRecipientAddress"]
    best = addressed.groupBy("emailRecipientAddress").agg(F.min_by(F.struct(*others), key).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in others], "emailRecipientAddress")


def first_per_recipient(store: DataFrame) -> DataFrame:
    """For each recipient address, the id of its first article in feed order."""
    dated = store.where(F.col("pub_date").isNotNull())
    addressed = with_contact(dated).where(F.col("emailRecipientAddress").isNotNull())
    best = _first_per_address(addressed.select("id", "pub_date", "emailRecipientAddress"))
    return best.select("emailRecipientAddress", "id")


def _merge_candidates(store: DataFrame) -> DataFrame:
    """Dated articles with a recipient address, cut to what a merge row needs."""
    dated = store.where(F.col("pub_date").isNotNull())
    cols = ["id", "pmid", "doi", "journal", "pub_date", "last_updated", "authorName", "emailRecipientAddress"]
    return with_contact(dated).where(F.col("emailRecipientAddress").isNotNull()).select(*cols)


def mail_merge(store: DataFrame) -> DataFrame:
    """Mail-merge rows over the whole store: one per recipient address, its
    newest article, in feed order."""
    return _first_per_address(_merge_candidates(store)).orderBy(*feed_order()).select(*_merge_columns())


def outreach_rounds(store: DataFrame) -> DataFrame:
    """The weekly mail merges of the store, in which each address is written to once.

    An article belongs to the week of its ``last_updated``.  An address is
    mailed in its earliest week, about the article of that week that comes
    first in feed order.  Articles updated in later weeks therefore never
    change a round that was already sent.
    """
    weekly = _merge_candidates(store).withColumn("round_start", week_start(F.col("last_updated")))
    return _first_per_address(weekly, F.col("round_start")).select("round_start", *_merge_columns())


def merge_page(page: DataFrame) -> DataFrame:
    """Reshape a feed page into mail-merge rows.

    Rows without an address are dropped (an empty string is kept), as is
    any row whose address an earlier row of the page already used.  The
    page is bounded by its limit, so the per-address window stays small.
    """
    addressed = with_contact(page).where(F.col("emailRecipientAddress").isNotNull())
    first = Window.partitionBy("emailRecipientAddress").orderBy(*feed_order())
    kept = addressed.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return kept.orderBy(*feed_order()).select(*_merge_columns())


def mail_merge_feed(store: DataFrame, **feed_args) -> DataFrame:
    """The feed in merge form: the page is cut first, then reshaped."""
    return merge_page(feed(store, **feed_args))


def check_count(n: int) -> int:
    if not isinstance(n, int) or isinstance(n, bool) or n < 0:
        raise ValueError(f"n must be a non-negative integer: {n!r}")
    return n


def first_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in the given order (all if fewer)."""
    n = check_count(n)
    return df.orderBy(*order).limit(n)


def request_ids(requests: DataFrame, column: str = "pmid") -> DataFrame:
    """Distinct requested ids: blanks around a value removed, NULL and empty dropped."""
    ids = F.regexp_replace(F.col(column), r"^\s+|\s+$", "")
    return requests.select(ids.alias("id")).where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()


def ids_not_found(ids: DataFrame, records: DataFrame, key: str = "pmid") -> DataFrame:
    """Distinct requested ``ids`` that no row of ``records`` holds.

    The records are first cut down to the requested keys with a semi join,
    in which the id list is the side that adaptive execution can broadcast,
    so the large table is streamed rather than shuffled; the anti join then
    runs between two small tables.
    """
    found = records.select(key).join(ids.select(key), key, "left_semi").distinct()
    return ids.join(found, key, "left_anti")


def key_lookup(store: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored rows whose id is one of ``ids.id``, each once."""
    return store.join(ids.select("id"), "id", "left_semi")
