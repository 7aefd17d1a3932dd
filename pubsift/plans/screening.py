"""Reports over landed records: screening, scoring and shaping.

All of them read ``citation_records``.  Readable records are those the
archive reader parsed; a record landed twice counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.contacts import affiliation_emails as _affiliation_emails
from pubsift.functions.dates import pub_date as _pub_date
from pubsift.functions.dates import pub_month as _pub_month
from pubsift.operators import documents, feed, scoring, screen, stats
from pubsift.plans import jobs
from pubsift.plans.settings import JOB_THRESHOLD, MIN_YEAR, REPORT_AS_OF, REPORT_THRESHOLD
from pubsift.schemas import ARRIVAL_COLUMNS, CITATION_COLUMNS, DOCUMENT_COLUMNS
from pubsift.session import new_run_dir
from pubsift.sources.tables import CITATION_RECORDS, read_table, staged


# Feed order, then arrival: revisions of one pmid share an id, and the
# archive and position make the order total.
ARTICLE_PAGE_KEYS = [*feed.FEED_KEYS, ("source_file", False), ("record_pos", False)]


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CITATION_RECORDS)


def _readable(spark: SparkSession, base_dir: str) -> DataFrame:
    return screen.readable(_records(spark, base_dir))


def _scored(spark: SparkSession, base_dir: str, threshold: float) -> DataFrame:
    """Readable records, each position once, scored by the stand-in scorer."""
    records = screen.without_copies(_readable(spark, base_dir))
    return scoring.classify(records, scoring.stub_scorer(), threshold)


def scored_eligible(spark: SparkSession, base_dir: str, threshold: float, *keep) -> DataFrame:
    """Eligible readable records scored by the stand-in scorer, each arrival
    position once: arrival columns, pmid, ``keep``, probability and label.

    The stand-in score is a cheap deterministic expression, so rows are
    scored before copies are removed and only these narrow columns reach
    the shuffle; whole-row copy removal cannot prune columns itself.
    """
    records = screen.eligible(_readable(spark, base_dir), MIN_YEAR)
    scored = scoring.classify(records, scoring.stub_scorer(), threshold)
    return screen.without_copies(
        scored.select(*ARRIVAL_COLUMNS, "pmid", *keep, "probability", "classification")
    )


def recent_relevant_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which recent journal articles are relevant, newest first.

    Readable records are screened (authors, journal article, year 2021 or
    later), scored, kept when relevant at 0.5, shaped into documents and
    served as the first page of the newest-first feed.  Revisions of one
    pmid stay separate rows.
    """
    # Copies are whole-row repeats, so they are removed after the score and
    # date filters, where the fewest rows remain, and before the page is cut.
    eligible = screen.eligible(_readable(spark, base_dir), MIN_YEAR)
    scored = scoring.classify(eligible, scoring.stub_scorer(), REPORT_THRESHOLD)
    docs = feed.pubdate_range(documents.to_document(scoring.positives(scored), REPORT_AS_OF))
    candidates = screen.without_copies(docs)
    # Staged, because the page's keys are ranked before its rows are read.
    candidates = staged(candidates, new_run_dir(spark, "relevant-articles"))
    page = feed.ordered_page(candidates, 0, feed.MAX_PAGE, ARTICLE_PAGE_KEYS)
    return page.select(*DOCUMENT_COLUMNS)


def latest_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pmid's current revision: greatest archive name, then position."""
    return documents.record_columns(documents.latest_revisions(_readable(spark, base_dir)))


def eligible_citations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable records fit for scoring, one per arrival position."""
    return documents.record_columns(screen.eligible_records(_records(spark, base_dir), MIN_YEAR))


def classify(spark: SparkSession, base_dir: str, threshold: float = REPORT_THRESHOLD) -> DataFrame:
    """Every readable record scored and labelled at ``threshold``."""
    scored = _scored(spark, base_dir, threshold)
    return scored.select(*ARRIVAL_COLUMNS, *CITATION_COLUMNS, "probability", "classification")


def positives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable records classified relevant at 0.5."""
    scored = scoring.classify(_readable(spark, base_dir), scoring.stub_scorer(), REPORT_THRESHOLD)
    relevant = scoring.positives(scored).select(*ARRIVAL_COLUMNS, *CITATION_COLUMNS, "probability", "classification")
    return screen.without_copies(relevant)


def to_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every readable record, scored at 0.5, in stored-document shape; further columns are kept."""
    docs = documents.to_document(_scored(spark, base_dir, REPORT_THRESHOLD), REPORT_AS_OF)
    known = {*DOCUMENT_COLUMNS, *ARRIVAL_COLUMNS, "corrupt_record"}
    return docs.select(*DOCUMENT_COLUMNS, *[F.col(f"`{c}`") for c in docs.columns if c not in known])


def last_write_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevant documents (0.5), the last to arrive per id."""
    records = screen.readable(_records(spark, base_dir))
    scored = scoring.classify(records, scoring.stub_scorer(), REPORT_THRESHOLD)
    docs = documents.to_document(scoring.positives(scored), REPORT_AS_OF)
    return documents.document_columns(documents.last_write_wins(docs))


def has_authors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed rows with an author list, repeats as they occur."""
    return screen.has_authors(_records(spark, base_dir))


def pubtype_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed rows that are plain journal articles."""
    return screen.pubtype_filter(_records(spark, base_dir))


def min_year_filter(spark: SparkSession, base_dir: str, min_year: int | None = MIN_YEAR) -> DataFrame:
    """All landed rows published in or after ``min_year`` (every row for None)."""
    return screen.min_year_filter(_records(spark, base_dir), min_year)


def project_field(spark: SparkSession, base_dir: str, field: str = "pmid") -> DataFrame:
    """One field of every landed row, repeats and NULLs kept."""
    return screen.project_field(_records(spark, base_dir), field)


def pub_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Month number parsed from each readable record's month text."""
    raw = F.col("journal.pub_month")
    months = _readable(spark, base_dir).select(*ARRIVAL_COLUMNS, raw.alias("pub_month"), _pub_month(raw).alias("month"))
    return screen.without_copies(months)


def pub_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publication date of each readable record."""
    dates = _readable(spark, base_dir).select(*ARRIVAL_COLUMNS, _pub_date(F.col("journal")).alias("pub_date"))
    return screen.without_copies(dates)


def unparsed_pub_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable records with a year whose date parts give no valid date."""
    records = _readable(spark, base_dir)
    bad = records.where(F.col("journal.pub_year").isNotNull() & _pub_date(F.col("journal")).isNull())
    parts = bad.select(
        *ARRIVAL_COLUMNS,
        "pmid",
        F.col("journal.pub_year").alias("pub_year"),
        F.col("journal.pub_month").alias("pub_month"),
        F.col("journal.pub_day").alias("pub_day"),
    )
    return screen.without_copies(parts)


def affiliation_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addresses written in each author's affiliations, per author."""
    records = screen.without_copies(_readable(spark, base_dir).select(*ARRIVAL_COLUMNS, "author_list"))
    authors = records.select(*ARRIVAL_COLUMNS, F.posexplode("author_list").alias("_i", "_author"))
    found = authors.select(
        *ARRIVAL_COLUMNS,
        (F.col("_i") + 1).cast("int").alias("author_pos"),
        _affiliation_emails(F.col("_author")).alias("emails"),
    )
    return found.where(F.size("emails") > 0)


def reject_counts_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive: records, rejects and readable records."""
    return stats.reject_counts_by_file(_records(spark, base_dir))


def reject_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the records the archive reader could not parse, each position once, to a rejects table; returns it."""
    return spark.read.parquet(jobs.write_rejects(_records(spark, base_dir), new_run_dir(spark, "rejects"), "records"))


def hit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit statistics of scoring the eligible records at 0.99."""
    return stats.hit_stats(scored_eligible(spark, base_dir, JOB_THRESHOLD))


def hit_stats_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit statistics per archive of scoring the eligible records at 0.99."""
    return stats.hit_stats_by_file(scored_eligible(spark, base_dir, JOB_THRESHOLD))


def running_hit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running hit statistics at each hit, in arrival order, threshold 0.99."""
    # Chunk totals and running sums both read the narrow scored rows.
    scored = scored_eligible(spark, base_dir, JOB_THRESHOLD)
    return stats.running_hit_stats(staged(scored, new_run_dir(spark, "scored")))


def fixed_batches(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """Readable records cut into work lists of ``size`` pmids in arrival order."""
    stats.check_batch_size(size)
    records = screen.without_copies(_readable(spark, base_dir).select(*ARRIVAL_COLUMNS, "pmid"))
    return stats.fixed_batches(staged(records, new_run_dir(spark, "arrivals")), size)
