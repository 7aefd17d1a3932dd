"""Reports that watch the scoring run and the article store.

They answer questions a curator asks between runs: which journals the hits
come from, which stored articles a later revision has put in doubt, and
which recipient addresses a mail merge would load most, what each threshold
would select, and which addresses are one person's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.functions.citations import is_eligible, is_plain_journal_article, published_since
from pubsift.operators import documents, identities, people, scoring, screen, stats
from pubsift.operators.feed import with_contact
from pubsift.plans import screening
from pubsift.plans.settings import JOB_THRESHOLD, MIN_YEAR
from pubsift.session import new_run_dir
from pubsift.sources.tables import ARTICLE_STORE, CITATION_RECORDS, PMC_SUPPLEMENTS, RELEVANCE_LABELS, read_table

# The publication type of a retracted publication.
RETRACTED_PUBLICATION = "D016441"


def journal_hit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hit statistics of scoring the eligible records at 0.99, per journal.

    The journal is its title; a NULL or empty title is one group, NULL.
    """
    journal = F.nullif(F.col("journal.title"), F.lit("")).alias("journal")
    scored = screening.scored_eligible(spark, base_dir, JOB_THRESHOLD, journal)
    return stats.hit_stats_by(scored, F.col("journal"))


def stale_store_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored articles whose current revision no longer passes screening.

    Runs only ever upsert positives, so a stored row stays when a later
    revision is retracted or otherwise excluded.  Each such article is
    listed with its current revision's archive and position and the first
    reason that applies: ``retracted`` (the retracted-publication type),
    ``no_authors``, ``excluded_type`` (not a plain journal article) or
    ``before_min_year``.  Only stored pmids are grouped for the revision
    pick, not the whole corpus.
    """
    store_ids = read_table(spark, base_dir, ARTICLE_STORE).select(F.col("id").alias("pmid"))
    readable = screen.readable(read_table(spark, base_dir, CITATION_RECORDS))
    # Only what the reasons need travels through the revision pick.
    wanted = readable.select(
        "source_file",
        "record_pos",
        "pmid",
        F.col("author_list").isNotNull().alias("_has_authors"),
        F.col("journal.pub_year").alias("_pub_year"),
        "publication_type_list",
    )
    current = documents.latest_revisions(wanted.join(store_ids, "pmid", "left_semi"))
    types = F.array_compact(F.col("publication_type_list"))
    reason = (
        F.when(F.coalesce(F.array_contains(types, F.lit(RETRACTED_PUBLICATION)), F.lit(False)), F.lit("retracted"))
        .when(~F.col("_has_authors"), F.lit("no_authors"))
        .when(~is_plain_journal_article(), F.lit("excluded_type"))
        .when(~published_since(MIN_YEAR, F.col("_pub_year")), F.lit("before_min_year"))
    )
    flagged = current.select(F.col("pmid").alias("id"), "source_file", "record_pos", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def recipient_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recipient address of the stored articles: how many articles
    would mail it and the newest publication date among them.

    The address is the mail merge's contact choice; articles without one
    are left out, and an empty address counts as an address.  A shared desk
    address that recurs in many rows is counted on the map side first.
    """
    store = read_table(spark, base_dir, ARTICLE_STORE)
    addressed = with_contact(store.select("id", "author_list", "correspondence", "pub_date"))
    addressed = addressed.where(F.col("emailRecipientAddress").isNotNull())
    return addressed.groupBy("emailRecipientAddress").agg(
        F.count(F.lit(1)).alias("articles"), F.max("pub_date").alias("newest_pub_date")
    )


def threshold_choice(spark: SparkSession, base_dir: str, scorer: scoring.Scorer | None = None) -> DataFrame:
    """What each possible threshold would select among the eligible current
    records, with precision and recall against the curators' labels.

    Only eligible records are scored, and before the revision pick, so that
    numbers are shuffled and no abstracts; an ineligible current revision
    still hides its eligible predecessors.
    """
    readable = screen.readable(read_table(spark, base_dir, CITATION_RECORDS)).where(F.col("pmid").isNotNull())
    fit = F.coalesce(is_eligible(MIN_YEAR), F.lit(False))
    narrow = ["source_file", "record_pos", "pmid", "probability"]
    scored = (scorer or scoring.stub_scorer()).score(readable.where(fit)).select(*narrow, F.lit(True).alias("_eligible"))
    others = readable.where(~fit).withColumn("probability", F.lit(None).cast("double"))
    current = documents.latest_revisions(scored.union(others.select(*narrow, F.lit(False))))
    return scoring.threshold_choice(current.where("_eligible"), read_table(spark, base_dir, RELEVANCE_LABELS))


def same_person_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author address in the corpus, the contact records and the store, with the person it belongs to."""
    tables = [read_table(spark, base_dir, t).select("author_list") for t in (CITATION_RECORDS, PMC_SUPPLEMENTS, ARTICLE_STORE)]
    return people.same_person_addresses(tables[0].union(tables[1]).union(tables[2]), new_run_dir(spark, "people"))


def author_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every author entry of the corpus, the contact records and the store, with
    a person id that spelling variants share and namesakes do not."""
    tables = [read_table(spark, base_dir, t).select("pmid", "author_list") for t in (CITATION_RECORDS, PMC_SUPPLEMENTS, ARTICLE_STORE)]
    return identities.author_identities(tables[0].union(tables[1]).union(tables[2]), new_run_dir(spark, "identities"))
