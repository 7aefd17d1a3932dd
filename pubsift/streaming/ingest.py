"""Streaming ingest of landed archives and directory listings.

Every query keeps a checkpoint, so a restart neither rereads nor loses a
file, and every micro-batch writes through ``foreachBatch`` with writes that
are idempotent: a replayed batch finds its output already committed and changes
nothing.  No query keeps unbounded state: copies of a record sit in one archive,
so each batch removes its own copies, and statistics are kept as partial sums.

A damaged upload stops nothing.  Its name waits in a table, and it is tried
again with every later batch and at every start, until a good copy has landed.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pubsift.operators import files, scoring, screen
from pubsift.operators.store import VersionedTable
from pubsift.plans import jobs
from pubsift.schemas import LISTING
from pubsift.sources.archives import BATCH_BYTES, landed_archives_stream, read_citation_archives, whole_archives
from pubsift.sources.tables import staged

_ARRIVALS = "id string, source_file string, record_pos bigint"
_DAMAGED = "name string"


def damaged_archives(spark: SparkSession, work_root: str, handled: DataFrame) -> DataFrame:
    """``name`` of each archive that was damaged when last read, unless its ``id`` is ``handled``."""
    found = spark.read.schema(_DAMAGED).parquet(f"{work_root}/damaged").select("name").distinct()
    return found.join(handled.select(F.col("id").alias("name")), "name", "left_anti")


def _follow_archives(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    work_root: str,
    handled: Callable[[], DataFrame],
    handle: Callable[[list[str], str], None],
    available_now: bool,
    bytes_per_batch: int,
) -> StreamingQuery:
    """Hand every data archive of ``landing`` that decompresses to its end, and
    whose ``id`` is not ``handled`` yet, to ``handle``: paths and a label that is
    always the same for the same archives."""

    def take(names: DataFrame) -> None:
        fresh = names.where(files.is_data_file(F.col("name"))).distinct().join(handled().select(F.col("id").alias("name")), "name", "left_anti")
        # One name per new archive: Spark lists the files of a scan on the driver anyway.
        paths = sorted(f"{landing.rstrip('/')}/{r['name']}" for r in fresh.collect())
        if not paths:
            return
        label = hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]
        checked = staged(whole_archives(spark, paths), f"{work_root}/checked-{label}")
        damaged = checked.where(~F.col("whole")).select("name")
        damaged.write.mode("overwrite").parquet(f"{work_root}/damaged/label={label}")
        bad = {r["name"] for r in damaged.collect()}
        whole = [path for path in paths if path.rsplit("/", 1)[-1] not in bad]
        if whole:
            handle(whole, hashlib.sha256("\n".join(whole).encode()).hexdigest()[:16])

    def batch(landed: DataFrame, number: int) -> None:
        # Those that waited come first: what is found damaged now need not be read again at once.
        retry()
        take(landed.select(F.regexp_extract("path", "[^/]*$", 0).alias("name")))

    def retry() -> None:
        take(damaged_archives(spark, work_root, handled()))

    spark.createDataFrame([], _DAMAGED).write.mode("ignore").parquet(f"{work_root}/damaged/label=none")
    retry()
    stream = landed_archives_stream(spark, landing, bytes_per_batch=bytes_per_batch)
    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def start_incremental_ingest(
    spark: SparkSession,
    *,
    landing: str,
    supplements: DataFrame,
    store: VersionedTable,
    ledger: VersionedTable,
    checkpoint: str,
    work_root: str,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    available_now: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
    published: bool = False,
) -> StreamingQuery:
    """Handle every data archive that lands in ``landing`` exactly once.

    ``published`` names the archives' layout, as in ``read_citation_archives``.
    Each micro-batch takes the next archives in landing order, skips those
    the ledger already knows and those that are damaged, sets unreadable records
    aside, runs the shared screening chain and upserts the positives.  For one id
    a later archive wins, also when an earlier one was repaired after it.  The
    ledger records the batch's archives after the store write, so
    :func:`damaged_archives` with the ledger tells which ones still wait.
    """
    threshold = scoring.check_threshold(threshold)
    authors = jobs.authors_needed(scorer, threshold, min_year)
    scorer = scorer or scoring.stub_scorer()

    def handle(paths: list[str], label: str) -> None:
        tag = f"{checkpoint}#{label}"
        records = read_citation_archives(spark, paths, published=published, authors=authors)
        jobs.write_rejects(records, f"{work_root}/rejects", f"batch-{label}")
        enriched = jobs.screen_score_enrich(
            screen.readable(records), supplements, scorer, threshold, min_year, as_of,
            stage_path=f"{work_root}/batch-{label}/positives",
        )
        # Archives may land out of order: a row that the stream wrote is only
        # replaced from the same or a later archive and place.
        place = F.struct("source_file", "record_pos")
        before = spark.read.schema(_ARRIVALS).parquet(f"{work_root}/arrivals").where(~F.col("_metadata.file_path").contains(f"/batch={label}/"))
        latest = before.groupBy("id").agg(F.max(place).alias("latest"))
        now = spark.read.parquet(f"{work_root}/batch-{label}/positives").select("id", "source_file", "record_pos")
        later = now.join(latest, "id", "left").where(F.col("latest").isNull() | (place >= F.col("latest"))).select(*now.columns)
        winners = staged(later, f"{work_root}/arrivals/batch={label}")
        won = enriched.join(winners.select("id"), "id", "left_semi")
        # A stream reports no counts of its writes.
        jobs.stage_and_upsert(spark, won, store, f"{work_root}/batch-{label}", tag, count=False)
        names = spark.createDataFrame([(path.rsplit("/", 1)[-1],) for path in paths], "id string")
        new = names.select("id", F.col("id").alias("filename"), F.create_map().cast("map<string,string>").alias("facts"))
        ledger.commit(files.ledger_update(ledger.read(), new), tag)

    spark.createDataFrame([], _ARRIVALS).write.mode("ignore").parquet(f"{work_root}/arrivals/batch=none")
    return _follow_archives(spark, landing, checkpoint, work_root, ledger.read, handle, available_now, bytes_per_batch)


_PARTIAL_SCHEMA = "tested bigint, hits bigint, hit_probability_sum double, archives array<string>"


def start_stream_hit_stats(
    spark: SparkSession,
    *,
    landing: str,
    stats_root: str,
    checkpoint: str,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    available_now: bool = True,
    bytes_per_batch: int = BATCH_BYTES,
) -> StreamingQuery:
    """Keep hit statistics of the landed archives current.

    Each batch of archives writes one row of partial counts below ``stats_root``;
    a replay overwrites it with the same row.  :func:`current_hit_stats` sums the
    partials.  Damaged archives count once a good copy has landed.
    """
    threshold = scoring.check_threshold(threshold)
    # Another scorer may look at the authors; the stand-in score does not.
    authors = scorer is not None
    scorer = scorer or scoring.stub_scorer()

    def handle(paths: list[str], label: str) -> None:
        records = screen.eligible_records(read_citation_archives(spark, paths, authors=authors), min_year)
        scored = scoring.classify(records, scorer, threshold)
        hit = F.col("classification") == 1
        partial = scored.agg(
            F.count(F.lit(1)).alias("tested"),
            F.count_if(hit).alias("hits"),
            F.coalesce(F.sum(F.when(hit, F.col("probability"))), F.lit(0.0)).alias("hit_probability_sum"),
        )
        names = F.array(*[F.lit(path.rsplit("/", 1)[-1]) for path in paths])
        partial.withColumn("archives", names).coalesce(1).write.mode("overwrite").parquet(f"{stats_root}/batch={label}")

    def counted() -> DataFrame:
        return spark.read.schema(_PARTIAL_SCHEMA).parquet(stats_root).select(F.explode("archives").alias("id"))

    spark.createDataFrame([], _PARTIAL_SCHEMA).write.mode("ignore").parquet(f"{stats_root}/batch=none")
    return _follow_archives(spark, landing, checkpoint, f"{checkpoint}-work", counted, handle, available_now, bytes_per_batch)


def current_hit_stats(spark: SparkSession, stats_root: str) -> DataFrame:
    """Hit statistics over every archive handled so far."""
    partials = spark.read.schema(_PARTIAL_SCHEMA).parquet(stats_root)
    tested, hits = F.sum("tested"), F.sum("hits")
    return partials.agg(
        F.coalesce(tested, F.lit(0)).cast("bigint").alias("tested"),
        F.coalesce(hits, F.lit(0)).cast("bigint").alias("hits"),
        F.try_divide(F.lit(100.0) * hits, tested).alias("hit_rate_pct"),
        F.try_divide(F.sum("hit_probability_sum"), F.when(hits > 0, hits)).alias("mean_hit_probability"),
    )


_DISCOVERED_SCHEMA = "name string, first_listed_at timestamp, facts map<string,string>"


def start_listing_stream(
    spark: SparkSession,
    *,
    listings: str,
    ledger: DataFrame,
    output_root: str,
    checkpoint: str,
    listings_per_batch: int = 8,
    available_now: bool = True,
) -> StreamingQuery:
    """Discover data archives from successive directory listings, each once.

    ``listings`` is a folder where each listing lands as Parquet files of
    ``(listed_at, name, facts)``, taken in landing order, up to
    ``listings_per_batch`` files per micro-batch.  A name that passes the data-file filter and that neither the
    ledger nor an earlier batch knows is written once, with the first
    listing holding it; size and modification time never matter.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_root}/batch={batch_id}"
        # Names found by earlier batches; an interrupted attempt of this
        # batch is left out, and its folder is overwritten.
        found = spark.read.schema(_DISCOVERED_SCHEMA).parquet(output_root)
        seen = found.where(~F.col("_metadata.file_path").contains(f"/batch={batch_id}/")).select(
            "name", F.col("first_listed_at").alias("seen_at"))
        candidates = files.data_file_filter(batch)
        first = candidates.groupBy("name").agg(
            F.min("listed_at").alias("first_listed_at"),
            F.min_by("facts", "listed_at").alias("facts"),
        )
        fresh = first.join(ledger.select(F.col("id").alias("name")), "name", "left_anti")
        # A listing that lands late may hold a name earlier than known so far.
        known = (seen["name"] == fresh["name"]) & (seen["seen_at"] <= fresh["first_listed_at"])
        fresh = fresh.join(seen, known, "left_anti")
        fresh.write.mode("overwrite").parquet(target)

    spark.createDataFrame([], _DISCOVERED_SCHEMA).write.mode("ignore").parquet(f"{output_root}/batch=-1")
    stream = spark.readStream.schema(LISTING).option("maxFilesPerTrigger", str(listings_per_batch)).option(
        "maxFileAge", "36500d").parquet(listings)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def discovered_files(spark: SparkSession, output_root: str) -> DataFrame:
    """Every archive name discovered so far, with its first listing."""
    found = spark.read.schema(_DISCOVERED_SCHEMA).parquet(output_root)
    return found.groupBy("name").agg(
        F.min("first_listed_at").alias("first_listed_at"), F.min_by("facts", "first_listed_at").alias("facts")
    )
