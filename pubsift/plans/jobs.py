"""The screening jobs: scheduled update, id-list run and download-mode run.

All three share one chain:

    readable records -> eligible (authors, journal article, year) -> one row
    per arrival position -> score -> hit statistics -> positives -> document
    shape -> last write per id -> contact enrichment -> upsert

Unreadable records are set aside in a rejects table.  The enriched
positives are staged once as a table, so scoring runs once however many
times its result is used.  The store is written as a new complete version;
the file ledger is written only after that succeeds, so a failed run never
marks an archive as handled.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pubsift.operators import documents, enrich, feed, files, scoring, screen
from pubsift.operators.store import VersionedTable, upsert, upsert_stats
from pubsift.schemas import ARRIVAL_COLUMNS, CITATION_COLUMNS, DOCUMENT_COLUMNS
from pubsift.functions.citations import is_eligible
from pubsift.functions.dates import utc_literal
from pubsift.session import new_run_dir
from pubsift.sources.archives import read_citation_archives, whole_archives
from pubsift.sources.listing import list_landing_area
from pubsift.sources.tables import staged


@dataclass
class RunResult:
    """What a job run wrote and measured."""

    store: DataFrame
    store_version: int
    hit_stats: dict
    upsert_stats: dict
    handled_files: list[str] = field(default_factory=list)
    missing_ids: DataFrame | None = None
    rejects_path: str | None = None
    damaged_files: list[str] = field(default_factory=list)


def _hit_observation() -> tuple[Observation, list]:
    hit = F.col("classification") == F.lit(1)
    metrics = [
        F.count(F.lit(1)).alias("tested"),
        F.count_if(hit).alias("hits"),
        F.sum(F.when(hit, F.col("probability"))).alias("hit_probability_sum"),
    ]
    return Observation("hit_stats"), metrics


def _hit_report(observation: Observation) -> dict:
    values = observation.get
    tested, hits = int(values.get("tested") or 0), int(values.get("hits") or 0)
    total = values.get("hit_probability_sum")
    return {
        "tested": tested,
        "hits": hits,
        "hit_rate_pct": (100.0 * hits / tested) if tested else None,
        "mean_hit_probability": (total / hits) if hits else None,
    }


def authors_needed(scorer: scoring.Scorer | None, threshold: float, min_year: int | None) -> Column:
    """Whose author entries a run has to parse: those of the records it may store.

    The stand-in score does not look at the entries, so it tells already which
    records are kept; another scorer gets them for every eligible record.
    """
    eligible = is_eligible(min_year)
    return eligible if scorer is not None else eligible & (scoring.stub_probability() >= F.lit(threshold))


def screen_score_enrich(
    readable_records: DataFrame,
    supplements: DataFrame,
    scorer: scoring.Scorer,
    threshold: float,
    min_year: int | None,
    as_of: _dt.datetime,
    observation: tuple[Observation, list] | None = None,
    stage_path: str | None = None,
) -> DataFrame:
    """The shared chain, from readable records to enriched documents, one per id.

    Filters run before copy removal and scoring, so only eligible rows are
    shuffled and scored.  The last write per id is picked after the
    relevance filter: a later negative or excluded revision leaves an
    earlier positive one in place.

    With ``stage_path`` the positives are written there once and read
    back, which runs the scan and the scorer a single time and lets the
    contact records be cut down to the pmids that ask for one before the
    latest contact per pmid is picked, instead of grouping the whole
    contact table.
    """
    eligible = screen.without_copies(screen.eligible(readable_records, min_year))
    scored = scoring.classify(eligible, scorer, threshold)
    if observation is not None:
        scored = scored.observe(observation[0], *observation[1])
    docs = documents.to_document(scoring.positives(scored), as_of)
    latest = documents.last_write_wins(docs.select(*DOCUMENT_COLUMNS, *ARRIVAL_COLUMNS))
    contacts = supplements.select(*ARRIVAL_COLUMNS, *CITATION_COLUMNS)
    if stage_path is not None:
        latest.write.mode("overwrite").parquet(stage_path)
        latest = latest.sparkSession.read.schema(latest.schema).parquet(stage_path)
        asking = latest.where(F.col("pmc").isNotNull()).select("pmid")
        contacts = contacts.join(asking, "pmid", "left_semi")
    return enrich.supplement_join(latest, enrich.supplement_latest(contacts)).select(*DOCUMENT_COLUMNS)


RUN_LOG_SCHEMA = (
    "job string, run_dir string, as_of timestamp, store_version bigint, archives array<string>, "
    "tested bigint, hits bigint, hit_rate_pct double, mean_hit_probability double, "
    "inserted bigint, replaced bigint, unchanged bigint, errors bigint"
)


def append_run_log(
    spark: SparkSession, path: str | None, job: str, run_dir: str, as_of: _dt.datetime, result: RunResult
) -> None:
    """Append one row describing a finished run to the run log at ``path``.

    The row holds the hit statistics of the scoring step and the counts of
    the store write, which a scheduled job would otherwise only print.
    """
    if path is None:
        return
    hits, counts = result.hit_stats, result.upsert_stats
    row = (
        job, run_dir, None, result.store_version,
        list(result.handled_files), hits["tested"], hits["hits"], hits["hit_rate_pct"], hits["mean_hit_probability"],
        counts["inserted"], counts["replaced"], counts["unchanged"], counts["errors"],
    )
    # The run time is set as a UTC literal, so no local zone touches it.
    entry = spark.createDataFrame([row], RUN_LOG_SCHEMA).withColumn("as_of", utc_literal(as_of))
    entry.coalesce(1).write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Every logged run, oldest first."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path).orderBy("as_of", "store_version")


def write_rejects(records: DataFrame, rejects_root: str | None, label: str) -> str | None:
    if rejects_root is None:
        return None
    path = f"{rejects_root}/{label}"
    screen.without_copies(screen.rejected(records)).write.mode("overwrite").parquet(path)
    return path


def stage_and_upsert(
    spark: SparkSession,
    enriched: DataFrame,
    store: VersionedTable,
    run_dir: str,
    tag: str | None = None,
    count: bool = True,
) -> tuple[DataFrame, int, dict]:
    """Stage the new documents as a table, then write the upserted store.

    Staging cuts the lineage: scoring and enrichment run once, and both
    the statistics and the upsert read the staged rows.  The statistics read
    the whole store once more: without ``count`` they are left out, and the
    dictionary is empty.
    """
    staged_path = f"{run_dir}/staged_documents"
    # Overwrite, not ignore: a replayed attempt must not read a folder a
    # failed attempt left half written.
    enriched.write.mode("overwrite").parquet(staged_path)
    new = spark.read.schema(store.schema).parquet(staged_path)
    old = store.read()
    counts = upsert_stats(old, new).collect()[0].asDict() if count else {}
    written = store.commit(upsert(old, new), tag)
    return store.read(), written, counts


def run_update(
    spark: SparkSession,
    *,
    listing: DataFrame,
    records: DataFrame,
    supplements: DataFrame,
    store: VersionedTable,
    ledger: VersionedTable,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    rejects_root: str | None = None,
    run_log: str | None = None,
) -> RunResult:
    """The scheduled update: unseen data archives of the latest listing,
    screened, scored and enriched, upserted into the store.

    ``records`` holds landed records with their archive name
    (``source_file``), readable or not.
    """
    threshold = scoring.check_threshold(threshold)
    run_dir = new_run_dir(spark, "update")
    new = files.new_files(listing, ledger.read())
    landed = records.join(new.select(F.col("id").alias("source_file")), "source_file", "left_semi")
    return _update(
        spark, run_dir, new, landed, supplements, store, ledger, as_of, scorer, threshold, min_year, rejects_root, run_log
    )


def run_landed_update(
    spark: SparkSession,
    *,
    landing: str,
    supplements: DataFrame,
    store: VersionedTable,
    ledger: VersionedTable,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    rejects_root: str | None = None,
    run_log: str | None = None,
) -> RunResult:
    """The scheduled update straight from the folder ``landing``: only data
    archives that the ledger lacks are read.

    An archive that does not decompress to its end is left out, named in
    ``damaged_files`` and not entered in the ledger, so a later run reads it.
    """
    threshold = scoring.check_threshold(threshold)
    run_dir = new_run_dir(spark, "update")
    new = staged(files.new_files(list_landing_area(spark, landing), ledger.read()), f"{run_dir}/new_files")
    # One name per new archive: Spark lists the files of a scan on the driver anyway.
    paths = [f"{landing.rstrip('/')}/{r['id']}" for r in new.select("id").collect()]
    damaged = []
    if paths:
        checked = staged(whole_archives(spark, paths), f"{run_dir}/checked")
        damaged = sorted(r["name"] for r in checked.where(~F.col("whole")).collect())
        new = new.join(checked.where("whole"), new["id"] == checked["name"], "left_semi")
        paths = [path for path in paths if path.rsplit("/", 1)[-1] not in set(damaged)]
    landed = read_citation_archives(spark, paths, published=True, authors=authors_needed(scorer, threshold, min_year))
    result = _update(
        spark, run_dir, new, landed, supplements, store, ledger, as_of, scorer, threshold, min_year, rejects_root, run_log
    )
    result.damaged_files = damaged
    return result


def _update(
    spark: SparkSession,
    run_dir: str,
    new: DataFrame,
    landed: DataFrame,
    supplements: DataFrame,
    store: VersionedTable,
    ledger: VersionedTable,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None,
    threshold: float,
    min_year: int | None,
    rejects_root: str | None,
    run_log: str | None,
) -> RunResult:
    """Take the records ``landed`` by the ``new`` archives through the chain,
    then enter the archives in the ledger."""
    scorer = scorer or scoring.stub_scorer()
    rejects = write_rejects(landed, rejects_root, f"update-{run_dir.rsplit('-', 1)[-1]}")
    observation = _hit_observation()
    enriched = screen_score_enrich(
        screen.readable(landed), supplements, scorer, threshold, min_year, as_of, observation,
        stage_path=f"{run_dir}/positives",
    )
    current, version, counts = stage_and_upsert(spark, enriched, store, run_dir)
    # For the run log: one name per archive handled.
    names = sorted(r["id"] for r in new.select("id").collect())
    ledger.commit(files.ledger_update(ledger.read(), new))
    result = RunResult(current, version, _hit_report(observation[0]), counts, names, None, rejects)
    append_run_log(spark, run_log, "update", run_dir, as_of, result)
    return result


def run_id_list(
    spark: SparkSession,
    *,
    requests: DataFrame,
    records: DataFrame,
    supplements: DataFrame,
    store: VersionedTable,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    id_column: str = "pmid",
    run_log: str | None = None,
) -> RunResult:
    """An ad-hoc run from an id list: the current revision of each listed
    pmid, screened, scored, enriched and upserted.  The ledger is not used.

    Requested ids that no record holds are written to the run's folder and
    returned as ``missing_ids``.  The id list is applied before revisions are picked, so only the listed
    pmids are grouped rather than the whole corpus.
    """
    threshold = scoring.check_threshold(threshold)
    scorer = scorer or scoring.stub_scorer()
    run_dir = new_run_dir(spark, "idlist")
    ids = feed.request_ids(requests, id_column).withColumnRenamed("id", "pmid")
    readable = screen.readable(records)
    wanted = readable.join(ids, "pmid", "left_semi")
    current_revisions = documents.latest_revisions(wanted)
    feed.ids_not_found(ids, readable).write.parquet(f"{run_dir}/missing_ids")
    missing = spark.read.schema("pmid string").parquet(f"{run_dir}/missing_ids")
    observation = _hit_observation()
    enriched = screen_score_enrich(
        current_revisions, supplements, scorer, threshold, min_year, as_of, observation,
        stage_path=f"{run_dir}/positives",
    )
    current, version, counts = stage_and_upsert(spark, enriched, store, run_dir)
    result = RunResult(current, version, _hit_report(observation[0]), counts, [], missing, None)
    append_run_log(spark, run_log, "id_list", run_dir, as_of, result)
    return result


def run_download(
    spark: SparkSession,
    *,
    names: DataFrame,
    records: DataFrame,
    supplements: DataFrame,
    store: VersionedTable,
    as_of: _dt.datetime,
    scorer: scoring.Scorer | None = None,
    threshold: float = 0.99,
    min_year: int | None = 2021,
    rejects_root: str | None = None,
    run_log: str | None = None,
) -> RunResult:
    """An id-list run in download mode: ``names.name`` lists archives, and
    all their records go through the chain.  The ledger is not consulted,
    so handled archives are processed again."""
    threshold = scoring.check_threshold(threshold)
    scorer = scorer or scoring.stub_scorer()
    run_dir = new_run_dir(spark, "download")
    listed = names.select(F.col("name").alias("source_file")).distinct()
    landed = records.join(listed, "source_file", "left_semi")
    rejects = write_rejects(landed, rejects_root, f"download-{run_dir.rsplit('-', 1)[-1]}")
    observation = _hit_observation()
    enriched = screen_score_enrich(
        screen.readable(landed), supplements, scorer, threshold, min_year, as_of, observation,
        stage_path=f"{run_dir}/positives",
    )
    current, version, counts = stage_and_upsert(spark, enriched, store, run_dir)
    result = RunResult(current, version, _hit_report(observation[0]), counts, [], None, rejects)
    append_run_log(spark, run_log, "download", run_dir, as_of, result)
    return result


def run_contact_backfill(
    spark: SparkSession, *, supplements: DataFrame, store: VersionedTable, as_of: _dt.datetime
) -> tuple[DataFrame, dict]:
    """Give stored articles that no mail merge can reach the contact details
    that arrived since.

    Returns the store after the run and the write counts.  Changed rows get
    ``as_of`` as their last update, so the feed serves them again; all others
    stay as they are, and a second run changes nothing.
    """
    reached = enrich.newly_reachable(store.read(), supplements, as_of)
    current, _, counts = stage_and_upsert(spark, reached, store, new_run_dir(spark, "backfill"))
    return current, counts
