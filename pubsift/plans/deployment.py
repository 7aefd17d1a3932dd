"""The jobs run against a folder of the deployment's tables.

Each run writes into a fresh folder below ``spark.checkpoint.dir``: the
store and ledger start from the tables in ``base_dir`` (read, never
written) and gain new versions there.  The functions return the store after
the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubsift.operators import files, scoring, screen
from pubsift.operators.store import VersionedTable, differing_rows
from pubsift.operators.store import upsert as _upsert
from pubsift.operators.store import upsert_stats as _upsert_stats
from pubsift.operators import documents
from pubsift.plans import jobs
from pubsift.plans.settings import JOB_THRESHOLD, MIN_YEAR, REPORT_AS_OF, REPORT_THRESHOLD, WEEKLY_AS_OF
from pubsift.schemas import DOCUMENT, DOCUMENT_COLUMNS, LEDGER
from pubsift.session import new_run_dir
from pubsift.sources.tables import (
    ARTICLE_STORE,
    CITATION_RECORDS,
    FILE_LEDGER,
    FILE_LISTING,
    ID_REQUESTS,
    PMC_SUPPLEMENTS,
    read_table,
    table_path,
)


def store_table(spark: SparkSession, run_root: str, base_dir: str) -> VersionedTable:
    """The article store of a run.  Rows of one run share ``last_updated``
    and land in their own files; sorting each file by ``pub_date`` lets the
    feed's publication-date ranges skip row groups too."""
    return VersionedTable(
        spark, f"{run_root}/article_store", DOCUMENT, seed=table_path(base_dir, ARTICLE_STORE), sort_within=("pub_date",)
    )


def ledger_table(spark: SparkSession, run_root: str, base_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{run_root}/file_ledger", LEDGER, seed=table_path(base_dir, FILE_LEDGER))


def update_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled update over the latest listing; returns the store after the run."""
    root = new_run_dir(spark, "update-job")
    result = jobs.run_update(
        spark,
        listing=read_table(spark, base_dir, FILE_LISTING),
        records=read_table(spark, base_dir, CITATION_RECORDS),
        supplements=read_table(spark, base_dir, PMC_SUPPLEMENTS),
        store=store_table(spark, root, base_dir),
        ledger=ledger_table(spark, root, base_dir),
        as_of=REPORT_AS_OF,
        threshold=JOB_THRESHOLD,
        min_year=MIN_YEAR,
        rejects_root=f"{root}/rejects",
        run_log=f"{root}/run_log",
    )
    return result.store


def _id_list_run(spark: SparkSession, base_dir: str, store: VersionedTable) -> jobs.RunResult:
    return jobs.run_id_list(
        spark,
        requests=read_table(spark, base_dir, ID_REQUESTS),
        records=read_table(spark, base_dir, CITATION_RECORDS),
        supplements=read_table(spark, base_dir, PMC_SUPPLEMENTS),
        store=store,
        as_of=REPORT_AS_OF,
        threshold=JOB_THRESHOLD,
        min_year=MIN_YEAR,
        run_log=f"{store.root}-runs",
    )


def id_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id-list run over the id-request table; returns the store after the run."""
    root = new_run_dir(spark, "id-list-job")
    return _id_list_run(spark, base_dir, store_table(spark, root, base_dir)).store


def id_list_download_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Download-mode run over the data archives named by the latest listing."""
    root = new_run_dir(spark, "download-job")
    listing = read_table(spark, base_dir, FILE_LISTING)
    names = files.data_file_filter(files.latest_listing(listing)).select("name")
    result = jobs.run_download(
        spark,
        names=names,
        records=read_table(spark, base_dir, CITATION_RECORDS),
        supplements=read_table(spark, base_dir, PMC_SUPPLEMENTS),
        store=store_table(spark, root, base_dir),
        as_of=REPORT_AS_OF,
        threshold=JOB_THRESHOLD,
        min_year=MIN_YEAR,
        rejects_root=f"{root}/rejects",
        run_log=f"{root}/run_log",
    )
    return result.store


def contact_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add late contact details to stored articles without a recipient address; returns the store."""
    store = store_table(spark, new_run_dir(spark, "contact-backfill"), base_dir)
    supplements = read_table(spark, base_dir, PMC_SUPPLEMENTS)
    return jobs.run_contact_backfill(spark, supplements=supplements, store=store, as_of=WEEKLY_AS_OF)[0]


def _relevant_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    records = screen.readable(read_table(spark, base_dir, CITATION_RECORDS))
    scored = scoring.classify(records, scoring.stub_scorer(), REPORT_THRESHOLD)
    docs = documents.to_document(scoring.positives(scored), REPORT_AS_OF)
    return documents.last_write_wins(docs).select(*DOCUMENT_COLUMNS)


def upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relevant documents (0.5), last write per id, upserted as a new store version."""
    root = new_run_dir(spark, "upsert")
    store = store_table(spark, root, base_dir)
    store.commit(_upsert(store.read(), _relevant_documents(spark, base_dir)))
    return store.read()


def upsert_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write counts if every landed archive were new to the scheduled update."""
    records = screen.readable(read_table(spark, base_dir, CITATION_RECORDS))
    new = jobs.screen_score_enrich(
        records,
        read_table(spark, base_dir, PMC_SUPPLEMENTS),
        scoring.stub_scorer(),
        JOB_THRESHOLD,
        MIN_YEAR,
        REPORT_AS_OF,
    )
    return _upsert_stats(read_table(spark, base_dir, ARTICLE_STORE), new)


def replay_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the id-list job twice with the same inputs and run time.

    The second write must change nothing: its statistics, and whether the
    two stores hold the same rows.
    """
    root = new_run_dir(spark, "replay-check")
    store = store_table(spark, root, base_dir)
    first = _id_list_run(spark, base_dir, store)
    first_store = first.store
    second = _id_list_run(spark, base_dir, store)
    differ = differing_rows(first_store, second.store).limit(1).count()
    row = {**second.upsert_stats, "stores_equal": differ == 0}
    schema = (
        "inserted bigint, replaced bigint, unchanged bigint, deleted bigint, skipped bigint, errors bigint, "
        "stores_equal boolean"
    )
    columns = ["inserted", "replaced", "unchanged", "deleted", "skipped", "errors", "stores_equal"]
    return spark.createDataFrame([tuple(row[c] for c in columns)], schema)
