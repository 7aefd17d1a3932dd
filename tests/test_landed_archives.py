"""Archives in their usual layout, with invented people, and damaged ones."""

import datetime as dt
import gzip
from pyspark.sql import types as T

from pubsift.functions.citations import has_authors
from pubsift.operators.store import VersionedTable
from pubsift.plans import jobs
from pubsift.plans.jobs import run_landed_update
from pubsift.schemas import ARRIVAL_FIELDS, CITATION_FIELDS, DOCUMENT, LEDGER
from pubsift.sources import delimited
from pubsift.streaming import ingest
from pubsift.streaming.ingest import damaged_archives, start_incremental_ingest


def article(pmid, body=""):
    return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>T{pmid}</ArticleTitle>{body}</Article></MedlineCitation></PubmedArticle>"


def land(folder, name, root, records):
    with gzip.open(f"{folder}/{name}", "wt") as f:
        f.write(f"<{root}>\n" + "\n".join(records) + f"\n</{root}>")


def test_exports_of_several_files_keep_their_order(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(500).selectExpr("cast(id * 7919 % 500 as string) id", "repeat('x', int(id % 90)) t").orderBy("id")
        want = [r.id for r in rows.collect()]
        delimited.write_csv(rows, f"{tmp_path}/csv")
        delimited.write_json_lines(rows, f"{tmp_path}/json")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "csv").glob("part-*"))) > 1
    assert [r.id for r in delimited.read_headered_csv(spark, f"{tmp_path}/csv", ordered=True).collect()] == want
    assert [r.id for r in delimited.read_json_lines(spark, f"{tmp_path}/json").collect()] == want


ELIGIBLE = (
    "<Journal><JournalIssue><PubDate><Year>2024</Year></PubDate></JournalIssue><Title>{}</Title></Journal><AuthorList/>"
    '<PublicationTypeList><PublicationType UI="D016428">x</PublicationType></PublicationTypeList>'
)


def test_a_broken_upload_waits_for_a_later_run(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for pmid in (1, 2, 3):
        land(landing, f"pubmed27n000{pmid}.xml.gz", "PubmedArticleSet", [article(pmid, ELIGIBLE.format("J"))])
    # Cut short and emptied for this test.
    complete = (landing / "pubmed27n0002.xml.gz").read_bytes()
    (landing / "pubmed27n0002.xml.gz").write_bytes(complete[:-12])
    (landing / "pubmed27n0003.xml.gz").write_bytes(b"")
    (landing / "pubmed27n0001.xml.gz.md5").write_text("0")
    store = VersionedTable(spark, f"{tmp_path}/store", DOCUMENT)
    ledger = VersionedTable(spark, f"{tmp_path}/ledger", LEDGER)
    nobody = spark.createDataFrame([], T.StructType(ARRIVAL_FIELDS + CITATION_FIELDS))

    def update():
        return run_landed_update(
            spark, landing=str(landing), supplements=nobody, store=store, ledger=ledger, as_of=dt.datetime(2026, 1, 1), threshold=0.0
        )

    first = update()
    assert first.handled_files == ["pubmed27n0001.xml.gz"]
    assert first.damaged_files == ["pubmed27n0002.xml.gz"]
    assert {r.id for r in ledger.read().collect()} == {"pubmed27n0001.xml.gz"}
    (landing / "pubmed27n0002.xml.gz").write_bytes(complete)
    assert update().handled_files == ["pubmed27n0002.xml.gz"]
    assert {r.id for r in store.read().collect()} == {"1", "2"}
    (landing / "pubmed27n0003.xml.gz").unlink()
    last = update()
    assert last.handled_files == [] and last.upsert_stats["replaced"] == 0


def test_an_older_archive_that_lands_late_replaces_nothing(spark, tmp_path):
    body = ELIGIBLE
    landing = tmp_path / "landing"
    landing.mkdir()
    store = VersionedTable(spark, f"{tmp_path}/store", DOCUMENT)
    ledger = VersionedTable(spark, f"{tmp_path}/ledger", LEDGER)
    nobody = spark.createDataFrame([], T.StructType(ARRIVAL_FIELDS + CITATION_FIELDS))
    for name, records in [("2", [article(7, body.format("new"))]), ("1", [article(7, body.format("old")), article(8, body.format("only"))])]:
        land(landing, f"pubmed27n000{name}.xml.gz", "PubmedArticleSet", records)
        start_incremental_ingest(
            spark, landing=str(landing), supplements=nobody, store=store, ledger=ledger, checkpoint=f"{tmp_path}/checkpoint",
            work_root=f"{tmp_path}/work", as_of=dt.datetime(2026, 1, 1), threshold=0.0,
        ).awaitTermination()
    assert {r.id: r.journal.title for r in store.read().collect()} == {"7": "new", "8": "only"}


def test_a_stream_compares_no_stored_rows_for_counts_that_nobody_gets(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    land(landing, "pubmed1.xml.gz", "PubmedArticleSet", [article(7, ELIGIBLE.format("J"))])
    compared = []
    count = jobs.upsert_stats
    monkeypatch.setattr(jobs, "upsert_stats", lambda old, new: compared.append(new) or count(old, new))
    store = VersionedTable(spark, f"{tmp_path}/store", DOCUMENT)
    start_incremental_ingest(
        spark, landing=str(landing), supplements=spark.createDataFrame([], T.StructType(ARRIVAL_FIELDS + CITATION_FIELDS)), store=store,
        ledger=VersionedTable(spark, f"{tmp_path}/ledger", LEDGER), checkpoint=f"{tmp_path}/checkpoint", work_root=f"{tmp_path}/work",
        as_of=dt.datetime(2026, 1, 1), threshold=0.0,
    ).awaitTermination()
    assert [r.id for r in store.read().collect()] == ["7"] and compared == []


def test_a_damaged_upload_stops_no_stream(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = VersionedTable(spark, f"{tmp_path}/store", DOCUMENT)
    ledger = VersionedTable(spark, f"{tmp_path}/ledger", LEDGER)
    nobody = spark.createDataFrame([], T.StructType(ARRIVAL_FIELDS + CITATION_FIELDS))

    def follow():
        start_incremental_ingest(
            spark, landing=str(landing), supplements=nobody, store=store, ledger=ledger, checkpoint=f"{tmp_path}/checkpoint",
            work_root=f"{tmp_path}/work", as_of=dt.datetime(2026, 1, 1), threshold=0.0, bytes_per_batch=1,
        ).awaitTermination()
        waiting = {r.name for r in damaged_archives(spark, f"{tmp_path}/work", ledger.read()).collect()}
        return {r.id: r.journal.title for r in store.read().collect()}, waiting

    # Deliberately mis-nested, cut short and emptied for this test.
    broken = "<PubmedArticle><MedlineCitation><PMID>9</PMID><Article><b><i>x</b></i></Article></MedlineCitation></PubmedArticle>"
    for n, journal in enumerate(["first", "second", "third"], 1):
        land(landing, f"pubmed27n000{n}.xml.gz", "PubmedArticleSet", [article(7, ELIGIBLE.format(journal)), broken, article(n, ELIGIBLE.format(journal))])
    names = [landing / f"pubmed27n000{n}.xml.gz" for n in (1, 2, 3)]
    complete = [name.read_bytes() for name in names]
    names[0].write_bytes(complete[0][: len(complete[0]) // 2])
    names[2].write_bytes(complete[2][:-3])
    assert follow() == ({"7": "second", "2": "second"}, {names[0].name, names[2].name})
    # A repaired earlier archive adds its own records but replaces no later one.
    names[0].write_bytes(complete[0])
    assert follow() == ({"7": "second", "1": "first", "2": "second"}, {names[2].name})
    names[2].write_bytes(complete[2])
    done = follow()
    assert done == ({"7": "third", "1": "first", "2": "second", "3": "third"}, set())
    version = store.current()
    assert follow() == done and store.current() == version
    rejects = spark.read.parquet(f"{tmp_path}/work/rejects/*").select("source_file", "record_pos").collect()
    assert sorted(map(tuple, rejects)) == [(name.name, 1) for name in names]


def test_a_new_archive_is_checked_once(spark, tmp_path, monkeypatch):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "pubmed1.xml.gz").write_bytes(b"made-up damage")
    land(landing, "pubmed2.xml.gz", "PubmedArticleSet", [article(2, ELIGIBLE.format("J"))])
    checked = []
    check = ingest.whole_archives
    monkeypatch.setattr(ingest, "whole_archives", lambda spark, paths: checked.extend(paths) or check(spark, paths))
    ingest.start_stream_hit_stats(spark, landing=str(landing), stats_root=f"{tmp_path}/stats", checkpoint=f"{tmp_path}/checkpoint").awaitTermination()
    assert sorted(path.rsplit("/", 1)[-1] for path in checked) == ["pubmed1.xml.gz", "pubmed2.xml.gz"]
