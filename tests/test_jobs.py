"""The scheduled update survives a failed store write and never handles an
archive twice."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir
from pubsift.operators.store import VersionedTable
from pubsift.plans import deployment, jobs
from pubsift.plans.settings import REPORT_AS_OF
from pubsift.session import new_run_dir
from pubsift.sources.tables import CITATION_RECORDS, FILE_LISTING, PMC_SUPPLEMENTS, read_table


def test_failed_store_write_leaves_archives_for_the_next_run(spark, monkeypatch):
    base = data_dir("sf0.001")
    root = new_run_dir(spark, "failing-update")
    store = deployment.store_table(spark, root, base)
    ledger = deployment.ledger_table(spark, root, base)
    args = dict(
        listing=read_table(spark, base, FILE_LISTING),
        records=read_table(spark, base, CITATION_RECORDS),
        supplements=read_table(spark, base, PMC_SUPPLEMENTS),
        store=store,
        ledger=ledger,
        as_of=REPORT_AS_OF,
        run_log=f"{root}/run_log",
    )
    commit = VersionedTable.commit

    def lost_store_write(table, df, tag=None):
        if table is store:
            raise RuntimeError("store write lost")
        return commit(table, df, tag)

    monkeypatch.setattr(VersionedTable, "commit", lost_store_write)
    with pytest.raises(RuntimeError):
        jobs.run_update(spark, **args)
    monkeypatch.setattr(VersionedTable, "commit", commit)
    assert ledger.current()[0] == 0
    assert store.current()[0] == 0

    first = jobs.run_update(spark, **args)
    assert first.handled_files
    assert store.current()[0] == 1 and ledger.current()[0] == 1
    handled = {r["id"] for r in ledger.read().collect()}
    assert set(first.handled_files) <= handled

    second = jobs.run_update(spark, **args)
    assert second.handled_files == []
    assert second.upsert_stats["inserted"] == 0 and second.upsert_stats["replaced"] == 0

    # The failed run logged nothing; each finished run logged one row.
    log = jobs.read_run_log(spark, f"{root}/run_log").collect()
    assert [r["archives"] for r in log] == [sorted(first.handled_files), []]
    assert [r["store_version"] for r in log] == [1, 2]
    assert log[0]["tested"] == first.hit_stats["tested"] and log[0]["inserted"] == first.upsert_stats["inserted"]
    run_times = jobs.read_run_log(spark, f"{root}/run_log").select(F.unix_micros("as_of").alias("us")).collect()
    expected = int(REPORT_AS_OF.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert [r["us"] for r in run_times] == [expected, expected]
