"""DataFrame operators on small tables built here, checked against plain
Python versions of the same rule.  Names and addresses are made up."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.operators import documents, enrich, feed, files, ordering, scoring, screen, stats
from pubsift.operators.store import VersionedTable, differing_rows, table_scan, upsert, upsert_stats
from pubsift.sources import delimited

# Running totals, batches and global positions


@pytest.fixture(scope="module")
def arrivals(spark):
    """Rows spread unevenly over archives: one archive holds most of them."""
    rng = random.Random(7)
    rows = []
    for name, count in [("pubmed27n0003.xml.gz", 5), ("pubmed27n0001.xml.gz", 170), ("pubmed27n0002.xml.gz", 25)]:
        for pos in range(count):
            rows.append((name, pos, str(rng.randrange(1, 10**6)), rng.random(), rng.random() < 0.3))
    schema = "source_file string, record_pos bigint, pmid string, probability double, hit boolean"
    return spark.createDataFrame(rows, schema), sorted(rows)


def test_running_totals_match_a_python_loop(arrivals):
    df, rows = arrivals
    got = ordering.running_totals_in_arrival_order(
        df, {"n": F.lit(1).cast("bigint"), "h": F.col("hit").cast("bigint")}, chunk_rows=16
    )
    got = sorted((r["source_file"], r["record_pos"], r["n"], r["h"]) for r in got.collect())
    expected, n, h = [], 0, 0
    for name, pos, _, _, hit in rows:
        n, h = n + 1, h + int(hit)
        expected.append((name, pos, n, h))
    assert got == expected


def test_running_hit_stats_at_each_hit(arrivals):
    df, rows = arrivals
    scored = df.withColumn("classification", F.col("hit").cast("int")).drop("hit")
    got = [
        (r["source_file"], r["record_pos"], r["hits_so_far"], r["tested_so_far"], round(r["running_mean"], 9))
        for r in stats.running_hit_stats(scored).orderBy("source_file", "record_pos").collect()
    ]
    expected, tested, hits, total = [], 0, 0, 0.0
    for name, pos, _, p, hit in rows:
        tested += 1
        if hit:
            hits, total = hits + 1, total + p
            expected.append((name, pos, hits, tested, round(total / hits, 9)))
    assert got == expected


def test_fixed_batches_cut_in_arrival_order(arrivals):
    df, rows = arrivals
    got = {r["batch"]: (r["n_rows"], r["pmids"]) for r in stats.fixed_batches(df, 64).collect()}
    pmids = [r[2] for r in rows]
    expected = {b: (len(pmids[i : i + 64]), pmids[i : i + 64]) for b, i in enumerate(range(0, len(pmids), 64))}
    assert got == expected
    assert got[3][0] == 200 - 3 * 64


def test_fixed_batches_reject_bad_sizes(arrivals):
    df, _ = arrivals
    for bad in [0, -1, 2.5, True]:
        with pytest.raises(ValueError):
            stats.fixed_batches(df, bad)


def test_position_in_order_with_ties(spark):
    rows = [(f"id{i:03d}", dt.datetime(2021, 1, 1 + i % 5) if i % 7 else None) for i in range(120)]
    df = spark.createDataFrame(rows, "id string, pub_date timestamp").repartition(6)
    got = feed.newest_first(df).orderBy("rank").collect()
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0]))
    assert [(r["id"], r["rank"]) for r in got] == [(r[0], i + 1) for i, r in enumerate(expected)]


# Copies and revisions


def test_without_copies_keeps_one_row_per_arrival(spark):
    rows = [("a", 0, "1", "t"), ("a", 0, "1", "t"), ("a", 1, "1", "u"), ("b", 0, "2", None), ("b", 0, "2", None)]
    df = spark.createDataFrame(rows, "source_file string, record_pos bigint, pmid string, title string")
    assert sorted(tuple(r) for r in screen.without_copies(df).collect()) == sorted(set(rows))


def test_latest_revision_is_the_last_to_arrive(spark):
    rows = [("f2", 0, "1", "late"), ("f1", 9, "1", "early"), ("f1", 3, "2", "x"), ("f1", 4, "2", "y")]
    df = spark.createDataFrame(rows, "source_file string, record_pos bigint, pmid string, title string")
    got = {r["pmid"]: r["title"] for r in documents.latest_revisions(df).collect()}
    assert got == {"1": "late", "2": "y"}


# Scoring


def test_classify_labels_at_threshold_inclusive(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 0.4999), ("c", 1.0)], "pmid string, p double")
    scorer = scoring.ExpressionScorer(F.col("p"))
    got = {r["pmid"]: r["classification"] for r in scoring.classify(df, scorer, 0.5).collect()}
    assert got == {"a": 1, "b": 0, "c": 1}
    for bad in [-0.1, 1.1, None]:
        with pytest.raises(ValueError):
            scoring.classify(df, scorer, bad)


def test_stub_probability(spark):
    df = spark.createDataFrame([("1", "abc"), ("27", None), ("x", "abc")], "pmid string, abstract string")
    got = [r["probability"] for r in scoring.stub_scorer().score(df).collect()]
    assert got == [0.04, (37 * 27 % 1000) / 1000, None]


# Feed pages and the mail merge


def store_rows(spark):
    def doc(i, day, address):
        authors = [("F" + i, "L" + i, None, None, None, None, None if address is None else [address])]
        journal = ("Journal", None, [], None, None, "2021", "01", None)
        stamp = None if day is None else dt.datetime(2021, 1, day)
        return (i, authors, journal, [], stamp, dt.datetime(2025, 6, 1))

    schema = (
        "id string, author_list array<struct<fore_name:string,last_name:string,initials:string,"
        "collective_name:string,orcid:string,affiliations:array<string>,emails:array<string>>>, "
        "journal struct<title:string,iso_abbreviation:string,issn:array<string>,volume:string,issue:string,"
        "pub_year:string,pub_month:string,pub_day:string>, correspondence array<struct<emails:array<string>,"
        "notes:string>>, pub_date timestamp, last_updated timestamp"
    )
    rows = [doc("a", 9, "x@x.org"), doc("b", 8, "x@x.org"), doc("c", 7, "y@x.org"), doc("d", 6, None)]
    rows += [doc("e", 5, "x@x.org"), doc("f", None, "z@x.org")]
    return spark.createDataFrame(rows, schema).withColumns({"pmid": F.col("id"), "doi": F.lit(None).cast("string")})


def test_feed_pages_newest_first_and_drops_undated(spark):
    store = store_rows(spark)
    assert [r["id"] for r in feed.feed(store).collect()] == ["a", "b", "c", "d", "e"]
    assert [r["id"] for r in feed.feed(store, skip=1, limit=2).collect()] == ["b", "c"]
    assert [r["id"] for r in feed.feed(store, pubstart="2021-01-07", pubend="2021-01-09").collect()] == ["b", "c"]
    assert feed.feed(store, start="2025-06-02").count() == 0


def test_feed_arguments_are_checked_first(spark):
    store = store_rows(spark)
    for args in [{"limit": 100_001}, {"skip": -1}, {"start": "2021-13-01"}, {"pubend": "soon"}]:
        with pytest.raises(ValueError):
            feed.feed(store, **args)


def test_merge_page_is_cut_before_recipients_are_deduplicated(spark):
    store = store_rows(spark)
    first = [r["pmid"] for r in feed.mail_merge_feed(store, limit=3).collect()]
    second = [r["pmid"] for r in feed.mail_merge_feed(store, skip=3, limit=3).collect()]
    assert first == ["a", "c"]
    assert second == ["e"]
    whole = [(r["pmid"], r["emailRecipientAddress"]) for r in feed.mail_merge(store).collect()]
    assert whole == [("a", "x@x.org"), ("c", "y@x.org")]


def test_paginate_ranks(spark):
    store = store_rows(spark)
    got = [(r["id"], r["rank"]) for r in feed.paginate(store, 2, 2).collect()]
    assert got == [("c", 3), ("d", 4)]
    assert feed.paginate(store, 0, 0).count() == 0
    assert feed.paginate(store, 10, 5).count() == 0


# Listings and the ledger


def test_new_files_from_latest_listing(spark):
    t1, t2 = dt.datetime(2026, 1, 4), dt.datetime(2026, 1, 11)
    rows = [
        (t1, "pubmed27n0001.xml.gz", {"size": "10"}),
        (t2, "pubmed27n0001.xml.gz", {"size": "11"}),
        (t2, "pubmed27n0002.xml.gz", {"size": "5"}),
        (t2, "pubmed27n0002.xml.gz.md5", {}),
        (t2, "PUBMED27n0003.xml.gz", {}),
        (t2, "pubmed27n0004.xml.gz.tmp", {}),
        (t2, "..", {"type": "pdir"}),
        (t1, "pubmed27n0009.xml.gz", {}),
    ]
    listing = spark.createDataFrame(rows, "listed_at timestamp, name string, facts map<string,string>")
    ledger = spark.createDataFrame(
        [("pubmed27n0001.xml.gz", "pubmed27n0001.xml.gz", {"size": "10"})],
        "id string, filename string, facts map<string,string>",
    )
    assert [r["id"] for r in files.new_files(listing, ledger).collect()] == ["pubmed27n0002.xml.gz"]
    updated = files.ledger_update(ledger, files.new_files(listing, ledger))
    assert sorted(r["id"] for r in updated.collect()) == ["pubmed27n0001.xml.gz", "pubmed27n0002.xml.gz"]
    assert files.ledger_update(updated, files.new_files(listing, updated)).count() == 2


# Supplement join


def test_supplement_join_only_for_documents_with_pmc(spark):
    author_type = (
        "array<struct<fore_name:string,last_name:string,initials:string,collective_name:string,orcid:string,"
        "affiliations:array<string>,emails:array<string>>>"
    )
    corr_type = "array<struct<emails:array<string>,notes:string>>"
    docs = spark.createDataFrame(
        [
            ("1", "PMC1", [("Ann", "Lee", None, None, None, None, None)], [(["own@x.org"], None)]),
            ("2", None, [("Ann", "Lee", None, None, None, None, None)], []),
            ("3", "PMC3", [], []),
        ],
        f"pmid string, pmc string, author_list {author_type}, correspondence {corr_type}",
    )
    supp = spark.createDataFrame(
        [
            ("1", [("Ann", "Lee", None, None, None, None, ["ann@x.org"])], [(["desk@x.org"], None)]),
            ("2", [("Ann", "Lee", None, None, None, None, ["never@x.org"])], [(["never@x.org"], None)]),
            ("9", None, []),
        ],
        f"pmid string, author_list {author_type}, correspondence {corr_type}",
    )
    got = {r["pmid"]: r for r in enrich.supplement_join(docs, supp).collect()}
    assert sorted(got) == ["1", "2", "3"]
    assert got["1"]["author_list"][0]["emails"] == ["ann@x.org"]
    assert [c["emails"] for c in got["1"]["correspondence"]] == [["own@x.org"], ["desk@x.org"]]
    assert got["2"]["author_list"][0]["emails"] is None and got["2"]["correspondence"] == []
    assert got["3"]["author_list"] == [] and got["3"]["correspondence"] == []


# Store writes


def test_upsert_and_its_counts(spark):
    old = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", "c")], "id string, title string")
    new = spark.createDataFrame([("2", "b"), ("3", "C"), ("4", "d"), (None, "e")], "id string, title string")
    assert sorted(tuple(r) for r in upsert(old, new.where(F.col("id").isNotNull())).collect()) == [
        ("1", "a"),
        ("2", "b"),
        ("3", "C"),
        ("4", "d"),
    ]
    counts = upsert_stats(old, new).first().asDict()
    assert counts == {"inserted": 1, "replaced": 1, "unchanged": 1, "deleted": 0, "skipped": 0, "errors": 1}


def test_differing_rows_count_repeats_and_match_nulls(spark):
    schema = "id string, titles array<string>"
    left = spark.createDataFrame([("1", ["a"]), ("1", ["a"]), ("2", None), (None, None), ("3", []), ("4", ["a", None])], schema)
    right = spark.createDataFrame([("4", ["a", None]), ("1", ["a"]), (None, None), ("2", None), ("3", None), ("5", ["b"])], schema)
    found = {(r["id"], None if r["titles"] is None else tuple(r["titles"]), r["surplus"]) for r in differing_rows(left, right).collect()}
    assert found == {("1", ("a",), 1), ("3", (), 1), ("3", None, -1), ("5", ("b",), -1)}
    assert differing_rows(left, left.orderBy("id")).count() == 0
    assert differing_rows(left.limit(0), right.limit(0)).count() == 0


def test_versioned_table_commits_are_atomic_and_tagged_writes_idempotent(spark):
    root = tempfile.mkdtemp(prefix="store-", dir=os.environ.get("TMPDIR", "/tmp"))
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("title", T.StringType())])
    table = VersionedTable(spark, f"{root}/t", schema)
    assert table.read().count() == 0
    first = spark.createDataFrame([("1", "a")], schema)
    assert table.commit(first, tag="batch-0") == 1
    assert table.commit(first.union(first), tag="batch-0") == 1
    assert table.read().count() == 1
    assert table.commit(upsert(table.read(), spark.createDataFrame([("1", "b")], schema))) == 2
    assert [tuple(r) for r in table.read().collect()] == [("1", "b")]
    assert table_scan(spark, f"{root}/absent", schema).count() == 0


# CSV and JSON Lines


def test_csv_round_trip_keeps_empty_and_null_apart(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir=os.environ.get("TMPDIR", "/tmp"))
    df = spark.createDataFrame(
        [("1", "", None, ["a", None]), ("2", ' padded "quoted", text ', "x", None)],
        "id string, empty string, missing string, tags array<string>",
    )
    delimited.write_csv(df.coalesce(1), f"{folder}/out")
    back = delimited.read_headered_csv(spark, f"{folder}/out", multi_line=True).orderBy("id").collect()
    assert [tuple(r) for r in back] == [("1", "", None, '["a",null]'), ("2", ' padded "quoted", text ', "x", None)]


def test_json_lines_keep_null_fields(spark):
    folder = tempfile.mkdtemp(prefix="json-", dir=os.environ.get("TMPDIR", "/tmp"))
    df = spark.createDataFrame([("1", None, dt.datetime(2021, 1, 1))], "id string, doi string, pub_date timestamp")
    delimited.write_json_lines(df, f"{folder}/out")
    (line,) = [r["json"] for r in delimited.read_json_lines(spark, f"{folder}/out").collect()]
    assert line == '{"id":"1","doi":null,"pub_date":"2021-01-01T00:00:00.000000+00:00"}'


def test_request_ids_are_trimmed_and_distinct(spark):
    requests = spark.createDataFrame([(" 12 ",), ("12",), ("",), (None,), ("  ",), ("7",)], "pmid string")
    assert sorted(r["id"] for r in feed.request_ids(requests).collect()) == ["12", "7"]


def test_sizing_scales_shuffle_partitions_with_input():
    from pubsift.session import sizing

    assert sizing(0, 8)["spark.sql.shuffle.partitions"] == "24"
    assert sizing(100 << 40, 8000)["spark.sql.shuffle.partitions"] == str((100 << 40) // (256 << 20))
    with pytest.raises(ValueError):
        sizing(1, 0)


@pytest.mark.parametrize("skip, limit", [(0, 100_000), (0, 1), (7, 30), (170, 50), (500, 10), (0, 0)])
def test_page_equals_a_sorted_slice(spark, skip, limit):
    rows = [
        (f"id{i:03d}", None if i % 11 == 0 else dt.datetime(2021, 1, 1 + i % 9), "x" * (i % 5))
        for i in range(180)
    ]
    df = spark.createDataFrame(rows, "id string, pub_date timestamp, title string").repartition(5)
    ranked = [tuple(r) for r in feed.ordered_page(df, skip, limit).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1].timestamp() if r[1] else 0), r[0]))
    assert ranked == expected[skip : skip + limit]


def test_paginate_is_a_range_of_the_ranking(spark):
    store = store_rows(spark).repartition(3)
    ranking = sorted((tuple(r) for r in feed.newest_first(store).collect()), key=lambda r: r[-1])
    for skip, limit in [(0, 10), (2, 2), (4, 5), (10, 3)]:
        page = sorted((tuple(r) for r in feed.paginate(store, skip, limit).collect()), key=lambda r: r[-1])
        assert page == ranking[skip : skip + limit]


def test_rows_without_a_key_are_counted_but_not_stored(spark):
    from pubsift.operators.store import upsert, upsert_stats

    old = spark.createDataFrame([("a", 1)], "id string, n int")
    new = spark.createDataFrame([(None, 5), ("b", 2)], old.schema)
    once = upsert(old, new)
    assert sorted(tuple(r) for r in upsert(once, new).collect()) == [("a", 1), ("b", 2)]
    counts = upsert_stats(old, new).first()
    assert (counts.inserted, counts.errors) == (1, 1)


def test_landing_area_listing_feeds_new_file_selection(spark):
    from pubsift.sources.listing import list_landing_area

    folder = tempfile.mkdtemp(prefix="landing-", dir=os.environ.get("TMPDIR", "/tmp"))
    # Made-up archive and companion files; only their names, sizes and times matter.
    for name, body, mtime in [
        ("pubmed27n0001.xml.gz", b"a" * 10, 1_700_000_000),
        ("pubmed27n0002.xml.gz", b"b" * 7, 978_307_200),
        ("pubmed27n0002.xml.gz.md5", b"c", 1_700_000_100),
    ]:
        path = os.path.join(folder, name)
        with open(path, "wb") as out:
            out.write(body)
        os.utime(path, (mtime, mtime))
    listed_at = dt.datetime(2026, 1, 4)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            listing = list_landing_area(spark, folder, listed_at)
            got = {r["name"]: dict(r["facts"]) for r in listing.collect()}
            assert got["pubmed27n0001.xml.gz"] == {"size": "10", "modify": "20231114221320", "type": "file"}
            assert got["pubmed27n0002.xml.gz"]["modify"] == "20010101000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    ledger = spark.createDataFrame([("pubmed27n0001.xml.gz", "pubmed27n0001.xml.gz", {})], "id string, filename string, facts map<string,string>")
    assert [r["id"] for r in files.new_files(listing, ledger).collect()] == ["pubmed27n0002.xml.gz"]
