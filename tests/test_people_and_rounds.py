"""Which addresses are one person's, and when each address is written to."""

import datetime as dt

from pyspark.sql import functions as F

from pubsift.operators import feed, scoring
from pubsift.operators.people import same_person_addresses
from pubsift.schemas import DOCUMENT


def test_links_chain_through_entries_and_letter_case(spark, tmp_path):
    # Addresses made up for this test.
    lists = [[["a@x", "b@x"], ["c@x"]], [["B@x", "d@x", None, ""]], [["D@X", "e@x"], None], None, [["c@x"]], [["É@x"], ["é@x"]]]
    rows = [(None if emails is None else [(e,) for e in emails],) for emails in lists]
    frame = spark.createDataFrame(rows, "author_list array<struct<emails:array<string>>>")
    got = {r.address: (r.person, r.addresses) for r in same_person_addresses(frame, str(tmp_path)).collect()}
    one = {a: ("B@x", 6) for a in ["a@x", "b@x", "B@x", "d@x", "D@X", "e@x"]}
    assert got == one | {"c@x": ("c@x", 1), "É@x": ("É@x", 1), "é@x": ("é@x", 1)}


def article(spark, rows):
    """Stored articles from (id, address, last_updated, pub_date)."""
    values = [
        {"id": i, "correspondence": [{"emails": [address], "notes": None}], "last_updated": updated, "pub_date": published}
        for i, address, updated, published in rows
    ]
    return spark.createDataFrame([tuple(v.get(f.name) for f in DOCUMENT.fields) for v in values], DOCUMENT)


def test_later_weeks_only_add_rounds(spark):
    utc = dt.timezone.utc
    saturday, sunday = dt.datetime(2026, 1, 3, 23, 59, 59, tzinfo=utc), dt.datetime(2026, 1, 4, tzinfo=utc)
    old, new = dt.datetime(2020, 1, 1, tzinfo=utc), dt.datetime(2025, 1, 1, tzinfo=utc)
    first = article(spark, [("2", "a@x", saturday, old), ("1", "a@x", saturday, old), ("3", "b@x", saturday, None)])
    later = article(spark, [("4", "a@x", sunday, new), ("5", "b@x", sunday, new), ("6", "A@x", sunday, new)])

    def rounds(store):
        plain = feed.outreach_rounds(store).withColumn("start", F.unix_seconds("round_start"))
        return {(r.emailRecipientAddress, r.start, r.pubDate.year) for r in plain.collect()}

    week = int(dt.datetime(2025, 12, 28, tzinfo=utc).timestamp())
    assert rounds(first) == {("a@x", week, 2020)}
    next_week = int(sunday.timestamp())
    assert rounds(first.union(later)) == {("a@x", week, 2020), ("b@x", next_week, 2025), ("A@x", next_week, 2025)}


def test_thresholds_count_agreed_labels_only(spark):
    scored = spark.createDataFrame([("1", 0.9), ("2", 0.5), ("3", 0.5), ("4", 0.1)], "pmid string, probability double")
    labels = spark.createDataFrame(
        [("1", 0), ("2", 1), ("2", 1), ("3", 1), ("3", 0), ("4", 1), ("9", 1)], "pmid string, relevant int"
    )
    got = {tuple(r) for r in scoring.threshold_choice(scored, labels).collect()}
    assert got == {(0.9, 1, 1, 0, 0.0, 0.0), (0.5, 3, 2, 1, 0.5, 0.5), (0.1, 4, 3, 2, 2 / 3, 1.0)}
    unlabelled = scoring.threshold_choice(scored, labels.limit(0)).collect()
    assert {(r.labelled, r.precision, r.recall) for r in unlabelled} == {(0, None, None)}
    assert scoring.threshold_choice(scored.limit(0), labels).collect() == []
