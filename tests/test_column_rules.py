"""Row-level rules of the column builders, on small rows built here.

Each test states a rule and checks values, not just counts.  Names and
addresses below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.functions import (
    article_citation,
    author_emails_in_order,
    contact_address,
    contact_name,
    day_bound,
    is_plain_journal_article,
    merge_author_emails,
    pub_date,
    pub_month,
    published_since,
)
from pubsift.functions.contacts import affiliation_emails
from pubsift.schemas import AUTHOR, CORRESPONDENCE, JOURNAL

AUTHORS = T.ArrayType(AUTHOR)
CORRESPONDENCES = T.ArrayType(CORRESPONDENCE)


def author(fore, last, emails=None, affiliations=None):
    return (fore, last, None, None, None, affiliations, emails)


def journal(year=None, month=None, day=None, title="J Test", abbreviation=None):
    return (title, abbreviation, [], None, None, year, month, day)


def one_column(spark, dtype, values):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", dtype)])
    return spark.createDataFrame(list(enumerate(values)), schema)


def evaluate(df, expr):
    return [r["out"] for r in df.select("i", expr.alias("out")).orderBy("i").collect()]


# Merge of contact emails into a document's authors


def merge(spark, doc_authors, supp_authors):
    schema = T.StructType([T.StructField("a", AUTHORS), T.StructField("s", AUTHORS)])
    df = spark.createDataFrame([(doc_authors, supp_authors)], schema)
    row = df.select(merge_author_emails(F.col("a"), F.col("s")).alias("m")).first()
    return None if row["m"] is None else [(a["fore_name"], a["last_name"], a["emails"]) for a in row["m"]]


def test_merge_puts_supplement_emails_first_without_repeats(spark):
    got = merge(
        spark,
        [author("Ann", "Lee", ["a@x.org", "b@x.org"]), author("Bo", "Kim")],
        [author("Ann", "Lee", ["b@x.org", "c@x.org"])],
    )
    assert got == [("Ann", "Lee", ["b@x.org", "c@x.org", "a@x.org"]), ("Bo", "Kim", None)]


def test_merge_later_namesake_in_supplement_comes_first(spark):
    got = merge(
        spark,
        [author("Ann", "Lee")],
        [author("Ann", "Lee", ["first@x.org"]), author("Ann", "Lee", ["second@x.org"])],
    )
    assert got == [("Ann", "Lee", ["second@x.org", "first@x.org"])]


def test_merge_updates_only_the_first_document_namesake(spark):
    got = merge(
        spark,
        [author("Ann", "Lee", ["a@x.org", "a@x.org"]), author("Ann", "Lee", ["dup@x.org", "dup@x.org"])],
        [author("Ann", "Lee", ["n@x.org"])],
    )
    assert got == [("Ann", "Lee", ["n@x.org", "a@x.org"]), ("Ann", "Lee", ["dup@x.org", "dup@x.org"])]


def test_merge_matches_null_names_and_is_exact(spark):
    got = merge(
        spark,
        [author(None, "Group"), author("ann", "Lee"), author("Ann ", "Lee")],
        [author(None, "Group", ["g@x.org"]), author("Ann", "Lee", ["x@x.org"])],
    )
    assert got == [(None, "Group", ["g@x.org"]), ("ann", "Lee", None), ("Ann ", "Lee", None)]


def test_merge_ignores_supplement_authors_without_emails(spark):
    got = merge(spark, [author("Ann", "Lee", ["a@x.org"])], [author("Ann", "Lee", None)])
    assert got == [("Ann", "Lee", ["a@x.org"])]


def test_merge_with_missing_supplement_author_list_changes_nothing(spark):
    got = merge(spark, [author("Ann", "Lee", ["a@x.org", "a@x.org"])], None)
    assert got == [("Ann", "Lee", ["a@x.org", "a@x.org"])]


def test_merge_with_empty_supplement_emails_keeps_emails_but_drops_repeats(spark):
    got = merge(spark, [author("Ann", "Lee", ["a@x.org", "a@x.org"])], [author("Ann", "Lee", [])])
    assert got == [("Ann", "Lee", ["a@x.org"])]


# Contact choice for the mail merge


def contact(spark, authors, correspondence):
    schema = T.StructType([T.StructField("a", AUTHORS), T.StructField("c", CORRESPONDENCES)])
    df = spark.createDataFrame([(authors, correspondence)], schema)
    row = df.select(contact_name(F.col("a")).alias("n"), contact_address(F.col("a"), F.col("c")).alias("e")).first()
    return row["n"], row["e"]


def test_contact_is_last_author_with_emails_and_last_address(spark):
    authors = [author("A", "One", ["a1", "a2"]), author("B", "Two", ["b1", "b2"]), author("C", "Three")]
    assert contact(spark, authors, []) == ("B", "b2")


def test_contact_falls_back_to_last_correspondence_entry_only(spark):
    authors = [author("A", "One"), author("B", "Two")]
    corr = [(["early@x.org"], None), (["c1@x.org", "c2@x.org"], "desk")]
    assert contact(spark, authors, corr) == ("B", "c2@x.org")


def test_contact_does_not_try_earlier_correspondence_entries(spark):
    corr = [(["early@x.org"], None), ([], None)]
    assert contact(spark, [author("A", "One")], corr) == ("A", None)
    corr = [(["early@x.org"], None), (None, None)]
    assert contact(spark, [author("A", "One")], corr) == ("A", None)


def test_contact_empty_address_uses_fallback_else_survives(spark):
    authors = [author("A", "One", [""])]
    assert contact(spark, authors, [(["desk@x.org"], None)]) == ("A", "desk@x.org")
    assert contact(spark, authors, []) == ("A", "")


def test_contact_empty_email_list_is_no_address(spark):
    assert contact(spark, [author("A", "One", [])], [(["desk@x.org"], None)]) == ("A", "desk@x.org")


def test_contact_without_authors(spark):
    assert contact(spark, [], [(["desk@x.org"], None)]) == (None, "desk@x.org")
    assert contact(spark, [], []) == (None, None)


def test_author_emails_in_order_keeps_first_occurrence(spark):
    df = one_column(
        spark, AUTHORS, [[author("A", "B", ["x", "y"]), author("C", "D", None), author("E", "F", ["y", "z", "x"])], None]
    )
    assert evaluate(df, author_emails_in_order(F.col("v"))) == [["x", "y", "z"], []]


def test_affiliation_emails_strip_closing_full_stop_and_keep_case(spark):
    affiliations = ["Dept of Tests, Town. Electronic address: Ann.Lee@Example.org.", "No address here", None]
    df = one_column(spark, AUTHOR, [author("Ann", "Lee", affiliations=affiliations), author("Bo", "Kim")])
    assert evaluate(df, affiliation_emails(F.col("v"))) == [["Ann.Lee@Example.org"], []]


# Publication month and date


@pytest.mark.parametrize(
    "text, month",
    [("Jan", 1), ("Dec", 12), ("01", 1), ("7", 7), ("13", 13), ("jan", None), ("January", None), (None, None)],
)
def test_pub_month(spark, text, month):
    df = one_column(spark, T.StringType(), [text])
    assert evaluate(df, pub_month(F.col("v"))) == [month]


@pytest.mark.parametrize(
    "parts, expected",
    [
        (("2021", "Mar", "05"), dt.datetime(2021, 3, 5)),
        (("2021", None, None), dt.datetime(2021, 1, 1)),
        (("2021", None, "15"), dt.datetime(2021, 1, 15)),
        (("2021", "02", None), dt.datetime(2021, 2, 1)),
        (("2021", "Feb", "30"), None),
        (("2021", "13", None), None),
        (("2021", "mar", None), None),
        (("2023 Spring", None, None), None),
        (("0", None, None), None),
        ((None, "Jan", "01"), None),
        (("1999", "12", "31"), dt.datetime(1999, 12, 31)),
    ],
)
def test_pub_date(spark, parts, expected):
    df = one_column(spark, JOURNAL, [journal(*parts)])
    got = df.select(F.unix_micros(pub_date(F.col("v"))).alias("us")).first()["us"]
    want = None if expected is None else int(expected.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == want


def test_day_bound_rejects_bad_text():
    assert day_bound("2021-02-03") == dt.datetime(2021, 2, 3)
    for bad in ["2021-2-3", "2021-02-30", "yesterday", None]:
        with pytest.raises(ValueError):
            day_bound(bad)


# Screening predicates


@pytest.mark.parametrize(
    "types, keep",
    [
        (["D016428"], True),
        (["D016428", "D000001"], True),
        (["D016428", "D016454"], False),
        (["D016441", "D016428"], False),
        (["D016428", None], True),
        ([None, "D016425", "D016428"], False),
        (["D000001"], False),
        ([], False),
        (None, False),
    ],
)
def test_plain_journal_article(spark, types, keep):
    df = one_column(spark, T.ArrayType(T.StringType()), [types])
    assert evaluate(df, is_plain_journal_article(F.col("v"))) == [keep]


def test_published_since(spark):
    years = ["2021", "2020", "2022", "2021.5", "2023 Spring", None, "0", "+2030", "99999999999999999999999"]
    df = one_column(spark, T.StringType(), years)
    assert evaluate(df, published_since(2021, F.col("v"))) == [True, False, True, False, False, False, False, True, True]
    assert evaluate(df, published_since(None, F.col("v"))) == [True] * len(years)


# Citation label, also under a session zone west of UTC


def test_citation_label_uses_abbreviation_then_title_and_utc_year(spark):
    rows = [
        journal(title="Journal of Tests", abbreviation="J Tests"),
        journal(title="Journal of Tests", abbreviation=None),
        journal(title="Journal of Tests", abbreviation=""),
        journal(title=None, abbreviation=None),
    ]
    df = one_column(spark, JOURNAL, rows).withColumn("d", F.lit("2021-01-01 00:00:00+00:00").cast("timestamp"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = evaluate(df, article_citation(F.col("v"), F.col("d")))
            assert got == ["J Tests, 2021", "Journal of Tests, 2021", "2021", "2021"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
