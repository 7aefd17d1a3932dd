"""The email merge, the contact choice and the publication date against
plain Python versions of their rules, on generated rows.  Names and
addresses are made up for the tests."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pubsift.functions import contact_address, contact_name, merge_author_emails, pub_date
from pubsift.schemas import AUTHOR, CORRESPONDENCE, JOURNAL

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

names = st.sampled_from([None, "Ann", "Bo", "ann"])
addresses = st.sampled_from(["a@x.org", "b@x.org", "c@x.org", ""])
email_lists = st.one_of(st.none(), st.lists(addresses, max_size=3))
authors = st.tuples(names, st.sampled_from([None, "Lee", "Kim"]), email_lists)
author_lists = st.one_of(st.none(), st.lists(authors, max_size=4))
correspondences = st.lists(st.tuples(email_lists, st.none()), max_size=3)


def as_author(a):
    fore, last, emails = a
    return (fore, last, None, None, None, None, emails)


def same_name(a, b):
    return a[0] == b[0] and a[1] == b[1]


def distinct(values):
    seen, out = set(), []
    for v in values:
        if v not in seen:
            seen.add(v)
            out.append(v)
    return out


def merge_model(doc, supp):
    """Each supplement author with emails, in order, updates the first
    document author of the same name: its emails, then the author's, once."""
    if doc is None:
        return None
    out = [list(a) for a in doc]
    for s in supp or []:
        if s[2] is None:
            continue
        for i, a in enumerate(out):
            if same_name(a, s):
                out[i][2] = distinct(list(s[2]) + list(a[2] or []))
                break
    return [tuple(a) for a in out]


@SETTINGS
@given(st.lists(st.tuples(author_lists, author_lists), min_size=1, max_size=30))
def test_merge_matches_sequential_rule(spark, cases):
    schema = T.StructType(
        [T.StructField("i", T.IntegerType()), T.StructField("a", T.ArrayType(AUTHOR)), T.StructField("s", T.ArrayType(AUTHOR))]
    )
    rows = [
        (i, None if d is None else [as_author(a) for a in d], None if s is None else [as_author(a) for a in s])
        for i, (d, s) in enumerate(cases)
    ]
    df = spark.createDataFrame(rows, schema)
    got = df.select("i", merge_author_emails(F.col("a"), F.col("s")).alias("m")).orderBy("i").collect()
    for (doc, supp), row in zip(cases, got):
        actual = None if row["m"] is None else [(a["fore_name"], a["last_name"], a["emails"]) for a in row["m"]]
        assert actual == merge_model(doc, supp)


def contact_model(doc, corr):
    doc = doc or []
    with_emails = [a for a in doc if a[2] is not None]
    chosen = with_emails[-1] if with_emails else (doc[-1] if doc else None)
    address = with_emails[-1][2][-1] if with_emails and with_emails[-1][2] else None
    if address in (None, "") and corr:
        last = corr[-1][0]
        if last:
            address = last[-1]
    return (None if chosen is None else chosen[0]), address


@SETTINGS
@given(st.lists(st.tuples(st.lists(authors, max_size=4), correspondences), min_size=1, max_size=30))
def test_contact_matches_rule(spark, cases):
    schema = T.StructType(
        [
            T.StructField("i", T.IntegerType()),
            T.StructField("a", T.ArrayType(AUTHOR)),
            T.StructField("c", T.ArrayType(CORRESPONDENCE)),
        ]
    )
    rows = [(i, [as_author(a) for a in d], list(c)) for i, (d, c) in enumerate(cases)]
    df = spark.createDataFrame(rows, schema)
    got = df.select(
        "i", contact_name(F.col("a")).alias("n"), contact_address(F.col("a"), F.col("c")).alias("e")
    ).orderBy("i").collect()
    for (doc, corr), row in zip(cases, got):
        assert (row["n"], row["e"]) == contact_model(doc, corr)


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def whole(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) else None


def date_model(year, month, day):
    y = whole(year)
    if y is None or not 1 <= y <= 9999:
        return None
    if month is None:
        m = 1
    else:
        m = whole(month)
        if m is None and month in MONTHS:
            m = MONTHS.index(month) + 1
    d = 1 if day is None else whole(day)
    if m is None or d is None:
        return None
    try:
        return dt.datetime(y, m, d)
    except ValueError:
        return None


@SETTINGS
@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "2021", "1999", "0", "+2020", "-5", "10000", "2023 Spring", "2021.5", "9999"]),
            st.sampled_from([None, "Jan", "Feb", "jan", "01", "2", "13", "0", "Sept", "12", " 3"]),
            st.sampled_from([None, "01", "15", "28", "29", "30", "31", "00", "x", "7"]),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_pub_date_matches_rule(spark, cases):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("j", JOURNAL)])
    rows = [(i, ("J", None, [], None, None, y, m, d)) for i, (y, m, d) in enumerate(cases)]
    df = spark.createDataFrame(rows, schema)
    got = df.select("i", F.unix_micros(pub_date(F.col("j"))).alias("us")).orderBy("i").collect()
    for case, row in zip(cases, got):
        expected = date_model(*case)
        want = None if expected is None else int(expected.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
        assert row["us"] == want, case
