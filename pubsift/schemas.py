"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("fore_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("initials", T.StringType()),
        T.StructField("collective_name", T.StringType()),
        T.StructField("orcid", T.StringType()),
        T.StructField("affiliations", T.ArrayType(T.StringType())),
        T.StructField("emails", T.ArrayType(T.StringType())),
    ]
)

JOURNAL = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("iso_abbreviation", T.StringType()),
        T.StructField("issn", T.ArrayType(T.StringType())),
        T.StructField("volume", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("pub_year", T.StringType()),
        T.StructField("pub_month", T.StringType()),
        T.StructField("pub_day", T.StringType()),
    ]
)

CORRESPONDENCE = T.StructType(
    [
        T.StructField("emails", T.ArrayType(T.StringType())),
        T.StructField("notes", T.StringType()),
    ]
)

CITATION_FIELDS = [
    T.StructField("pmid", T.StringType()),
    T.StructField("pmc", T.StringType()),
    T.StructField("doi", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
    T.StructField("author_list", T.ArrayType(AUTHOR)),
    T.StructField("journal", JOURNAL),
    T.StructField("publication_type_list", T.ArrayType(T.StringType())),
    T.StructField("correspondence", T.ArrayType(CORRESPONDENCE)),
]
CITATION_COLUMNS = [f.name for f in CITATION_FIELDS]

ARRIVAL_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("record_pos", T.LongType()),
]
ARRIVAL_COLUMNS = ["source_file", "record_pos"]

SCORE_FIELDS = [
    T.StructField("classification", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
]

# A row of the article store.
DOCUMENT = T.StructType(
    [T.StructField("id", T.StringType())]
    + CITATION_FIELDS
    + SCORE_FIELDS
    + [
        T.StructField("pub_date", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)
DOCUMENT_COLUMNS = [f.name for f in DOCUMENT.fields]

FACTS = T.MapType(T.StringType(), T.StringType())

LISTING = T.StructType(
    [
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("facts", FACTS),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("facts", FACTS),
    ]
)
