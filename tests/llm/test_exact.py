"""Streaming deduplication against plain grouping by whole texts."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from pubsift.llm import corpus, exact


def plain_copies(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[(text or "").encode().lower()].append(i)
    out = []
    for i, text in rows:
        own = (text or "").encode().lower()
        keep = max((x for x in groups[own] if x is not None), default=None)
        out.append((i, keep, len(groups[own]), i == keep, hashlib.sha256(own).hexdigest()))
    return sorted(out, key=str)


def take_in(spark, docs, folder, **options):
    """Land ``docs`` as a further file and let the stream take in what is new."""
    docs.write.mode("append").parquet(folder + "/landed")
    stream = spark.readStream.schema(docs.schema).parquet(folder + "/landed")
    exact.start_deduplication(stream, folder + "/work", slots=3, **options).awaitTermination()


def marked(spark, docs, folder):
    rows = exact.mark_copies(docs, exact.text_groups(spark, folder + "/work", "long")).collect()
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest) for r in rows), key=str)


def test_copies_are_found_across_restarts(spark, odd_docs, odd_rows, folder):
    take_in(spark, odd_docs, folder)
    first = [(r[0], r[1]) for r in odd_rows]
    assert marked(spark, odd_docs, folder) == plain_copies(first)
    # Later copies with A-Z in another case, of a long text too, and a text of its own.
    later = [(90, first[0][1].upper().replace("Ö", "ö").replace("Ä", "ä")), (91, first[8][1]), (92, "É"), (93, "é"), (94, None)]
    more = spark.createDataFrame([(i, t, None, None, 0, "", 0, "", "", 0) for i, t in later], odd_docs.schema)
    take_in(spark, more, folder)
    take_in(spark, more.limit(0), folder)
    assert marked(spark, odd_docs.union(more), folder) == plain_copies(first + later)


def test_texts_that_only_share_a_digest_are_not_merged(spark, folder):
    docs = spark.createDataFrame([(1, "one"), (2, "two")], "doc_id long, text string")
    with pytest.raises(StreamingQueryException, match="same digest"):
        take_in(spark, docs.coalesce(1), folder, digest=lambda text: "always")


def test_later_texts_are_compared_with_stored_bytes(spark, folder):
    docs = spark.createDataFrame([(1, "one")], "doc_id long, text string")
    take_in(spark, docs, folder, digest=lambda text: "always")
    with pytest.raises(StreamingQueryException, match="same digest"):
        take_in(spark, spark.createDataFrame([(2, "two")], docs.schema), folder, digest=lambda text: "always")


def test_report_covers_a_table_folder(spark, odd_docs, odd_rows, no_docs, folder):
    odd_docs.write.parquet(folder + "/full/documents.parquet")
    got = corpus.exact_copies(spark, folder + "/full").collect()
    assert sorted(map(tuple, got), key=str) == plain_copies([(r[0], r[1]) for r in odd_rows])
    no_docs.write.parquet(folder + "/none/documents.parquet")
    assert corpus.exact_copies(spark, folder + "/none").count() == 0
