"""Whole reports over small tables, compared with plain versions of what they return."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter

import pytest
from pubsift.llm import corpus


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def same(got, columns, want):
    assert Counter(tuple(r[c] for c in columns.split()) for r in got.collect()) == Counter(want)


@pytest.mark.parametrize("kind", ["long", "string"])
def test_page_archive(spark, folder, kind):
    pages = [(3, "<p>a"), (1, "<p>a"), (None, "<p>a"), (2, None), (5, ""), (4, "<p>é🙂"), (None, "only unnamed"), (None, "only unnamed")]
    if kind == "string":
        pages = [(i if i is None else f"{i} b/ü%20", html) for i, html in pages]
    rows = [(i, "http://x.example/", html, "clash", 1) for i, html in pages]
    spark.createDataFrame(rows, f"page_id {kind}, url string, html string, digest string, size long").write.parquet(f"{folder}/pages.parquet")
    want = []
    for i, html in pages:
        body = (html or "").encode()
        first = min((p for p, other in pages if p is not None and (other or "") == (html or "")), default=None)
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        want.append((i, len(body), digest, *(("response", None) if i == first else ("revisit", first))))
    same(corpus.page_archive(spark, folder), "page_id payload_bytes payload_digest record_type refers_to", want)
