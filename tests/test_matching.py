"""Largest matchings against a plain search for alternating paths."""

import random

import pytest

from pubsift.operators.matching import largest_matching
from pubsift.plans import enrichment, serving
from table_rows import data_dir


def plain_size(links):
    beside = {}
    for a, b in links:
        if a is not None and b is not None:
            beside.setdefault(a, set()).add(b)
    holder = {}

    def place(a, tried):
        for b in beside[a] - tried:
            tried.add(b)
            if b not in holder or place(holder[b], tried):
                holder[b] = a
                return True
        return False

    return sum(place(a, set()) for a in beside)


def check(spark, links, folder):
    table = spark.createDataFrame([(*link, 0) for link in links], "a string, b string, root int").repartition(3)
    got = [tuple(r) for r in largest_matching(table, folder).collect()]
    assert set(got) <= set(links)
    assert len({a for a, _ in got}) == len({b for _, b in got}) == len(got) == plain_size(links)


@pytest.mark.parametrize("seed", range(4))
def test_random_graphs_are_matched_in_full(spark, tmp_path, seed):
    chance = random.Random(seed)
    links = [(f"a{chance.randrange(40)}", f"b{chance.randrange(30)}") for _ in range(30 + 25 * seed)]
    check(spark, links + links[:5] + [(None, "b1"), ("a1", None)], str(tmp_path))


def test_pairs_move_along_a_long_path(spark, tmp_path):
    # Two rings and a popular node: no node has a single link at first.
    ring = [(f"a{i}", f"b{(i + k) % 9}") for i in range(9) for k in (0, 1)]
    crowd = [(f"c{i}", b) for i in range(20) for b in ("desk", "b0")] + [("a3", "desk")]
    check(spark, ring + crowd, str(tmp_path))


def test_no_links_give_no_pairs(spark, tmp_path):
    assert largest_matching(spark.createDataFrame([], "a long, b string"), str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mailing_plan_is_the_largest(spark, folder):
    base = data_dir(folder)
    links = []
    for r in enrichment.supplement_join(spark, base).where("pub_date IS NOT NULL").collect():
        links += [(r.id, e) for x in [*(r.author_list or []), *(r.correspondence or [])] for e in x.emails or [] if e]
    got = [tuple(r) for r in enrichment.outreach_matching(spark, base).collect()]
    assert set(got) <= set(links)
    assert len({a for a, _ in got}) == len({b for _, b in got}) == len(got) == plain_size(links)
    assert len(got) >= serving.mail_merge(spark, base).where("emailRecipientAddress <> ''").count()
