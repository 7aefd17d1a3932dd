"""Author identities on invented people, some with varying names and some with namesakes."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import types as T

from pubsift.operators import identities
from pubsift.plans import audits
from pubsift.schemas import CITATION_FIELDS
from table_rows import data_dir

RECORD = T.StructType([f for f in CITATION_FIELDS if f.name in ("pmid", "author_list")])
FORE = "Anna Jürgen Maria Óscar Ruth Jonas Aino Pedro Lena Marek".split()
LAST = "Nowhere Müller Ödegård Sample Testová".split()


def entry(fore, last, orcid=None, emails=None, affiliations=None):
    return {"fore_name": fore, "last_name": last, "initials": None, "collective_name": None, "orcid": orcid, "affiliations": affiliations, "emails": emails}


def planted(seed):
    """Records and, per entry, who it really is."""
    chance = random.Random(seed)
    people = [(chance.choice(FORE), chance.choice(LAST), n) for n in range(80)]
    rows, truth = [], {}
    for article in range(240):
        authors = []
        for fore, last, n in chance.sample(people, 3):
            written = chance.choice([fore, fore, fore.upper(), fore[0]])
            evidence = chance.choice(["email", "orcid", "both"])
            own = entry(
                written, chance.choice([last, last.upper()]),
                f"0000-{n:04d}" if evidence != "email" else None,
                [f"person{n}@example.org"] if evidence != "orcid" else None,
                # Namesakes at one place and without common evidence could not be told apart.
                [f"Institute {n % 41}"] if chance.random() < 0.7 else None,
            )
            authors.append(own)
            truth[(str(article), own["fore_name"], own["last_name"], own["orcid"], tuple(own["emails"] or []))] = n
        rows.append((str(article), authors))
    return rows, truth


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_share_a_person_and_namesakes_do_not(spark, tmp_path, seed):
    rows, truth = planted(seed)
    records = spark.createDataFrame([{"pmid": p, "author_list": a} for p, a in rows + rows[:9]], RECORD)
    got = identities.author_identities(records, str(tmp_path)).collect()
    found = {(r.article, r.fore_name, r.last_name, r.orcid, tuple(r.emails or [])): r.person for r in got}
    assert set(found) == set(truth) and len(got) == len(truth)

    def together(groups):
        members = defaultdict(list)
        for key, group in groups.items():
            members[group].append(key)
        return {pair for keys in members.values() for pair in combinations(sorted(keys, key=str), 2)}

    real, linked = together(truth), together(found)
    assert len(real & linked) >= 0.9 * len(real) and len(real & linked) >= 0.95 * len(linked)


def test_odd_entries(spark, tmp_path):
    rows = [("1", None), ("2", []), ("3", [entry(None, None), entry("A", ""), entry(None, "Solo")]), (None, [entry("A", "Solo", emails=[None, ""])])]
    records = spark.createDataFrame([{"pmid": p, "author_list": a} for p, a in rows], RECORD)
    got = identities.author_identities(records, f"{tmp_path}/odd").collect()
    assert sorted(str(r.fore_name) for r in got) == ["A", "None"]
    assert identities.author_identities(records.limit(0), f"{tmp_path}/none").count() == 0


def test_pairs_are_short_numbers_that_sort_like_the_keys(spark):
    rows, _ = planted(3)
    records = spark.createDataFrame([{"pmid": p, "author_list": a} for p, a in rows], RECORD)
    entries = identities.author_entries(records).persist()
    assert [t for _, t in identities.compared_pairs(entries).dtypes] == ["bigint", "bigint", "string"]
    keys = entries.selectExpr("node", "md5(to_json(struct(article, fore_name, last_name, orcid, emails, affiliations))) AS key").collect()
    assert [r.key for r in sorted(keys)] == sorted(r.key for r in keys)


def test_report_keeps_contact_records_with_their_article(spark):
    got = audits.author_identities(spark, data_dir("sf0.001"))
    people = got.where("article IS NOT NULL").groupBy("person").count()
    assert got.where("person IS NULL").count() == 0 and 0 < people.where("count > 1").count()
