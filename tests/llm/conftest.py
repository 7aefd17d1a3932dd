import random

import pytest

# Invented words in two made-up languages.
NORTH = "ska vinter holm björk fjäll sten älv norr snö is gran ren tjärn myr".split()
SOUTH = "sol mare campo lento vino oliva terra monte fiore luce onda porto riva".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, id long, blob string, findings string, window long"


def prose(seed: int, words: int, of: list[str]) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(of) + chance.choice(["", "a", "en", "or"]) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_rows():
    """Texts with every oddity: NULL ids and texts, blanks, copies, repeated rows, a very long text."""
    long_text = prose(1, 40_000, NORTH)
    shared = prose(2, 60, SOUTH)
    rows = [
        (1, prose(3, 80, NORTH), "north"),
        (2, prose(3, 80, NORTH), "north"),
        (3, shared + "\n" + prose(4, 30, SOUTH), "south"),
        (4, prose(5, 40, SOUTH) + "\n" + shared, "south"),
        (5, None, None),
        (6, "", "north"),
        (7, " \t\n ", None),
        (8, "12 34 !?", "south"),
        (9, long_text, "north"),
        (None, "no id " + prose(6, 50, SOUTH), "south"),
        (None, None, None),
        (10, prose(7, 70, SOUTH), "south"),
        (10, prose(7, 70, SOUTH), "south"),
        (11, "aaaa " * 200 + "\x1c\x85 é 日本語 🙂<|endoftext|>", None),
        (12, prose(8, 90, NORTH) + "\n" + prose(9, 50, SOUTH), "north"),
    ]
    return [(i, t, lang, "web", len(t or ""), "clash", 7, "clash", "clash", 0) for i, t, lang in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd texts, with further columns named like those the operators use inside."""
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
