"""Small tables that the tests build, with odd rows among plain ones."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyz"
    out = ["".join(pick.choice(letters) for _ in range(pick.randint(2, 9))) for _ in range(words)]
    return " ".join(w + ("\n" if k % 17 == 16 else "") for k, w in enumerate(out))


@pytest.fixture(scope="session")
def documents(spark):
    """Rows with null ids and texts, empty, white and very long texts, repeated rows and repeated ids."""
    long_text = prose(1, 30_000)
    rows = [(k, prose(100 + k, 20 + 7 * k), "en", f"s{k % 3}") for k in range(12)]
    rows += [
        (20, long_text, "en", "s0"), (21, long_text.upper(), "en", "s0"), (22, long_text + " end", "de", "s0"),
        (23, "", "en", "s1"), (24, None, None, None), (25, " \n\t ", "fr", "s1"), (26, "one", "en", "s1"),
        (27, "Grüße ÄÖÜ   中文 🙂 grüße", "de", "s2"), (28, "a" * 70_000, "xx", "s2"),
        (None, prose(103, 41), "en", "s9"), (3, prose(103, 41), "en", "s0"), (3, prose(103, 41), "en", "s0"),
        (3, "another text under a used id", "en", "s0"), (30, "x x x x x x x\nx x\nx x\n", "en", "s0"),
    ]
    return spark.createDataFrame([(a, b, c, d, len(b or "")) for a, b, c, d in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def clashing(df, *names):
    """``df`` with extra columns under names that operators make themselves."""
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit("mine") for name in names})
