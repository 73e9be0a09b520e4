"""Fill-in-the-middle examples against string slices, and exact round trips."""

import hashlib
import random
import re

import pytest

from tests.llm.conftest import clashing
from walletyield.llm import fill_middle, jobs

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(doc_id, text):
    text = text or ""
    digits = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digits[k : k + 8], 16) for k in (0, 8, 16, 24))
    ends = [0, *(m.end() for m in TOKEN.finditer(text))]
    n = len(ends) - 1
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((ends[h1 % (n + 1)], ends[h2 % (n + 1)]))
    first, middle, last = text[:a], text[a:b], text[b:]
    if h4 % 100 < 80:
        return n, "spm", a, b - a, f"<S>{last}<P>{first}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{first}<S>{last}<M>{middle}"


@pytest.fixture(scope="module")
def texts(spark, documents):
    pick = random.Random(9)
    odd = ["<P>", "a <M> b", " lead", "trail \n", " ", "<", "<P", "S> x <S", "é", "中 文", "\x1c a\x0b b", "a b c"]
    more = [(1000 + k, "".join(pick.choice(["<", "P>", "ab", " ", "\n", "é ", "🙂"]) for _ in range(pick.randint(0, 12)))) for k in range(200)]
    more += [(2000 + 31 * k + i, x) for i, x in enumerate(odd) for k in range(8)]
    return documents.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))


def test_examples_match_slices(spark, texts):
    got = fill_middle.fill_in_middle(clashing(texts, "n", "form", "output", "example")).collect()
    found = sorted(repr((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output)) for r in got)
    rows = texts.collect()
    assert found == sorted(repr((r.doc_id, *plain_example(r.doc_id, r.text))) for r in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}


def test_job_restores_every_text(spark, texts, tmp_path):
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.middle_examples(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]

    def digest(text):
        return hashlib.sha256((text or "").encode()).hexdigest()

    expected = sorted(repr((r.doc_id, digest(plain_example(r.doc_id, r.text)[4]), digest(r.text))) for r in texts.collect())
    assert sorted(repr((r.doc_id, r.output_sha256, r.restored_sha256)) for r in got.collect()) == expected


def test_rotations_exchange_neighbours():
    data = bytearray(b"xxABCdey")
    fill_middle.rotate(data, 2, 5, 7)
    assert data == b"xxdeABCy"


def test_empty_tables(spark, no_documents):
    assert fill_middle.fill_in_middle(no_documents).count() == 0
