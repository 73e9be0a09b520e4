"""Spelling variants against comparisons of all pairs of words."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from tests.llm.conftest import clashing
from walletyield.llm import jobs, spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1 :] == b[k + 1 :] or a[k + 1 :] == b[k:] or a[k:] == b[k + 1 :]


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts.get(form[w]) or 0) for w, n in counts.items())


def rows(found):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in found.collect())


@pytest.mark.parametrize("most", [4096, 4])
def test_variants_match_all_pairs(spark, monkeypatch, most):
    """Also where files are cut into blocks."""
    monkeypatch.setattr(spelling, "FILE_WORDS", most)
    pick = random.Random(2)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 7))): pick.choice([3, 3, 5, 11, 40]) for _ in range(400)}
    words |= {"a" * 3000: 9, "a" * 3001: 4, "a" * 2999 + "b": 3, "中文中文中文": 3, "中文中文中": 8, "🙂🙂🙂🙂🙂": 5, "🙂🙂🙂é🙂": 16}
    found = spelling.group_variants(spark, clashing(spark.createDataFrame(list(words.items()), "word string, n long"), "file", "near"))
    assert rows(found) == plain_variants(words)


def test_long_chains_of_forms_are_followed(spark):
    words = {"a" * (5 + k): 3 << k for k in range(20)}
    assert rows(spelling.group_variants(spark, spark.createDataFrame(list(words.items()), "word string, n long"))) == plain_variants(words)


def test_one_edit_apart_keeps_files_apart():
    i, j = spelling.one_edit_apart(["", "a", "ab", "ab", "b"], np.array([0, 0, 0, 1, 1]))
    assert set(zip(i.tolist(), j.tolist())) == {(0, 1), (1, 0), (1, 2), (2, 1), (3, 4), (4, 3)}


def test_job_counts_words_of_whole_texts(spark, documents, tmp_path):
    pick = random.Random(4)
    names = ["Straße", "strasse", "Müller", "mueller", "colour", "color", "COLOURS", "ÄRGER", "ärger", "tiny"]
    texts = [(k, " ".join(pick.choice(names) + pick.choice(["", "s", "-x", "9"]) for _ in range(pick.randint(0, 300)))) for k in range(300)]
    docs = documents.where("n_chars < 5000 or n_chars = 70000").select("doc_id", "text").union(spark.createDataFrame([*texts, (7, None), (8, "")], "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for r in docs.collect():
        for word in regex.findall("[A-Za-zÀ-ÿ]+", r.text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            draw = zlib.crc32(f"{'' if r.doc_id is None else r.doc_id}:{word}".encode())
            counts[word if draw % 97 else word[: draw % len(word)] + word[draw % len(word) + 1 :]] += 1
    expected = plain_variants({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    found = jobs.spelling_variants(spark, str(tmp_path))
    assert rows(found) == expected and any(form for _, form, *_ in expected)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_empty_tables(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.spelling_variants(spark, str(tmp_path)).count() == 0
