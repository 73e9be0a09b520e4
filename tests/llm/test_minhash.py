"""MinHash near duplicates against the similarities of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import clashing, prose
from walletyield.llm import jobs, minhash
from walletyield.llm.common import possible_members


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain_groups(rows):
    """(doc_id, number of shingles, smallest id of its group) of each row (doc_id, text)."""
    sets, group = [shingles(text) for _, text in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in set(group)}
    return sorted(repr((i, len(s), names[g])) for (i, _), s, g in zip(rows, sets, group))


def altered(pick, words, changes):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"w{pick.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows(documents):
    """Copies with few to many changes, so that some pairs are linked only over others and some just miss."""
    pick = random.Random(5)
    found = [(r.doc_id, r.text) for r in documents.collect()]
    for base in range(8):
        words = prose(50 + base, 60 + 60 * base).split()
        found += [(1000 * (base + 1) - k, altered(pick, words, pick.randint(0, 2 + base))) for k in range(25)]
    chain = prose(70, 300).split()
    found += [(9000 + k, " ".join(chain[4 * k : 4 * k + 120])) for k in range(40)]  # each overlaps the next
    return found


@pytest.mark.parametrize("most", [2048, 8])
def test_groups_match_all_pairs(spark, monkeypatch, rows, most):
    """Also where buckets are cut into cells."""
    monkeypatch.setattr(minhash, "CELL_SETS", most)
    docs = clashing(spark.createDataFrame(rows, "doc_id long, text string"), "node", "root", "text_key")
    got = minhash.near_duplicates(spark, docs)
    assert sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in got.collect()) == plain_groups(rows)


def test_job_keeps_one_document_of_each_group(spark, rows, tmp_path):
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.similar_documents(spark, str(tmp_path))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.collect())


def test_only_texts_of_possible_links_are_joined(spark, monkeypatch):
    """Neither texts that resemble no other nor further copies of one text take part in confirming links."""
    pick, words = random.Random(9), prose(80, 200).split()
    found = [(k, prose(200 + k, 60)) for k in range(300)] + [(1000 + k, " ".join(words)) for k in range(300)]
    found += [(2000 + k, altered(pick, words, 2)) for k in range(3)]
    kept = {}

    def recorded(rows, wanted, key):
        out = possible_members(rows, wanted, key)
        kept.setdefault(key, (out.count(), rows.count()))
        return out

    monkeypatch.setattr(minhash, "possible_members", recorded)
    got = minhash.near_duplicates(spark, spark.createDataFrame(found, "doc_id long, text string"))
    assert sorted(repr((r.doc_id, r.n_shingles, r.component_id)) for r in got.collect()) == plain_groups(found)
    assert kept["text_key"][1] == len(found) and 4 <= kept["text_key"][0] < 30


def test_possible_members_keep_every_wanted_key(spark):
    rows = spark.range(40_000).select(F.col("id").cast("string").alias("key"), F.lit("text").alias("text"))
    for step in (3, 4000, 50_000):
        wanted = rows.where(F.col("key") % step == 1).select("key")
        kept = possible_members(rows, wanted, "key")
        assert kept.columns == ["key", "text"]
        assert wanted.join(kept, "key", "left_anti").count() == 0
        assert kept.count() <= wanted.count() + 40_000 // 6
    assert possible_members(rows, rows.where("false").select("key"), "key").count() == 0


def test_sketches_never_rule_out_linked_sets():
    pick = np.random.default_rng(1)
    for size in (1, 9, 15, 17, 200, 1030):
        base = np.unique(pick.integers(0, 1 << 62, size, dtype=np.uint64))
        sets = [base, base[: max(1, size * 4 // 5)], np.unique(np.concatenate([base, base[: size // 4] + np.uint64(1)]))]
        distances = minhash.set_distances(np.array([len(s) for s in sets]), [minhash.parity_sketch(s).tobytes() for s in sets])
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                shared = len(np.intersect1d(a, b))
                if i != j and 100 * shared >= 80 * (len(a) + len(b) - shared):
                    assert distances[i, j] < 2


def test_closest_links_connect_what_can_be_connected():
    places = np.array([0, 1, 2, 50, 51, 90, 3, 52])
    gaps = np.abs(places[:, None] - places).astype(np.float32)
    i, j = minhash.closest_links(np.where((gaps > 0) & (gaps < 10), gaps / 100, np.float32(2)))
    assert {frozenset((places[a], places[b])) for a, b in zip(i, j)} == {frozenset(x) for x in ((0, 1), (1, 2), (2, 3), (50, 51), (51, 52))}


def test_empty_tables(spark, no_documents):
    assert minhash.near_duplicates(spark, no_documents).count() == 0
