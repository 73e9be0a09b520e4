"""Exact and near duplicates against comparisons of all pairs."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.conftest import clashing, prose
from walletyield.llm import common, exact_dedup, simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints, ids):
    """For each row, the smallest id over chains of fingerprints at most four bits apart."""
    group = list(range(len(prints)))

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    for i in range(len(prints)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 4:
                group[root(i)] = root(j)
    named = defaultdict(list)
    for k, i in enumerate(ids):
        named[root(k)].append(i)
    return [min((x for x in named[root(k)] if x is not None), default=None) for k in range(len(ids))]


def test_near_duplicates_match_all_pairs(spark, documents):
    rows = documents.select("doc_id", "text").collect()
    texts = [(r.doc_id, r.text) for r in rows]
    base = prose(7, 60).split()
    for k in range(40):  # near copies that differ in a word or two
        words = list(base)
        words[(3 * k) % len(words)] = f"w{k}"
        texts.append((200 + k, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = simhash.near_duplicates(spark, clashing(docs, "bits", "root", "cluster")).collect()
    prints = [plain_fingerprint(t) for _, t in texts]
    expected = sorted(map(repr, zip((i for i, _ in texts), (f"{p:016x}" for p in prints), lowest_reachable(prints, [i for i, _ in texts]))))
    assert sorted(repr((r.doc_id, r.fingerprint, r.component_id)) for r in got) == expected


@pytest.mark.parametrize("limit", [4096, 5])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, limit):
    """Also where files are cut into blocks because they exceed the limit."""
    monkeypatch.setattr(simhash, "FILE_LIMIT", limit)
    pick = random.Random(3)
    centers = [pick.getrandbits(64) for _ in range(6)]
    prints = {0, (1 << 64) - 1} | {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for c in centers for _ in range(50)}
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash._links(spark, spark.createDataFrame([(x,) for x in signed], "bits long"))
    root = {r.node: r.root for r in simhash.connected_groups(spark, links).collect()}
    expected = lowest_reachable(prints, signed)
    assert [root.get(x, x) for x in signed] == expected


def test_connected_groups_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in simhash.connected_groups(spark, links).collect()} == {(k, 0) for k in range(60)}


def test_one_document_of_each_near_group_stays(spark, documents):
    kept = common.keep_documents(documents, simhash.one_of_each_group(simhash.near_duplicates(spark, documents))).collect()
    prints = [plain_fingerprint(r.text) for r in kept]
    assert not any(bin(a ^ b).count("1") <= 4 for i, a in enumerate(prints) for b in prints[:i])
    every = [(r.doc_id, plain_fingerprint(r.text)) for r in documents.collect()]
    assert all(any(bin(p ^ q).count("1") <= 4 for q in prints) for _, p in every)


def test_exact_duplicates_match_grouping_by_text(spark, documents):
    texts = defaultdict(list)
    for r in documents.collect():
        texts[(r.text or "").encode().lower()].append(r.doc_id)
    got = exact_dedup.exact_duplicates(spark, clashing(documents, "row", "recipe", "kept")).collect()
    by_text = defaultdict(list)
    for r in got:
        by_text[r.text_sha256].append(r)
    import hashlib

    assert {hashlib.sha256(t).hexdigest() for t in texts} == set(by_text)
    for text, ids in texts.items():
        rows = by_text[hashlib.sha256(text).hexdigest()]
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        newest = max((i for i in ids if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in rows} == {(newest, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [newest]


def test_kept_documents_are_whole_rows(spark, documents):
    kept = common.keep_documents(documents, exact_dedup.exact_duplicates(spark, documents).where("kept"))
    assert kept.columns == documents.columns
    assert kept.count() == len({(r.text or "").encode().lower() for r in documents.collect()})


def test_chunks_follow_content():
    text = prose(5, 40_000).encode()
    cuts = exact_dedup.cut_points(text)
    assert cuts[-1] == len(text) and cuts == sorted(set(cuts)) and len(cuts) > 20
    parts = {text[a:b] for a, b in zip([0, *cuts], cuts)}
    moved = b"something new in front " + text
    cuts = exact_dedup.cut_points(moved)
    shared = parts & {moved[a:b] for a, b in zip([0, *cuts], cuts)}
    assert len(shared) >= len(parts) - 2
    assert exact_dedup.cut_points(b"") == [] and max(np.diff([0, *exact_dedup.cut_points(b"a" * 200_000)])) <= exact_dedup.LONGEST


def test_empty_tables(spark, no_documents):
    assert simhash.near_duplicates(spark, no_documents).count() == 0
    assert exact_dedup.exact_duplicates(spark, no_documents).count() == 0
