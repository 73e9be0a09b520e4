import random
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import clashing, prose
from walletyield.llm import quality, statistics


def plain_counts(text):
    words = text.encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
        len(lines), sum(x in lines[:i] for i, x in enumerate(lines)), len(again),
    )


def test_counts_match_a_plain_count():
    pick = random.Random(4)
    texts = ["".join(pick.choice(["a ", "b ", "a b c ", "é ", "#", "\n", "a\n", "<>| ", "\x1c"]) for _ in range(pick.randint(0, 40))) for _ in range(500)]
    for text in texts:
        assert quality.count_text(text.encode()) == plain_counts(text), text


def test_binomial_bound_is_exact():
    for n, k, limit in [(50, 0, 0.05), (100, 2, 0.1), (400, 3, 0.02), (30, 29, 0.9)]:
        tail = sum(comb(n, i) * limit**i * (1 - limit) ** (n - i) for i in range(k + 1))
        assert statistics.rate_is_below(k, n, limit, tail * 1.000001)
        assert not statistics.rate_is_below(k, n, limit, tail * 0.999999)
    assert not statistics.rate_is_below(0, 0, 0.5, 0.5) and not statistics.rate_is_below(30, 30, 0.99, 0.5)
    assert np.isclose(statistics.beta_cdf(0.5, 3, 3), 0.5) and np.isclose(statistics.beta_cdf(0.2, 1, 1), 0.2)


@pytest.fixture(scope="module")
def judged(spark):
    """3,000 good English texts and 300 bad ones full of symbols; few labels in German."""
    rows = [(k, prose(k, 60), "en") for k in range(3000)]
    rows += [(3000 + k, prose(k, 60).replace(" ", " % "), "en" if k else "de") for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    return docs, labels


def test_learned_rule_rejects_bad_and_keeps_good(judged):
    docs, labels = judged
    unseen = docs.withColumn("doc_id", F.col("doc_id") + 10_000)
    assert set(quality.learn_cutoffs(quality.document_counts(docs), labels)) == {("en", "symbols_per_word")}
    verdicts = quality.judge_documents(docs.union(unseen), labels)
    wrong = verdicts.where((F.col("doc_id") % 10_000 < 3000) != F.col("quality_check.kept"))
    assert [(r.lang, r.quality_check.kept) for r in wrong.collect()] == [("de", True)] * 2  # no proof, no rule


def test_a_rule_that_hits_good_documents_is_not_used(judged):
    docs, labels = judged
    mixed = labels.withColumn("quality", F.when(F.col("doc_id") % 10 == 0, 1).otherwise(F.col("quality")))
    assert quality.learn_cutoffs(quality.document_counts(docs), mixed) == {}


def test_copies_prove_nothing(judged):
    docs, labels = judged
    copied = docs.withColumn("text", F.when(F.col("doc_id") < 3000, F.concat(F.lit(prose(1, 60)), (F.col("doc_id") % 3).cast("string"))).otherwise(F.col("text")))
    assert quality.learn_cutoffs(quality.document_counts(copied), labels.union(labels)) == {}


def test_odd_rows_and_empty_tables(spark, documents, no_documents, judged):
    _, labels = judged
    got = quality.judge_documents(clashing(documents, "quality_check", "stratum"), labels.limit(0))
    assert got.count() == documents.count() and "stratum" in got.columns
    for r in got.collect():
        assert r.quality_check.base_failed == (r.quality_check.n_words < 50 or 2 * r.quality_check.n_repeat_words > r.quality_check.n_words)
        assert r.quality_check.kept == (not r.quality_check.base_failed)
    assert quality.judge_documents(no_documents, labels).count() == 0
