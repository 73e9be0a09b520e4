from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import clashing
from walletyield.llm import mixing, sharding


@pytest.mark.parametrize("weights", [
    [0.5, 0.3, 0.15, 0.05, 1e-9],
    [100.0] + [1.0] * 200,
    [k**-0.7 for k in range(1, 3000)],
])
def test_no_source_is_ever_a_block_off(weights):
    total, length = sum(weights), 20_000
    sources, blocks, slots = mixing.block_slots([int(length * w / total) + 2 for w in weights], weights)
    assert len(set(slots.tolist())) == len(slots)
    for k, weight in enumerate(weights):
        own = slots[(sources == k) & (slots < length)]
        assert blocks[sources == k].tolist() == list(range(int(length * weight / total) + 2))
        due = own * weight / total  # of this source before each of its blocks
        done = np.arange(len(own))
        assert np.all(np.abs(done - due) < 1 + 1e-6) and np.all(np.abs(done + 1 - due - weight / total) < 1 + 1e-6)
        assert abs(len(own) - length * weight / total) < 1 + 1e-6


def test_mix_holds_weights_and_every_document(spark):
    sizes = {"big": 6000, "mid": 3000, "small": 1000, None: 50}
    rows = [(k, s) for s, n in sizes.items() for k in range(n)]
    docs = clashing(spark.createDataFrame(rows, "doc_id long, source string"), "_order", "mix_position")
    weights = spark.createDataFrame([("big", 6.0), ("mid", 3.0), ("small", 1.0), (None, 0.05)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    got = [r.source for r in mixed.orderBy("mix_position").collect()]
    assert defaultdict(int, sizes) == {s: got.count(s) for s in sizes}
    assert mixed.select("mix_position").distinct().count() == len(rows)
    for end in range(500, 10_000, 250):  # a block of 64 documents for each source, and another that is cut
        assert abs(got[:end].count("mid") - end * 3 / 10.05) < 3 * mixing.BLOCK_DOCUMENTS


def test_every_source_has_its_own_weight(spark):
    """A thousand small sources beside a large one: each comes at its own pace, the last ones too."""
    docs = spark.range(128 * 1000 + 40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 128_000, F.concat(F.lit("s"), F.col("id") % 1000)).otherwise("large").alias("source")
    )
    mixed = mixing.mix_sources(docs, docs.groupBy("source").count().withColumnRenamed("count", "weight"))
    slot = F.floor(F.col("mix_position") / mixing.BLOCK_DOCUMENTS)
    got = mixed.groupBy("source").agg(F.collect_set(slot).alias("slots")).collect()
    assert len(got) == 1001
    for r in got:
        period = (168_000 / 128) if r.source != "large" else 168_000 / 40_000
        assert len(r.slots) == (2 if r.source != "large" else 625)
        assert all(k * period - 1 < slot < (k + 1) * period + 1 for k, slot in enumerate(sorted(r.slots)))


def test_mixing_odd_rows(spark, documents, no_documents):
    mixed = mixing.mix_sources(documents, mixing.tempered_weights(documents))
    assert sorted(map(str, mixed.drop("mix_position").collect())) == sorted(map(str, documents.collect()))
    assert mixing.mix_sources(no_documents, mixing.tempered_weights(no_documents)).count() == 0


def test_shards_are_balanced_and_gapless(spark, documents):
    more = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same text").otherwise(F.repeat(F.lit("é"), (F.col("id") % 90).cast("int"))).alias("text"))
    docs = clashing(documents.select("doc_id", "text").union(more), "size", "shard", "_part", "_size")
    got = sharding.balanced_shards(docs, 7, 16).collect()
    texts = sorted((str(r.doc_id), len((r.text or "").encode()) + 16, crc32((r.text or "").encode())) for r in docs.collect())
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in got) == texts
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
    longest = max(r.size for r in got)
    for rows in shards.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert abs(sum(r.size for r in rows) - sum(r.size for r in got) / 7) <= longest


def test_no_rows(no_documents):
    assert sharding.balanced_shards(no_documents, 7, 16).count() == 0


def test_blocks_grow_so_that_the_plan_stays_small(spark):
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"))
    weights = spark.createDataFrame([("large", 3.0), ("small", 1.0)], "source string, weight double")
    got = [r.source for r in mixing.mix_sources(docs, weights, most_blocks=100).orderBy("mix_position").collect()]
    assert len(got) == 60_000
    changes = sum(a != b for a, b in zip(got, got[1:]))
    assert changes < 100  # blocks of 600 documents
    for end in range(0, 60_000, 600):
        assert abs(got[:end].count("small") - end / 4) < 600
