"""Interleaving sources so that their target weights hold all the way through.

Each source's documents form blocks.  A source of weight w must have its
k-th block out between times k / w and (k + 1) / w, counted in blocks.  Time
runs in slots of one block, and each slot goes to the released block with the
earliest deadline.  At any time every source is then less than one block away
from its share, which random or round-robin orders don't give.

Every block's slot is planned from its source's exact weight, so nothing is
rounded that could add up.  The plan has one entry for each block, not for each
document, and blocks grow with the corpus: planning takes seconds at any size,
and no source is ever off by more than a four-millionth of all documents, or 64.
When a source runs out, its later slots stay empty and the others keep their
proportions.
"""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from math import ceil, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a block in all but huge corpora.
BLOCK_DOCUMENTS = 64
#: Full blocks of a corpus at most; each source may add one that isn't full.
MOST_BLOCKS = 4_000_000
#: Weights are document counts to this power: between equal shares (0) and the corpus as it is (1).
TEMPERATURE = 0.7
#: Parts of a source, in each of which documents are numbered apart.
PARTS = 4096
#: Times this close to a whole slot are that slot: larger than errors of floating point.
TINY = 1e-6


def block_slots(blocks: Sequence[int], weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(source, block, slot) of every block, by slot; source k has ``blocks[k]`` blocks and the weight ``weights[k]``."""
    total = sum(weights)
    periods, done = [total / w for w in weights], [0] * len(blocks)
    waiting, released = [(0, s) for s, n in enumerate(blocks) if n], []
    heapify(waiting)
    sources, numbers, slots, now = array("q"), array("q"), array("q"), 0
    while waiting or released:
        if not released:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            s = heappop(waiting)[1]
            heappush(released, (ceil((done[s] + 1) * periods[s] - TINY), s))
        s = heappop(released)[1]
        sources.append(s)
        numbers.append(done[s])
        slots.append(now)
        done[s] += 1
        if done[s] < blocks[s]:
            heappush(waiting, (floor(done[s] * periods[s] + TINY), s))
        now += 1
    return tuple(np.array(column, "int64") for column in (sources, numbers, slots))


def tempered_weights(docs: DataFrame) -> DataFrame:
    """(source, weight) for each source, null included: its number of documents to the power ``TEMPERATURE``."""
    return docs.groupBy("source").agg((F.count("*") ** TEMPERATURE).alias("weight"))


def _source_key() -> Column:
    """Text that differs between all sources and is not null for the null source."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")


def _planned_blocks(rows: DataFrame, weights: DataFrame, most_blocks: int) -> tuple[DataFrame, int]:
    """(_source, _block, _slot) for each block of ``rows`` (_source), and the documents of a block.

    Sizes of sources and the plan pass the Spark driver: ``most_blocks`` entries and one for each source at most.
    """
    given = weights.groupBy(_source_key()).agg(F.max("weight").cast("double").alias("weight"))
    sizes = rows.groupBy("_source").count()
    least = F.coalesce(given.select(F.min("weight").alias("least")).scalar(), F.lit(1.0))
    found = sizes.join(given, "_source", "left").select("_source", "count", F.coalesce("weight", least).alias("weight"))
    table = found.toArrow().sort_by("_source")
    counts = table["count"].to_pylist()
    block = max(BLOCK_DOCUMENTS, ceil(sum(counts) / most_blocks))
    sources, blocks, slots = block_slots([ceil(n / block) for n in counts], table["weight"].to_pylist())
    planned = pa.table({"_source": table["_source"].take(pa.array(sources)), "_block": blocks, "_slot": slots})
    return rows.sparkSession.createDataFrame(planned), block


def mix_sources(docs: DataFrame, weights: DataFrame, most_blocks: int = MOST_BLOCKS) -> DataFrame:
    """``docs`` with ``mix_position``: sorted by it, every stretch holds the sources at their weights.

    ``weights`` (source, weight) has relative weights above 0; a source that it lacks gets the smallest of them.  The
    null source is one like any other.  Positions are distinct and ascend without being gapless.  Every document is
    placed once, repeated rows included; within a source the order is by hash of doc_id.  An empty table stays empty.
    A column named ``mix_position`` in ``docs`` is replaced.
    """
    columns = [c for c in docs.columns if c != "mix_position"]
    order = F.xxhash64("doc_id")
    rows = docs.select(F.struct(*columns).alias("row"), _source_key(), order.alias("_order"), F.pmod(order, F.lit(PARTS)).alias("_part"))
    parts = rows.groupBy("_source", "_part").count()
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_source", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy("_source", "_part").orderBy("_order")) - 1
    place = F.col("_start") + F.col("_inside")
    planned, block = _planned_blocks(rows, weights, most_blocks)
    placed = rows.withColumn("_inside", inside).join(starts, ["_source", "_part"]).select(
        "row", "_source", F.floor(place / block).alias("_block"), F.pmod(place, F.lit(block)).alias("_offset")
    )
    return placed.join(planned, ["_source", "_block"]).select("row.*", (F.col("_slot") * block + F.col("_offset")).alias("mix_position"))
