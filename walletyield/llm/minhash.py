"""Near duplicates by MinHash with tensored banding.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of ``LEAST_PERCENT`` or more.

1. Each distinct set gets two small collections of ``HALVES`` half keys, each
   made of ``HALF_HASHES`` minhashes.  Every half key of the first collection is
   combined with every one of the second: HALVES squared table keys cost only
   2 * HALVES * HALF_HASHES minhashes.  Half keys that no other set has are left out.
2. Sets that share a table key form a bucket.  Buckets of equal members count
   once; large ones are cut into cells, each pair of blocks being a cell.
3. Within a cell, parity sketches rule out pairs: a bit holds whether an odd
   number of shingles falls on it, so two sketches never differ in more bits
   than their sets in shingles.  No linked pair is lost.
4. A cell proposes a spanning forest of its closest pairs, which are confirmed
   on the full sets.  Where links leave some of these pairs apart, the cell
   proposes what is left: pairs that the sketches can't rule out and that no
   confirmed links connect yet.  Most texts outside proposed pairs are never shuffled.

A pair of similarity s shares no table key with probability 2 * (1 - s ** HALF_HASHES) ** HALVES at most:
0.007% at 0.8, and less above.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.llm.common import possible_members
from walletyield.llm.simhash import connected_groups
from walletyield.sinks.parquet import stage

SHINGLE_WORDS = 4
LEAST_PERCENT = 80
HALVES = 10
HALF_HASHES = 2
#: Sets in a cell at most, about.
CELL_SETS = 2048
#: Bits of a parity sketch for each shingle, at least.
SKETCH_BITS = 4

_MULTIPLY = np.array([xxhash.xxh64_intdigest(b"multiply", k) | 1 for k in range(2 * HALVES * HALF_HASHES)], np.uint64)
_ADD = np.array([xxhash.xxh64_intdigest(b"add", k) for k in range(2 * HALVES * HALF_HASHES)], np.uint64)
_NO_PAIR = np.float32(2)


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of UTF-8 ``text``, A-Z lower-cased; fewer words are one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    line, size = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1).tolist()
    starts = [0, *ends]
    hashes = (xxhash.xxh64_intdigest(line[a : b - 1]) for a, b in zip(starts, ends[size - 1 :]))
    return np.unique(np.fromiter(hashes, np.uint64, len(words) - size + 1))


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The half keys of both collections, one after the other."""
    least = np.full(len(_ADD), ~np.uint64(0))
    for first in range(0, len(shingles), 4096):  # a very large set is hashed in pieces, to bound memory
        least = np.minimum(least, (shingles[first : first + 4096, None] * _MULTIPLY + _ADD).min(axis=0))
    keys = np.arange(2 * HALVES, dtype=np.uint64)
    for column in least.reshape(-1, HALF_HASHES).T:
        keys = (keys ^ column ^ (column >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return keys


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of ``shingles`` falls on them, as 64-bit words, a power of two of them."""
    bits = max(64, 1 << int(SKETCH_BITS * len(shingles) - 1).bit_length())
    places, times = np.unique(shingles & np.uint64(bits - 1), return_counts=True)
    odd = np.zeros(bits, np.uint8)
    odd[places[times % 2 == 1].astype(np.int64)] = 1
    return np.packbits(odd, bitorder="little").view(np.uint64)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, halves, sketches = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py() or b"")
            digests.append(xxhash.xxh128_digest(shingles.tobytes()))
            sizes.append(len(shingles))
            halves.append(half_keys(shingles).view(np.int64) if len(shingles) else None)
            sketches.append(parity_sketch(shingles).tobytes() if len(shingles) else None)
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(digests, pa.binary()), pa.array(sizes, pa.int64())]
        columns += [pa.array(halves, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
        yield pa.record_batch(columns, ["doc_id", "text_key", "set_key", "n_shingles", "halves", "sketch"])


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(x.as_py() or b"").view(np.int64) for x in batch.column("text")]
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])


def set_distances(sizes: np.ndarray, sketches: list[bytes]) -> np.ndarray:
    """For each pair, the least share of shingles that its sets can differ in, or 2 if it can't be linked."""
    out = np.full((len(sizes), len(sizes)), _NO_PAIR, np.float32)
    widths = np.array([len(x) for x in sketches])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        table = np.stack([np.frombuffer(sketches[k], np.uint64) for k in own])
        wider = np.flatnonzero(widths == 2 * width)  # of linked sets, neither is twice as large; folding keeps parity
        folded = [np.bitwise_xor(*np.frombuffer(sketches[k], np.uint64).reshape(2, -1)) for k in wider]
        others, everything = np.concatenate([own, wider]), np.concatenate([table, np.stack(folded)]) if folded else table
        for row, k in zip(table, own):
            differing = np.bitwise_count(everything ^ row).sum(axis=1, dtype=np.int64)
            both = sizes[others] + sizes[k]
            differing = np.maximum(differing, np.abs(sizes[others] - sizes[k]))
            possible = (100 + LEAST_PERCENT) * differing <= (100 - LEAST_PERCENT) * both
            out[k, others] = out[others, k] = np.where(possible, differing / both, _NO_PAIR)
    np.fill_diagonal(out, _NO_PAIR)
    return out


def closest_links(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect all that possible pairs connect, the closest first: each group picks its closest other."""
    group, left, right = np.arange(len(distances)), [], []
    while True:
        apart = np.where(group[:, None] != group, distances, _NO_PAIR)
        other = apart.argmin(axis=1)
        nearest = apart[np.arange(len(other)), other]
        order = np.lexsort((nearest, group))
        picks = order[np.concatenate(([True], np.diff(group[order]) > 0))]
        picks = picks[nearest[picks] < _NO_PAIR]
        if not len(picks):
            return np.concatenate([*left, picks]), np.concatenate([*right, picks])
        left.append(picks)
        right.append(other[picks])
        while True:  # joined groups take the smallest of their names
            low = np.minimum(group[picks], group[other[picks]])
            name = np.arange(len(group))
            np.minimum.at(name, group[picks], low)
            np.minimum.at(name, group[other[picks]], low)
            if np.array_equal(name[group], group):
                break
            group = name[group]


def _proposals(cell: pa.Table) -> pa.Table:
    """Pairs (cell, a, b) of a cell worth confirming: a spanning forest, or all pairs still apart where groups are known."""
    node, sizes = cell["node"].to_numpy(), cell["n_shingles"].to_numpy()
    distances = set_distances(sizes, cell["sketch"].to_pylist())
    if "root" in cell.column_names:
        root = cell["root"].to_numpy()
        i, j = np.nonzero((distances < _NO_PAIR) & (root[:, None] < root))
    else:
        i, j = closest_links(distances)
    return pa.table({"cell": cell["cell"].to_numpy()[i], "a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j])})


def _shared_keys(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(node, key): the table keys of each set made of half keys that it shares; others can't lead to another set."""
    halves = sets.select("node", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("sets")).where("sets > 1").select("half")
    first, second = (F.collect_list(F.when(side, F.col("half"))) for side in (F.col("place") < HALVES, F.col("place") >= HALVES))
    held = halves.join(shared, "half").groupBy("node").agg(first.alias("first"), second.alias("second"))
    keys = F.flatten(F.transform("first", lambda x: F.transform("second", lambda y: F.xxhash64(x, y))))
    return stage(spark, held.select("node", F.explode(keys).alias("key")), "minhash-keys")


def _cells(spark: SparkSession, sets: DataFrame) -> DataFrame:
    """(cell, node, n_shingles, sketch): the sets that share a table key, in cells of bounded size."""
    filed = _shared_keys(spark, sets)
    buckets = filed.groupBy("key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("node").alias("first"))
    buckets = buckets.where("members > 1").groupBy("members", "who", "first").agg(F.min("key").alias("key"))
    buckets = buckets.select("key", F.ceil(F.col("members") * 2 / CELL_SETS).cast("int").alias("blocks"))
    buckets = buckets.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = filed.join(buckets, "key").select("key", "node", own.alias("own"), other.alias("other"))
    cell = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("cell")
    placed = placed.select(cell, "node").join(sets.select("node", "n_shingles", "sketch"), "node")
    return stage(spark, placed.select("cell", "node", "n_shingles", "sketch"), "minhash-cells")


def _proposed(spark: SparkSession, cells: DataFrame) -> DataFrame:
    return stage(spark, cells.groupBy("cell").applyInArrow(_proposals, "cell long, a long, b long"), "minhash-pairs")


def _nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _full_sets(spark: SparkSession, pairs: DataFrame, sets: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, shingles) for each set in ``pairs`` (a, b)."""
    wanted = stage(spark, _nodes(pairs).join(sets, "node").select("node", "text_key"), "minhash-wanted")
    found = possible_members(texts, wanted, "text_key").join(wanted, "text_key").groupBy("node").agg(F.first("text").alias("text"))
    return stage(spark, found.mapInArrow(_text_sets, "node long, shingles array<long>"), "minhash-sets")


def _cells_left(spark: SparkSession, cells: DataFrame, pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """``cells`` with each set's ``root``: those with a proposed pair that links don't connect, and maybe some others.

    Proposed pairs connect all that can be linked in a cell; where links connect them, nothing is left to find.
    """
    for end in ("a", "b"):
        named = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(named, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    left = stage(spark, pairs.where("root_a <> root_b").select("cell").distinct(), "minhash-cells-left")
    return possible_members(cells, left, "cell").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _confirmed(spark: SparkSession, pairs: DataFrame, full: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar enough."""
    left, right = (full.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in ("a", "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    every = F.size("set_a") + F.size("set_b") - shared
    return stage(spark, pairs.join(left, "a").join(right, "b").where(100 * shared >= LEAST_PERCENT * every).select("a", "b"), "minhash-links")


def _text_key(doc_id: Column, text: Column) -> Column:
    """Names a text and the id that it has, so that one of many copies can be picked."""
    return F.concat(F.unhex(F.md5(text)), F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary"))


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text; other columns are ignored), with its group.

    Returns doc_id, n_shingles (distinct shingles; a text of fewer words than a shingle is one) and component_id (the
    smallest doc_id in the group).  A null text counts as empty; texts without words have no shingles and no links:
    each is a group of its own.  Repeated rows are returned as often as they come.  A null doc_id never names a group
    unless all of the group's ids are null.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("text_key", _text_key(F.col("doc_id"), F.col("text")))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_type}, text_key binary, set_key binary, n_shingles long, halves array<long>, sketch binary"
    marked = stage(spark, texts.mapInArrow(_sketched, columns), "minhash-sketches")
    sets = marked.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.first(F.struct("text_key", "n_shingles", "halves", "sketch")).alias("one")
    )
    sets = stage(spark, sets.select("set_key", "first_id", "one.*", F.monotonically_increasing_id().alias("node")), "minhash-nodes")
    cells, texts = _cells(spark, sets), texts.select("text_key", "text")

    proposed = _proposed(spark, cells)
    pairs = proposed.select("a", "b").distinct()
    full = _full_sets(spark, pairs, sets, texts)  # every set that can have a link is in a first pair
    links = _confirmed(spark, pairs, full)
    roots = stage(spark, connected_groups(spark, links), "minhash-groups")
    apart = _proposed(spark, _cells_left(spark, cells, proposed, roots)).select("a", "b").distinct()
    full = possible_members(full, stage(spark, _nodes(apart), "minhash-wanted"), "node")
    links = links.union(_confirmed(spark, apart, full))

    roots = stage(spark, connected_groups(spark, links), "minhash-groups")
    linked = sets.join(roots, "node").select("set_key", "root", "first_id")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    named = linked.join(groups, "root").select("set_key", "group_id")
    alone = sets.join(roots, "node", "left_anti").select("set_key", F.col("first_id").alias("group_id"))
    placed = marked.where("n_shingles > 0").join(named.union(alone), "set_key").select("doc_id", "n_shingles", F.col("group_id").alias("component_id"))
    return placed.union(marked.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
