"""Near duplicates by SimHash, with tables of distances to reference fingerprints.

Two documents are linked when their 64-bit fingerprints differ in at most
``MAX_BITS`` bits.  Work runs over distinct fingerprints:

1. The 64 bits fall into seven blocks.  Four changed bits touch at most four
   blocks, so linked fingerprints agree on three whole blocks at least; each
   fingerprint is filed under its 35 choices of three blocks.
2. Within a file, each fingerprint's Hamming distances to reference
   fingerprints are computed once.  By the triangle inequality linked
   fingerprints differ by at most ``MAX_BITS`` in every such coordinate; pairs
   that differ by more are discarded and the survivors verified bit by bit.
   Each file yields a spanning set of links, never all of its pairs.
3. A file above ``FILE_LIMIT`` fingerprints is cut into blocks, and each pair
   of blocks is compared in a task of its own.
4. Links become groups by repeatedly pointing every fingerprint at the
   smallest neighbour, in tables written under the checkpoint folder.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.sinks.parquet import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
FILE_LIMIT = 4096

#: Bits of the seven blocks; any two fingerprints MAX_BITS apart agree on at least three of them.
BLOCK_BITS = (9, 9, 9, 9, 9, 9, 10)

#: Reference fingerprints: bit b of number k is the parity of b & k, so that any two of them are 32 bits apart.
REFERENCES = np.array([sum((bin(b & k).count("1") & 1) << b for b in range(64)) for k in (1, 2, 4, 8, 16, 32, 63, 21)], np.uint64)


def fingerprint(text: bytes) -> int:
    """SimHash of UTF-8 ``text``: its A-Z lower-cased, its words' shingles hashed with XXH64, majority per bit.

    A text of fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    line, size = b" ".join(words), min(SHINGLE_WORDS, len(words))
    starts = np.concatenate(([0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1))).tolist()
    total, count = np.zeros(64, np.int64), len(words) - size + 1
    for first in range(0, count, 1 << 16):  # a very long text is hashed in pieces, to bound memory
        some = range(first, min(count, first + (1 << 16)))
        hashes = np.array([xxhash.xxh64_intdigest(line[starts[i] : starts[i + size] - 1], HASH_SEED) for i in some], ">u8")
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > count).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x.as_py() or b"" for x in batch.column("text")]
        prints = np.array([fingerprint(x) for x in texts], np.uint64).view(np.int64)
        digests = [hashlib.sha256(x.lower()).hexdigest() for x in texts]
        yield pa.record_batch([batch.column("doc_id"), pa.array(prints), pa.array(digests, pa.string())], ["doc_id", "bits", "text_sha256"])


def groups_of(prints: np.ndarray) -> np.ndarray:
    """For each of the distinct ``prints``, the smallest one reachable over links inside this array."""
    prints = np.sort(prints)
    table = np.bitwise_count(prints[:, None] ^ REFERENCES[None, :]).astype(np.int8)
    left, right = [], []
    for first in range(0, len(prints), 256):
        rows = slice(first, first + 256)
        near = np.ones((len(prints[rows]), len(prints)), bool)
        for k in range(len(REFERENCES)):
            near &= np.abs(table[rows, k, None] - table[None, :, k]) <= MAX_BITS
        i, j = np.nonzero(near)
        i += first
        real = (i < j) & (np.bitwise_count(prints[i] ^ prints[j]) <= MAX_BITS)
        left.append(i[real])
        right.append(j[real])
    i, j, root = np.concatenate(left), np.concatenate(right), np.arange(len(prints))
    while True:
        lowest = root.copy()
        np.minimum.at(lowest, i, root[j])
        np.minimum.at(lowest, j, root[i])
        lowest = lowest[lowest]
        if np.array_equal(lowest, root):
            return np.stack([prints, prints[root]])
        root = lowest


def _link_files(limit: int | None):
    """Reads (file, bits) sorted by file; yields links (a, b), and the rows of files above ``limit`` as (a, file)."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["a", "b", "file"]
        rest, large = (np.empty(0, np.int64), np.empty(0, np.int64)), None
        for batch in chain(batches, [None]):
            file, bits = rest if batch is None else (np.concatenate([r, batch.column(c).to_numpy()]) for r, c in zip(rest, ("file", "bits")))
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(file)) + 1, [len(file)])) if len(file) else np.zeros(1, int)
            sizes, a, b, over = np.diff(cuts), [], [], []
            for k in np.flatnonzero(sizes > 0):
                own = slice(cuts[k], cuts[k + 1])
                last = batch is not None and k == len(sizes) - 1
                if file[cuts[k]] == large or (limit and sizes[k] > limit):
                    large = file[cuts[k]]
                    over.append(own)
                elif not last and sizes[k] > 1:
                    prints, root = groups_of(np.unique(bits[own].view(np.uint64)))
                    linked = prints != root
                    a.append(prints[linked].view(np.int64))
                    b.append(root[linked].view(np.int64))
                if last:
                    rest = (file[:0], bits[:0]) if over and over[-1] == own else (file[own], bits[own])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.record_batch([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64())], names)
            for own in over:
                yield pa.record_batch([pa.array(bits[own]), pa.nulls(own.stop - own.start, pa.int64()), pa.array(file[own])], names)

    return links


def _links(spark: SparkSession, prints: DataFrame) -> DataFrame:
    """Links (a, b) between the distinct fingerprints ``prints`` (bits) that connect all within MAX_BITS."""
    starts = np.cumsum((0, *BLOCK_BITS)).tolist()
    masks = [sum(((1 << BLOCK_BITS[k]) - 1) << starts[k] for k in kept) for kept in combinations(range(len(BLOCK_BITS)), 3)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    files = F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    filed = prints.select(F.explode(files).alias("file"), "bits")
    out = "a long, b long, file long"
    found = stage(spark, filed.repartition("file").sortWithinPartitions("file").mapInArrow(_link_files(FILE_LIMIT), out), "near-duplicate-links")
    large = found.where("file is not null").select("file", F.col("a").alias("bits"))
    blocks = large.groupBy("file").agg(F.ceil(F.count("*") / (FILE_LIMIT // 2)).cast("int").alias("blocks"))
    own, other = F.pmod(F.xxhash64("bits"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = large.join(blocks, "file").select("file", "bits", own.alias("own"), other.alias("other"))
    cells = cells.select(F.xxhash64("file", F.least("own", "other"), F.greatest("own", "other")).alias("file"), "bits")
    more = cells.repartition("file").sortWithinPartitions("file").mapInArrow(_link_files(None), out)
    return found.where("file is null").select("a", "b").unionByName(more.select("a", "b"))


def connected_groups(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``links`` (a, b).

    Each pass points nodes at the smallest neighbour, first from the larger
    and then from the smaller side, until no link changes.  No pass gathers a
    node's neighbours; links never go to the driver.
    """

    def directed(edges: DataFrame) -> DataFrame:
        return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))

    edges = stage(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "group-links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = directed(edges)
        # Minima are stored before links join them, so that adaptive execution can split the links of a hot node.
        least = stage(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "group-minima")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        larger = stage(spark, larger, "group-links")
        least = stage(spark, larger.groupBy("a").agg(F.min("b").alias("low")), "group-minima")
        joined = larger.join(least, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
        edges = stage(spark, smaller.where("a <> b").distinct(), "group-links")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text; other columns are ignored), with its group.

    Returns doc_id, fingerprint (16 lowercase hex digits), component_id (the smallest doc_id in the group),
    cluster (the group's smallest fingerprint, as a number) and text_sha256 (of the text with A-Z lower-cased).
    A null text counts as empty; empty texts share fingerprint 0.  A null doc_id never names a group unless
    all of the group's ids are null.  Repeated rows are returned as often as they come.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    marked = stage(spark, texts.mapInArrow(_fingerprints, f"doc_id {doc_type}, bits long, text_sha256 string"), "fingerprints")
    prints = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_groups(spark, _links(spark, prints.select("bits")))
    roots = stage(spark, roots.select(F.col("node").alias("bits"), F.col("root").alias("cluster")), "near-duplicate-groups")
    linked = prints.join(roots, "bits")
    groups = linked.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    named = linked.select("bits", "cluster").join(groups, "cluster").select("bits", "cluster", "component_id")
    alone = prints.join(roots, "bits", "left_anti").select("bits", F.col("bits").alias("cluster"), F.col("first_id").alias("component_id"))
    named = named.union(alone)
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return marked.join(named, "bits").select("doc_id", digits.alias("fingerprint"), "component_id", "cluster", "text_sha256")


def one_of_each_group(near: DataFrame) -> DataFrame:
    """(doc_id, text_sha256) of the document that stays of each group: the smallest id, then the smallest digest."""
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_sha256"))
    return near.groupBy("cluster").agg(F.min(order).alias("best")).select("best.doc_id", "best.text_sha256")
