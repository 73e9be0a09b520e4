"""Exact duplicates by recipes of content-defined chunks.

Texts are cut where their content says so: after a byte at which a rolling
hash of the last bytes ends in zeros.  Passages that texts share therefore
give the same chunks wherever they stand.  Each distinct chunk gets one
number, after its SHA-256 has confirmed what its short hash suggests, and a
document becomes its recipe: the ordered list of its chunks' numbers.  Texts
are equal when their recipes are.  Each text is read once and never moved;
only hashes and numbers are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.llm.common import with_group_totals
from walletyield.sinks.parquet import stage

#: Bytes the rolling hash looks back on, and the trailing zero bits at which it cuts: chunks of 4 KB on average.
WINDOW = 16
ZERO_BITS = 12
#: A passage without a cut, such as one repeated character, is cut at multiples of this many bytes.
LONGEST = 1 << 16

_MIX = np.random.default_rng(7).integers(0, 1 << 32, 256, dtype=np.uint32)


def cut_points(text: bytes) -> list[int]:
    """Ends of the chunks of ``text``, the last being its length; none for an empty text."""
    ends = []
    for first in range(0, len(text), 1 << 20):  # in pieces with an overlap, to bound memory
        start = max(0, first - WINDOW + 1)
        mixed = _MIX[np.frombuffer(text[start : first + (1 << 20)], np.uint8)]
        rolling = mixed.copy()
        for back in range(1, min(WINDOW, len(mixed))):
            rolling[back:] += mixed[:-back] << np.uint32(back)
        found = np.flatnonzero(rolling >> np.uint32(32 - ZERO_BITS) == 0) + start + 1
        ends.extend(found[found > first].tolist())
    out, last = [], 0
    for end in [*ends, len(text)]:
        out.extend(range(last + LONGEST, end, LONGEST))
        if end > last:
            out.append(end)
        last = end
    return out


def _chunked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    chunk = pa.struct([("short", pa.int64()), ("sha256", pa.binary())])
    for batch in batches:
        digests, chunks = [], []
        for value in batch.column("text"):
            text = (value.as_py() or b"").lower()
            ends = cut_points(text)
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            digests.append(hashlib.sha256(text).hexdigest())
            chunks.append([{"short": xxhash.xxh64_intdigest(x) - (1 << 63), "sha256": hashlib.sha256(x).digest()} for x in parts])
        rows = pa.array(np.arange(row, row + len(digests)), pa.int64())
        row += len(digests)
        yield pa.record_batch([rows, batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(chunks, pa.list_(chunk))], ["row", "doc_id", "text_sha256", "chunks"])


def recipes(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, doc_id, text_sha256, recipe) for each document: the numbers of its chunks in order; none if empty."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {doc_type}, text_sha256 string, chunks array<struct<short: long, sha256: binary>>"
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    cut = stage(spark, texts.mapInArrow(_chunked, schema), "text-chunks")
    used = cut.select("row", F.posexplode("chunks").alias("place", "chunk")).select("row", "place", "chunk.*")
    known = used.groupBy("short", "sha256").agg(F.count("*").alias("uses")).withColumn("number", F.monotonically_increasing_id())
    numbered = used.join(stage(spark, known, "chunk-numbers"), ["short", "sha256"])
    lists = numbered.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("place", "number"))).alias("steps"))
    out = cut.select("row", "doc_id", "text_sha256").join(lists, "row", "left")
    return out.select("row", "doc_id", "text_sha256", F.coalesce("steps.number", F.array().cast("array<long>")).alias("recipe"))


def exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text; other columns are ignored) with its group of equal texts.

    Texts are equal when they are identical after A-Z are lower-cased; a null text counts as empty.  Returns doc_id,
    keep_id (the group's largest doc_id, null only if all are), group_size, kept, text_sha256 (of the lower-cased
    text) and n_chunks.  Exactly one row of each group is kept, also where a document is repeated.
    """
    listed = stage(spark, recipes(spark, docs), "text-recipes")
    newest = F.struct(F.col("doc_id"), F.col("row"))
    groups = with_group_totals(
        listed, ["recipe"], F.col("row"), {"newest": (F.max(newest), F.max), "group_size": (F.count("*"), F.sum)}
    )
    return groups.select(
        "doc_id", F.col("newest.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("newest.row")).alias("kept"),
        "text_sha256", F.size("recipe").alias("n_chunks"),
    )
