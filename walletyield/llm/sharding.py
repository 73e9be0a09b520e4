"""Contiguous shards of nearly equal size, from prefix sums of sizes.

Rows get a fixed order by a hash of their content, in which equal contents are
neighbours.  The order is cut into small ranges; sums over the ranges tell
each range where it begins, and a window inside each range does the rest.  No
task holds more than one range, however many rows share one content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletyield.sinks.parquet import stage

#: Ranges of the order, and parts of each range, so that copies of one text spread over many.
RANGES = 4096


def running_totals(rows: DataFrame, content: Column, tie: Column, size: Column) -> DataFrame:
    """Add ``bytes_before``, ``rows_before`` and ``total_bytes`` to ``rows``, in the order of ``content`` hashes.

    ``tie`` orders and spreads rows of equal content; rows equal in both may swap places.
    """
    placed = rows.withColumns({
        "_size": size, "_hash": F.xxhash64(content), "_tie": F.xxhash64(tie, F.lit(1)),
    }).withColumns({"_range": F.pmod("_hash", F.lit(RANGES)), "_part": F.pmod("_tie", F.lit(RANGES))})
    parts = placed.groupBy("_range", "_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("rows"))
    ranges = parts.groupBy("_range").agg(F.sum("bytes").alias("range_bytes"), F.sum("rows").alias("range_rows"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # over RANGES rows at most
    ranges = ranges.select(
        "_range", F.coalesce(F.sum("range_bytes").over(earlier), F.lit(0)).alias("range_bytes"),
        F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("range_rows"),
        F.sum("range_bytes").over(Window.partitionBy()).alias("total_bytes"),
    )
    earlier = Window.partitionBy("_range").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.join(F.broadcast(ranges), "_range").select(
        "_range", "_part", "total_bytes",
        (F.col("range_bytes") + F.coalesce(F.sum("bytes").over(earlier), F.lit(0))).alias("_bytes_start"),
        (F.col("range_rows") + F.coalesce(F.sum("rows").over(earlier), F.lit(0))).alias("_rows_start"),
    )
    inside = Window.partitionBy("_range", "_part").orderBy("_hash", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({"_bytes": F.sum("_size").over(inside), "_rows": F.count("*").over(inside)})
    return summed.join(starts, ["_range", "_part"]).withColumns({
        "bytes_before": F.col("_bytes_start") + F.col("_bytes") - F.col("_size"),
        "rows_before": F.col("_rows_start") + F.col("_rows") - 1,
    }).drop("_size", "_hash", "_tie", "_range", "_part", "_bytes", "_rows", "_bytes_start", "_rows_start")


def balanced_shards(docs: DataFrame, shards: int, overhead: int) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text; other columns are ignored) into one of ``shards`` shards.

    A document counts as its UTF-8 bytes plus ``overhead``; a null text has no bytes.  Returns doc_id, size, text_crc32,
    shard (from 0) and slot (its place in the shard, from 0 without gaps).  The order is cut at equal shares of all
    bytes, each document going where its middle falls, so a shard misses its share by less than one document at
    either end.  Copies of a text are neighbours up to a 4096th of the order.  Repeated rows each get a slot.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    rows = docs.select("doc_id", (F.length(data) + F.lit(overhead)).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), F.xxhash64(data).alias("content"))
    rows = stage(docs.sparkSession, rows, "document-sizes")  # texts are read once
    placed = running_totals(rows, F.col("content"), F.col("doc_id"), F.col("size"))
    middle = F.col("bytes_before") + F.col("size") / 2
    shard = F.least(F.floor(middle * shards / F.col("total_bytes")), F.lit(shards - 1)).cast("int")
    placed = placed.select("doc_id", "size", "text_crc32", shard.alias("shard"), "rows_before")
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("first")).alias("slot")
    )
