"""Helpers that several corpus operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Parts into which the rows of one group are spread; only parts that hold rows cost anything.
SPREAD = 256

#: Bits in one map of ``possible_members``, and the most maps: 32 MB in all.
MAP_BITS = 32_768
MOST_MAPS = 8192


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def running_totals(numbers: Column, block: int = 256) -> Column:
    """For each element of an array of longs, the sum up to and including it.

    Appending to an array copies it, so sums grow inside blocks of the array, and then over the blocks.
    """

    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    def joined(inside: Column) -> Column:
        before = totals(F.transform(inside, lambda t: F.element_at(t, -1)))
        return F.flatten(F.zip_with(inside, F.slice(before, 1, F.size(inside)), lambda t, b: F.transform(F.slice(t, 2, block), lambda x: x + b)))

    def summed(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(block))
        inside = F.transform(starts, lambda start: totals(F.slice(values, start, block)))
        return F.get(F.transform(F.array(inside), joined), 0)

    return F.get(F.transform(F.array(numbers), summed), 0)  # one-element arrays: each step is computed once


def with_group_totals(rows: DataFrame, keys: list[str], spread: Column, totals: dict[str, tuple[Column, Callable]]) -> DataFrame:
    """Add totals of each row's group, without bringing a large group into one task.

    ``totals`` maps a new column to its aggregate over rows and the function that merges partial results.
    Rows are spread over parts of their group by ``spread``; the group's totals go back to the parts that exist,
    and rows join them by group and part.  Keys must not be null.  ``rows`` is read twice: pass a stored table
    or a cheap selection.
    """
    part = F.pmod(F.xxhash64(spread), F.lit(SPREAD)).cast("int")
    parts = rows.groupBy(*keys, part.alias("part")).agg(*[first.alias(name) for name, (first, _) in totals.items()])
    groups = parts.groupBy(*keys).agg(
        *[merge(name).alias(name) for name, (_, merge) in totals.items()], F.collect_list("part").alias("parts")
    )
    groups = groups.withColumn("part", F.explode("parts")).drop("parts")
    return rows.withColumn("part", part).join(groups, [*keys, "part"])


def possible_members(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``wanted``: all that are, and about an eighth of the others.

    Used before a join with few matches, so that it needn't shuffle wide rows that match nothing.  Hashes of the wanted
    keys set bits in maps that every task gets.  Above thirty million wanted keys, more of the other rows stay.
    ``wanted`` is read twice: pass a stored table.
    """
    maps = min(MOST_MAPS, 1 + wanted.count() * 8 // MAP_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(maps * MAP_BITS))
    number, bit = F.floor(place / MAP_BITS), place % MAP_BITS
    filled = wanted.groupBy(number.alias("map_number")).agg(F.bitmap_construct_agg(bit).alias("map_bits"))
    byte = F.conv(F.hex(F.substring("map_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("map_number", number).join(F.broadcast(filled), "map_number")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)


def document_key(doc_id: Column, text_sha256: Column) -> Column:
    """Text that identifies a document's id and text together; a null id differs from every other."""
    return F.concat_ws(":", F.coalesce(doc_id.cast("string"), F.lit("null")), text_sha256)


def keep_documents(docs: DataFrame, keep: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and lower-cased text are in ``keep`` (doc_id, text_sha256), each once.

    Rows that repeat both id and text leave one row.  Texts move once, spread by id and text.
    """
    sha = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    keyed = docs.select(document_key(F.col("doc_id"), sha).alias("key"), F.struct(*docs.columns).alias("row"))
    wanted = keep.select(document_key(F.col("doc_id"), F.col("text_sha256")).alias("key"))
    return keyed.join(wanted, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
