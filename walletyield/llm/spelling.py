"""Spelling variants: words one edit apart, grouped under their most frequent form.

Of two words one edit apart, either the first half or the rest is equal.  So
the vocabulary is sorted twice, by words and by reversed words, and cut into
files of words that share such a part.  A file is scanned as a sorted list: a
row of the edit matrix belongs to a prefix, and all words behind that prefix
reuse it.  Only the three cells around the diagonal are kept, and where all of
them exceed one edit, the whole range of words with that prefix is skipped.
All words of a file are looked up in one scan, side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.llm.common import ascii_lower
from walletyield.sinks.parquet import stage

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form must be this many times as frequent as its variant.
DOMINANCE = 2
#: Words that are compared side by side, about; larger files are cut into blocks, and each pair of blocks is compared.
FILE_WORDS = 4096


def word_counts(words: DataFrame) -> DataFrame:
    """(word, n) for the words of ``words`` (word) that are long and frequent enough."""
    long_enough = words.where(F.char_length("word") >= LEAST_LENGTH)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)


def text_words(text: Column) -> Column:
    """The runs of letters in ``text``, A-Z lower-cased, as an array; a null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(LETTERS), 0)


def _ranges(starts: np.ndarray, ends: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Divide each range at the sorted ``cuts``, which hold every start; returns (number of the range, start, end)."""
    first, last = np.searchsorted(cuts, starts), np.searchsorted(cuts, ends)
    parts = last - first
    which = np.repeat(np.arange(len(starts)), parts)
    at = np.arange(len(which)) - np.repeat(np.cumsum(parts) - parts, parts) + first[which]
    return which, cuts[at], np.where(at + 1 == last[which], ends[which], np.append(cuts, 0)[at + 1])


def one_edit_apart(words: list[str], files: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes (i, j) of all words one edit apart in one file, each pair in both orders.

    ``words`` are sorted by file and then by code points, and distinct within a file.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes) - sizes
    text = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.uint32(0))

    def letter(word: np.ndarray, place: int) -> np.ndarray:
        """Code points, 0 outside a word."""
        inside = (place >= 0) & (place < sizes[word])
        return np.where(inside, text[np.where(inside, begins[word] + place, 0)], 0)

    new_prefix = np.concatenate(([True], files[1:] != files[:-1]))
    starts = np.flatnonzero(new_prefix)
    ends = np.append(starts[1:], len(words))
    query, unfinished = np.arange(len(words)), np.arange(len(words))
    start, end = np.repeat(starts, ends - starts), np.repeat(ends, ends - starts)
    # Edits between the prefix so far and the query's first letters: one less than the prefix has, as many, one more.
    row = np.tile(np.array([2, 0, 1], np.int8), (len(words), 1))
    left, right, depth = [], [], 0
    while len(query):
        unfinished = unfinished[sizes[unfinished] > depth]
        new_prefix[unfinished] |= letter(unfinished, depth) != letter(unfinished - 1, depth)
        which, start, end = _ranges(start, end, np.flatnonzero(new_prefix))
        query, before, added = query[which], row[which], letter(start, depth)
        whole = added == 0  # a word of the list ends here: what is left of the query counts as edits
        missing = sizes[query] - depth
        edits = np.where(np.abs(missing) <= 1, before[np.arange(len(before)), np.clip(missing, -1, 1) + 1], 2)
        hit = whole & (edits == 1)
        left.append(query[hit])
        right.append(start[hit])
        query, start, end, before, added = (x[~whole] for x in (query, start, end, before, added))
        row = np.empty_like(before)
        for k in range(3):
            cell = before[:, k] + (letter(query, depth + k - 1) != added)
            if k < 2:
                cell = np.minimum(cell, before[:, k + 1] + 1)
            if k:
                cell = np.minimum(cell, row[:, k - 1] + 1)
            row[:, k] = np.minimum(cell, 2)
        near = row.min(axis=1) <= 1
        query, start, end, row = (x[near] for x in (query, start, end, row))
        depth += 1
    return np.concatenate([query, *left]), np.concatenate([query, *right])


def _near_words(slot: pa.Table) -> pa.Table:
    """(word, near, near_n) for the words one edit apart in the files of ``slot`` (file, rest, word, n)."""
    slot = slot.sort_by([("file", "ascending"), ("rest", "ascending")])
    i, j = one_edit_apart(slot["rest"].to_pylist(), slot["file"].combine_chunks().dictionary_encode().indices.to_numpy())
    return pa.table({"word": slot["word"].take(i), "near": slot["word"].take(j), "near_n": slot["n"].take(j)})


def _filed(words: DataFrame) -> DataFrame:
    """(file, rest, word, n): each word filed by either half, what is left of it, for pairs whose longer word has its length or one more."""
    size, length = F.char_length("word"), F.col("length")
    half = F.floor(length / 2).cast("int")
    sized = words.withColumn("length", F.explode(F.array(size, size + 1)))
    front = F.struct(F.concat_ws(">", length, F.left("word", half)).alias("file"), F.substr("word", half + 1).alias("rest"))
    back = F.struct(F.concat_ws("<", length, F.right("word", length - half)).alias("file"), F.left("word", size - length + half).alias("rest"))
    return sized.select("word", "n", F.explode(F.array(front, back)).alias("place")).select("place.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all distinct ``words`` (word, n) one inserted, deleted or replaced code point apart."""
    filed = _filed(words)
    files = filed.groupBy("file").agg(F.count("*").alias("size")).where("size > 1")
    blocks = files.select("file", F.ceil(F.col("size") * 2 / FILE_WORDS).cast("int").alias("blocks"))
    blocks = blocks.withColumn("blocks", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1))
    own, other = F.pmod(F.xxhash64("rest"), F.col("blocks")), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = filed.join(blocks, "file").select("file", "rest", "word", "n", own.alias("own"), other.alias("other"))
    cell = F.concat_ws(" ", "file", F.least("own", "other"), F.greatest("own", "other"))
    slots = words.count() * 4 // FILE_WORDS + 1
    slotted = placed.select(F.pmod(F.xxhash64(cell), F.lit(slots)).alias("slot"), cell.alias("file"), "rest", "word", "n")
    return slotted.groupBy("slot").applyInArrow(_near_words, "word string, near string, near_n long").distinct()


def last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """(word, root): where each word of ``forms`` (word, form) ends when forms are followed; each pass doubles the steps."""
    roots = stage(spark, forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage(spark, roots.join(further, "root", "left"), "word-roots")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """One row for each word of ``words`` (word, n; distinct and not null) with the form that it is a variant of.

    Returns word, form, root, n, n_near and form_n.  n_near counts the words one edit apart.  form is the most frequent
    of them, the first in code-point order among equals, if it is at least DOMINANCE times as frequent as the word; else
    null, as is form_n.  root is the last word when forms are followed, the word itself without a form.
    """
    words = stage(spark, words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.rank") >= DOMINANCE * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(dominant, F.col("best.near")).alias("form"), F.when(dominant, -F.col("best.rank")).alias("form_n"),
    )
    found = stage(spark, found, "word-forms")
    roots = last_forms(spark, found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
