"""Fill-in-the-middle examples by rotating blocks of a text in place.

Two cuts between tokens divide a text into prefix, middle and suffix.  A
sentinel goes in front of each part, and parts change places by rotations: a
run of bytes is rotated by reversing its two parts and then the whole.  The
inverse rotations give back the exact text, so nothing but the example has to
be stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SEED = 42
#: Of 100 texts, those that are rearranged, and of 100 of these, those with the suffix first.
REARRANGED_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80

_IS_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_FIELDS = StructType([
    StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
    StructField("middle_chars", LongType()), StructField("output", StringType()),
])


def token_ends(text: np.ndarray) -> np.ndarray:
    """Where each token of the UTF-8 bytes ``text`` ends: a word with the blanks before it, or blanks at the end."""
    blank = _IS_BLANK[text]
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    return np.append(ends, len(text)) if len(text) else ends


def rotate(data: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange ``data[start:middle]`` and ``data[middle:end]`` by three reversals."""
    for a, b in ((start, middle), (middle, end), (start, end)):
        data[a:b] = data[a:b][::-1]


def rearrange(text: bytes, first: int, second: int, suffix_first: bool) -> bytes:
    """``text``, cut at ``first`` and ``second``, with sentinels: prefix, suffix, middle or suffix, prefix, middle."""
    data = bytearray(text)
    for at, sentinel in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        data[at:at] = sentinel
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    rotate(data, 0 if suffix_first else middle, suffix, len(data))
    return bytes(data)


def restore(output: bytes, form: str) -> bytes:
    """The text that ``rearrange`` turned into ``output``."""
    if form == "plain":
        return output
    data = bytearray(output)
    rotate(data, data.index(SUFFIX), data.index(PREFIX if form == "spm" else MIDDLE), len(data))
    for sentinel in (SUFFIX, MIDDLE, PREFIX):
        at = data.index(sentinel)
        del data[at : at + len(sentinel)]
    return bytes(data)


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def make_example(text: bytes, draws: tuple[int, int, int, int]) -> tuple[int, str, int | None, int | None, bytes]:
    """(tokens, form, characters of the prefix, of the middle, output) of one text; the draws choose cuts and form."""
    data = np.frombuffer(text, np.uint8)
    ends = token_ends(data)
    n = len(ends)
    if not n or draws[2] % 100 >= REARRANGED_PERCENT or any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    suffix_first = draws[3] % 100 < SUFFIX_FIRST_PERCENT
    output = rearrange(text, first, second, suffix_first)
    return n, "spm" if suffix_first else "psm", _characters(data[:first]), _characters(data[first:second]), output


@F.arrow_udf(_FIELDS)
def _examples(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
    for texts, *draws in batches:
        rows = [make_example(t.as_py(), d) for t, d in zip(texts, zip(*(d.to_pylist() for d in draws)))]
        *columns, outputs = (pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types))
        yield pa.StructArray.from_arrays([*columns, outputs.cast(pa.string())], _FIELDS.names)


@F.arrow_udf(StringType())
def restored_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The exact text behind an example, from its output and form."""
    for outputs, forms in batches:
        yield pa.array([restore(o.as_py().encode(), f.as_py()) for o, f in zip(outputs, forms)], pa.binary()).cast(pa.string())


def draws(doc_id: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2 ** 32 that depend on ``doc_id`` and ``seed`` alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame) -> DataFrame:
    """One row for each document of ``docs`` (doc_id, text; other columns are ignored) with its training example.

    Returns doc_id, n (tokens), form (plain, psm or spm), prefix_chars, middle_chars (null if plain) and output.  Empty
    texts, null ones included, and texts that hold a sentinel themselves stay plain.  A null doc_id draws like an empty
    one; repeated rows give equal examples.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", _examples(text, *draws(F.col("doc_id"))).alias("example")).select("doc_id", "example.*")
