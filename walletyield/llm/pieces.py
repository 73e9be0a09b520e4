"""SentencePiece encoding and decoding by a table of distinct marked words.

SentencePiece turns spaces into markers and joins pieces inside what it gets.
When no piece of a model holds a marker behind another character, nothing is
ever joined across the start of a marked word.  A text can then be cut into
marked words (markers and what follows up to the next ones), each distinct
word segmented once, and the ids put together by position.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

MARK = "▁"
SLICE_BYTES = 4 << 20
_MARKS = re.compile(f"[ {MARK}]([ {MARK}]*)")


def load_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file, which tasks get with their code; raises unless words are separable."""
    with open(path, "rb") as file:
        model = file.read()
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(MARK in known.id_to_piece(i).lstrip(MARK) for i in range(known.get_piece_size())):
        raise ValueError(f"{path} has pieces that cross word markers")
    return model


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about SLICE_BYTES, so that the table of distinct words stays small."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield texts.slice(start, end - start)


def encode_texts(processor, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all ``texts`` in a row, and where each text's begin and end; a null or empty text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    odd = pc.match_substring_regex(texts, f"^ |  | $|{MARK}")
    if pc.any(odd).as_py():  # write the first marker of each run as a space and the others as markers
        one_space = [_MARKS.sub(lambda m: " " + MARK * len(m[1]), " " + x)[1:] for x in texts.filter(odd).to_pylist()]
        texts = pc.replace_with_mask(texts, odd, pa.array(one_space, pa.large_string()))
    words = pc.split_pattern(texts, " ")
    numbered = words.values.dictionary_encode()
    table = processor.encode(numbered.dictionary.to_pylist(), num_threads=1)  # the library adds the first marker
    lone = pc.index(numbered.dictionary, pa.scalar("", pa.large_string())).as_py()
    if lone >= 0:  # the library adds no marker to an empty text
        table[lone] = [processor.piece_to_id(MARK)]
    sizes = np.fromiter(map(len, table), np.int64, len(table))
    flat = np.fromiter(chain.from_iterable(table), np.int32, int(sizes.sum()))
    place = numbered.indices.to_numpy()
    empty = words.offsets.to_numpy()[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]
    lengths = sizes[place]
    lengths[empty] = 0
    begins, ends = np.cumsum(sizes) - sizes, np.concatenate(([0], np.cumsum(lengths)))
    ids = flat[np.repeat(begins[place] - ends[:-1], lengths) + np.arange(ends[-1])]
    return ids, ends[words.offsets.to_numpy()]


def _encoded(processor, texts: pa.Array) -> pa.ListArray:
    ids, bounds = encode_texts(processor, texts)
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))


def _decoded(processor, lists: pa.Array) -> pa.Array:
    return pa.array([processor.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in lists], pa.string())


def piece_ids(text: Column, model: bytes) -> Column:
    """The SentencePiece ids of ``text`` as the library gives them, without begin or end ids.

    A null or empty text has no ids.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            yield pa.concat_arrays([_encoded(processor, some) for some in _slices(texts)])

    return encode(text)


def piece_text(ids: Column, model: bytes) -> Column:
    """The text that the library decodes from ``ids``; null or no ids give an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for lists in batches:
            yield _decoded(processor, lists)

    return decode(ids)


def checked_ids(text: Column, model: bytes) -> Column:
    """A struct of ``piece_ids`` and ``round_trip``: whether they decode to ``text``, its markers read as spaces.

    Texts are decoded a slice at a time where they were encoded, so no decoded text leaves the worker.
    """

    @F.arrow_udf("struct<ids: array<int>, round_trip: boolean>")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for texts in batches:
            parts = []
            for some in _slices(texts):
                ids = _encoded(processor, some)
                wanted = pc.replace_substring(pc.fill_null(some, "").cast(pa.string()), MARK, " ")
                parts.append(pa.StructArray.from_arrays([ids, pc.equal(_decoded(processor, ids), wanted)], ["ids", "round_trip"]))
            yield pa.concat_arrays(parts)

    return check(text)
