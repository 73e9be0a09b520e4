"""Encoding by distinct words against the SentencePiece library on whole texts."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from walletyield.llm import pieces
from walletyield.llm.jobs import tokenizer_path

PARTS = ["a", "the ", "ing", " ", "  ", "▁", "\n", "\t", "\x00", "é", "中", "🙂", "<s>", "　", " ", "�"]


@pytest.fixture(scope="module")
def model():
    if not os.path.exists(tokenizer_path()):
        pytest.skip("no SentencePiece model")
    return pieces.load_model(tokenizer_path())


def test_ids_and_texts_match_the_library(spark, documents, model):
    pick = random.Random(2)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randint(0, 25))) for _ in range(2000)]
    texts += [r.text for r in documents.collect()]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    df = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    coded = df.withColumn("ids", pieces.piece_ids(F.col("text"), model)).withColumn("back", pieces.piece_text(F.col("ids"), model))
    for r in coded.collect():
        ids = library.encode(r.text or "")
        assert r.ids == ids, r.text
        assert r.back == (library.decode(ids) if ids else ""), r.text


def test_no_rows(no_documents, model):
    assert no_documents.select(pieces.piece_ids(F.col("text"), model)).collect() == []


def test_checked_ids_are_those_of_the_encoder(spark, model):
    """Nulls, blanks, markers, control characters and a text of several slices."""
    texts = [None, "", " ", "a  b ", "▁x▁▁y", "line\n\nline\t", "日本語 text é", "word " * 1_200_000, "a  b "]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").coalesce(1)
    got = rows.select("n", pieces.piece_ids(F.col("text"), model).alias("ids"), pieces.checked_ids(F.col("text"), model).alias("checked"))
    same = (F.col("ids") == F.col("checked.ids")).alias("same")
    assert all(r.same and r.round_trip for r in got.select(same, "checked.round_trip").collect())
