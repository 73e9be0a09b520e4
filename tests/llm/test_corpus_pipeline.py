"""The mixed order of documents, from the mix to the tokens."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from walletyield.llm.jobs import tokenizer_path
from walletyield.sinks.parquet import stage


@pytest.mark.skipif(not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")), reason="no SentencePiece model")
def test_tokens_keep_the_mixed_order(spark):
    """Spark reads large files first, here those with the last documents of the mix."""
    assert os.path.exists(tokenizer_path())
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit("a few words").alias("text"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("source")
    )
    mixed = corpus_pipeline.mixed_documents(spark, docs, "")
    order = [r.doc_id for r in mixed.orderBy("mix_position").collect()]
    longer = mixed.withColumn("text", F.expr("repeat(sha2(string(doc_id), 256), int(mix_position / 500))"))
    stored = stage(spark, longer.repartitionByRange(6, "mix_position"), "mixed-test")
    tokens = corpus_pipeline.tokenized_documents(spark, stored, "")
    assert [r.doc_id for r in tokens.collect()] == order
    again = stage(spark, tokens, "tokens-test")
    assert [r.doc_id for r in again.orderBy("mix_position").collect()] == order
