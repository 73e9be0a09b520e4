"""From raw documents to tokens: each stage is stored before the next one reads it.

``STAGES`` lists (name, function); a function takes the session, the documents
left by its predecessor and the folder of tables, and returns the documents
that go on, with the same columns.  Mixing adds ``mix_position``: stored files
are read back in any order, so the order of documents is kept as a column.
The last stage returns their tokens, sorted by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.llm import common, exact_dedup, jobs, mixing, pieces, quality, simhash
from walletyield.sinks.parquet import stage
from walletyield.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    judged = quality.judge_documents(docs, read_table(spark, tables_dir, "labels"))
    return judged.where("quality_check.kept").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return common.keep_documents(docs, exact_dedup.exact_duplicates(spark, docs).where("kept"))


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return common.keep_documents(docs, simhash.one_of_each_group(simhash.near_duplicates(spark, docs)))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their ``mix_position``, in whose order sources keep their weights."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in the mix and SentencePiece ids, and whether they decode to the document's text."""
    model = pieces.load_model(jobs.tokenizer_path())
    coded = docs.orderBy("mix_position").select("mix_position", "doc_id", "source", pieces.checked_ids(F.col("text"), model).alias("coded"))
    return coded.select("mix_position", "doc_id", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), "coded.round_trip")


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("source mix", mixed_documents),
    ("tokens", tokenized_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; all results but the last are stored on the way."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES[:-1]:
        docs = stage(spark, function(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
