"""Corpus jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletyield.llm import (
    exact_dedup, fill_middle, licenses, minhash, mixing, pieces, quality, secrets, sharding, simhash, spelling, url_filter, warc,
)
from walletyield.sources.tables import read_table

SHARDS = 40
DOCUMENT_OVERHEAD = 16
#: Letters of a page with enough text: about fifty English words.
LEAST_LETTERS = 250
#: One in so many words loses a letter, so that the vocabulary holds misspellings.
WORDS_PER_SLIP = 97
TOKENIZER_FILE = "piece_bpe_32k.model"


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest document id of its group of near duplicates."""
    found = simhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "fingerprint", "component_id")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph that speaks of licences, with the licence family it grants or ``unknown``."""
    return licenses.find_licences(read_table(spark, tables_dir, "documents"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the newest document of equal text, which stays."""
    return exact_dedup.exact_duplicates(spark, read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a sequence that keeps all sources at tempered weights."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's verdict by url rules or, without one, by its host's share of pages with enough text."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.filter_urls(pages, page_outcomes(pages))


def visible_text(html: Column) -> Column:
    """The text of a page outside tags, comments, scripts, styles and navigation; a character reference is one character."""
    text = F.regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", " ")
    text = F.regexp_replace(text, r"(?is)<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\z)", " ")
    text = F.regexp_replace(text, r"(?i)<nav\b[^<]*+(?:<(?!/?nav\b)[^<]*+)*+</nav\s*>", " ")  # up to the next nav, not to the end
    text = F.regexp_replace(text, r"</?[a-zA-Z!?][^<>]*>", " ")
    text = F.regexp_replace(text, r"&(?:nbsp|amp|lt|gt|quot|apos|copy|[mn]dash|hellip|[lr][sda]quo|#\d\d|#1\d\d|#8\d{3});", " ")
    return F.regexp_replace(text, r"&(?:[a-zA-Z]{2,8}|#\d+|#[xX][0-9a-fA-F]+);", "x")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(url, good) for ``pages`` (url, html): good when the visible text has ``LEAST_LETTERS`` letters or more.

    Letters and their marks are counted, as not all scripts put blanks between words.
    """
    letters = F.length(F.regexp_replace(visible_text(F.col("html")), r"[^\p{L}\p{M}]+", ""))
    return pages.select("url", (letters >= LEAST_LETTERS).alias("good"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the common kinds, all spans, and a digest of the common kinds' spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(of(*secrets.BASE_KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word and line counts, and whether it passes the base rule and the learned cutoffs."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    counted = quality.document_counts(docs)
    judged = quality.with_verdicts(counted, quality.learn_cutoffs(counted, labels))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *[f"quality_check.{n}" for n in names])


def warc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from the archives that it was written to."""
    return warc.read_archives(*warc.write_archives(spark, read_table(spark, tables_dir, "pages"))).drop("payload")


def tokenizer_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of SentencePiece ids, with digests of the ids and of the text decoded from them."""
    model = pieces.load_model(tokenizer_path())
    docs = read_table(spark, tables_dir, "documents")
    coded = docs.select("doc_id", pieces.piece_ids(F.col("text"), model).alias("ids"))
    decoded = coded.withColumn("decoded", pieces.piece_text(F.col("ids"), model))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of forty shards of nearly equal size."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"), SHARDS, DOCUMENT_OVERHEAD)
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def slipped_words(docs: DataFrame) -> DataFrame:
    """(word) for each run of letters in ``docs``, one in ``WORDS_PER_SLIP`` without one of its letters."""
    words = docs.select("doc_id", F.explode(spelling.text_words(F.col("text"))).alias("word"))
    draw = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("word")).cast("binary"))
    place = F.pmod(draw, F.char_length("word")).cast("int")
    slip = F.concat(F.left("word", place), F.substr("word", place + 2))
    return words.select(F.when(draw % WORDS_PER_SLIP == 0, slip).otherwise(F.col("word")).alias("word"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of the documents, some with letters left out, and the form that it is a variant of."""
    words = slipped_words(read_table(spark, tables_dir, "documents"))
    return spelling.group_variants(spark, spelling.word_counts(words))


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle example, with digests of it and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_middle.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document id of its group of similar word sets, which stays."""
    found = minhash.near_duplicates(spark, read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
