"""Preparing text corpora for language-model training.

Each module is one operation on a table of documents or web pages: near and
exact duplicates, licence and secret scans, quality rules, host reputation,
source mixing, tokenization, WARC archives and sharding.  ``jobs`` applies
them to ``<tables_dir>/documents.parquet`` and ``<tables_dir>/pages.parquet``.
"""
