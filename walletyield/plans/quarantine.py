"""Validation of delivered movements: unusable rows are set aside, the others go on to bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletyield.operators.movements import quarantine_counts, split_quarantine
from walletyield.plans.ingest import to_bronze
from walletyield.sinks.parquet import overwrite_parquet


def quarantine_movements(
    spark: SparkSession, transactions: DataFrame, bronze_path: str, quarantine_path: str, counts_path: str
) -> DataFrame:
    """Replace bronze with the valid movements, and the quarantine table and its counts per reason.

    Returns the quarantined rows as stored.
    """
    clean, bad = split_quarantine(transactions)
    overwrite_parquet(to_bronze(clean), bronze_path)
    overwrite_parquet(bad, quarantine_path)
    stored = spark.read.schema(bad.schema).parquet(quarantine_path)
    overwrite_parquet(quarantine_counts(stored), counts_path)
    return stored
