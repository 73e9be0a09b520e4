"""Payout postings kept run after run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from walletyield.operators.ledger import POSTING, ledger_history, upsert_payouts
from walletyield.schemas import PAYOUT_LEDGER

DAY = dt.date(2024, 3, 1)


def payouts(spark, amounts):
    rows = [(i, "w", DAY, "INTEREST_CREDIT", Decimal(a), "BRL", None) for i, a in amounts.items()]
    return spark.createDataFrame(rows, PAYOUT_LEDGER).select(*POSTING)


def test_ledger_merge_shuffles_once(spark):
    ledger = payouts(spark, {"a": "1.00", "b": "2.00"}).selectExpr("*", "TIMESTAMP_NTZ '2024-03-02 06:00:00' AS created_at")
    merged = upsert_payouts(ledger.union(ledger), payouts(spark, {"b": "2.00", "c": "3.00"}), dt.datetime(2024, 3, 5))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r["transaction_id"], r["created_at"].day) for r in merged.collect()) == [("a", 2), ("b", 2), ("c", 5)]
