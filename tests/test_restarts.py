"""Jobs that update stored tables: stopped anywhere and run again, they end with the batch results."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from walletyield.operators.closes import daily_closing_balances
from walletyield.operators.movements import unique_movements
from walletyield.plans.quarantine import quarantine_movements
from walletyield.schemas import TRANSACTION_COLUMNS, TRANSACTIONS
from walletyield.sinks.parquet import replace_partitions
from walletyield.streaming import jobs as streams

# Made-up movements (file, wallet, time, balance after): a date far in the future comes
# first, then ordinary days, a day between two others weeks late, a repeat, and nulls.
MOVES = [
    (0, "a", "2090-01-01T08:00:00", 50),
    (0, "a", "2024-03-01T08:00:00", 500),
    (0, "b", "2024-03-01T09:00:00", 900),
    (1, "a", "2024-03-09T10:00:00", 700),
    (1, None, "2024-03-09T10:00:00", 700),
    (2, "a", "2024-03-05T10:00:00", 600),
    (2, "b", "not a date", 1),
    (3, "a", "2024-03-01T08:00:00", 500),
    (3, "a", "2024-03-01T08:20:00", 510),
    (3, "a", "2024-03-01T08:45:00", None),
]


def movements(spark, files=range(4)):
    rows = [
        (f"{wallet}{time}", wallet, time, "Deposit", Decimal(5), "BRL", Decimal(0), None if after is None else Decimal(after), f"f{k}.json")
        for k, wallet, time, after in MOVES
        if k in files
    ]
    return spark.createDataFrame(rows, TRANSACTIONS)


def rates(spark):
    days = [(f"2024-03-{d:02}", 11.5) for d in range(1, 10)] + [("2024-03-05", 12.5)]
    return spark.createDataFrame(days, "cdi_date string, cdi_rate_annual double")


def rows(df, columns=None):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def deliver(spark, folder, k):
    """Put delivery ``k`` into the stream's folder as one file, dated in delivery order."""
    movements(spark, [k]).coalesce(1).write.mode("append").parquet(str(folder))
    for entry in os.scandir(folder):
        if entry.name.startswith("part-") and entry.stat().st_mtime > 1_800_000_000:
            os.utime(entry.path, (1_700_000_000 + k, 1_700_000_000 + k))


def plans_of(monkeypatch, module, writer):
    """Plans of what ``module`` stores through its function ``writer`` from now on."""
    plans, write = [], getattr(module, writer)

    def noted(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(module, writer, noted)
    return plans


def test_streamed_interest_deals_closes_by_wallet_once(spark, tmp_path, monkeypatch):
    out, closes, state = (str(tmp_path / n) for n in ("interest", "closes", "state"))
    deliver(spark, tmp_path / "feed", 0)
    plans = plans_of(monkeypatch, streams, "write_part")
    streams.streaming_daily_interest(spark, str(tmp_path / "feed"), rates(spark), out, closes, state)
    assert plans[-1].count("Exchange hashpartitioning(user_id#") == 2  # the wallets' names, and their closes


def test_streamed_movements_are_kept_once_without_sorting(spark, tmp_path, monkeypatch):
    feed, out, state = tmp_path / "feed", str(tmp_path / "clean"), str(tmp_path / "state")
    plans = plans_of(monkeypatch, streams, "replace_partitions")
    for k in range(4):
        deliver(spark, feed, k)
        got = streams.streaming_dedupe_transactions(spark, str(feed), out, state)
    assert rows(got, TRANSACTION_COLUMNS) == rows(unique_movements(movements(spark)), TRANSACTION_COLUMNS)
    assert len(plans) == 4 and not any("SortAggregate" in p or "SortMergeJoin" in p for p in plans)


def test_idle_alerts_deal_wallet_days_once(spark, tmp_path, monkeypatch):
    days, alerts, state = (str(tmp_path / n) for n in ("days", "alerts", "state"))
    deliver(spark, tmp_path / "feed", 1)
    plans = plans_of(monkeypatch, streams, "write_part")
    got = streams.idle_alert_stream(spark, str(tmp_path / "feed"), days, alerts, state, dt.datetime(2024, 4, 1))
    assert plans[-1].count("Exchange hashpartitioning(user_id#") == 1
    assert rows(got, ["user_id", "alert_at"]) == [("a", dt.datetime(2024, 3, 10, 10))]


def test_streamed_bronze_takes_new_files_once(spark, tmp_path):
    feed, bronze, state = tmp_path / "raw", str(tmp_path / "bronze"), str(tmp_path / "state")
    feed.mkdir()
    for k in range(3):
        records = movements(spark, [k]).drop("source_file").toJSON().collect()
        (feed / f"transactions{k}.json").write_text("[" + ",".join(records) + "]")
        got = streams.streaming_bronze_ingest(spark, str(feed), bronze, state)
        assert rows(got, ["transaction_id"]) == rows(movements(spark, range(k + 1)), ["transaction_id"])
    assert {r.source_file for r in got.collect()} == {f"transactions{k}.json" for k in range(3)}


def test_quarantined_and_clean_rows_make_the_input(spark, tmp_path):
    bronze, bad, counts = (str(tmp_path / n) for n in ("bronze", "bad", "counts"))
    stored = quarantine_movements(spark, movements(spark), bronze, bad, counts)
    kept = spark.read.parquet(bronze).select(*TRANSACTION_COLUMNS)
    assert rows(kept.unionByName(stored.select(*TRANSACTION_COLUMNS))) == rows(movements(spark))
    assert rows(spark.read.parquet(counts)) == [("bad_date", 1), ("null_balance", 1), ("null_user", 1)]
